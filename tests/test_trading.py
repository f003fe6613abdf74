"""Trade operators and the window-total stream on small invented trades."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from ripplet.operators import trading
from ripplet.plans.trading import read_window_totals, run_window_totals, window_totals_with_drops
from ripplet.sources.files import stream_parquet
from ripplet.streaming.run import drain

ENVELOPE = "key binary, value binary, topic string, partition int, offset bigint"


def _messages(spark, trades, start_offset=0):
    rows = []
    for i, t in enumerate(trades):
        value = t if isinstance(t, str) or t is None else json.dumps(t)
        rows.append((None, value, "stock-trades", 0, start_offset + i))
    df = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset bigint")
    return df.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        "topic",
        "partition",
        "offset",
    )


def _trade(time, kind, amount, broker="B1"):
    return {"CreatedTime": time, "Type": kind, "Amount": amount, "BrokerCode": broker}


# Made-up trades at the edges of three windows, one of them out of order.
SAMPLE = [
    _trade("2024-05-14 07:00:00", "BUY", 120),
    _trade("2024-05-14 07:14:59", "SELL", 35),
    _trade("2024-05-14 07:15:00", "BUY", 60),
    _trade("2024-05-14 07:44:59", "SELL", 210),
    _trade("2024-05-14 07:30:00", "BUY", 15),
]


def _t(hh, mm):
    return dt.datetime(2024, 5, 14, hh, mm)


def test_sample_window_totals_and_net_position(spark):
    trades = trading.decode_trades(_messages(spark, SAMPLE))
    windows = trading.trade_window_totals(trades, delay=None)
    got = sorted(tuple(r) for r in trading.net_position(windows).collect())
    assert got == [
        (_t(7, 0), _t(7, 15), 120.0, 35.0, 120.0, 35.0, 85.0),
        (_t(7, 15), _t(7, 30), 60.0, 0.0, 180.0, 35.0, 145.0),
        (_t(7, 30), _t(7, 45), 15.0, 210.0, 195.0, 245.0, -50.0),
    ]


def test_running_totals_across_buckets_match_one_window(spark):
    rows = [(dt.datetime(2024, 1, 1) + dt.timedelta(hours=7 * i), float(i), None if i % 5 == 0 else 1.0)
            for i in range(60)]
    df = spark.createDataFrame(rows, "end timestamp, a double, b double")
    got = trading.running_totals(df, "end", {"a": "ra", "b": "rb"}, bucket="1 day")
    want = trading.running_totals(df.withColumn("one", F.lit(1)), "end", {"a": "ra", "b": "rb"},
                                  partition_by=["one"]).drop("one")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_sides_and_odd_types(spark):
    trades = [
        _trade("2024-05-14 10:00:00", "buy", 1),
        _trade("2024-05-14 10:00:00", "Sell", 2),
        _trade("2024-05-14 10:00:00", "HOLD", 3),
        _trade("2024-05-14 10:00:00", None, 4),
        _trade("2024-05-14 10:00:00", " BUY", 5),
        _trade("2024-05-14 10:00:00.123", "BUY", 6),
        _trade("2019/02/05 10:00", "BUY", 7),
        '{"CreatedTime": "2024-05-14 10:00:00", "Type": "BUY", "Amo',
    ]
    got = trading.split_sides(trading.decode_trades(_messages(spark, trades))).select(
        "CreatedTime", "Buy", "Sell"
    ).collect()
    assert [(r.Buy, r.Sell) for r in got] == [
        (1.0, 0.0), (0.0, 2.0), (0.0, 0.0), (0.0, 0.0), (0.0, 0.0), (6.0, 0.0), (7.0, 0.0), (0.0, 0.0),
    ]
    assert [r.CreatedTime is None for r in got] == [False] * 5 + [True, True, True]


def test_window_edge_belongs_to_later_window(spark):
    trades = [_trade("2024-05-14 10:15:00", "BUY", 1), _trade("2024-05-14 10:14:59", "BUY", 2)]
    got = sorted(tuple(r) for r in trading.trade_window_totals(
        trading.decode_trades(_messages(spark, trades)), delay=None).collect())
    assert got == [(_t(10, 0), _t(10, 15), 2.0, 0.0), (_t(10, 15), _t(10, 30), 1.0, 0.0)]


def _stage(spark, folder, index, trades, start_offset):
    _messages(spark, trades, start_offset).coalesce(1).write.parquet(f"{folder}/part-{index:04d}")


def test_late_trade_dropped_behind_watermark(spark, scratch):
    # Batches in arrival order.  The third batch is a filler so that the
    # watermark (08:05 - 30 min = 07:35) applies to the fourth.
    batches = [
        SAMPLE[:2],
        [_trade("2024-05-14 08:05:00", "SELL", 9)],
        [_trade("2024-05-14 08:04:00", "BUY", 1)],
        [_trade("2024-05-14 07:02:00", "BUY", 50), _trade("2024-05-14 07:33:00", "SELL", 90)],
    ]
    offset = 0
    for i, batch in enumerate(batches):
        _stage(spark, f"{scratch}/in", i, batch, offset)
        offset += len(batch)
    source = stream_parquet(spark, f"{scratch}/in/*", ENVELOPE, max_files=1)
    totals, dropped = window_totals_with_drops(spark, source, scratch, None)
    got = {r.start: (r.Total_Buy, r.Total_Sell) for r in totals.collect()}
    assert dropped == 1
    assert got[_t(7, 0)] == (120.0, 35.0)  # the 07:02 trade is not added
    assert got[_t(7, 30)] == (0.0, 90.0)  # the 07:33 trade is kept


def test_drop_count_covers_every_batch(spark, scratch):
    from ripplet.streaming.run import LateRowCounter, dropped_late_rows

    batches = [
        SAMPLE[:2],
        [_trade("2024-05-14 08:05:00", "SELL", 9)],
        [_trade("2024-05-14 08:04:00", "BUY", 1)],
        [_trade("2024-05-14 07:02:00", "BUY", 50)],
        [_trade("2024-05-14 08:06:00", "BUY", 1)],
        [_trade("2024-05-14 08:07:00", "BUY", 1)],
    ]
    offset = 0
    for i, batch in enumerate(batches):
        _stage(spark, f"{scratch}/in", i, batch, offset)
        offset += len(batch)
    key = "spark.sql.streaming.numRecentProgressUpdates"
    spark.conf.set(key, "1")
    counter = LateRowCounter()
    spark.streams.addListener(counter)
    try:
        source = stream_parquet(spark, f"{scratch}/in/*", ENVELOPE, max_files=1)
        query = drain(run_window_totals(source, f"{scratch}/out", f"{scratch}/cp", "update", None))
        assert counter.count(query) == 1
        assert dropped_late_rows(query) == 0  # only the last report is kept
    finally:
        spark.streams.removeListener(counter)
        spark.conf.unset(key)


def test_restart_keeps_window_state(spark, scratch):
    first = [_trade("2024-05-14 10:05:00", "BUY", 5)]
    second = [_trade("2024-05-14 10:10:00", "BUY", 7), _trade("2024-05-14 10:20:00", "SELL", 1)]
    _stage(spark, f"{scratch}/in", 0, first, 0)
    source = stream_parquet(spark, f"{scratch}/in/*", ENVELOPE)
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    drain(run_window_totals(source, out, cp, "update", None))
    _stage(spark, f"{scratch}/in", 1, second, 1)
    drain(run_window_totals(source, out, cp, "update", None))
    got = sorted(tuple(r) for r in read_window_totals(spark, out).collect())
    assert got == [(_t(10, 0), _t(10, 15), 12.0, 0.0), (_t(10, 15), _t(10, 30), 0.0, 1.0)]


def test_quantile_rank_error_within_one_percent(spark):
    rows = [(f"B{i % 2}", i) for i in range(20000)]
    df = spark.createDataFrame(rows, "BrokerCode string, Amount int")
    got = {r.BrokerCode: r for r in trading.amount_quantiles(df).collect()}
    for broker, values in (("B0", list(range(0, 20000, 2))), ("B1", list(range(1, 20000, 2)))):
        r = got[broker]
        assert r.trades == 10000
        assert abs(values.index(r.p50) - 0.5 * 10000) <= 100
        assert abs(values.index(r.p95) - 0.95 * 10000) <= 100
