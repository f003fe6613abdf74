"""Sales forecasts, merged line files, and odd rows of the series and audits."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ripplet import schemas
from ripplet.operators.forecast import sales_forecast
from ripplet.operators.sensors import anomalies
from ripplet.plans import compaction
from ripplet.plans.compaction import merge_line_files, read_lines
from ripplet.sources.files import read_table, stream_json
from ripplet.streaming.run import drain
from support import duck

DAY = 86_400_000


def invoices(spark, rows):
    """Rows of (number, store, day, amount) as invoices."""
    values = [(str(i), store, None if day is None else day * DAY, amount) for i, store, day, amount in rows]
    given = spark.createDataFrame(values, "InvoiceNumber string, StoreID string, CreatedTime bigint, TotalAmount double")
    return given.withColumn("NumberOfItems", F.lit(1))


def test_forecast_learns_how_fast_days_fade(spark):
    steady = [(i, "S", i, 100.0 + 50 * (-1) ** i) for i in range(9)]  # swings around its mean
    rising = [(i + 50, "S", i, 100.0 * i) for i in range(9)]  # the last day says most
    by_mean = sales_forecast(invoices(spark, steady)).first()
    by_last = sales_forecast(invoices(spark, rising)).first()
    assert by_mean.actual == 150 and abs(by_mean.forecast - 100) < 10
    assert by_last.actual == 800 and by_last.backtest == 700 and by_last.forecast == 800


def test_forecast_of_odd_rows(spark):
    rows = [(1, "A", 1, 10.0), (1, "A", 1, 10.0), (2, "A", 3, None), (3, "new", 3, 5.0), (4, None, 1, 7.0), (5, "A", None, 9.0)]
    got = sales_forecast(invoices(spark, rows)).collect()
    assert [(r.StoreID, r.actual) for r in got] == [("A", 0.0)]
    assert got[0].backtest is not None and got[0].forecast is not None
    assert sales_forecast(invoices(spark, rows).limit(0)).collect() == []


def test_backtest_ignores_the_latest_day_and_beats_the_day_before(spark, data_root):
    folder = str(data_root / "sf0.01")
    table = read_table(spark, folder, "invoices")
    got = {r.StoreID: r for r in sales_forecast(table).collect()}
    last = table.agg(F.max("CreatedTime")).first()[0] // DAY
    amount = F.when(F.floor(F.col("CreatedTime") / DAY) == last, F.lit(1.0)).otherwise(F.col("TotalAmount"))
    changed = {r.StoreID: r.backtest for r in sales_forecast(table.withColumn("TotalAmount", amount)).collect()}
    assert {s: r.backtest for s, r in got.items()} == pytest.approx(changed)

    daily = duck(folder).sql(
        f"SELECT StoreID, CreatedTime // {DAY} AS day, sum(TotalAmount) FROM (SELECT DISTINCT * FROM invoices) "
        "WHERE StoreID IS NOT NULL AND CreatedTime IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    sales = {(store, day): amount or 0.0 for store, day, amount in daily}
    assert set(got) == {store for store, day in sales if day < last}
    assert all(r.actual == pytest.approx(sales.get((s, last), 0.0)) for s, r in got.items())
    ours = sum((r.backtest - r.actual) ** 2 for r in got.values())
    day_before = sum((sales.get((s, last - 1), 0.0) - r.actual) ** 2 for s, r in got.items())
    assert ours <= day_before


def test_merged_lines_survive_a_stop(spark, scratch):
    """A run that is stopped after it replaced the days repeats that batch without harm."""
    table, work = f"{scratch}/lines", f"{scratch}/work"
    dates = {None: None, 0: dt.date(1970, 1, 1), 3 * DAY: dt.date(1970, 1, 4)}
    want = []
    for i in range(4):
        given = [(f"n{i}", 0), (f"n{i}", 0), (f"m{i}", 3 * DAY), (f"x{i}", None)]
        lines = spark.createDataFrame(given, "InvoiceNumber string, CreatedTime bigint")
        lines.repartition(4).write.mode("append").json(f"{scratch}/in")
        want += [(number, dates[time]) for number, time in given]
        if i % 2:  # the next batch is merged, but its end is not recorded
            delivered = spark.read.schema(schemas.FLAT_LINE).json(f"{scratch}/in").where(F.col("InvoiceNumber").endswith(str(i)))
            compaction.day_merger(table, f"{work}/merged")(delivered, i)
        for _ in range(2):  # the second run finds no new files
            drain(merge_line_files(stream_json(spark, f"{scratch}/in", schemas.FLAT_LINE, max_files=None), table, work))
            got = [(r.InvoiceNumber, r.day) for r in read_lines(spark, table).collect()]
            assert sorted(got, key=str) == sorted(want, key=str)
    assert {len(list(day.glob("*.parquet"))) for day in Path(table).glob("day=*")} == {1}


def test_a_merge_copies_only_what_it_replaces(spark, scratch):
    """New lines go straight into the table.  A day that was lost in a stop comes back."""
    table, work = f"{scratch}/lines", f"{scratch}/work"
    deliveries = [[("a", 0), ("b", DAY)], [("c", DAY), (None, None)], [], [("d", 2 * DAY), ("c", DAY)]]
    want, copied = [], []
    for i, given in enumerate(deliveries):
        lines = spark.createDataFrame(given, "InvoiceNumber string, CreatedTime bigint")
        lines.coalesce(1).write.json(f"{scratch}/in/{i}")
        if i == 3:  # stopped between the removal of a day and its return
            compaction.day_merger(table, f"{work}/merged")(spark.read.schema(schemas.FLAT_LINE).json(f"{scratch}/in/{i}"), i)
            Path(table, "day=1970-01-02").rename(f"{scratch}/lost")
        drain(merge_line_files(stream_json(spark, f"{scratch}/in/*", schemas.FLAT_LINE, max_files=None), table, work))
        want += given
        assert sorted(((r.InvoiceNumber, r.CreatedTime) for r in read_lines(spark, table).collect()), key=str) == sorted(want, key=str)
        copies = spark.read.schema(schemas.FLAT_LINE).parquet(f"{work}/merged/*{i % 2}")
        copied.append(sorted((r.InvoiceNumber for r in copies.collect()), key=str))
    assert copied == [[], ["b"], [], ["b", "c"]]


def test_a_sensor_that_never_changes_has_no_anomalies(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [("S", start + dt.timedelta(minutes=i), 0.1 + 0.2) for i in range(60)]
    rows += [("S", start + dt.timedelta(minutes=60), 0.4), ("S", start + dt.timedelta(days=3), 9.0), (None, start, 1.0)]
    got = anomalies(spark.createDataFrame(rows, "SensorID string, CreatedTime timestamp, Reading double")).collect()
    assert [(r.SensorID, r.Reading, round(r.usual, 9)) for r in got] == [("S", 0.4, 0.3)]
