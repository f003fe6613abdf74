"""Per-station count-window averages: table form, stream form, batching."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ripplet import schemas
from ripplet.operators.shape import map_records
from ripplet.operators.stations import count_window_average
from ripplet.plans.weather import run_station_averages, station_table, warming_up
from ripplet.sources.files import stream_parquet
from ripplet.sources.rate import stream_ticks
from ripplet.streaming.run import drain

EVENTS = "stationId string, timestamp timestamp, location struct<lon:double,lat:double>, pressure double, temp double"
EPOCH = dt.datetime(1970, 1, 1)


def _events(spark, station, values, start=0):
    base = dt.datetime(2024, 1, 1)
    rows = [(station, base + dt.timedelta(minutes=start + i), None, float(v), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, EVENTS)


def _by_station(df):
    return {r.stationId: (r.startTime, r.endTime, r.pressureAvg, r.tempAvg) for r in df.collect()}


def test_first_and_last_ten(spark):
    df = _events(spark, "S", range(1, 13)).unionByName(_events(spark, "W", [1, 2])).unionByName(
        _events(spark, None, [4, 5, 6])
    )
    last = _by_station(count_window_average(df, keep="last"))
    first = _by_station(count_window_average(df, keep="first"))
    assert last["S"][2] == 7.5 and first["S"][2] == 5.5
    assert last["W"] == (EPOCH, EPOCH, 0.0, 0.0)
    assert last[None][2] == 5.0
    assert first["S"][0] == dt.datetime(2024, 1, 1) and first["S"][1] == dt.datetime(2024, 1, 1, 0, 9)


def _stream_result(spark, scratch, batches, keep):
    src, out, cp = f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp"
    stream = stream_parquet(spark, f"{src}/*", EVENTS)
    for i, batch in enumerate(batches):
        batch.write.parquet(f"{src}/part-{i:04d}")
        drain(run_station_averages(stream, out, cp, keep, None))
    return out


def test_stream_restart_matches_table_and_sql_lists_warmup(spark, scratch):
    a = _events(spark, "S", range(1, 13))
    b = _events(spark, "W", [3, 1])
    batches = [a.limit(0).unionByName(_events(spark, "S", [1, 2, 3])), _events(spark, "S", range(4, 13), 3).unionByName(b)]
    out = _stream_result(spark, scratch, batches, "last")
    table = station_table(spark, out, "station_averages_test")
    assert _by_station(table) == _by_station(count_window_average(a.unionByName(b)))
    assert [r.stationId for r in warming_up(spark, "station_averages_test").collect()] == ["W"]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    values=st.lists(st.integers(min_value=0, max_value=5), min_size=1, max_size=25),
    cuts=st.lists(st.integers(min_value=0, max_value=25), max_size=3),
    keep=st.sampled_from(["first", "last"]),
)
def test_result_does_not_depend_on_batching(spark, values, cuts, keep):
    from ripplet.session import run_dir

    scratch = run_dir(spark, "batching")
    # Ties in time on purpose: every third event shares the previous minute.
    minutes = [i - (i % 3 == 2) for i in range(len(values))]
    base = dt.datetime(2024, 1, 1)
    rows = [("S", base + dt.timedelta(minutes=m), None, float(v), float(-v)) for m, v in zip(minutes, values)]
    bounds = sorted({0, len(rows), *[c for c in cuts if c <= len(rows)]})
    batches = [spark.createDataFrame(rows[lo:hi], EVENTS) for lo, hi in zip(bounds, bounds[1:])]
    out = _stream_result(spark, scratch, batches, keep)
    streamed = _by_station(station_table(spark, out, "station_batching"))
    expected = _by_station(count_window_average(spark.createDataFrame(rows, EVENTS), keep=keep))
    assert streamed.keys() == expected.keys()
    for k in expected:
        assert streamed[k][:2] == expected[k][:2]
        assert abs(streamed[k][2] - expected[k][2]) < 1e-9 and abs(streamed[k][3] - expected[k][3]) < 1e-9


def test_ticks_to_station_state_to_sql(spark, scratch):
    ticks = stream_ticks(spark, rows_per_batch=25)
    # Ticks mapped to weather records: station by tick value, readings = value.
    events = map_records(
        ticks,
        {
            "stationId": F.when(F.col("value") < 24, F.concat(F.lit("WS-"), (F.col("value") % 2).cast("string")))
            .otherwise(F.lit("WS-late")),
            "timestamp": F.col("timestamp"),
            "location": F.struct(F.lit(0.0).alias("lon"), F.lit(0.0).alias("lat")),
            "pressure": F.col("value").cast("double"),
            "temp": F.col("value").cast("double"),
        },
        schemas.WEATHER_EVENT,
    )
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    drain(run_station_averages(events, out, cp, "last", None))
    table = station_table(spark, out, "tick_station_averages")
    got = _by_station(table)
    # WS-0 holds 0, 2, ..., 22; its last ten are 4..22 with mean 13.
    assert got["WS-0"][2] == 13.0 and got["WS-1"][2] == 14.0
    assert [r.stationId for r in warming_up(spark, "tick_station_averages").collect()] == ["WS-late"]


def test_station_state_in_rocksdb(spark, scratch):
    events = _events(spark, "S", range(1, 13))
    events.write.parquet(f"{scratch}/in/part-0000")
    out = f"{scratch}/out"
    drain(run_station_averages(stream_parquet(spark, f"{scratch}/in/*", EVENTS), out, f"{scratch}/cp",
                               "last", None, state="rocksdb"))
    assert _by_station(station_table(spark, out, "rocksdb_stations"))["S"][2] == 7.5
