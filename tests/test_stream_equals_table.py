"""An operator gives the same final answer on a table and on an in-order
replay of it split into micro-batches at random points."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ripplet.operators import sensors as ops
from ripplet.operators import trading
from ripplet.operators.aggregates import word_count
from ripplet.plans.sensors import read_sliding_max, run_sliding_max
from ripplet.plans.text import read_word_counts, run_word_count
from ripplet.plans.trading import read_window_totals, run_window_totals
from ripplet.session import run_dir
from ripplet.sources.files import stream_lines, stream_parquet
from ripplet.streaming.run import drain
from support import diff_rows, spark_rows

ENVELOPE = "key binary, value binary"


def _cut(n, cuts):
    return sorted({0, n, *[c for c in cuts if 0 < c < n]})


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    steps=st.lists(st.integers(min_value=0, max_value=400), min_size=1, max_size=30),
    kinds=st.lists(st.sampled_from(["BUY", "sell", "Hold", None]), min_size=30, max_size=30),
    cuts=st.lists(st.integers(min_value=1, max_value=29), max_size=3),
)
def test_trade_windows(spark, steps, kinds, cuts):
    base = dt.datetime(2024, 1, 1)
    times, t = [], base
    for s in steps:
        t += dt.timedelta(seconds=s)
        times.append(t)
    values = [
        json.dumps({"CreatedTime": ts.strftime("%Y-%m-%d %H:%M:%S"), "Type": k, "Amount": i + 1})
        for i, (ts, k) in enumerate(zip(times, kinds))
    ]
    frame = spark.createDataFrame([(None, v) for v in values], "key string, value string").select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")
    )
    table = trading.trade_window_totals(trading.decode_trades(frame), delay=None)
    folder = run_dir(spark, "stream-vs-table")
    bounds = _cut(len(values), cuts)
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = spark.createDataFrame([(None, v) for v in values[lo:hi]], "key string, value string")
        part.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")) \
            .coalesce(1).write.parquet(f"{folder}/in/part-{i:04d}")
    source = stream_parquet(spark, f"{folder}/in/*", ENVELOPE, max_files=1)
    drain(run_window_totals(source, f"{folder}/out", f"{folder}/cp", "update", None))
    assert diff_rows(spark_rows(read_window_totals(spark, f"{folder}/out")), spark_rows(table)) is None


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    lines=st.lists(st.text(alphabet="ab  Ü\t", max_size=8), min_size=1, max_size=12),
    cuts=st.lists(st.integers(min_value=1, max_value=11), max_size=3),
)
def test_word_counts(spark, lines, cuts):
    folder = run_dir(spark, "words-vs-table")
    bounds = _cut(len(lines), cuts)
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        spark.createDataFrame([(v,) for v in lines[lo:hi]], "value string").coalesce(1).write.text(
            f"{folder}/in/part-{i:04d}"
        )
    drain(run_word_count(spark, f"{folder}/in/*", f"{folder}/out", f"{folder}/cp", None, max_files=1))
    table = word_count(spark.createDataFrame([(v,) for v in lines], "value string"))
    assert diff_rows(spark_rows(read_word_counts(spark, f"{folder}/out")), spark_rows(table)) is None


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    steps=st.lists(st.integers(min_value=0, max_value=600), min_size=1, max_size=25),
    sensors=st.lists(st.sampled_from(["A", "B", ""]), min_size=25, max_size=25),
    cuts=st.lists(st.integers(min_value=1, max_value=24), max_size=3),
)
def test_sliding_sensor_max(spark, steps, sensors, cuts):
    base = dt.datetime(2024, 1, 1)
    lines, t = [], base
    for i, (s, key) in enumerate(zip(steps, sensors)):
        t += dt.timedelta(seconds=s)
        body = json.dumps({"CreatedTime": t.strftime("%Y-%m-%d %H:%M:%S"), "Reading": 30 + (i * 7) % 11})
        lines.append(f"{key}:{body}")
    table = ops.sliding_max(ops.decode_readings(ops.line_messages(
        spark.createDataFrame([(v,) for v in lines], "value string"))), delay=None)
    folder = run_dir(spark, "sensors-vs-table")
    bounds = _cut(len(lines), cuts)
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        spark.createDataFrame([(v,) for v in lines[lo:hi]], "value string").coalesce(1).write.text(
            f"{folder}/in/part-{i:04d}"
        )
    drain(run_sliding_max(stream_lines(spark, f"{folder}/in/*", max_files=1), f"{folder}/out",
                          f"{folder}/cp", "update", None))
    assert diff_rows(spark_rows(read_sliding_max(spark, f"{folder}/out")), spark_rows(table)) is None
