"""Supervising several queries: wait for all, stop the rest on a failure."""

from __future__ import annotations

import pytest

from ripplet.sources.files import stream_parquet
from ripplet.streaming.run import await_all
from ripplet.streaming.sinks import write_batches, write_files


def test_failure_stops_the_other_query(spark, scratch):
    spark.createDataFrame([(1,), (2,)], "n int").write.parquet(f"{scratch}/in/part-0000")
    source = stream_parquet(spark, f"{scratch}/in/*", "n int")

    def broken(batch, batch_id):
        raise ValueError("writer failed on purpose")

    slow = write_files(source, f"{scratch}/out", f"{scratch}/cp-ok", "parquet", trigger="1 second")
    bad = write_batches(source, [broken], f"{scratch}/cp-bad", trigger=None)
    with pytest.raises(RuntimeError, match="failed"):
        await_all([slow, bad], timeout=120)
    assert not slow.isActive


def test_all_finish(spark, scratch):
    spark.createDataFrame([(1,)], "n int").write.parquet(f"{scratch}/in/part-0000")
    source = stream_parquet(spark, f"{scratch}/in/*", "n int")
    queries = [
        write_files(source, f"{scratch}/out{i}", f"{scratch}/cp{i}", "parquet", trigger=None)
        for i in range(2)
    ]
    assert await_all(queries, timeout=120) == queries
    assert all(spark.read.parquet(f"{scratch}/out{i}").count() == 1 for i in range(2))
