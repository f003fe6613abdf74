"""Word counting over streams of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ripplet.operators.aggregates import word_count
from ripplet.sources.files import stream_lines
from ripplet.streaming.run import state_store
from ripplet.streaming.sinks import read_current, write_versions

WORD_COUNTS = "word string, count bigint"


def run_word_count(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    trigger: str | None = "1 minute",
    max_files: int | None = None,
    state: str | None = "rocksdb",
) -> StreamingQuery:
    """Running word counts over text files arriving in ``source``, the whole
    result re-emitted after every batch (complete mode) and stored as
    versions.  The counts grow with the words, so they
    are kept in RocksDB by default."""
    counts = word_count(stream_lines(spark, source, max_files))
    with state_store(spark, state):
        return write_versions(counts, out, checkpoint, "complete", trigger)


def read_word_counts(spark: SparkSession, out: str) -> DataFrame:
    """The latest complete counts stored by :func:`run_word_count`."""
    return read_current(spark, out, None)
