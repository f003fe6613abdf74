"""Tick source for load tests and demos: ``(timestamp, value)`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_ticks(
    spark: SparkSession, rows_per_second: int = 1, rows_per_batch: int | None = None
) -> DataFrame:
    """Emit ticks.  With ``rows_per_batch`` each micro-batch gets exactly that
    many rows (repeatable); otherwise rows follow the wall clock."""
    if rows_per_batch:
        return (
            spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", rows_per_batch)
            .load()
        )
    return spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
