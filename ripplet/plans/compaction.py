"""Merging the small files of a stream's output into a table by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ripplet import schemas
from ripplet.functions.time import utc_date_from_millis
from ripplet.sources.files import read_if_present
from ripplet.streaming.sinks import BATCH_COLUMN, SLOT, BatchWriter, write_batches, write_whole

DATED_LINE = f"{schemas.FLAT_LINE}, day date"


def read_lines(spark: SparkSession, table: str) -> DataFrame:
    """The lines in a table written by :func:`merge_line_files`, with their ``day``."""
    return spark.read.schema(DATED_LINE).parquet(table)


def day_merger(table: str, work: str) -> BatchWriter:
    """Rewrites the days that a batch has lines for, old and new lines together.

    The old lines of these days are copied to ``work`` before the days are replaced.  A
    batch that is repeated after a stop starts from that copy and not from the table, which
    may have its lines already or lack a day that was being replaced.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.withColumn("day", utc_date_from_millis("CreatedTime"))
        days = [r["day"] for r in lines.select("day").distinct().collect()]
        touched = F.col("day").isin([d for d in days if d]) | (F.col("day").isNull() & F.lit(None in days))
        stored = read_if_present(lambda: read_lines(spark, table).where(touched))
        turn = str(batch_id % 2)
        write_whole(lines.limit(0) if stored is None else stored, work, batch_id, turn)
        before = spark.read.schema(DATED_LINE).parquet(f"{work}/{SLOT}={turn}").drop(BATCH_COLUMN)
        # Adaptive execution splits a large day and joins small pieces into full-size files.
        merged = before.unionByName(lines).hint("rebalance", "day")
        writer = merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("day").parquet(table)

    return write


def merge_line_files(lines: DataFrame, table: str, work: str, trigger: str | None = None) -> StreamingQuery:
    """Add flat invoice lines that arrived as small files to the Parquet ``table``, which
    is partitioned by the UTC ``day`` of ``CreatedTime`` and has few large files a day.

    Run it after each delivery; every file is taken in once.  ``work`` keeps the checkpoint
    and what the days of the last two runs held before.  Queries on the table should not run while
    days are replaced.
    """
    return write_batches(lines, [day_merger(table, f"{work}/merged")], f"{work}/checkpoint", trigger=trigger)
