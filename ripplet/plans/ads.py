"""Advertising jobs: impressions joined to clicks as streams and as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ripplet.functions.messages import from_messages
from ripplet.operators import joins
from ripplet.schemas import CLICK, IMPRESSION
from ripplet.session import run_dir
from ripplet.sources.files import read_table, stream_table
from ripplet.streaming.run import (
    drain,
    growing_join_state,
    idle_batches,
    newest_watermark,
    state_store,
    uncounted_state,
)
from ripplet.streaming.sinks import write_files

# State store for joins whose state never shrinks (no time bound): RocksDB
# keeps it on local disk instead of the executor heap.
UNBOUNDED_STATE = "rocksdb"

PAIRS = "ImpressionId string, Campaigner string, ImpressionTime timestamp, ClickTime timestamp"


def run_click_join(
    impressions: DataFrame,
    clicks: DataFrame,
    out: str,
    checkpoint: str,
    within: str | None = None,
    how: str = "inner",
    delay: str | None = None,
    trigger: str | None = "1 minute",
    idle: bool = True,
    state: str | None = None,
    newest: bool = False,
    partitions: int | None = None,
) -> StreamingQuery:
    """Join impression and click streams (see :func:`joins.correlate`) and
    append the pairs to Parquet files.  Production trigger: one minute.
    ``idle=False`` runs no batch without input (see :func:`idle_batches`);
    ``state="rocksdb"`` keeps join state in RocksDB (see :func:`state_store`),
    which the join without a time bound needs at scale.  ``newest=True`` drops what is
    late by the newest watermark (see :func:`newest_watermark`).  ``partitions`` is for
    joins of many batches that keep all rows (see :func:`growing_join_state`).  Without
    ``within``, state has every row so far, so it is not counted (see :func:`uncounted_state`)."""
    pairs = joins.correlate(
        joins.impression_events(impressions), joins.click_events(clicks), within, how, delay
    )
    spark = impressions.sparkSession
    with (
        idle_batches(spark, idle),
        state_store(spark, state),
        growing_join_state(spark, partitions),
        uncounted_state(spark, within is None),
        newest_watermark(spark, newest),
    ):
        return write_files(pairs, out, checkpoint, "parquet", trigger, "append")


def read_pairs(spark: SparkSession, out: str) -> DataFrame:
    """Pairs written by :func:`run_click_join`."""
    return spark.read.schema(PAIRS).parquet(out)


def _streamed_join(
    spark: SparkSession, data_dir: str, job: str, **join_args
) -> DataFrame:
    base = run_dir(spark, job)
    drain(
        run_click_join(
            stream_table(spark, data_dir, "impressions"),
            stream_table(spark, data_dir, "ad_clicks"),
            f"{base}/out",
            f"{base}/checkpoint",
            trigger=None,
            **join_args,
        )
    )
    return read_pairs(spark, f"{base}/out")


def impression_click_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impression stream joined to click stream on id, no time bounds; both
    sides stay in state for good, so the state lives in RocksDB."""
    return _streamed_join(spark, data_dir, "impression_click_join", state=UNBOUNDED_STATE)


def impression_click_watermark_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id join with a 30-minute watermark on each side: late rows are
    dropped, but with no time condition, state is never evicted."""
    return _streamed_join(
        spark, data_dir, "impression_click_watermark_join", delay=joins.LATE_DELAY,
        state=UNBOUNDED_STATE,
    )


def impression_click_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks 0 to 15 minutes after an impression with the same id; the
    range and 30-minute watermarks let state be evicted."""
    return _streamed_join(
        spark, data_dir, "impression_click_interval_join",
        within=joins.CLICK_WINDOW, delay=joins.LATE_DELAY,
    )


def impression_click_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interval join plus unclicked impressions, emitted with a null
    click once the watermark passes their range (append mode)."""
    return _streamed_join(
        spark, data_dir, "impression_click_left_join",
        within=joins.CLICK_WINDOW, how="left", delay=joins.LATE_DELAY,
    )


def run_click_credit(
    impressions: DataFrame,
    clicks: DataFrame,
    out: str,
    checkpoint: str,
    within: str = joins.CREDIT_WINDOW,
    delay: str = joins.MESSAGE_DELAY,
    trigger: str | None = "1 minute",
) -> StreamingQuery:
    """Decode the messages of an impression and a click topic and append each click
    with the impression it followed by at most ``within`` to Parquet files.

    Messages delivered again count once, and those that cannot be decoded or lack an
    id or a time are left out.  None that comes up to ``delay`` late is lost.  State
    reaches back over both spans, so it lives in RocksDB."""
    shown = joins.impression_events(from_messages(impressions, IMPRESSION))
    clicked = joins.click_events(from_messages(clicks, CLICK))
    pairs = joins.correlate(
        joins.first_deliveries(shown, "ImpressionId", "ImpressionTime", delay),
        joins.first_deliveries(clicked, "ClickId", "ClickTime", delay),
        within,
    )
    with state_store(impressions.sparkSession, UNBOUNDED_STATE):
        return write_files(pairs, out, checkpoint, "parquet", trigger, "append")


def topic_click_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks credited to impressions of the two days before, from both ad topics."""
    base = run_dir(spark, "topic_click_credit")
    shown = stream_table(spark, data_dir, "impression_messages")
    clicked = stream_table(spark, data_dir, "click_messages")
    drain(run_click_credit(shown, clicked, f"{base}/out", f"{base}/checkpoint", trigger=None))
    return read_pairs(spark, f"{base}/out")


def campaigner_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct impressions served and clicked within 15 minutes per campaigner."""
    return joins.campaigner_click_counts(
        read_table(spark, data_dir, "impressions"), read_table(spark, data_dir, "ad_clicks")
    )


def campaigner_hourly_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched clicks per campaigner per one-hour window of click time."""
    pairs = joins.correlate(
        joins.impression_events(read_table(spark, data_dir, "impressions")),
        joins.click_events(read_table(spark, data_dir, "ad_clicks")),
        within=joins.CLICK_WINDOW,
    )
    return joins.hourly_clicks(pairs)
