"""Stock trading jobs over trade messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ripplet.operators import trading
from ripplet.session import run_dir
from ripplet.sources.files import read_table, stream_table
from ripplet.streaming.run import drain, drain_counting_late, idle_batches
from ripplet.streaming.sinks import (
    read_current,
    register_result_table,
    write_files,
    write_versions,
)

WINDOW_TOTALS = "start timestamp, end timestamp, Total_Buy double, Total_Sell double"
# Name of the SQL table holding the live trade window totals.
RESULT_TABLE = "trade_window_totals"


def _trades(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    return trading.decode_trades(read_table(spark, data_dir, "trade_messages"), keep=keep)


# --- batch jobs -----------------------------------------------------------------


def trade_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trades with a parsed event time, by partition and offset."""
    return _trades(spark, data_dir, keep=["partition", "offset"]).select(
        "partition", "offset", "CreatedTime", "Type", "Amount", "BrokerCode"
    )


def trade_side_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade's amount routed to a buy or a sell column."""
    trades = _trades(spark, data_dir, keep=["partition", "offset"])
    return trading.split_sides(trades).select(
        "partition", "offset", "Type", "Amount", "Buy", "Sell"
    )


def broker_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy and sell totals per broker per 15-minute window."""
    return trading.trade_window_totals(_trades(spark, data_dir), keys=["BrokerCode"], delay=None)


def broker_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of trade amount per broker."""
    return trading.amount_quantiles(_trades(spark, data_dir))


# --- streaming jobs -------------------------------------------------------------


def run_window_totals(
    envelope: DataFrame,
    out: str,
    checkpoint: str,
    mode: str = "update",
    trigger: str | None = "1 minute",
    size: str = "15 minutes",
    delay: str = "30 minutes",
    idle: bool = True,
) -> StreamingQuery:
    """Keep buy and sell totals per event-time window of a trade message
    stream, with a watermark of ``delay``.

    ``update`` stores each batch's changed windows (read them with
    :func:`read_window_totals`); ``append`` writes each window once, after the
    watermark has closed it.  Production trigger: one minute.  ``idle=False``
    runs no batch without input (see :func:`idle_batches`).
    """
    totals = trading.trade_window_totals(trading.decode_trades(envelope), size, delay)
    with idle_batches(envelope.sparkSession, idle):
        if mode == "append":
            return write_files(totals, out, checkpoint, "parquet", trigger, "append")
        return write_versions(totals, out, checkpoint, mode, trigger, keys=["start"])


def read_window_totals(spark: SparkSession, out: str, mode: str = "update") -> DataFrame:
    """Final state of every window stored by :func:`run_window_totals`."""
    if mode == "append":
        return spark.read.schema(WINDOW_TOTALS).parquet(out)
    return read_current(spark, out, ["start"])


def tumbling_trade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream of trade messages from the earliest offset -> 15-minute buy and
    sell totals across brokers, 30-minute watermark, update mode."""
    base = run_dir(spark, "tumbling_trade_totals")
    envelope = stream_table(spark, data_dir, "trade_messages")
    drain(run_window_totals(envelope, f"{base}/out", f"{base}/checkpoint", "update", None))
    return read_window_totals(spark, f"{base}/out")


def trade_totals_append_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-minute totals in append mode: only windows the watermark closed."""
    base = run_dir(spark, "trade_totals_append_mode")
    envelope = stream_table(spark, data_dir, "trade_messages")
    drain(run_window_totals(envelope, f"{base}/out", f"{base}/checkpoint", "append", None))
    return read_window_totals(spark, f"{base}/out", "append")


def trade_window_result_table(
    spark: SparkSession, data_dir: str, name: str = RESULT_TABLE
) -> DataFrame:
    """Streaming window totals kept as the SQL table ``name``, one current
    row per window; queried with SQL once the input is drained."""
    base = run_dir(spark, "trade_window_result_table")
    envelope = stream_table(spark, data_dir, "trade_messages")
    drain(run_window_totals(envelope, f"{base}/out", f"{base}/checkpoint", "update", None))
    register_result_table(spark, name, f"{base}/out", ["start"])
    return spark.sql(f"SELECT * FROM {name}")


def trade_running_net_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running buy and sell totals and net position over the stored
    15-minute windows, in window order."""
    windows = tumbling_trade_totals(spark, data_dir)
    return trading.net_position(windows)


def window_totals_with_drops(
    spark: SparkSession, envelope: DataFrame, base: str, trigger: str | None = None
) -> tuple[DataFrame, int]:
    """Run the window totals over ``envelope`` and report the rows dropped
    behind the watermark, as the stream's stateful operator counted them in
    every micro-batch."""
    dropped = drain_counting_late(
        spark, lambda: run_window_totals(envelope, f"{base}/out", f"{base}/checkpoint", "update", trigger)
    )
    return read_window_totals(spark, f"{base}/out"), dropped


def broker_running_net_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker, running buy and sell totals and net position over its
    15-minute windows in window order."""
    windows = trading.trade_window_totals(_trades(spark, data_dir), keys=["BrokerCode"], delay=None)
    run = trading.running_totals(
        windows, "end", {"Total_Buy": "RTotalBuy", "Total_Sell": "RTotalSell"},
        partition_by=["BrokerCode"],
    )
    return run.withColumn("NetValue", run["RTotalBuy"] - run["RTotalSell"])
