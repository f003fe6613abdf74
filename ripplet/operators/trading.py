"""Stock trade operators: decoding, buy/sell routing, event-time window
totals, running net position and amount quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripplet import schemas
from ripplet.functions.messages import from_messages
from ripplet.functions.time import parse_event_time


def decode_trades(envelope: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode trade messages; ``CreatedTime`` becomes a UTC timestamp.

    Malformed or missing values give nulls; times that do not match
    ``yyyy-MM-dd HH:mm:ss`` exactly (fractions, other layouts) give null.
    """
    trades = from_messages(envelope, schemas.TRADE, keep=keep)
    return trades.withColumn("CreatedTime", parse_event_time("CreatedTime"))


def split_sides(
    df: DataFrame, side: str = "Type", amount: str = "Amount"
) -> DataFrame:
    """Route ``amount`` to double columns ``Buy`` and ``Sell`` by the
    lower-cased ``side``; any other or null side gives 0.0 to both."""
    kind = F.lower(F.col(side))
    value = F.col(amount).cast("double")
    return df.withColumns(
        {
            "Buy": F.when(kind == "buy", value).otherwise(F.lit(0.0)),
            "Sell": F.when(kind == "sell", value).otherwise(F.lit(0.0)),
        }
    )


def window_totals(
    df: DataFrame,
    time: str = "CreatedTime",
    size: str = "15 minutes",
    keys: Sequence[str] = (),
    delay: str | None = "30 minutes",
    slide: str | None = None,
    sums: dict[str, str] | None = None,
) -> DataFrame:
    """Sum columns per event-time window (and optional keys).

    Windows are epoch-aligned, start-inclusive and end-exclusive; a row with a
    null time falls in no window.  ``delay`` sets the watermark for streams:
    a window is final once the latest event time minus ``delay`` passes its
    end, and rows for such windows are dropped as late.  Sums are partial per
    task before the shuffle, so one hot window or key costs one row per task.
    """
    sums = sums or {"Buy": "Total_Buy", "Sell": "Total_Sell"}
    if delay and df.isStreaming:
        df = df.withWatermark(time, delay)
    win = F.window(time, size, slide) if slide else F.window(time, size)
    return (
        df.groupBy(*keys, win.alias("window"))
        .agg(*[F.sum(src).alias(dst) for src, dst in sums.items()])
        .select(
            *keys,
            F.col("window.start").alias("start"),
            F.col("window.end").alias("end"),
            *sums.values(),
        )
    )


def trade_window_totals(
    trades: DataFrame,
    size: str = "15 minutes",
    delay: str | None = "30 minutes",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Total buy and sell amounts per window, across brokers or per ``keys``."""
    sided = split_sides(trades).select(*keys, "CreatedTime", "Buy", "Sell")
    return window_totals(sided, "CreatedTime", size, keys, delay)


def _null_safe_add(a: Column, b: Column) -> Column:
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0))
    )


def running_totals(
    df: DataFrame,
    order_by: str,
    cols: dict[str, str],
    partition_by: Sequence[str] = (),
    bucket: str = "1 day",
) -> DataFrame:
    """Cumulative sums of ``cols`` (source -> output name) in ``order_by`` order.

    Null values add nothing.  With ``partition_by`` the sums restart per
    partition.  Without it, a global running sum would put every row in one
    task, so the rows are cut into time buckets of ``bucket``: each bucket's
    running sums are computed in parallel, and the small table of bucket
    totals gives each bucket its starting offset.  ``order_by`` values must be
    unique (as window ends are).
    """
    if partition_by:
        w = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return df.withColumns({dst: F.sum(src).over(w) for src, dst in cols.items()})

    bucket_seconds = _interval_seconds(bucket)
    keyed = df.withColumn(
        "__bucket", F.floor(F.unix_seconds(F.col(order_by)) / F.lit(bucket_seconds))
    )
    inside = (
        Window.partitionBy("__bucket")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partial = keyed.withColumns(
        {f"__run_{dst}": F.sum(src).over(inside) for src, dst in cols.items()}
    )
    # One row per bucket: its totals, then the sum of all earlier buckets.
    totals = keyed.groupBy("__bucket").agg(
        *[F.sum(src).alias(f"__tot_{dst}") for src, dst in cols.items()]
    )
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__bucket",
        *[F.sum(f"__tot_{dst}").over(before).alias(f"__off_{dst}") for dst in cols.values()],
    )
    joined = partial.join(offsets, "__bucket", "left")
    out = joined.withColumns(
        {dst: _null_safe_add(F.col(f"__run_{dst}"), F.col(f"__off_{dst}")) for dst in cols.values()}
    )
    return out.select(*df.columns, *cols.values())


def _interval_seconds(text: str) -> int:
    amount, unit = text.split()
    unit = unit.lower().rstrip("s")
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit]
    return int(amount) * scale


def net_position(windows: DataFrame, bucket: str = "1 day") -> DataFrame:
    """Running buy and sell totals over trade windows ordered by ``end``, and
    their difference ``NetValue``."""
    run = running_totals(
        windows,
        "end",
        {"Total_Buy": "RTotalBuy", "Total_Sell": "RTotalSell"},
        bucket=bucket,
    )
    return run.withColumn("NetValue", F.col("RTotalBuy") - F.col("RTotalSell"))


def amount_quantiles(
    trades: DataFrame,
    key: str = "BrokerCode",
    amount: str = "Amount",
    accuracy: int = 10_000,
) -> DataFrame:
    """Per key: exact row count and approximate median and 95th percentile.

    ``percentile_approx`` keeps a bounded sketch per task and merges them, so
    rank error is about ``1 / accuracy`` of the group size and a hot key never
    gathers its values in one place.
    """
    return (
        trades.where(F.col(amount).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.percentile_approx(amount, [0.5, 0.95], accuracy).alias("__q"),
        )
        .select(
            key,
            "trades",
            F.col("__q")[0].alias("p50"),
            F.col("__q")[1].alias("p95"),
        )
    )
