"""Joins of event streams: logins to the users table, impressions to clicks,
and the campaign figures built on them.

Join algorithms are left to Spark: a dimension small enough by its size
statistics is broadcast, anything else is shuffled on the key, and adaptive
execution splits a skewed key's partition.  No join is forced to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplet.functions.time import parse_event_time

# How long after an impression a click still counts as its result.
CLICK_WINDOW = "15 minutes"
# How far event time may trail the latest seen before rows count as late.
LATE_DELAY = "30 minutes"
# The same for clicks and impressions that come as messages: clicks are credited for
# longer, and messages may be held up for hours before they reach their topic.
CREDIT_WINDOW = "2 days"
MESSAGE_DELAY = "8 hours"
# Stand for missing ids where events are joined; they match nothing.
NO_IMPRESSION, NO_CLICK = "\0impression", "\0click"


def parse_logins(logins: DataFrame) -> DataFrame:
    """Logins as ``(login_id, login_time)`` with a UTC timestamp."""
    return logins.select(
        "login_id", parse_event_time("login_time").alias("login_time")
    )


def enrich(logins: DataFrame, users: DataFrame) -> DataFrame:
    """Inner join of parsed logins to users on exact ``login_id`` text.

    Gives ``(login_id, user_name, last_login)`` with the login's own time;
    logins of unknown or null ids are dropped.  Works with a streaming
    ``logins`` against a batch ``users`` (a stateless stream-static join).
    """
    dim = users.select("login_id", "user_name")
    return logins.join(dim, "login_id", "inner").select(
        "login_id", "user_name", F.col("login_time").alias("last_login")
    )


def latest_known_logins(logins: DataFrame, users: DataFrame) -> DataFrame:
    """Latest login time per known user, as ``(login_id, last_login)``.

    Logins are reduced to one row per id before the join (partially in every
    task), so a user with a huge share of logins costs one row per task in
    the shuffle; a semi join then keeps only ids present in ``users``.
    """
    latest = latest_per_key(logins, "login_id", "login_time").withColumnRenamed(
        "login_time", "last_login"
    )
    return latest.join(users.select("login_id"), "login_id", "left_semi")


def latest_per_key(
    rows: DataFrame, key: str = "login_id", time: str = "last_login"
) -> DataFrame:
    """One row per key with its greatest non-null time (partial per task)."""
    return rows.where(F.col(time).isNotNull()).groupBy(key).agg(F.max(time).alias(time))


def apply_latest(
    table: DataFrame,
    updates: DataFrame,
    key: str = "login_id",
    time: str = "last_login",
) -> DataFrame:
    """Keyed table with ``time`` raised to the latest update per key.

    Keys absent from ``table`` are ignored and no row is removed, so the
    result has exactly the table's keys.  ``greatest`` skips nulls, so an
    older or null update never moves a time backwards.
    """
    latest = latest_per_key(updates, key, time).withColumnRenamed(time, "__new")
    return (
        table.join(latest, key, "left")
        .withColumn(time, F.greatest(F.col(time), F.col("__new")))
        .select(*table.columns)
    )


def impression_events(impressions: DataFrame) -> DataFrame:
    """Impressions as ``(ImpressionId, Campaigner, ImpressionTime)``."""
    return impressions.select(
        "ImpressionId",
        "Campaigner",
        parse_event_time("CreatedTime").alias("ImpressionTime"),
    )


def click_events(clicks: DataFrame) -> DataFrame:
    """Clicks as ``(ClickId, ClickTime)``."""
    return clicks.select(
        F.col("ImpressionId").alias("ClickId"),
        parse_event_time("CreatedTime").alias("ClickTime"),
    )


def first_deliveries(events: DataFrame, id_: str, time: str, delay: str) -> DataFrame:
    """Events with an id and a time, each once however often it was delivered.

    On a stream, events may come up to ``delay`` behind the latest; what is known
    of older ones is forgotten, since they could only come late.
    """
    events = events.dropna(subset=[id_, time])
    if events.isStreaming:
        events = events.withWatermark(time, delay)
    return events.dropDuplicates()


def _within(within: str) -> Column:
    return (F.col("ClickTime") >= F.col("ImpressionTime")) & (
        F.col("ClickTime") <= F.col("ImpressionTime") + F.expr(f"INTERVAL {within}")
    )


def correlate(
    impressions: DataFrame,
    clicks: DataFrame,
    within: str | None = None,
    how: str = "inner",
    delay: str | None = None,
) -> DataFrame:
    """Join impression events to click events on the impression id.

    * no ``within``: every pair with equal ids, in either arrival order
      (on streams both sides are buffered without bound);
    * ``within``: only clicks 0 to ``within`` after the impression, both ends
      included, which lets a stream evict state behind the watermark;
    * ``how='left'`` with ``within``: unclicked impressions are emitted with
      a null click once the watermark passes their range.

    ``delay`` puts a watermark of that delay on both sides (streams only).
    Inputs are the outputs of :func:`impression_events` and
    :func:`click_events`; the result is
    ``(ImpressionId, Campaigner, ImpressionTime, ClickTime)``.
    """
    cond = F.col("ImpressionId") == F.col("ClickId")
    if delay and impressions.isStreaming and clicks.isStreaming:
        impressions = impressions.withWatermark("ImpressionTime", delay)
        clicks = clicks.withWatermark("ClickTime", delay)
        # Keys without nulls: Spark would drop those before it looks at their times, and
        # events without an id also move the watermark.
        cond = F.coalesce("ImpressionId", F.lit(NO_IMPRESSION)) == F.coalesce("ClickId", F.lit(NO_CLICK))
    if within:
        cond = cond & _within(within)
    elif how != "inner":
        raise ValueError("an outer stream join needs a time range (within=...)")
    return impressions.join(clicks, cond, how).select(
        "ImpressionId", "Campaigner", "ImpressionTime", "ClickTime"
    )


def campaigner_click_counts(
    impressions: DataFrame, clicks: DataFrame, within: str = CLICK_WINDOW
) -> DataFrame:
    """Per campaigner: distinct impressions served and how many of them got a
    click within ``within`` after one of their times.

    Repeated impression rows count once.  Impressions are partitioned by id
    once; the dedup, the join to clicks and the per-impression hit flag all
    reuse that partitioning, so each input is shuffled a single time.  The
    final per-campaigner count aggregates partially, so a hot campaigner
    never lands in one task whole.
    """
    imps = (
        impression_events(impressions)
        .where(F.col("ImpressionId").isNotNull())
        .repartition("ImpressionId")
        .dropDuplicates(["ImpressionId", "Campaigner", "ImpressionTime"])
    )
    hits = click_events(clicks).where(F.col("ClickId").isNotNull())
    flagged = (
        imps.join(hits, (F.col("ImpressionId") == F.col("ClickId")) & _within(within), "left")
        .groupBy("Campaigner", "ImpressionId")
        .agg(F.max(F.col("ClickTime").isNotNull().cast("int")).alias("hit"))
    )
    return flagged.groupBy("Campaigner").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.sum("hit").cast("bigint").alias("clicked"),
    )


def hourly_clicks(pairs: DataFrame, size: str = "1 hour") -> DataFrame:
    """Matched clicks per campaigner per event-time window of click time."""
    return (
        pairs.groupBy("Campaigner", F.window("ClickTime", size).alias("w"))
        .agg(F.count(F.lit(1)).alias("clicks"))
        .select(
            "Campaigner",
            F.col("w.start").alias("start"),
            F.col("w.end").alias("end"),
            "clicks",
        )
    )
