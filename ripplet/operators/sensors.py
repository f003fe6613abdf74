"""Temperature sensor operators: keyed producer lines, reading decode,
sliding-window maxima, unusual readings and outages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripplet import schemas
from ripplet.functions.messages import decode_json
from ripplet.functions.text import split_key
from ripplet.functions.time import parse_event_time


def line_messages(lines: DataFrame, col: str = "value", sep: str = ":") -> DataFrame:
    """Producer lines ``KEY<sep>VALUE`` as text messages ``(key, value)``.

    The key is split off at the first separator only, since the JSON value
    contains the separator too.  Lines without it get a null key.
    """
    key, value = split_key(col, sep)
    return lines.select(key.alias("key"), value.alias("value"))


def decode_readings(messages: DataFrame) -> DataFrame:
    """Keyed sensor messages as ``(SensorID, CreatedTime, Reading)`` with a
    parsed UTC event time; malformed values give nulls."""
    body = decode_json(
        messages, "value", schemas.SENSOR_READING, [F.col("key").cast("string").alias("SensorID")]
    )
    return body.select(
        "SensorID", parse_event_time("CreatedTime").alias("CreatedTime"), "Reading"
    )


def sliding_max(
    readings: DataFrame,
    size: str = "15 minutes",
    slide: str = "5 minutes",
    delay: str | None = "30 minutes",
) -> DataFrame:
    """Greatest reading per sensor per sliding event-time window.

    Each reading lands in ``size / slide`` windows.  Maxima are computed
    partially per task before the shuffle, which keeps a hot sensor cheap.
    """
    stream = readings
    if delay and stream.isStreaming:
        stream = stream.withWatermark("CreatedTime", delay)
    out = (
        stream.groupBy("SensorID", F.window("CreatedTime", size, slide).alias("window"))
        .agg(F.max("Reading").alias("Max_Temp"))
        .select(
            "SensorID",
            F.col("window.start").alias("start"),
            F.col("window.end").alias("end"),
            "Max_Temp",
        )
    )
    return out


def anomalies(readings: DataFrame, hours: int = 24, least: int = 20, spread: float = 3.0) -> DataFrame:
    """Readings far from what the same sensor sent in the ``hours`` before.

    The baseline of a reading is all earlier ones from exactly ``hours`` before on.  A
    reading is listed if there are at least ``least`` and it differs from their mean,
    ``usual``, by more than ``spread`` population standard deviations.  Equal readings of
    one time count once, and rows that lack a sensor, time or reading are left out.

    A sensor's readings are cut into spans of that length, each with the one before it
    as history, so no task has more than two spans of one sensor.  Baselines are
    differences of running totals: time does not grow with the baseline's size.
    """
    span = hours * 3600
    rows = readings.select("SensorID", "CreatedTime", "Reading").dropna().distinct()
    seconds = F.unix_timestamp("CreatedTime")
    own = F.floor(seconds / span)
    rows = rows.select("*", seconds.alias("__at"), own.alias("__own"), F.explode(F.array(own, own + 1)).alias("__span"))
    part = Window.partitionBy("SensorID", "__span")
    # Totals of distances from one of the readings lose less to rounding than those of readings.
    rows = rows.withColumn("__far", F.col("Reading") - F.min("Reading").over(part))
    upto = lambda last: part.orderBy("__at").rangeBetween(Window.unboundedPreceding, last)
    far = F.col("__far")

    def recent(total: Callable[[Window], Column]) -> Column:
        return F.coalesce(total(upto(-1)), F.lit(0)) - F.coalesce(total(upto(-span - 1)), F.lit(0))

    rows = rows.select(
        "*",
        recent(lambda w: F.count(far).over(w)).alias("__n"),
        recent(lambda w: F.sum(far).over(w)).alias("__sum"),
        recent(lambda w: F.sum(far * far).over(w)).alias("__squares"),
    ).where((F.col("__own") == F.col("__span")) & (F.col("__n") >= least))
    mean = F.col("__sum") / F.col("__n")
    deviation = F.sqrt(F.greatest(F.col("__squares") / F.col("__n") - mean * mean, F.lit(0.0)))
    unusual = F.abs(far - mean) > F.greatest(F.lit(spread) * deviation, F.lit(1e-9))
    return rows.where(unusual).select("SensorID", "CreatedTime", "Reading", (F.col("Reading") - far + mean).alias("usual"))


def outages(readings: DataFrame, longer_than: int = 1800) -> DataFrame:
    """Every stretch of more than ``longer_than`` seconds in which a sensor sent nothing.

    Times are first reduced to the first and last in each slot of that length, as no
    outage fits inside one.  So a busy sensor costs a few rows a day, and repeated
    or late readings change nothing.  Rows without a sensor or a time are left out.
    """
    seen = F.col("CreatedTime")
    slots = (
        readings.where("SensorID is not null and CreatedTime is not null")
        .groupBy("SensorID", F.floor(F.unix_timestamp(seen) / longer_than).alias("slot"))
        .agg(F.min(seen).alias("next_seen"), F.max(seen).alias("last"))
    )
    before = F.lag("last").over(Window.partitionBy("SensorID").orderBy("slot"))
    silent = (F.unix_timestamp("next_seen") - F.unix_timestamp("last_seen")).alias("silent_seconds")
    return (
        slots.withColumn("last_seen", before)
        .select("SensorID", "last_seen", "next_seen", silent)
        .where(F.col("silent_seconds") > longer_than)
    )
