"""Per-station count-window averages over weather events.

For each station, events are ordered by ``(timestamp, pressure, temp)`` and
only the first or the last ``n`` are kept; the station's figures are the
time span and mean pressure and temperature of those events.  A station with
fewer than ``min_count`` events is still warming up and reports epoch-zero
times and zero means.  Results carry ``kept_events``, the number of events
the figures cover.

The same answer comes from a table (:func:`count_window_average`) and from a
stream folded into keyed state (:func:`count_window_state`), whatever the
batching.  Both first trim every input partition to ``n`` events per station
(an exact map-side combine: an event outside its partition's first or last
``n`` can never be in the station's), so a hot station ships at most ``n``
rows per partition through the shuffle.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ripplet.functions.time import epoch_zero

# The Python functions below run on executors; ship them by value so that
# executors need only pandas and numpy, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Events kept per station, and events needed before averages are reported.
WINDOW_EVENTS = 10
WARMUP_EVENTS = 3

_ORDER = ["__us", "pressure", "temp"]
_FOLDED = (
    "events bigint, first_us bigint, last_us bigint, pressureAvg double, tempAvg double"
)
_STATE = "us array<bigint>, pressure array<double>, temp array<double>"


def _events(df: DataFrame, key: str) -> DataFrame:
    return df.select(
        F.col(key), F.unix_micros("timestamp").alias("__us"), "pressure", "temp"
    )


def _trim_batches(df: DataFrame, key: str, n: int, keep: str) -> DataFrame:
    """Keep at most ``n`` events per key in every Arrow batch, so that a busy
    station ships few rows; nothing is held between batches."""

    def trim(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            ordered = pdf.sort_values([key, *_ORDER], kind="mergesort", na_position="first")
            groups = ordered.groupby(key, dropna=False, sort=False)
            yield groups.tail(n) if keep == "last" else groups.head(n)

    return df.mapInPandas(trim, df.schema)


def _finish(folded: DataFrame, key: str, min_count: int) -> DataFrame:
    warming = F.col("events") < F.lit(min_count)
    return folded.select(
        key,
        F.when(warming, epoch_zero()).otherwise(F.timestamp_micros("first_us")).alias("startTime"),
        F.when(warming, epoch_zero()).otherwise(F.timestamp_micros("last_us")).alias("endTime"),
        F.when(warming, F.lit(0.0)).otherwise(F.col("pressureAvg")).alias("pressureAvg"),
        F.when(warming, F.lit(0.0)).otherwise(F.col("tempAvg")).alias("tempAvg"),
        F.col("events").alias("kept_events"),
    )


def count_window_average(
    df: DataFrame,
    key: str = "stationId",
    n: int = WINDOW_EVENTS,
    min_count: int = WARMUP_EVENTS,
    keep: str = "last",
) -> DataFrame:
    """Table form: per-station averages over the first or last ``n`` events."""
    if keep not in ("first", "last"):
        raise ValueError("keep is 'first' or 'last'")
    order = [F.col(c).desc() if keep == "last" else F.col(c).asc() for c in _ORDER]
    ranked = _events(df, key).withColumn(
        "__rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))
    ).where(F.col("__rank") <= n)
    folded = ranked.groupBy(key).agg(
        F.count(F.lit(1)).alias("events"),
        F.min("__us").alias("first_us"),
        F.max("__us").alias("last_us"),
        F.avg("pressure").alias("pressureAvg"),
        F.avg("temp").alias("tempAvg"),
    )
    return _finish(folded, key, min_count)


def _nulls_first(event: tuple) -> tuple:
    return tuple((value == value, value) for value in event)


def _mean(values: list[float]) -> float:
    known = [v for v in values if v == v]
    return sum(known) / len(known) if known else float("nan")


def _fold_function(key: str, n: int, keep: str):
    """Merges a station's new events into the ones it has kept, as plain sorted lists:
    with so few events, a data frame for each step would take most of the time."""
    names = pd.Index([key, "events", "first_us", "last_us", "pressureAvg", "tempAvg"])

    def fold(
        keys: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        kept = list(zip(*state.get)) if state.exists else []
        for chunk in chunks:
            kept += zip(*(chunk[column].tolist() for column in _ORDER))
            kept.sort(key=_nulls_first)
            kept = kept[-n:] if keep == "last" else kept[:n]
        us, pressure, temp = map(list, zip(*kept))
        state.update((us, pressure, temp))
        row = np.empty((1, len(names)), dtype=object)
        row[0] = keys[0], len(kept), us[0], us[-1], _mean(pressure), _mean(temp)
        yield pd.DataFrame(row, columns=names, copy=False)

    return fold


def count_window_state(
    stream: DataFrame,
    key: str = "stationId",
    n: int = WINDOW_EVENTS,
    min_count: int = WARMUP_EVENTS,
    keep: str = "last",
) -> DataFrame:
    """Stream form: fold each station's events into keyed state.

    Emits one row per station touched by a micro-batch (update mode).  State
    holds at most ``n`` events per station and never expires, so a restart
    from the checkpoint continues where the last run stopped.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep is 'first' or 'last'")
    trimmed = _trim_batches(_events(stream, key), key, n, keep)
    key_type = stream.schema[key].dataType.simpleString()
    folded = trimmed.groupBy(key).applyInPandasWithState(
        _fold_function(key, n, keep),
        f"{key} {key_type}, {_FOLDED}",
        _STATE,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return _finish(folded, key, min_count)


def hourly_series(events: DataFrame) -> DataFrame:
    """Each station's events as an even series: one row per clock hour (UTC) from its first
    event to its last, with the number of ``events`` and their mean ``pressure`` and ``temp``.

    Hours without events lie on the straight line between their neighbours.  Exact
    repeats count once, and events without a station are a station of their own.  Events
    are reduced to hours before a station's are put in order.
    """
    hour = F.floor(F.unix_seconds("timestamp") / 3600).alias("at")
    means = [F.avg(c).alias(c) for c in ("pressure", "temp")]
    hours = events.distinct().groupBy("stationId", hour).agg(F.count(F.lit(1)).alias("events"), *means)
    follow = Window.partitionBy("stationId").orderBy("at")
    following = {f"next_{c}": F.lead(c).over(follow) for c in ("at", "pressure", "temp")}
    hours = hours.withColumns(following).withColumn("gap", F.coalesce(F.col("next_at") - F.col("at"), F.lit(1)))
    filled = hours.select("*", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)).alias("step"))
    line = lambda c: F.when(F.col("step") == 0, F.col(c)).otherwise(
        F.col(c) + (F.col(f"next_{c}") - F.col(c)) * F.col("step") / F.col("gap")
    )
    return filled.select(
        "stationId",
        F.timestamp_seconds((F.col("at") + F.col("step")) * 3600).alias("hour"),
        F.when(F.col("step") == 0, F.col("events")).otherwise(0).alias("events"),
        line("pressure").alias("pressure"),
        line("temp").alias("temp"),
    )
