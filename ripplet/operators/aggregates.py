"""General aggregates: filtered group counts and word counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplet.functions.text import split_words


def count_by(
    df: DataFrame, keys: Sequence[str | Column], where: Column | str | None = None
) -> DataFrame:
    """Row count per key after an optional filter, in column ``count``."""
    rows = df.where(where) if where is not None else df
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def word_count(df: DataFrame, col: str = "value", pattern: str = " ") -> DataFrame:
    """Occurrences of each word, splitting on every match of ``pattern``.

    Empty pieces are words too, and case is kept.  Counts combine per task
    before the shuffle, so frequent words cost one row per task.
    """
    words = df.select(F.explode(split_words(col, pattern)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
