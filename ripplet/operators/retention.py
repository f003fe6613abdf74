"""How many users come back on the days after their first login."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def login_retention(logins: DataFrame, users: DataFrame) -> DataFrame:
    """For users who first log in on a day (``cohort``), how many return on each later day.

    ``logins`` has ``login_id`` and ``login_time``; those without a time or a user in
    ``users`` are left out.  One row per cohort and day on which anyone logged in, from
    the cohort's own on: ``days_after``, ``users`` of the cohort, how many ``returned``, and
    their share as ``retention``.

    A user's logins are reduced to distinct days in every task before the shuffle, so a
    busy user costs one small set per task.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("login_time") / 86400).cast("int"))
    days = logins.where("login_id is not null and login_time is not null").groupBy("login_id").agg(F.collect_set(day).alias("days"))
    days = days.join(users.select("login_id").distinct(), "login_id", "left_semi")
    seen = days.select(F.array_min("days").alias("cohort"), F.explode("days").alias("day"))
    counts = seen.groupBy("cohort", "day").agg(F.count(F.lit(1)).alias("returned"))

    # One row per cohort and one value per day from here on.
    every_day = counts.agg(F.collect_set("day").alias("days")).scalar()
    sizes = counts.where("day = cohort").select("cohort", F.col("returned").alias("users"))
    grid = sizes.select("*", F.explode(every_day).alias("day")).where("day >= cohort")
    returned = F.coalesce("returned", F.lit(0))
    return grid.join(counts, ["cohort", "day"], "left").select(
        "cohort",
        F.date_diff("day", "cohort").alias("days_after"),
        "users",
        returned.alias("returned"),
        (returned / F.col("users")).alias("retention"),
    )
