"""What stores will sell tomorrow, learned from what they sold before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplet.operators.retail import store_daily_sales

#: How much each day counts of what the day after it counts; 0 repeats the last day,
#: and 1 gives the mean of all days.
FADINGS = [i / 10 for i in range(11)]


def _smoothed(sales: Column, fading: float) -> Column:
    """Fading mean of all days, and the squared errors it made as a forecast of each next day."""
    start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("weight"), F.lit(0.0).alias("errors"))

    def add(past: Column, day: Column) -> Column:
        miss = F.when(past["weight"] > 0, day - past["total"] / past["weight"]).otherwise(0.0)
        return F.struct(
            (past["total"] * fading + day).alias("total"),
            (past["weight"] * fading + 1).alias("weight"),
            (past["errors"] + miss * miss).alias("errors"),
        )

    return F.aggregate(sales, start, add, lambda p: F.struct(p["errors"].alias("errors"), (p["total"] / p["weight"]).alias("next")))


def _next_day(stores: DataFrame, sales: str, name: str) -> DataFrame:
    """Add the forecast for the day after ``sales``, with the fading that would have
    forecast the days in ``sales`` best over all stores."""
    tried = stores.withColumn("__tried", F.array(*(_smoothed(F.col(sales), f) for f in FADINGS)))
    errors = F.array(*(F.sum(F.col("__tried")[i]["errors"]) for i in range(len(FADINGS))))
    best = tried.agg(F.array_position(errors, F.array_min(errors)).cast("int")).scalar()
    return tried.withColumn(name, F.get("__tried", best - 1)["next"]).drop("__tried")


def sales_forecast(invoices: DataFrame) -> DataFrame:
    """Per store, the sales to expect on the day after the table's latest one.

    Gives ``actual`` sales on the latest day, ``backtest``, which forecasts those from the
    days before only, and ``forecast`` for the day to come.  Repeated invoices count once,
    days without any have sales of 0, and stores that are new on the latest day are left
    out.  How fast older days fade is learned from how well it forecast the past.

    From the daily sales on, a store is one row with one number per day.
    """
    daily = store_daily_sales(invoices.where("StoreID is not null")).where("day is not null")
    latest = daily.agg(F.max("day")).scalar()
    known = F.map_from_entries(F.collect_list(F.struct("day", F.coalesce("sales", F.lit(0.0)))))
    stores = daily.groupBy("StoreID").agg(F.min("day").alias("first"), known.alias("sales")).where(F.col("first") < latest)
    stores = stores.withColumn("latest", latest)
    every_day = F.sequence("first", "latest", F.expr("INTERVAL 1 DAY"))
    stores = stores.withColumn("days", F.transform(every_day, lambda d: F.coalesce(F.try_element_at("sales", d), F.lit(0.0))))
    stores = stores.select("StoreID", "days", F.expr("slice(days, 1, size(days) - 1)").alias("before"))
    stores = _next_day(_next_day(stores, "before", "backtest"), "days", "forecast")
    return stores.select("StoreID", F.element_at("days", -1).alias("actual"), "backtest", "forecast")
