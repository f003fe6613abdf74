"""Jobs without an exact statement, checked against brute-force answers on
the tables: approximate distinct counts and quantiles, the watermarked join,
and the typed weather records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ripplet.functions.time import utc_date_from_millis
from ripplet.operators import retail as operators
from ripplet.plans import ads, retail, trading, weather
from ripplet.sources.files import read_table
from support import diff_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = data_root / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} tables")
    return str(path)


def test_distinct_cards_within_five_percent(spark, folder):
    got = retail.store_daily_distinct_cards(spark, folder)
    exact = (
        read_table(spark, folder, "invoices")
        .withColumn("day", utc_date_from_millis("CreatedTime"))
        .groupBy("StoreID", "day")
        .agg(F.countDistinct("CustomerCardNo").alias("exact"))
    )
    both = got.join(exact, [got.StoreID.eqNullSafe(exact.StoreID), got.day.eqNullSafe(exact.day)], "full")
    rows = both.select("cards", "exact").collect()
    assert len(rows) == exact.count() == got.count()
    for r in rows:
        assert r.cards is not None and r.exact is not None
        assert abs(r.cards - r.exact) <= 0.05 * r.exact


def test_quantile_ranks_within_one_percent(spark, folder):
    got = {r.BrokerCode: r for r in trading.broker_amount_quantiles(spark, folder).collect()}
    trades = trading.trade_message_decode(spark, folder).where(F.col("Amount").isNotNull())
    amounts = trades.select("BrokerCode", "Amount").toPandas()
    groups = amounts.groupby("BrokerCode", dropna=False)["Amount"]
    assert len(got) == groups.ngroups
    for broker, values in groups:
        key = None if broker != broker else broker
        r = got[key]
        ordered = sorted(values)
        n = len(ordered)
        assert r.trades == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            lo = ordered.index(v)
            hi = n - 1 - ordered[::-1].index(v)
            target = q * n
            # Some rank held by the value is within 1% of the trades of the target.
            assert min(abs(rank - target) for rank in (lo, hi, min(max(target, lo), hi))) <= 0.01 * n + 1


def test_watermark_join_in_one_batch_equals_unbounded_join(spark, folder):
    bounded = ads.impression_click_watermark_join(spark, folder)
    unbounded = ads.impression_click_join(spark, folder)
    assert diff_rows(spark_rows(bounded), spark_rows(unbounded)) is None


def test_weather_records_keep_every_value(spark, folder):
    records = weather.weather_record_map(spark, folder)
    raw = read_table(spark, folder, "weather_events")
    assert records.schema.simpleString() == (
        "struct<stationId:string,timestamp:timestamp,location:struct<lon:double,lat:double>,"
        "pressure:double,temp:double>"
    )
    assert diff_rows(spark_rows(records), spark_rows(raw)) is None


def test_distinct_cards_in_thousands_of_small_groups(spark):
    rows = spark.range(4000 * 12).selectExpr(
        "cast(id % 4000 as string) as StoreID", "0L as CreatedTime", "cast(id as string) as CustomerCardNo"
    )
    assert operators.store_daily_distinct_cards(rows).where("cards <> 12").count() == 0
