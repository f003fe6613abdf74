"""CSV export round trip, SQL over views, and the generic shaping operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ripplet.operators.shape import expand, map_records, project, reshape, unnest
from ripplet.plans.survey import country_counts, export_csv, read_survey_csv, sql, under_age_by_country

SURVEY_RAW = (
    "Timestamp string, Age bigint, Gender string, Country string, state string, "
    "self_employed string, family_history string, treatment string, work_interfere string, "
    "no_employees string, remote_work string, tech_company string, benefits string, comments string"
)


def _row(ts, age, country, comment):
    return (ts, age, "F", country, "NA", "No", "Yes", "NA", "Often", "6-25", "No", "Yes", "NA", comment)


def test_csv_round_trip_keeps_records_whole(spark, scratch):
    # Made-up survey answers with awkward comment text.
    rows = [
        _row("2023-11-05 06:07:08", 19, "United States", 'said "no", then\nleft'),
        _row("2023-11-06 23:59:59", 75, "Canada ", "NA"),
        _row("bad time", -1, "Canada", "Zoë, naïve; ünïcode\r\nline"),
        _row(None, None, None, ""),
    ]
    df = spark.createDataFrame(rows, SURVEY_RAW)
    export_csv(df, f"{scratch}/csv")
    back = read_survey_csv(spark, f"{scratch}/csv")
    got = sorted(back.collect(), key=lambda r: (r.Age is None, r.Age))
    assert len(got) == 4
    assert got[0].Age == -1 and got[0].Timestamp is None and got[0].comments == "Zoë, naïve; ünïcode\r\nline"
    assert got[1].Timestamp == dt.datetime(2023, 11, 5, 6, 7, 8)
    assert got[1].comments == 'said "no", then\nleft' and got[1].state == "NA"
    assert got[2].Country == "Canada"
    assert got[3].Country is None and got[3].comments is None
    counts = {r.Country: r["count"] for r in country_counts(spark, back).collect()}
    assert counts == {"United States": 1, "Canada": 1}
    assert sorted(map(tuple, under_age_by_country(back).collect())) == sorted(counts.items())


def test_sql_over_stream_view(spark, scratch):
    spark.createDataFrame([("a",), ("b",), ("a",)], "value string").write.text(f"{scratch}/in")
    stream = spark.readStream.text(f"{scratch}/in")
    result = sql(spark, "SELECT value, count(*) AS n FROM lines GROUP BY value", lines=stream)
    assert result.isStreaming


def test_shape_helpers(spark):
    df = spark.createDataFrame(
        [(1, {"b": {"c": 5}}, [1, 2], [{"x": 1, "y": "a"}]), (2, None, [], None)],
        "id int, a struct<b:struct<c:int>>, nums array<int>, items array<struct<x:int,y:string>>",
    )
    assert [tuple(r) for r in project(df, "id", "a.b.c").collect()] == [(1, 5), (2, None)]
    assert expand(df, "a", keep=["id"]).columns == ["id", "b"]
    assert [tuple(r) for r in unnest(df, "nums", keep=["id"], alias="n").collect()] == [(1, 1), (1, 2)]
    assert [tuple(r) for r in unnest(df, "items", keep=["id"]).collect()] == [(1, 1, "a")]
    shaped = reshape(df, derive={"two": F.col("id") * 2}, rename={"id": "key"}, drop=["a", "nums", "items"])
    assert shaped.columns == ["key", "two"]


def test_map_records_declares_schema(spark):
    df = spark.createDataFrame([("S1", 1.0, 2.0, 1013.0, 20.5)], "sid string, lon double, lat double, p double, t double")
    fields = {
        "stationId": F.col("sid"),
        "timestamp": F.timestamp_seconds(F.lit(0)),
        "location": F.struct(F.col("lon").alias("lon"), F.col("lat").alias("lat")),
        "pressure": F.col("p"),
        "temp": F.col("t"),
    }
    out = map_records(df, fields, "stationId string, timestamp timestamp, location struct<lon:double,lat:double>, pressure double, temp double")
    assert out.schema.simpleString() == (
        "struct<stationId:string,timestamp:timestamp,location:struct<lon:double,lat:double>,pressure:double,temp:double>"
    )
    with pytest.raises(ValueError):
        map_records(df, {"stationId": F.col("sid")}, "stationId string, temp double")
