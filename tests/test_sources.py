"""Sources that the jobs above do not exercise: keyed producer lines, ticks,
topic options and the Avro record schema."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ripplet import schemas
from ripplet.functions.messages import _avro_schema, avro_available, from_messages
from ripplet.operators.shape import map_records
from ripplet.sources.files import stream_messages
from ripplet.sources.kafka import topic_options
from ripplet.sources.rate import stream_ticks
from ripplet.streaming.run import drain


def test_keyed_lines_become_messages(spark, scratch):
    lines = ['TH1:{"CreatedTime": "2024-01-01 10:00:00","Reading": 1.5}', "no key"]
    spark.createDataFrame([(v,) for v in lines], "value string").write.text(f"{scratch}/in")
    env = stream_messages(spark, f"{scratch}/in", key_sep=":")
    q = (
        from_messages(env, schemas.SENSOR_READING, key_as="SensorID")
        .writeStream.format("parquet")
        .option("path", f"{scratch}/out")
        .option("checkpointLocation", f"{scratch}/cp")
        .trigger(availableNow=True)
        .start()
    )
    drain(q)
    got = sorted((tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect()), key=str)
    assert got == [("TH1", "2024-01-01 10:00:00", 1.5), (None, None, None)]


def test_ticks_map_to_weather_records(spark, scratch):
    ticks = stream_ticks(spark, rows_per_batch=7)
    # Ticks turned into typed records with the tick value as every reading.
    records = map_records(
        ticks,
        {
            "stationId": F.concat(F.lit("WS-"), (F.col("value") % 3).cast("string")),
            "timestamp": F.col("timestamp"),
            "location": F.struct(F.lit(1.0).alias("lon"), F.lit(2.0).alias("lat")),
            "pressure": F.col("value").cast("double"),
            "temp": F.col("value").cast("double"),
        },
        schemas.WEATHER_EVENT,
    )
    q = (
        records.writeStream.format("parquet")
        .option("path", f"{scratch}/out")
        .option("checkpointLocation", f"{scratch}/cp")
        .trigger(availableNow=True)
        .start()
    )
    drain(q)
    out = spark.read.parquet(f"{scratch}/out")
    assert out.count() == 7
    assert out.schema.simpleString().startswith("struct<stationId:string,timestamp:timestamp,location")


def test_topic_options():
    opts = topic_options("broker:9092", "pos-invoices", group_prefix="grp", max_offsets=1000)
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "pos-invoices",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "groupIdPrefix": "grp",
        "maxOffsetsPerTrigger": "1000",
    }


def test_avro_record_schema_is_shared_and_nullable(spark):
    schema = json.loads(_avro_schema(schemas.FLAT_LINE_WITH_CARD))
    assert [f["name"] for f in schema["fields"]] == schemas.field_names(schemas.FLAT_LINE_WITH_CARD)
    assert all(f["type"][0] == "null" for f in schema["fields"])
    assert schema["fields"][-1] == {"name": "CustomerCardNo", "type": ["null", "string"], "default": None}


def test_avro_round_trip_when_available(spark):
    if not avro_available(spark):
        pytest.skip("spark-avro is not on the classpath")
    from ripplet.functions.messages import to_messages

    df = spark.createDataFrame([("1", 2, "ü")], "a string, b int, c string")
    env = to_messages(df, "a", fmt="avro", schema="a string, b int, c string")
    back = from_messages(env, "a string, b int, c string", fmt="avro")
    assert back.collect() == df.collect()


def test_table_stream_reads_folder_and_single_file_layouts(spark, scratch, data_root):
    from ripplet.plans.trading import tumbling_trade_totals
    from ripplet.sources.files import read_table, stream_table

    single = str(data_root / "sf0.001")
    folder = f"{scratch}/tables"
    read_table(spark, single, "trade_messages").repartition(3).write.parquet(
        f"{folder}/trade_messages.parquet"
    )
    stream = stream_table(spark, folder, "trade_messages")
    assert stream.isStreaming
    got = sorted(map(tuple, tumbling_trade_totals(spark, folder).collect()))
    want = sorted(map(tuple, tumbling_trade_totals(spark, single).collect()))
    assert got == want and len(got) > 0


def test_dimension_and_inferred_json_stream(spark, scratch, data_root):
    from ripplet.sources.files import read_dimension, stream_json

    users = read_dimension(spark, "parquet", path=str(data_root / "sf0.001" / "users.parquet"))
    assert users.columns == ["login_id", "user_name", "last_login"]

    spark.createDataFrame([(1, "a"), (2, "b")], "n bigint, s string").write.json(f"{scratch}/json/part-0000")
    stream = stream_json(spark, f"{scratch}/json/*", None)
    # Inference sorts fields by name and reads integers as bigint.
    assert [(f.name, f.dataType.simpleString()) for f in stream.schema.fields] == [("n", "bigint"), ("s", "string")]
    q = (
        stream.writeStream.format("parquet")
        .option("path", f"{scratch}/out")
        .option("checkpointLocation", f"{scratch}/cp")
        .trigger(availableNow=True)
        .start()
    )
    drain(q)
    assert spark.read.parquet(f"{scratch}/out").count() == 2
