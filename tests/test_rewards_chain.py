"""Chained invoice jobs: the rewards chain restarts job by job without loss
or duplicates, and unique invoices feed hourly sales across batches."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ripplet import schemas
from ripplet.functions.messages import decode_json
from ripplet.plans.retail import (
    hourly_store_sales,
    keep_hourly_sales,
    keep_rewards,
    publish_flat_lines,
    publish_unique_invoices,
    read_rewards,
)
from ripplet.sources.files import stream_parquet
from ripplet.streaming.run import drain
from ripplet.streaming.sinks import read_current, write_versions
from ripplet.streaming.topics import Topic

ENVELOPE = "key binary, value binary, timestamp timestamp"


def _message(num, card, ctype, values):
    # Invented invoice message.
    return json.dumps(
        {
            "InvoiceNumber": num,
            "CustomerType": ctype,
            "CustomerCardNo": card,
            "PaymentMethod": "CARD",
            "InvoiceLineItems": [{"ItemCode": str(i), "TotalValue": v} for i, v in enumerate(values)],
        }
    )


def _stage(spark, folder, index, messages):
    spark.createDataFrame([(None, m) for m in messages], "key string, value string").select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.current_timestamp().alias("timestamp"),
    ).coalesce(1).write.parquet(f"{folder}/part-{index:04d}")


def test_each_job_restarts_alone(spark, scratch):
    hop = Topic("invoice-lines", folder=f"{scratch}/lines")
    out = Topic("customer-rewards", folder=f"{scratch}/rewards")
    source = stream_parquet(spark, f"{scratch}/in/*", ENVELOPE)
    cp1, cp2 = f"{scratch}/cp-lines", f"{scratch}/cp-rewards"

    _stage(spark, f"{scratch}/in", 0, [_message("1", "A", "PRIME", [9.9, 5.0]), _message("2", "B", "PRIME", [1.0])])
    drain(publish_flat_lines(source, hop, cp1, trigger=None))
    drain(keep_rewards(spark, hop, out, cp2, trigger=None))
    # Job two runs again with nothing new: no change.
    drain(keep_rewards(spark, hop, out, cp2, trigger=None))
    first = {r.CustomerCardNo: (r.TotalPurchase, r.AggregatedRewards) for r in read_rewards(spark, out).collect()}
    assert first == {"A": (14.9, 1 + 1), "B": (1.0, 0)}

    # Job one restarts alone with more input; then job two catches up.
    _stage(spark, f"{scratch}/in", 1, [_message("3", "A", "PRIME", [10.0]), _message("4", "C", "prime", [50.0]),
                                        _message("5", None, "PRIME", [20.0])])
    drain(publish_flat_lines(source, hop, cp1, trigger=None))
    drain(publish_flat_lines(source, hop, cp1, trigger=None))
    drain(keep_rewards(spark, hop, out, cp2, trigger=None))
    got = {r.CustomerCardNo: (r.TotalPurchase, r.AggregatedRewards) for r in read_rewards(spark, out).collect()}
    assert got == {"A": (24.9, 4), "B": (1.0, 0), None: (20.0, 4)}
    assert hop.messages(spark).count() == 6  # one message per line, none repeated


def test_redelivered_copy_in_a_later_batch_is_dropped(spark, scratch):
    def invoice(num, ms, total):
        # Invented invoice message.
        return json.dumps({"InvoiceNumber": num, "CreatedTime": ms, "StoreID": "S1", "TotalAmount": total})

    hour = 3_600_000
    source = stream_parquet(spark, f"{scratch}/in/*", ENVELOPE)
    _stage(spark, f"{scratch}/in", 0, [invoice("1", 10 * hour, 5.0), invoice("2", 10 * hour + 5, 7.0)])
    drain(publish_unique_invoices(source, f"{scratch}/unique", f"{scratch}/cp", trigger=None))
    _stage(spark, f"{scratch}/in", 1, [invoice("1", 10 * hour, 5.0), "{broken", invoice("3", 11 * hour, 1.0)])
    drain(publish_unique_invoices(source, f"{scratch}/unique", f"{scratch}/cp", trigger=None))
    unique = spark.read.schema(schemas.INVOICE).parquet(f"{scratch}/unique")
    assert sorted(r.InvoiceNumber for r in unique.collect()) == ["1", "2", "3"]

    stream = spark.readStream.schema(schemas.INVOICE).parquet(f"{scratch}/unique")
    drain(write_versions(hourly_store_sales(stream), f"{scratch}/sales", f"{scratch}/cp-sales", "update", None,
                         keys=["StoreID", "start"]))
    got = sorted((r.invoices, r.sales) for r in read_current(spark, f"{scratch}/sales", ["StoreID", "start"]).collect())
    assert got == [(1, 1.0), (2, 12.0)]


def test_late_and_undated_invoices_count_once(spark, scratch):
    """Made-up messages: one invoice arrives 48 hours late, one has no creation time
    and is delivered again in a later batch."""
    hour = 3_600_000
    invoice = lambda num, ms: json.dumps({"InvoiceNumber": num, "CreatedTime": ms, "StoreID": "S1", "TotalAmount": 2.0})
    source = stream_parquet(spark, f"{scratch}/in/*", ENVELOPE)
    batches = [[invoice("1", 100 * hour), invoice("2", None)], [invoice("3", 101 * hour)], [invoice("4", 52 * hour), invoice("2", None)]]
    for i, batch in enumerate(batches):
        _stage(spark, f"{scratch}/in", i, batch)
        drain(publish_unique_invoices(source, f"{scratch}/unique", f"{scratch}/cp", trigger=None))
        stream = spark.readStream.schema(schemas.INVOICE).parquet(f"{scratch}/unique")
        drain(write_versions(hourly_store_sales(stream), f"{scratch}/sales", f"{scratch}/cp-sales", "update", None,
                             keys=["StoreID", "start"]))
    unique = spark.read.schema(schemas.INVOICE).parquet(f"{scratch}/unique")
    assert sorted(r.InvoiceNumber for r in unique.collect()) == ["1", "2", "3", "4"]
    sales = read_current(spark, f"{scratch}/sales", ["StoreID", "start"]).collect()
    assert sorted(r.start.day for r in sales if r.start) == [3, 5, 5]


def test_sales_beyond_the_delay_are_counted_as_missing(spark, scratch, caplog):
    """Made-up invoices: the last one is eight days older than the newest."""
    hour = 3_600_000
    stream = spark.readStream.schema(schemas.INVOICE).parquet(f"{scratch}/unique/*")
    missing = []
    for i, hours in enumerate([300, 301, 300 - 8 * 24]):
        row = json.dumps({"InvoiceNumber": str(i), "CreatedTime": hours * hour, "StoreID": "S1", "TotalAmount": 2.0})
        decoded = decode_json(spark.createDataFrame([(row,)], "value string"), "value", schemas.INVOICE)
        decoded.write.parquet(f"{scratch}/unique/part-{i}")
        missing.append(keep_hourly_sales(stream, f"{scratch}/sales", f"{scratch}/cp"))
    assert missing == [0, 0, 1]
    assert "lack 1 store hours" in caplog.text
    assert read_current(spark, f"{scratch}/sales", ["StoreID", "start"]).count() == 2
