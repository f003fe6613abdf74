"""Retail point-of-sale jobs over invoices and invoice messages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ripplet import schemas
from ripplet.functions.messages import from_messages, to_messages
from ripplet.functions.time import timestamp_from_millis
from ripplet.operators import forecast, retail
from ripplet.session import run_dir
from ripplet.sources.files import read_table, stream_json, stream_table
from ripplet.streaming.run import drain, drain_counting_late, fan_out, state_store
from ripplet.streaming.sinks import read_current, write_files, write_versions
from ripplet.streaming.topics import Topic

log = logging.getLogger(__name__)

# Fields of a loyalty notification, in message order.
NOTIFICATION_FIELDS = ("InvoiceNumber", "CustomerCardNo", "TotalAmount", "EarnedLoyaltyPoints")
# Fields of the short loyalty message, which leaves the invoice number to the key.
SHORT_NOTIFICATION_FIELDS = ("CustomerCardNo", "TotalAmount", "EarnedLoyaltyPoints")
NOTIFICATION = (
    "InvoiceNumber string, CustomerCardNo string, TotalAmount double, "
    "EarnedLoyaltyPoints double"
)
SHORT_NOTIFICATION = "CustomerCardNo string, TotalAmount double, EarnedLoyaltyPoints double"
REWARDS = "CustomerCardNo string, TotalPurchase double, AggregatedRewards bigint"


def _invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoices")


def decode_invoices(envelope: DataFrame, keep=(), fields=None) -> DataFrame:
    """Invoice messages decoded with the declared invoice schema, or only the
    invoice ``fields`` a job needs (a message that cannot be decoded still
    gives nulls in every field)."""
    schema = schemas.INVOICE if fields is None else schemas.invoice_subset(fields)
    return from_messages(envelope, schema, keep=keep)


# --- batch jobs over the invoices table -------------------------------------


def invoice_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per invoice line with header, address and item fields."""
    return retail.flatten_invoices(_invoices(spark, data_dir))


def loyalty_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loyalty points earned on every invoice."""
    return retail.loyalty_points(_invoices(spark, data_dir))


def customer_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """PRIME purchases and per-line truncated rewards per loyalty card."""
    lines = retail.flatten_invoices(_invoices(spark, data_dir), extra=["CustomerCardNo"])
    return retail.customer_rewards(lines)


def invoice_header_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice number, card and delivery city and state."""
    return retail.invoice_headers(_invoices(spark, data_dir))


def store_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily invoices, sales and items per store, re-delivered copies once."""
    return retail.store_daily_sales(_invoices(spark, data_dir))


def store_daily_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct loyalty cards per store per day."""
    return retail.store_daily_distinct_cards(_invoices(spark, data_dir))


def card_daily_loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loyalty points and invoice rows per card per day."""
    return retail.card_daily_points(_invoices(spark, data_dir))


def invoice_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invoice message decoded, identified by partition and offset."""
    envelope = read_table(spark, data_dir, "invoice_messages")
    return decode_invoices(envelope, keep=["partition", "offset"])


def invoice_envelope_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each invoice as a message keyed by invoice number, the whole row as JSON."""
    return to_messages(_invoices(spark, data_dir), "InvoiceNumber")


def loyalty_message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short loyalty messages keyed by invoice number, with the value read back."""
    points = retail.loyalty_points(_invoices(spark, data_dir))
    messages = to_messages(points, "InvoiceNumber", fields=SHORT_NOTIFICATION_FIELDS)
    return from_messages(messages, SHORT_NOTIFICATION, keep=["key", "value"])


# --- streaming jobs -------------------------------------------------------------


def flatten_invoice_files(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    trigger: str | None = "1 minute",
) -> StreamingQuery:
    """Stream invoice JSON files, one new file per micro-batch, and append
    one flat row per line as JSON files to ``out``.  Production trigger:
    one minute; restarts resume from ``checkpoint`` without loss or repeats."""
    invoices = stream_json(spark, source, schemas.INVOICE, max_files=1)
    lines = retail.flatten_invoices(invoices)
    return write_files(lines, out, checkpoint, "json", trigger, name=None)


def read_flat_lines(spark: SparkSession, path: str, with_card: bool = False) -> DataFrame:
    """Flat invoice lines written as JSON by the flattening jobs."""
    ddl = schemas.FLAT_LINE_WITH_CARD if with_card else schemas.FLAT_LINE
    return spark.read.schema(ddl).json(path)


def flatten_invoice_topic(
    spark: SparkSession,
    envelope: DataFrame,
    out: str,
    checkpoint: str,
    trigger: str | None = "1 minute",
) -> StreamingQuery:
    """Decode an invoice message stream and append flat lines as JSON files."""
    lines = retail.flatten_invoices(decode_invoices(envelope, fields=schemas.FLATTEN_FIELDS))
    return write_files(lines, out, checkpoint, "json", trigger)


def invoice_topic_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice messages from the earliest offset, flattened to JSON files."""
    base = run_dir(spark, "invoice_topic_flatten")
    envelope = stream_table(spark, data_dir, "invoice_messages")
    drain(flatten_invoice_topic(spark, envelope, f"{base}/out", f"{base}/checkpoint", None))
    return read_flat_lines(spark, f"{base}/out")


def notification_messages(invoices: DataFrame) -> DataFrame:
    """Loyalty notifications as messages keyed by invoice number."""
    return to_messages(retail.loyalty_points(invoices), "InvoiceNumber", NOTIFICATION_FIELDS)


def read_notifications(spark: SparkSession, topic: Topic) -> DataFrame:
    """Published notifications: key and value as text, and the decoded fields."""
    messages = topic.messages(spark)
    return messages.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.from_json(F.col("value").cast("string"), NOTIFICATION).alias("__v"),
    ).select("key", "value", "__v.*")


def loyalty_points_publish(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Loyalty notification per invoice message, published in append mode.
    Production trigger: one minute."""
    base = run_dir(spark, "loyalty_points_publish")
    topic = topic or Topic("loyalty-notifications", folder=f"{base}/topic")
    invoices = decode_invoices(
        stream_table(spark, data_dir, "invoice_messages"), fields=schemas.NOTIFY_FIELDS
    )
    drain(topic.publish(notification_messages(invoices), f"{base}/checkpoint", trigger=None))
    return read_notifications(spark, topic)


def invoice_fanout(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """One decoded invoice stream feeding two named queries, each with its
    own checkpoint: notifications to a topic and flat lines to JSON files.
    Waits for both and stops the other if one fails."""
    base = run_dir(spark, "invoice_fanout")
    topic = topic or Topic("loyalty-notifications", folder=f"{base}/topic")
    invoices = decode_invoices(
        stream_table(spark, data_dir, "invoice_messages"),
        fields=(*schemas.FLATTEN_FIELDS, *schemas.NOTIFY_FIELDS),
    )
    run = base.rsplit("/", 1)[-1]
    fan_out(
        invoices,
        {
            f"notify_{run}": lambda df, name: topic.publish(
                notification_messages(df), f"{base}/checkpoint-notify", trigger=None,
                query_name=name,
            ),
            f"lines_{run}": lambda df, name: write_files(
                retail.flatten_invoices(df), f"{base}/lines", f"{base}/checkpoint-lines",
                "json", None, name=name,
            ),
        },
    )
    return read_notifications(spark, topic).select(*NOTIFICATION_FIELDS)


def publish_flat_lines(
    envelope: DataFrame,
    topic: Topic,
    checkpoint: str,
    fmt: str = "json",
    trigger: str | None = "30 seconds",
) -> StreamingQuery:
    """Job one of the rewards chain: decode invoices, flatten, and publish
    each line with its card number, keyed by invoice number.  Production
    trigger: 30 seconds.  ``fmt='avro'`` publishes bare Avro records (needs
    ``spark-avro``)."""
    fields = (*schemas.FLATTEN_FIELDS, "CustomerCardNo")
    lines = retail.flatten_invoices(decode_invoices(envelope, fields=fields), extra=["CustomerCardNo"])
    messages = to_messages(lines, "InvoiceNumber", fmt=fmt, schema=schemas.FLAT_LINE_WITH_CARD)
    return topic.publish(messages, checkpoint, trigger=trigger)


def keep_rewards(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    checkpoint: str,
    fmt: str = "json",
    trigger: str | None = "30 seconds",
    state: str | None = "rocksdb",
) -> StreamingQuery:
    """Job two of the rewards chain: read flat lines with the writer's schema,
    keep PRIME rewards per card as state (in RocksDB by default, as it grows
    with the cards), and republish the whole result in complete mode
    keyed by card."""
    lines = from_messages(source.subscribe(spark), schemas.FLAT_LINE_WITH_CARD, fmt=fmt)
    rewards = retail.customer_rewards(lines)
    with state_store(spark, state):
        return sink.publish(to_messages(rewards, "CustomerCardNo"), checkpoint, "complete", trigger)


def read_rewards(spark: SparkSession, topic: Topic) -> DataFrame:
    """Current rewards per card from a rewards topic."""
    return (
        topic.messages(spark, compacted=True)
        .select(F.from_json(F.col("value").cast("string"), REWARDS).alias("__v"))
        .select("__v.*")
    )


def rewards_chained_jobs(
    spark: SparkSession, data_dir: str, fmt: str = "json"
) -> DataFrame:
    """Two linked jobs with their own checkpoints: flat lines with card
    numbers to an intermediate topic, then PRIME rewards per card from it."""
    base = run_dir(spark, "rewards_chained_jobs")
    hop = Topic("invoice-lines", folder=f"{base}/lines")
    out = Topic("customer-rewards", folder=f"{base}/rewards")
    envelope = stream_table(spark, data_dir, "invoice_messages")
    drain(publish_flat_lines(envelope, hop, f"{base}/checkpoint-lines", fmt, None))
    drain(keep_rewards(spark, hop, out, f"{base}/checkpoint-rewards", fmt, None))
    return read_rewards(spark, out)


def prime_customer_rewards(spark: SparkSession, lines: Topic) -> DataFrame:
    """PRIME rewards per card, kept by a stateful stream over the flat invoice lines
    in ``lines`` and republished as JSON keyed by card."""
    base = run_dir(spark, "prime_customer_rewards")
    out = Topic("customer-rewards", folder=f"{base}/rewards")
    drain(keep_rewards(spark, lines, out, f"{base}/checkpoint", trigger=None))
    return read_rewards(spark, out)


# --- re-delivered copies and hourly sales ----------------------------------------

# How long after an invoice message a re-delivered copy may still arrive.
REDELIVERY_WINDOW = "7 days"
HOURLY_SALES = (
    "StoreID string, start timestamp, end timestamp, invoices bigint, sales double"
)


def unique_invoices(invoices: DataFrame, within: str = REDELIVERY_WINDOW) -> DataFrame:
    """Drop re-delivered copies of an invoice number.

    ``timestamp`` is when the message was appended to its topic.  On a stream,
    copies appended within ``within`` of the first are dropped, however old the
    invoice itself is, and each invoice number's state is released once the
    watermark passes it, so state stays bounded.  Undecodable messages (no
    invoice number) are left out.
    """
    numbered = invoices.where(F.col("InvoiceNumber").isNotNull())
    if invoices.isStreaming:
        unique = numbered.withWatermark("timestamp", within).dropDuplicatesWithinWatermark(
            ["InvoiceNumber"]
        )
    else:
        unique = numbered.dropDuplicates(["InvoiceNumber"])
    return unique.drop("timestamp")


def publish_unique_invoices(
    envelope: DataFrame, out: str, checkpoint: str, trigger: str | None = "1 minute"
) -> StreamingQuery:
    """Decode invoice messages and append each invoice number once, as
    Parquet files, for downstream jobs."""
    return write_files(unique_invoices(decode_invoices(envelope, keep=["timestamp"])), out, checkpoint, "parquet", trigger)


# How far invoices may trail the newest one and still count in hourly sales;
# point-of-sale uploads can lag by days.
SALES_DELAY = "7 days"


def hourly_store_sales(invoices: DataFrame, delay: str = SALES_DELAY) -> DataFrame:
    """Invoices and sales per store per one-hour window of creation time.
    On a stream, a window's state is kept until the watermark (newest
    creation time less ``delay``) passes its end."""
    timed = invoices.withColumn("__event", timestamp_from_millis("CreatedTime"))
    if timed.isStreaming:
        timed = timed.withWatermark("__event", delay)
    return (
        timed.groupBy("StoreID", F.window("__event", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("invoices"), F.sum("TotalAmount").alias("sales"))
        .select("StoreID", F.col("w.start").alias("start"), F.col("w.end").alias("end"),
                "invoices", "sales")
    )


def invoice_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice messages with re-delivered copies removed, one row per invoice
    number, written by a stream with bounded dedup state."""
    base = run_dir(spark, "invoice_message_dedup")
    envelope = stream_table(spark, data_dir, "invoice_messages")
    drain(publish_unique_invoices(envelope, f"{base}/out", f"{base}/checkpoint", None))
    return spark.read.schema(schemas.INVOICE).parquet(f"{base}/out")


def store_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two linked jobs: unique invoices from the message stream, then
    invoices and sales per store and hour, kept in update mode."""
    base = run_dir(spark, "store_hourly_sales")
    envelope = stream_table(spark, data_dir, "invoice_messages")
    drain(publish_unique_invoices(envelope, f"{base}/unique", f"{base}/checkpoint-unique", None))
    unique = spark.readStream.schema(schemas.INVOICE).parquet(f"{base}/unique")
    keep_hourly_sales(unique, f"{base}/sales", f"{base}/checkpoint-sales")
    return read_current(spark, f"{base}/sales", ["StoreID", "start"])


def keep_hourly_sales(unique: DataFrame, out: str, checkpoint: str, delay: str = SALES_DELAY) -> int:
    """Bring the hourly sales at ``out`` up to date with the stream of unique invoices.

    Returns how many store hours of a micro-batch came later than ``delay`` and so are
    missing from the totals, and logs a warning if there are any."""
    sales = hourly_store_sales(unique, delay)
    dropped = drain_counting_late(
        unique.sparkSession,
        lambda: write_versions(sales, out, checkpoint, "update", None, keys=["StoreID", "start"]),
    )
    if dropped:
        log.warning("hourly sales lack %d store hours that came more than %s late", dropped, delay)
    return dropped


def store_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each store will sell on the coming day, to plan staff and stock."""
    return forecast.sales_forecast(_invoices(spark, data_dir))
