"""Point-of-sale invoice operators: flattening, loyalty points, rewards and
daily store and card figures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplet import schemas
from ripplet.functions.time import utc_date_from_millis

# Loyalty points earned per unit of invoice amount.
LOYALTY_RATE = 0.2
# Customer tier whose purchases earn rewards.
REWARD_TIER = "PRIME"


def flatten_invoices(invoices: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per invoice line: 7 header, 3 address and 5 item columns.

    ``extra`` appends further invoice-level columns (such as
    ``CustomerCardNo``).  A null or empty line array gives no row; a null
    address gives null address columns.  One ``select`` with ``inline`` keeps
    the whole step inside a single code-generated stage with no shuffle.
    """
    header = [F.col(c) for c in schemas.FLAT_HEADER_FIELDS]
    address = [
        F.col(f"DeliveryAddress.{c}").alias(c) for c in schemas.FLAT_ADDRESS_FIELDS
    ]
    lines = invoices.select(
        *header, *address, *[F.col(c) for c in extra], F.inline("InvoiceLineItems")
    )
    return lines.select(
        *schemas.FLAT_HEADER_FIELDS,
        *schemas.FLAT_ADDRESS_FIELDS,
        *schemas.FLAT_ITEM_FIELDS,
        *extra,
    )


def invoice_headers(invoices: DataFrame) -> DataFrame:
    """Invoice number, card, and delivery city and state under their leaf names."""
    return invoices.select(
        "InvoiceNumber",
        "CustomerCardNo",
        F.col("DeliveryAddress.City").alias("City"),
        F.col("DeliveryAddress.State").alias("State"),
    )


def loyalty_points(invoices: DataFrame, rate: float = LOYALTY_RATE) -> DataFrame:
    """Loyalty points for every invoice: ``TotalAmount * rate``, unrounded."""
    return invoices.select(
        "InvoiceNumber",
        "CustomerCardNo",
        "TotalAmount",
        (F.col("TotalAmount") * F.lit(rate)).alias("EarnedLoyaltyPoints"),
    )


def customer_rewards(
    lines: DataFrame, tier: str = REWARD_TIER, rate: float = LOYALTY_RATE
) -> DataFrame:
    """Per loyalty card, over lines of customers of exactly ``tier``:
    ``TotalPurchase`` = sum of line values and ``AggregatedRewards`` = sum of
    each line's ``TotalValue * rate`` truncated toward zero.

    The tier is matched as exact text.  A null card is a group of its own.
    A line value that cannot be truncated to an integer (NaN, infinite or
    out of range) adds nothing to the rewards instead of failing the job.
    Aggregation is partial per task before the shuffle, so a card with a huge
    share of lines costs one row per task on the wire.
    """
    return (
        lines.where(F.col("CustomerType") == F.lit(tier))
        .groupBy("CustomerCardNo")
        .agg(
            F.sum("TotalValue").alias("TotalPurchase"),
            F.sum((F.col("TotalValue") * F.lit(rate)).try_cast("bigint")).alias(
                "AggregatedRewards"
            ),
        )
    )


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of the whole row's JSON text: equal rows give equal digests,
    and different rows collide with negligible probability."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)


def store_daily_sales(invoices: DataFrame) -> DataFrame:
    """Per store and UTC day: distinct invoices, sales and item count.

    Exact repeated rows (re-delivered copies) count once.  Copies are found by
    a digest of the whole row, so the dedup shuffle carries a 64-character
    digest and the two summed fields instead of whole invoices with their
    line items; duplicates inside a task are already merged before it.  The
    per-day sums then aggregate partially before their own, much smaller,
    shuffle.
    """
    keyed = invoices.select(
        "StoreID",
        utc_date_from_millis("CreatedTime").alias("day"),
        "TotalAmount",
        "NumberOfItems",
        row_digest(invoices).alias("__row"),
    )
    unique = keyed.groupBy("StoreID", "day", "__row").agg(
        F.max("TotalAmount").alias("TotalAmount"),
        F.max("NumberOfItems").alias("NumberOfItems"),
    )
    return unique.groupBy("StoreID", "day").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("TotalAmount").alias("sales"),
        F.sum(F.col("NumberOfItems").cast("bigint")).alias("items"),
    )


def store_daily_distinct_cards(invoices: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Approximate distinct loyalty cards per store and UTC day (HyperLogLog).

    A sketch has 2 to the power ``log_buckets`` buckets: small groups are counted all
    but exactly, large ones to about 1%.  It is built per task and merged, so
    no card list ever gathers in one place.
    """
    return (
        invoices.withColumn("day", utc_date_from_millis("CreatedTime"))
        .groupBy("StoreID", "day")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("CustomerCardNo", log_buckets)).alias("cards"))
    )


def card_daily_points(invoices: DataFrame, rate: float = LOYALTY_RATE) -> DataFrame:
    """Per loyalty card and UTC day: invoice rows and loyalty points earned."""
    return (
        invoices.withColumn("day", utc_date_from_millis("CreatedTime"))
        .groupBy("CustomerCardNo", "day")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.sum(F.col("TotalAmount") * F.lit(rate)).alias("points"),
        )
    )
