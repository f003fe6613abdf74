"""Jobs on what customers buy, over the invoices table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ripplet.operators import baskets
from ripplet.sources.files import read_table


def card_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spend scores of every loyalty card, to choose whom to make offers."""
    return baskets.card_scores(read_table(spark, data_dir, "invoices"))


def item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items bought together, with support, confidence and lift, to plan shelves and offers."""
    return baskets.item_pairs(read_table(spark, data_dir, "invoices"))


def store_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's ten best-selling items by value."""
    return baskets.store_top_items(read_table(spark, data_dir, "invoices"))


def card_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five items for each loyalty card that it has not bought yet and is likely to."""
    return baskets.card_recommendations(read_table(spark, data_dir, "invoices"))
