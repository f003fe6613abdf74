"""The corpus jobs over stored tables, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplet.llm import exact, languages, licenses, mixing, passages, pii, quality, sharding, simhash, tokens, urls
from ripplet.sources.files import read_table

#: Host, path and verdict of the listed URLs.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def tokenizer_path() -> str:
    """The byte-level BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_model_path() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL lists allow and block."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(read_table(spark, data_dir, "pages"), rules)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of near-equal size, equal texts together."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return pii.personal_data(read_table(spark, data_dir, "documents"), pii.train_segment_model())


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark's texts, by ``item``."""
    return read_table(spark, data_dir, "benchmark").select(F.col("item_id").alias("item"), "text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold."""
    found = passages.find_passages(read_table(spark, data_dir, "documents"), benchmark_items(spark, data_dir))
    return found.withColumnRenamed("item", "item_id")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents in ascending id, summed up per document."""
    return tokens.token_summary(read_table(spark, data_dir, "documents"), tokenizer_path(), [F.col("doc_id")])


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents state."""
    notices = spark.createDataFrame(licenses.NOTICES + licenses.short_notices() + licenses.full_texts(), "license string, text string")
    return licenses.find_licenses(read_table(spark, data_dir, "documents"), notices)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_documents(docs, quality.fit_quality(docs, read_table(spark, data_dir, "labels")))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates of every document and which copy stays."""
    return exact.exact_duplicates(read_table(spark, data_dir, "documents"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mixture with flattened source weights."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mixture_order(docs, mixing.flattened_weights(docs))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document."""
    docs = read_table(spark, data_dir, "documents")
    return languages.predict_languages(docs, languages.fit_languages(docs, piece_model_path()))
