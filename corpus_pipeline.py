"""From raw documents to token files for training a language model.

Low-quality documents go first, then near duplicates and documents that hold
benchmark items; what is left is mixed to the sources' target weights and encoded.
Each stage reads the table that the one before it wrote.  Null and empty texts, repeated
rows and rows without an id are treated as each stage's operator says; no stage fails on
them, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ripplet.llm import mixing, passages, quality, simhash, tokens
from ripplet.llm.queries import benchmark_items, tokenizer_path
from ripplet.llm.tables import stored, temporary_tables
from ripplet.sources.files import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality score accepts."""
    return quality.good_documents(docs, quality.fit_quality(docs, read_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return passages.without_passages(docs, benchmark_items(spark, data_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, sorted so that sources interleave at their target weights."""
    return mixing.mixed_documents(docs, mixing.flattened_weights(docs))


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files in the order in which the mixed documents are stored."""
    return tokens.token_summary(docs, tokenizer_path(), tokens.stored_order())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table: place, length and checksum of the token
    ids of every document that stays.  Only the token files are left of what it wrote."""
    docs = read_table(spark, data_dir, "documents")
    with temporary_tables(spark):
        for name, stage in STAGES[:-1]:
            with temporary_tables(spark):  # what the stage needs on its way
                docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"), outlasts=1)
        return STAGES[-1][1](spark, docs, data_dir)
