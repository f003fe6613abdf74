"""Shards of near-equal size that keep equal texts together."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplet.llm.tables import numbered, stored, with_row_order

#: Small groups are packed into so many bundles, and as many large groups at most
#: are scheduled alone: together they bound what the driver schedules.
BUNDLES = 1 << 14


def least_loaded(sizes: list[tuple[int, str]], shards: int) -> dict[str, int]:
    """Longest-processing-time schedule: from the largest ``(size, name)`` down, each
    goes to the shard with the least load so far.  Ties go by name and shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, name in sorted(sizes, key=lambda x: (-x[0], x[1])):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        placed[name] = shard
    return placed


def shard_documents(docs: DataFrame, shards: int = 16, bundles: int = BUNDLES) -> DataFrame:
    """Deal documents into ``shards`` of near-equal bytes; equal texts share a shard.

    Gives one row per document: ``doc_id``, ``size`` (UTF-8 bytes and 1), the
    unsigned ``text_crc32``, ``law`` (``bytes``), ``shard``, ``slot`` (gapless from 0
    in each shard, in table order) and ``grown_shard`` (null).  A null text counts
    as empty.  Repeated rows are equal texts, and null ids are kept.

    A group of equal texts larger than ``1 / bundles`` of all bytes is scheduled by
    itself, and there are fewer than ``bundles`` of those.  All others are first
    packed by hash into ``bundles`` bundles, which are scheduled as groups.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.sha2(text.cast("binary"), 256).alias("digest"),
    )
    rows = stored(with_row_order(rows), "document_sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0

    bundle = F.concat(F.lit("bundle "), F.pmod(F.xxhash64("digest"), F.lit(bundles)))
    groups = rows.groupBy("digest").agg(F.sum("size").alias("size"))
    alone = F.col("size") > F.lit(total // bundles)
    units = groups.groupBy(F.when(alone, F.col("digest")).otherwise(bundle).alias("unit")).agg(F.sum("size").alias("size"))
    placed = least_loaded([(u["size"], u["unit"]) for u in units.collect()], shards)

    placed = docs.sparkSession.createDataFrame(list(placed.items()), "unit string, shard int")
    large = placed.where(~F.col("unit").startswith("bundle ")).select(F.col("unit").alias("digest"), F.col("shard").alias("own"))
    small = placed.withColumnRenamed("shard", "shared")
    dealt = (
        rows.join(F.broadcast(large), "digest", "left")
        .withColumn("unit", bundle)
        .join(F.broadcast(small), "unit", "left")
        .select("doc_id", "size", "text_crc32", "row_order", F.coalesce("own", "shared").alias("shard"))
    )
    return numbered(dealt, "shard", "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
