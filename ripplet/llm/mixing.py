"""Interleave sources so that every stretch of the corpus has the target mixture."""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections.abc import Callable, Sequence
from math import ceil, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplet.llm.tables import numbered, stored, with_row_order

#: Keeps times that are whole numbers but for rounding from moving to the next slot.
ROUNDING = 1e-6


def flattened_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Target weights from the size of each source: its share of documents, raised to
    ``exponent`` so that large sources give way to small ones."""
    return docs.groupBy(_source().alias("source")).agg(F.pow(F.count("*"), F.lit(exponent)).alias("weight"))


def _source() -> Column:
    return F.coalesce(F.col("source").cast("string"), F.lit(""))


def _slots_at(blocks: Sequence[int], weights: Sequence[float]) -> Callable[[float], float]:
    """How many slots an ideal mixture has filled when every source has given ``t`` times
    its weight, or all that it has."""
    ends = sorted((n / w, n, w) for n, w in zip(blocks, weights))
    times, given, rates = [0.0], [0.0], [sum(weights)]
    for end, _, weight in ends:
        given.append(given[-1] + (end - times[-1]) * rates[-1])
        rates.append(rates[-1] - weight)
        times.append(end)

    def filled(t: float) -> float:
        i = bisect_right(times, t) - 1
        return given[i] + (t - times[i]) * max(rates[i], 0.0)

    return filled


def schedule(blocks: Sequence[int], weights: Sequence[float]) -> list[int]:
    """Earliest deadline first: which source has each slot.

    In an ideal mixture all sources flow at once, at the rate of their weights, and those
    that last share the place of one that has run out.  A block is released when it
    begins to flow there and due when it has flown in whole.  Each slot goes to the
    released block that is due first.  Every block then meets its deadline, so a source
    is never a whole block ahead of its ideal share or behind it.
    """
    filled = _slots_at(blocks, weights)

    def window(source: int, block: int) -> tuple[int, int]:
        begin, end = (filled(k / weights[source]) for k in (block, block + 1))
        return floor(begin + ROUNDING), ceil(end - ROUNDING)

    waiting = [(*window(i, 0), i, 0) for i, n in enumerate(blocks) if n]
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int]] = []
    order: list[int] = []
    while waiting or ready:
        while waiting and (waiting[0][0] <= len(order) or not ready):
            _, due, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (due, source, block))
        _, source, block = heapq.heappop(ready)
        order.append(source)
        if block + 1 < blocks[source]:
            heapq.heappush(waiting, (*window(source, block + 1), source, block + 1))
    return order


def mixture_order(docs: DataFrame, weights: DataFrame, blocks: int = 50_000) -> DataFrame:
    """Place every document so that sources interleave at their target weights.

    ``weights`` has ``source`` and ``weight``, any positive numbers; a source that is not
    listed has the least of them.  The corpus is dealt in about ``blocks`` blocks of equally
    many documents of one source, in table order.  At any point each source has less
    than one block more or less than its exact share; when one runs out, the others
    share its place by weight.

    Gives one row per document: ``doc_id``, ``source``, ``mixed_block`` (from 0 without
    gaps) and ``mixed_row`` within the block.  No document is left out or repeated.
    Null and empty sources are one source; repeated rows and null ids are kept.

    Only the size and weight of each source reach the driver, which schedules the blocks.
    Their number is bounded by ``blocks`` and the number of sources.
    """
    rows = docs.select(F.col("doc_id").cast("long"), _source().alias("source"))
    rows = stored(with_row_order(rows), "mixing_rows")
    listed = weights.where("weight > 0").groupBy(_source().alias("source")).agg(F.max("weight").cast("double").alias("weight"))
    sizes = rows.groupBy("source").agg(F.count("*").alias("rows")).join(listed, "source", "left").orderBy("source").collect()
    block_rows = max(1, ceil(sum(s["rows"] for s in sizes) / blocks))
    least = min((s["weight"] for s in sizes if s["weight"]), default=1.0)
    order = schedule([ceil(s["rows"] / block_rows) for s in sizes], [s["weight"] or least for s in sizes])

    taken = [0] * len(sizes)
    slots = []
    for slot, i in enumerate(order):
        slots.append((sizes[i]["source"], taken[i], slot))
        taken[i] += 1
    slots = docs.sparkSession.createDataFrame(slots, "source string, block long, mixed_block long")
    if len(order) <= 2 * blocks:  # more only if there are that many sources
        slots = F.broadcast(slots)
    return (
        numbered(rows, "source", "place")
        .withColumn("block", F.floor(F.col("place") / block_rows))
        .join(slots, ["source", "block"])
        .select("doc_id", "source", "mixed_block", (F.col("place") % block_rows).cast("int").alias("mixed_row"))
    )


def mixed_documents(docs: DataFrame, weights: DataFrame, blocks: int = 50_000) -> DataFrame:
    """All documents with all their columns, sorted into the mixture's order.  Rows that
    share a ``doc_id``, or have none, go to the first of their places."""
    places = mixture_order(docs, weights, blocks).groupBy("doc_id").agg(F.min(F.struct("mixed_block", "mixed_row")).alias("place"))
    whole = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("key"))
    placed = whole.join(places, F.col("key").eqNullSafe(F.col("doc_id")))
    return placed.orderBy("place", "key").select("row.*")
