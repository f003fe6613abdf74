"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ripplet.llm.tables import stored

FINGERPRINT_BITS = 64
BYTE_LANES = np.uint64(0x0101010101010101)
HASH_SEED = 42
#: Words hashed at a time, which bounds the memory for a very long text.
WORDS_AT_ONCE = 1 << 16
#: Buckets with more fingerprints are linked by shared midpoints.
LARGEST_BUCKET = 4096
#: Fingerprints compared together in one pass over the bit planes.
COMPARED_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text's word shingles, repeats included: a bit is set when
    more than half of the shingle hashes have it.

    Only A-Z are lower-cased and only ASCII white space parts words.  A text with
    fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxh64_intdigest(b" ".join(words), HASH_SEED)
    total = len(words) - shingle_words + 1
    ones = np.zeros(FINGERPRINT_BITS, dtype=np.int64)
    for start in range(0, total, WORDS_AT_ONCE):
        part = words[start : min(start + WORDS_AT_ONCE, total) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype=np.uint64)
        ones += _ones_per_bit(hashes)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def _ones_per_bit(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each bit.  Every eighth bit is added in one go, in
    byte lanes that cannot overflow within 255 hashes."""
    starts = np.arange(0, len(hashes), 255)
    counts = np.empty((8, 8), dtype=np.int64)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & BYTE_LANES, starts)
        counts[:, bit] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.ravel()


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and its fingerprint as a signed long, one row per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, fp long")


def _planes(values: np.ndarray) -> np.ndarray:
    """Bit planes: row ``b`` holds bit ``b`` of every value, 64 values to a word,
    and one empty word at the end for shifted reads."""
    words = len(values) // 64 + 2
    bits = np.zeros((words * 64, FINGERPRINT_BITS), dtype=np.uint8)
    bits[: len(values)] = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def _shifted(plane: np.ndarray, words: np.ndarray, by: int) -> np.ndarray:
    """The plane's ``words`` as they are when every value moves up ``by`` places."""
    far, near = divmod(by, 64)
    last = len(plane) - 1
    low = plane[np.minimum(words + far, last)]
    if not near:
        return low
    return (low >> np.uint64(near)) | (plane[np.minimum(words + far + 1, last)] << np.uint64(64 - near))


def close_pairs(buckets: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs in one bucket that differ in at most ``max_bits`` bits.

    ``buckets`` is sorted.  Each pass compares every value with the one ``step``
    places on, 64 pairs to a machine word: the planes' differences go into
    bitwise carry-save counters, which start so high that a carry out of the top
    means a distance beyond the radius.  A word whose 64 pairs are all beyond it,
    or in different buckets, is abandoned.
    """
    size = len(values)
    ends = np.searchsorted(buckets, buckets, side="right")
    left = ends - np.arange(size)
    planes = _planes(values)
    order = np.arange(FINGERPRINT_BITS).reshape(4, -1).T.ravel()
    depth = max_bits.bit_length() if max_bits else 1
    head = (1 << depth) - 1 - max_bits
    firsts, seconds = [], []
    for step in range(1, int(left.max(initial=0))):
        together = np.zeros(planes.shape[1] * 64, dtype=np.uint8)
        together[:size] = left > step
        live = np.packbits(together, bitorder="little").view("<u8")
        words = np.flatnonzero(live)
        live = live[words]
        counters = [np.full(len(words), ~np.uint64(0) if head >> i & 1 else 0, dtype=np.uint64) for i in range(depth)]
        for done, bit in enumerate(order, 1):
            carry = planes[bit][words] ^ _shifted(planes[bit], words, step)
            for i in range(depth):
                counters[i], carry = counters[i] ^ carry, counters[i] & carry
            live &= ~carry
            if done % 8 == 0:
                kept = live != 0
                if not kept.all():
                    words, live, counters = words[kept], live[kept], [c[kept] for c in counters]
                if not len(words):
                    break
        if len(words):
            lanes = np.unpackbits(live.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").reshape(len(words), 64)
            word, lane = np.nonzero(lanes)
            first = words[word] * 64 + lane
            firsts.append(first)
            seconds.append(first + step)
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *firsts]), np.concatenate([none, *seconds])


def _lowest_reachable(size: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For each of ``size`` places the lowest place that its pairs lead to."""
    lowest = np.arange(size)
    while True:
        meet = np.minimum(lowest[first], lowest[second])
        new = lowest.copy()
        np.minimum.at(new, first, meet)
        np.minimum.at(new, second, meet)
        new = new[new]
        if np.array_equal(new, lowest):
            return lowest
        lowest = new


def _bucket_links(max_bits: int):
    """Arrow function over rows sorted by bucket: links between close fingerprints,
    as few as keep the same ones connected."""

    def links(bucket: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
        first, second = close_pairs(bucket, fp.view(np.uint64), max_bits)
        lowest = _lowest_reachable(len(fp), first, second)
        linked = np.flatnonzero(lowest != np.arange(len(fp)))
        return pa.record_batch([pa.array(fp[lowest[linked]]), pa.array(fp[linked])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, fp = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for batch in batches:
            bucket = np.concatenate([bucket, batch.column(0).to_numpy(zero_copy_only=False)])
            fp = np.concatenate([fp, batch.column(1).to_numpy(zero_copy_only=False)])
            if len(fp) >= COMPARED_AT_ONCE:
                whole = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on
                yield links(bucket[:whole], fp[:whole])
                bucket, fp = bucket[whole:], fp[whole:]
        yield links(bucket, fp)

    return run


def _midpoint_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints of very large buckets, without comparing them.

    Two fingerprints are at most ``max_bits`` apart exactly when some value lies
    within half of that of both.  Every fingerprint names all such values, and
    the few that name the same one are linked to the lowest of them.
    """
    flips = [sum(1 << b for b in c) for n in range(max_bits // 2 + 1) for c in combinations(range(FINGERPRINT_BITS), n)]
    signed = np.array(flips, dtype=np.uint64).view(np.int64).tolist()
    near = fps.withColumn("flip", F.explode(F.array(*map(F.lit, signed))))
    points = near.groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("point")).agg(F.collect_set("fp").alias("fps"))
    return (
        points.where(F.size("fps") > 1)
        .select(F.array_min("fps").alias("a"), F.explode("fps").alias("b"))
        .where("a <> b")
        .distinct()
    )


def _mixed(x: Column) -> Column:
    """A one-to-one scramble of a long, so that chains of similar fingerprints are
    numbered in no order and shrink by a constant share each round."""
    x = x.bitwiseXOR(F.shiftleft(x, 13))
    x = x.bitwiseXOR(F.shiftrightunsigned(x, 7))
    return x.bitwiseXOR(F.shiftleft(x, 17))


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every end of the links ``a``, ``b`` (longs); nodes
    that links lead between share a root.

    Each round merges every node into its lowest neighbour and keeps the links
    that still lead between different nodes, until none is left.
    """
    merges = []
    left = stored(links.select("a", "b").distinct(), "links")
    while not left.isEmpty():
        ends = left.unionAll(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        into = ends.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root"))
        into = stored(into, "merges")
        merges.append(into)
        a = into.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        b = into.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        moved = left.join(a, "a").join(b, "b").where("root_a <> root_b")
        left = stored(moved.select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct(), "links")
    if not merges:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = merges[0]
    for into in merges[1:]:
        step = into.select(F.col("node").alias("root"), F.col("root").alias("next"))
        found = found.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return found


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by at most ``max_bits``
    differing bits (an even number).

    Gives one row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest ``doc_id`` reachable over links.
    Null and empty texts have fingerprint zero and are linked like any other.
    Repeated rows come out as often as they came in; a null ``doc_id`` stays null
    and counts for ``component_id`` only where a group has no other.

    Fingerprints at most ``max_bits`` apart agree in two of ``max_bits + 2`` equal
    parts, so only those that share two parts are compared.
    """
    if max_bits % 2 or max_bits < 0:
        raise ValueError("max_bits must be even")
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")

    edges = np.linspace(0, FINGERPRINT_BITS, max_bits + 3).astype(int)
    parts = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges, edges[1:])]
    masks = np.array([a | b for a, b in combinations(parts, 2)], dtype=np.uint64).view(np.int64).tolist()
    masked = F.array(*(F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)))
    bucketed = distinct.select(F.explode(masked).alias("bucket"), "fp")
    large = stored(bucketed.groupBy("bucket").count().where(F.col("count") > LARGEST_BUCKET).select("bucket"), "large_buckets")
    compared = (
        bucketed.join(large, "bucket", "left_anti")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_bucket_links(max_bits), "a long, b long")
    )
    crowded = bucketed.join(large, "bucket", "left_semi").select("fp").distinct()
    links = compared.unionAll(_midpoint_links(crowded, max_bits))

    roots = connected(links.select(_mixed(F.col("a")).alias("a"), _mixed(F.col("b")).alias("b")))
    nodes = distinct.withColumn("node", _mixed(F.col("fp"))).join(roots, "node", "left")
    nodes = nodes.select("fp", "first_id", F.coalesce("root", "node").alias("root"))
    lowest = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = nodes.join(lowest, "root").select("fp", "component_id")
    return prints.join(groups, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest
    ``doc_id`` stays, with all its columns, and of its repeated rows one.  Rows
    without a ``doc_id`` cannot be told apart and all stay."""
    found = near_duplicates(docs, shingle_words, max_bits).where("doc_id is not null")
    ids = found.groupBy("doc_id").agg(F.count("*").alias("copies"), F.min("component_id").alias("component_id"))
    ids = stored(ids.where("component_id < doc_id or copies > 1"), "near_duplicate_ids")
    kept = docs.join(ids.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = ids.where("component_id = doc_id").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(once)
