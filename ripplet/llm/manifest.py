"""A manifest of a document table: hash trees that prove which rows belong to it.

Every source has a tree over its documents in ascending id, and one more tree stands
over the sources.  A parent is the SHA-256 of up to sixteen neighbours.  All nodes are
kept in a log in postorder, each tree's own: a node is written as soon as the last one
below it is.  How many nodes come before it follows from subtree sizes alone, so the
siblings that prove a document are found by position and not by search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplet.llm.tables import numbered, stored, with_row_order

BITS = 4  # sixteen children to a parent
BLOCK_LEVELS = 3
BLOCK_BITS = BITS * BLOCK_LEVELS
#: The tree over all sources.  Names of the others are empty or begin with "=".
ALL = "*"
NODES = "tree string, size long, level int, index long, place long, digest string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def height(size: int) -> int:
    """Levels above the leaves of a tree with ``size`` leaves."""
    return -(-(size - 1).bit_length() // BITS)


def place(level: int, index: int, size: int) -> int:
    """Position in the log of the ``index``-th node of a level, in a tree of ``size`` leaves."""
    start = index << BITS * level
    leaves = min(size - start, 1 << BITS * level)
    before = sum(start >> BITS * k for k in range(height(size) + 1))
    return before + sum(-(-leaves >> BITS * k) for k in range(level + 1)) - 1


def run_of(level: int, index: int, size: int) -> range:
    """The nodes that share a parent with the ``index``-th of a level."""
    first = index >> BITS << BITS
    return range(first, min(first + (1 << BITS), -(-size >> BITS * level)))


def grow(digests: list[str], levels: int) -> Iterator[tuple[int, int, str]]:
    """Nodes over some neighbouring ones in the order in which they are complete:
    levels above the given ones, index within the level, and digest."""
    runs: list[list[str]] = [[] for _ in range(levels + 1)]
    for i, node in enumerate(digests):
        level, last = 0, i == len(digests) - 1
        runs[0].append(node)
        yield 0, i, node
        while level < levels and (last or len(runs[level]) == 1 << BITS):
            node = digest(*runs[level])
            runs[level].clear()
            level += 1
            runs[level].append(node)
            yield level, i >> BITS * level, node


def _builder(base: int):
    """Builds the part of a tree over one aligned block of nodes at level ``base``."""

    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("index")
        tree, size, first = (block.column(c)[0].as_py() for c in ("tree", "size", "index"))
        levels = min(BLOCK_LEVELS, height(size) - base)
        rows = []
        for above, i, node in grow(block.column("digest").to_pylist(), levels):
            if above or not base:  # an earlier builder wrote the nodes at the base
                level, index = base + above, (first >> BITS * above) + i
                rows.append((tree, size, level, index, place(level, index, size), node))
        types = [pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
        names = ["tree", "size", "level", "index", "place", "digest"]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return build


def write_log(leaves: DataFrame) -> DataFrame:
    """The log of every tree, from its leaves: ``tree``, ``size`` (leaves of the tree),
    ``index`` and ``digest``.  Each round of builders adds three levels, so a tree of
    68 billion documents takes three rounds."""
    log, nodes, base = None, leaves, 0
    while True:
        blocks = nodes.groupBy("tree", F.shiftright("index", BLOCK_BITS).alias("block"))
        built = stored(blocks.applyInArrow(_builder(base), NODES), "manifest_log")
        log = built if log is None else log.union(built)
        base += BLOCK_LEVELS
        nodes = built.where((F.col("level") == base) & (F.col("size") > 1 << BITS * base))
        if nodes.isEmpty():
            return log


def leaf(text: Column) -> Column:
    """Digest of one document: its columns with their lengths, so that none runs into the next."""
    fields = [F.col(c).cast("string") for c in ("doc_id", "source", "lang", "n_chars")] + [text]
    marked = [F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*marked).cast("binary"), 256)


def _addresses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each block of documents needs from outside its own part of the log."""
    for batch in batches:
        rows = []
        for tree, size, number, trees, block in zip(*(c.to_pylist() for c in batch.columns)):
            for name, leaves, index, level in ((tree, size, block, BLOCK_LEVELS), (ALL, trees, number, 0)):
                for above in range(level, height(leaves)):
                    rows += [(tree, block, name, place(above, i, leaves)) for i in run_of(above, index, leaves)]
                    index >>= BITS
                if height(leaves) > level or name == ALL:
                    rows.append((tree, block, name, place(height(leaves), 0, leaves)))
        columns = list(zip(*rows)) or [[]] * 4
        types = [pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["reader", "block", "tree", "place"])


def _prove(docs: pa.Table, log: pa.Table) -> pa.Table:
    """Prove and check the documents of one block against the nodes that they need."""
    nodes = {(tree == ALL, at): node for tree, at, node in zip(*(log.column(c).to_pylist() for c in ("tree", "place", "digest")))}

    @lru_cache(maxsize=None)
    def run(top: bool, level: int, first: int, size: int) -> list[str]:
        return [nodes[top, place(level, i, size)] for i in run_of(level, first, size)]

    def path(top: bool, index: int, size: int) -> Iterator[tuple[list[str], list[str]]]:
        """Siblings before and after, level by level."""
        for level in range(height(size)):
            row = run(top, level, index >> BITS << BITS, size)
            slot = index & (1 << BITS) - 1
            yield row[:slot], row[slot + 1 :]
            index >>= BITS

    rows, above = [], None
    columns = ("doc_id", "index", "size", "number", "trees", "received")
    for doc_id, index, size, number, trees, received in zip(*(docs.column(c).to_pylist() for c in columns)):
        above = above or list(path(True, number, trees))
        own, root = nodes[False, place(0, index, size)], nodes[True, place(height(trees), 0, trees)]
        proof, folded = sha256(), received or own
        for before, after in [*path(False, index, size), *above]:
            proof.update("".join(before + after).encode())
            folded = digest(*before, folded, *after)
        subroot = nodes[False, place(height(size), 0, size)]
        rows.append((doc_id, own, subroot, root, proof.hexdigest(), folded, folded == root))
    types = [pa.int64(), *[pa.string()] * 5, pa.bool_()]
    names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    return pa.table([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 7, types)], names=names)


def inclusion_proofs(docs: DataFrame, received: str = "text") -> DataFrame:
    """Prove every document against the manifest and check the text that was received.

    ``docs`` has ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``; ``received``
    names the column with the text to check, which may differ from ``text``.  Gives one
    row per document: ``doc_id``, its ``leaf``, the ``subroot`` of its source, the ``root``
    of all, ``proof_sha256`` over its siblings from the leaf upwards, ``folded_root``
    (computed from the received text and the siblings) and whether that is the root
    (``verified``).

    Nulls in any column are digested as such and differ from empty texts.  Documents
    without a source form a tree of their own, which comes first, and null ids come first in
    a tree.  Repeated rows are leaves of their own, next to each other.  An empty table
    gives no rows.  A source of any size is spread over blocks of 4,096 documents.
    """
    changed = F.when(~F.col(received).eqNullSafe(F.col("text")), leaf(F.col(received)))
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    leaves = docs.select(F.col("doc_id").cast("long"), tree.alias("tree"), leaf(F.col("text")).alias("digest"), changed.alias("received"))
    # Stored before it is sorted, so that sampling the order does not digest all texts again.
    leaves = stored(leaves, "manifest_leaves").orderBy("tree", "doc_id", "digest")
    leaves = numbered(stored(with_row_order(leaves), "manifest_order"), "tree", "index")
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("size"))
    leaves = stored(leaves.join(sizes, "tree"), "manifest_order")

    log = write_log(leaves.select("tree", "size", "index", "digest"))
    roots = log.where("index = 0").groupBy("tree", "size").agg(F.max_by("digest", "level").alias("digest"))
    roots = stored(with_row_order(roots.withColumn("all", F.lit(ALL)).orderBy("tree")), "manifest_roots")
    roots = numbered(roots, "all", "number").withColumn("trees", F.lit(roots.count()))
    top = write_log(roots.select(F.lit(ALL).alias("tree"), F.col("trees").alias("size"), F.col("number").alias("index"), "digest"))

    blocks = roots.select("tree", "size", "number", "trees", F.explode(F.sequence(F.lit(0), F.shiftright(F.col("size") - 1, BLOCK_BITS))).alias("block"))
    needed = blocks.mapInArrow(_addresses, "reader string, block long, tree string, place long")
    outside = needed.join(log.union(top), ["tree", "place"]).select("reader", "block", "tree", "place", "digest")
    block = F.expr(f"shiftright(index, {BLOCK_BITS} - {BITS} * level)")
    own = log.where(F.col("level") <= BLOCK_LEVELS).select(F.col("tree").alias("reader"), block.alias("block"), "tree", "place", "digest")

    docs = leaves.join(roots.select("tree", "number", "trees"), "tree").withColumn("block", F.shiftright("index", BLOCK_BITS))
    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return docs.groupBy("tree", "block").cogroup(own.union(outside).groupBy("reader", "block")).applyInArrow(_prove, schema)
