"""Table helpers shared by the corpus operators: intermediate tables on shared
storage, gapless numbering of huge groups, and a Bloom filter as a column."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripplet.session import run_dir
from ripplet.streaming.sinks import file_system

#: Folders that ``stored`` wrote in each open ``temporary_tables`` block, innermost last.
_written: list[list[str]] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove at the end of this block what ``stored`` wrote inside it.  Results that
    read such tables must have been written elsewhere by then."""
    _written.append([])
    try:
        yield
    finally:
        for path in _written.pop():
            files, at = file_system(spark, path)
            files.delete(at, True)


def stored(rows: DataFrame, job: str, outlasts: int = 0) -> DataFrame:
    """Write ``rows`` to a new folder under the shared folder and read them back.

    What follows starts from those files, so a lost executor costs its own
    tasks and not the work before them, and values that depend on how rows were
    partitioned stay as they were.  The table outlasts so many of the innermost
    ``temporary_tables`` blocks.
    """
    path = run_dir(rows.sparkSession, job)
    if len(_written) > outlasts:
        _written[-1 - outlasts].append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_row_order(rows: DataFrame) -> DataFrame:
    """Add ``row_order``: a distinct long that rises in table order.  Store the
    result before using the column twice."""
    return rows.withColumn("row_order", F.monotonically_increasing_id())


def numbered(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, by ``row_order``.

    A group is counted in the pieces that came from one input partition each,
    and every piece starts where the pieces before it end.  No task holds more
    of a group than one input partition did, however large the group is.
    """
    # monotonically_increasing_id keeps the partition in the bits above 33.
    pieces = rows.withColumn("piece", F.shiftright("row_order", 33))
    within = Window.partitionBy(group, "piece").orderBy("row_order")
    counts = pieces.groupBy(group, "piece").agg(F.count("*").alias("piece_rows"))
    before = Window.partitionBy(group).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col(group).alias("start_group"),
        F.col("piece").alias("start_piece"),
        F.coalesce(F.sum("piece_rows").over(before), F.lit(0)).alias("start"),
    )
    return (
        pieces.withColumn("within", F.row_number().over(within) - 1)
        .join(starts, F.col(group).eqNullSafe(F.col("start_group")) & (F.col("piece") == F.col("start_piece")))
        .withColumn(name, F.col("start") + F.col("within"))
        .drop("piece", "within", "start", "start_group", "start_piece")
    )


def _probe(key: Column, blocks: int) -> tuple[Column, Column]:
    """The block of a 64-bit hash, and the four bits it sets there."""
    one = F.lit(1).cast("long")
    places = [F.shiftrightunsigned(key, 6 * i).bitwiseAND(63).cast("int") for i in range(4)]
    bits = [F.call_function("shiftleft", one, place) for place in places]
    mask = bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])
    return F.pmod(F.shiftrightunsigned(key, 24), F.lit(blocks)).cast("int"), mask


class BloomFilter:
    """A blocked Bloom filter over 64-bit hashes, built and tested by SQL functions.

    Each hash sets four bits of one 64-bit block, so a test reads one number.  There
    are four blocks to a key, which passes a few false hits in a million, up to
    ``max_blocks`` (8 bytes each): beyond that more pass, and never is a true one lost.

    The blocks reach the executors as the value of a scalar subquery.  Lambda
    functions cannot hold one: for them, ``inline`` puts the blocks into the
    expression itself, and so allows fewer.
    """

    def __init__(self, hashes: DataFrame, inline: bool = False, max_blocks: int = 1 << 20):
        (key,) = hashes.columns
        keys = hashes.where(F.col(key).isNotNull())
        self.blocks = max(1, min(max_blocks >> 2 if inline else max_blocks, keys.count() * 4))
        block, mask = _probe(F.col(key), self.blocks)
        filled = keys.groupBy(block.alias("block")).agg(F.bit_or(mask).alias("bits"))
        every = keys.sparkSession.range(self.blocks).select(F.col("id").cast("int").alias("block"))
        in_order = F.sort_array(F.collect_list(F.struct("block", F.coalesce("bits", F.lit(0)).alias("bits"))))
        bits = every.join(filled, "block", "left").agg(F.transform(in_order, lambda x: x["bits"]).alias("bits"))
        if inline:
            text = bits.select(F.array_join(F.col("bits").cast("array<string>"), " ")).first()[0]
            self.bits = F.split(F.lit(text), " ").cast("array<bigint>")
        else:
            self.bits = bits.scalar()

    def might_contain(self, key: Column) -> Column:
        """True for every hash the filter was built from, and for few others."""
        block, mask = _probe(key, self.blocks)
        return F.get(self.bits, block).bitwiseAND(mask) == mask
