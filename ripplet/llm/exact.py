"""Exact duplicates by composable polynomial fingerprints of normalised texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ripplet.llm.tables import BloomFilter, stored, with_row_order

WHITE_SPACE = b" \t\n\v\f\r"
CHUNK = 1 << 16
HUGE = 1 << 20
MODULUS = (1 << 31) - 1
BASES = (1_000_003, 754_974_721)


def normalise(text: bytes | None) -> bytes:
    """Replace each run of ASCII white space by one space; null gives an empty text."""
    if not text:
        return b""
    words = text.split()
    if not words:
        return b" "
    before = b" " if text[0] in WHITE_SPACE else b""
    after = b" " if text[-1] in WHITE_SPACE else b""
    return before + b" ".join(words) + after


class Fingerprinter:
    """Polynomial fingerprints modulo a prime, for two bases at once.

    The value of a text is the polynomial with its bytes as coefficients, so the
    value of two joined texts is the first's, shifted by the second's length, plus
    the second's.  Chunks are therefore hashed independently and then combined.
    """

    def __init__(self, modulus: int = MODULUS, chunk: int = CHUNK):
        self.modulus, self.chunk = modulus, chunk
        self.powers = []
        for base in BASES:
            row = [1]
            for _ in range(chunk):
                row.append(row[-1] * base % modulus)
            self.powers.append(np.array(row[::-1], dtype=np.uint64))

    def combine(self, left: int, right: int, right_length: int, which: int) -> int:
        """The value of two joined texts from their own values."""
        return (left * pow(BASES[which], right_length, self.modulus) + right) % self.modulus

    def __call__(self, text: bytes) -> int:
        """Both values of ``text`` in one number of 62 bits."""
        values = []
        data = np.frombuffer(text, dtype=np.uint8)
        whole = len(data) // self.chunk
        for which, powers in enumerate(self.powers):
            value = 0
            for i in range(whole):
                part = data[i * self.chunk : (i + 1) * self.chunk].astype(np.uint64)
                value = self.combine(value, int(part @ powers[1:]) % self.modulus, self.chunk, which)
            rest = data[whole * self.chunk :].astype(np.uint64)
            if len(rest):
                value = self.combine(value, int(rest @ powers[-len(rest) :]) % self.modulus, len(rest), which)
            values.append(value)
        return values[0] << 31 | values[1]


DIGESTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "row_order": pa.int64(),
        "length": pa.int64(),
        "text_sha256": pa.string(),
        "fp": pa.int64(),
        "part": pa.int64(),
        "piece": pa.binary(),
    }
)


def _digests(modulus: int, huge: int):
    """One row for a text of up to ``huge`` bytes.  A longer one gives a row for each
    piece of that size, not yet hashed, so that many tasks can share its pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fingerprint = Fingerprinter(modulus)
        for batch in batches:
            rows = []
            for doc_id, row_order, value in zip(*batch.columns):
                text = normalise(value.as_py())
                row = {"doc_id": doc_id.as_py(), "row_order": row_order.as_py(), "length": len(text)}
                row["text_sha256"] = hashlib.sha256(text).hexdigest()
                if len(text) <= huge:
                    rows.append(row | {"fp": fingerprint(text)})
                    continue
                for part, at in enumerate(range(0, len(text), huge)):
                    piece = row | {"part": part, "piece": text[at : at + huge]}
                    yield pa.RecordBatch.from_pylist([piece], schema=DIGESTS)
            yield pa.RecordBatch.from_pylist(rows, schema=DIGESTS)

    return run


def _piece_values(modulus: int):
    """Hash pieces of texts: both values of each, and what a value before it is
    multiplied by to make room for its length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fingerprint = Fingerprinter(modulus)
        for batch in batches:
            found = []
            for piece in batch.column("piece"):
                text = piece.as_py()
                both = fingerprint(text)
                shifts = [pow(base, len(text), modulus) for base in BASES]
                found.append((both >> 31, both & MODULUS, *shifts))
            columns = [pa.array(x, pa.int64()) for x in zip(*found)] if found else [pa.array([], pa.int64())] * 4
            yield pa.record_batch(
                [batch.column("row_order"), batch.column("part"), *columns],
                names=["row_order", "part", "value_0", "value_1", "shift_0", "shift_1"],
            )

    return run


def joined_fingerprints(pieces: DataFrame, modulus: int = MODULUS) -> DataFrame:
    """The fingerprint ``fp`` of every text, by ``row_order``, from its pieces.

    Pieces are hashed wherever they land, and a text's values, four numbers for each
    piece, are then joined in order.  The result is that of hashing the text whole.
    """
    values = "row_order long, part long, value_0 long, value_1 long, shift_0 long, shift_1 long"
    hashed = (
        pieces.select("row_order", "part", "piece")
        .repartition("row_order", "part")
        .mapInArrow(_piece_values(modulus), values)
    )
    in_order = F.sort_array(F.collect_list(F.struct("part", "value_0", "value_1", "shift_0", "shift_1")))

    def joined(which: int) -> Column:
        return F.aggregate(
            "pieces",
            F.lit(0).cast("long"),
            lambda value, piece: (value * piece[f"shift_{which}"] + piece[f"value_{which}"]) % modulus,
        )

    texts = hashed.groupBy("row_order").agg(in_order.alias("pieces"))
    return texts.select("row_order", F.shiftleft(joined(0), 31).bitwiseOR(joined(1)).alias("fp"))


def _chunks(modulus: int, huge: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fingerprint = Fingerprinter(modulus)
        for batch in batches:
            for value in batch.column(0):
                text = normalise(value.as_py())
                if len(text) > huge:
                    continue
                pieces = [text[i : i + CHUNK] for i in range(0, len(text), CHUNK)]
                same = [fingerprint(text)] * len(pieces), [len(text)] * len(pieces)
                columns = [pa.array(x, pa.int64()) for x in (*same, range(len(pieces)))]
                yield pa.record_batch([*columns, pa.array(pieces, pa.binary())], names=["fp", "length", "part", "chunk"])

    return run


def exact_duplicates(docs: DataFrame, modulus: int = MODULUS, huge: int = HUGE) -> DataFrame:
    """Group documents whose texts are equal up to runs of ASCII white space.

    Gives one row per document: ``doc_id``, ``keep_id`` (the smallest ``doc_id``
    with that text), ``group_size``, ``kept`` and ``text_sha256`` of the normalised
    text.  A null text counts as empty.  Exactly one row of a group is kept, also
    among repeated rows; a null ``doc_id`` is kept only where a group has no other.

    Texts with one length and fingerprint are then compared chunk by chunk.  Each
    task reduces the copies of a chunk to its lowest and highest value before the
    shuffle, so a text with very many copies travels once per task.  Texts that
    share a fingerprint by chance are parted by their SHA-256.

    A text of more than ``huge`` bytes is cut into pieces of that size, which are
    hashed and compared as rows of their own, in as many tasks as they fill.
    """
    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    ordered = with_row_order(columns).select("doc_id", "row_order", "text")
    read = stored(ordered.mapInArrow(_digests(modulus, huge), from_arrow_schema(DIGESTS)), "text_digests")
    whole = read.where("part IS NULL").drop("part", "piece")
    pieces = read.where("part IS NOT NULL")
    prints = stored(joined_fingerprints(pieces, modulus), "joined_fingerprints")
    digests = whole.unionByName(pieces.where("part = 0").drop("fp", "part", "piece").join(prints, "row_order"))

    sizes = digests.groupBy("fp", "length").count().where("count > 1").select("fp", "length")
    repeated = stored(whole.join(sizes, ["fp", "length"], "left_semi").select("doc_id"), "repeated_ids")
    suspects = BloomFilter(repeated.select(F.xxhash64("doc_id").alias("id")))
    chunks = (
        columns.where(F.col("doc_id").isNull() | suspects.might_contain(F.xxhash64("doc_id")))
        .select("text")
        .mapInArrow(_chunks(modulus, huge), "fp long, length long, part long, chunk binary")
    )
    large = pieces.drop("fp").join(prints, "row_order").join(sizes, ["fp", "length"], "left_semi")
    chunks = (
        chunks.unionByName(large.select("fp", "length", "part", F.col("piece").alias("chunk")))
        .groupBy("fp", "length", "part")
        .agg(F.min("chunk").alias("lowest"), F.max("chunk").alias("highest"))
    )
    mixed = stored(chunks.where("lowest <> highest").select("fp", "length").distinct(), "fingerprint_clashes")

    rows = digests.withColumn("variant", F.lit(""))
    if not mixed.isEmpty():
        rows = digests.join(mixed.withColumn("clash", F.lit(True)), ["fp", "length"], "left")
        rows = rows.withColumn("variant", F.when(F.col("clash"), F.col("text_sha256")).otherwise(F.lit("")))
    key = ["fp", "length", "variant"]
    groups = rows.groupBy(*key).agg(
        F.min("doc_id").alias("keep_id"),
        F.count("*").alias("group_size"),
        F.coalesce(F.min_by("row_order", "doc_id"), F.min("row_order")).alias("keep_row"),
    )
    return rows.join(groups, key).select(
        "doc_id", "keep_id", "group_size", (F.col("row_order") == F.col("keep_row")).alias("kept"), "text_sha256"
    )
