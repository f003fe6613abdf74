"""Token ids of whole documents in Parquet files that can be read selectively."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress, count
from operator import not_

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ripplet.session import run_dir

END_ID = 0
#: White space as the tokenizer sees it; letters that are letters to every library; and
#: ASCII digits and punctuation but the apostrophe, which may begin an ending like 's.
SPACE = r"[^\S\x1c-\x1f]"
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
MARKS = r"!-&(-@\[-`{-~"
#: Text is cut before white space and between letters and marks.  No token reaches over
#: such a cut, so a piece always has the same ids.
#: The first choice takes most words, and only saves time.
PIECE = re.compile(
    rf" ?[{LETTERS}]++(?=[{MARKS}' \n]|\Z)|{SPACE}*+(?:[{LETTERS}]++(?=[{MARKS}'\s]|\Z)|[{MARKS}]++(?=[{LETTERS}\s]|\Z)|[\S\x1c-\x1f]+)|{SPACE}+"
)
CUT = re.compile(rf"(?<=[\S\x1c-\x1f]){SPACE}")
CHARS_AT_ONCE = 1 << 20
CACHED_PIECES = 500_000
FILE_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"
FILE_OPTIONS = {
    "compression": "zstd",
    # Row groups and pages small enough to skip; page indexes hold each page's range.
    "parquet.block.size": 32 << 20,
    "parquet.page.size": 256 << 10,
    "parquet.page.row.count.limit": 2000,
    # Ids repeat and go into a dictionary; rising numbers are stored as differences.
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#part_start": "false",
}


class Encoder:
    """Encodes texts through a tokenizer, each distinct piece of text once."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        named = {token.content: i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.named = {name: array("i", [i]).tobytes() for name, i in named.items()}
        longest_first = sorted(map(re.escape, named), key=len, reverse=True)
        self.names = re.compile(f"({'|'.join(longest_first)})" if named else r"(?!)")

    def __call__(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit integers."""
        if len(text) <= CHARS_AT_ONCE:
            return self._part(text)
        parts, start = [], 0
        while start < len(text):
            cut = CUT.search(text, start + CHARS_AT_ONCE)
            end = cut.start() if cut else len(text)
            parts.append(self._part(text[start:end]))
            start = end
        return b"".join(parts)

    def _part(self, text: str) -> bytes:
        """A text may name special tokens; each is one id, and parts the text around it."""
        if self.names.search(text):
            return b"".join(self.named.get(part) or self._plain(part) for part in self.names.split(text))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        pieces = PIECE.findall(text)
        ids = list(map(self.known.get, pieces))
        try:
            return b"".join(ids)
        except TypeError:  # None stands for a piece that is not known yet
            return b"".join(self._learned(pieces, ids))

    def _learned(self, pieces: list[str], ids: list[bytes | None]) -> list[bytes]:
        places = list(compress(count(), map(not_, ids)))
        new = list({pieces[i] for i in places})
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        found = {piece: array("i", e.ids).tobytes() for piece, e in zip(new, encoded)}
        for i in places:
            ids[i] = found[pieces[i]]
        if len(self.known) < CACHED_PIECES:  # common pieces come early
            self.known.update(found)
        return ids


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder for all tasks of a Python worker, so that pieces stay known."""
    return Encoder(path)


def _encode(tokenizer: str, end_id: int, batch_bytes: int = 4 << 20):
    end = np.array([end_id], dtype="<i4").tobytes()

    def batch(part: int, start: int, doc_ids: list, ids: list[bytes]) -> tuple[pa.RecordBatch, int]:
        counts = np.array([len(x) // 4 for x in ids], dtype=np.int64)
        ends = np.cumsum(counts)
        offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
        lists = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))
        columns = [pa.array(doc_ids, pa.int64()), pa.array([part] * len(ids), pa.int32()), pa.array(start + ends - counts), pa.array(counts), lists]
        return pa.record_batch(columns, names=["doc_id", "part", "part_start", "n_tokens", "ids"]), start + int(counts.sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, start = encoder(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids, ids, held = [], [], 0
        for given in batches:
            for doc_id, text in zip(given.column(0), given.column(1)):
                doc_ids.append(doc_id.as_py())
                ids.append(encode(text.as_py() or "") + end)
                held += len(ids[-1])
                if held >= batch_bytes:
                    full, start = batch(part, start, doc_ids, ids)
                    yield full
                    doc_ids, ids, held = [], [], 0
        if ids:
            yield batch(part, start, doc_ids, ids)[0]

    return run


def stored_order() -> list[Column]:
    """The order in which a sorted table was written: by file name, then by row.  For
    tables that are read from files."""
    return [F.col("_metadata.file_name"), F.col("_metadata.row_index")]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, order: list[Column], end_id: int = END_ID) -> None:
    """Encode every text and write its ids to Parquet files at ``path``, in ``order``.

    ``tokenizer`` is the path of a tokenizer file, readable on every executor.  No
    special tokens are added but ``end_id`` after each document, and the name of one in
    a text is that token.  A null or empty text has that one id.  Repeated rows and null ids are written as they come.
    """
    keys = [c.alias(f"order_{i}") for i, c in enumerate(order)]
    names = [f"order_{i}" for i in range(len(order))]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *keys)
    rows = rows.repartitionByRange(*names).sortWithinPartitions(*names).select("doc_id", "text")
    rows.mapInArrow(_encode(tokenizer, end_id), FILE_SCHEMA).write.options(**FILE_OPTIONS).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written documents: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids``.  Columns that are not used are not read, and a filter
    on ``doc_id`` skips row groups and pages."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row for each partition that was written.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("before"))
    return files.join(F.broadcast(parts), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(3)
        ends, values = ids.offsets.to_numpy(), ids.values.to_numpy()
        sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(ends, ends[1:])]
        yield pa.record_batch([*batch.columns[:3], pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_summary(docs: DataFrame, tokenizer: str, order: list[Column], end_id: int = END_ID) -> DataFrame:
    """Write the ids of all documents to new files, read those back, and give per
    document ``doc_id``, ``start``, ``n_tokens`` and the unsigned ``ids_crc32``."""
    path = run_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer, order, end_id)
    return read_tokens(docs.sparkSession, path).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
