"""Find short reference texts inside long documents: benchmark items that leaked into
a corpus, and licence notices.

Everything here is built from SQL functions and joins.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplet.llm.tables import BloomFilter, stored, with_row_order

SHINGLE_WORDS = 5
#: Chance that no band of a reference text and of the window around it agrees.
MISS = 1e-6


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingle_hashes(words: Column) -> Column:
    """One hash for every run of five words, in order."""

    def over(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - SHINGLE_WORDS)
        shingles = F.transform(starts, lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(SHINGLE_WORDS))))
        return F.when(F.size(h) >= SHINGLE_WORDS, shingles).otherwise(F.array().cast("array<bigint>"))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), over)


def _shingle(words: Column, start: Column) -> Column:
    return F.array_join(F.slice(words, start + 1, SHINGLE_WORDS), " ")


def bands_needed(similarity: float, miss: float = MISS) -> int:
    """How many one-row MinHash bands two sets of this Jaccard similarity need to agree
    in at least one, except with probability ``miss``."""
    return math.ceil(math.log(miss) / math.log(1 - similarity))


def _signature(shingles: Column, bands: int) -> Column:
    """The band's number and the least hash of the shingles under its hash function."""
    least = lambda band: F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, band)))
    return F.transform(F.sequence(F.lit(1), F.lit(bands)), lambda band: F.struct(band.alias("band"), least(band).alias("least")))


def _reference_sets(texts: DataFrame) -> DataFrame:
    """``item`` and the shingles of each reference text, with its size class: the least
    power of two that is not below its count of different shingles."""
    words = texts.where("item is not null").withColumn("words", _words(F.col("text")))
    places = F.sequence(F.lit(0), F.size("words") - SHINGLE_WORDS)
    sets = words.where(F.size("words") >= SHINGLE_WORDS).select(
        "item",
        F.array_distinct(_shingle_hashes(F.col("words"))).alias("hashes"),
        F.array_distinct(F.transform(places, lambda i: _shingle(F.col("words"), i))).alias("shingles"),
        *(["version"] if "version" in texts.columns else []),
    )
    if "version" in texts.columns:
        sets = sets.withColumn("needed", _version_shingles(F.col("shingles"), F.col("version")))
    return sets.withColumn("class", F.pow(F.lit(2), F.ceil(F.log2(F.size("hashes")))).cast("int"))


def _version_shingles(shingles: Column, version: Column) -> Column:
    """The shingles around the first mention of ``version``, such as 2.0, which may also be
    written 2; none if it is not mentioned."""
    number = F.translate(version, ".", " ")

    def around(number: Column) -> Column:
        holds = lambda s: F.contains(F.concat(F.lit(" "), s, F.lit(" ")), F.concat(F.lit(" "), number, F.lit(" ")))
        first = F.array_position(F.transform(shingles, holds), True)
        return F.filter(F.slice(shingles, F.greatest(F.lit(1), first).cast("int"), SHINGLE_WORDS), holds)

    full = around(number)
    found = F.when(F.size(full) > 0, full).otherwise(around(F.regexp_replace(number, " 0$", "")))
    return F.when(version != "", found).otherwise(F.array().cast("array<string>"))


def find_phrases(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Reference texts of one to four words that a document holds word for word.

    They are too short for ``find_passages``; arguments and results are the same, with
    the whole phrase as its only shingle.  There may be some hundred phrases.
    """
    spaced = lambda words: F.concat(F.lit(" "), words, F.lit(" "))
    words = texts.where("item is not null").select("item", _words(F.col("text")).alias("words"))
    short = words.where((F.size("words") > 0) & (F.size("words") < SHINGLE_WORDS))
    listed = short.select(F.struct("item", spaced(F.array_join("words", " ")).alias("phrase")).alias("of")).distinct()
    text = F.regexp_replace(F.lower(F.col("text").cast("string")), r"[^\p{L}\p{N}]+", " ")
    # explode keeps the text from being computed again for every phrase.
    spelled = docs.select(F.col("doc_id").cast("long"), F.explode(F.array(spaced(text))).alias("words"))
    held = F.filter("phrases", lambda t: F.contains(F.col("words"), t["phrase"]))
    every = F.broadcast(listed.agg(F.collect_list("of").alias("phrases")))
    found = spelled.crossJoin(every).select("doc_id", F.explode(held).alias("of")).select("doc_id", "of.item").distinct()
    return found.select("*", F.lit(1).alias("shared"), F.lit(1).alias("total"), F.lit(1.0).alias("containment"))


def find_passages(docs: DataFrame, texts: DataFrame, containment: float = 0.8) -> DataFrame:
    """Reference texts of which a document holds at least ``containment`` of the
    different five-word shingles, anywhere in its whole text.

    ``texts`` has ``item`` and ``text``.  Gives one row per document and text found:
    ``doc_id``, ``item``, ``shared`` and ``total`` shingles and their ratio ``containment``.
    With a ``version`` column, a document must also hold the words around the text's first
    mention of that version.  Case, punctuation and white space do not count.  Texts of
    fewer than five words are never found (see ``find_phrases``), nor are null texts.  Repeated rows give one result; documents without
    an id give results with a null ``doc_id``.

    Reference texts are partitioned by size.  For each size class, documents are cut
    into overlapping windows half as long again, so that every passage lies within one
    and is not lost in a long document.  Windows and texts whose MinHash signatures
    agree in a band are candidates, and exact containment decides.  A Bloom filter of
    all reference shingles first drops the windows that can have nothing in common.
    """
    sets = stored(_reference_sets(texts), "passage_texts")
    known = BloomFilter(sets.select(F.explode("hashes").alias("hash")), inline=True)

    def inspect(words: Column) -> Column:
        def hits(h: Column) -> Column:
            places = F.when(F.size(h) > 0, F.sequence(F.lit(0), F.size(h) - 1)).otherwise(F.array().cast("array<int>"))
            found = F.filter(places, lambda i: known.might_contain(F.get(h, i)))
            return _let(found, lambda p: F.struct(
                F.when(F.size(p) > 0, h).alias("hashes"),
                p.alias("places"),
                F.array_distinct(F.transform(p, lambda i: _shingle(words, i))).alias("shingles"),
            ))

        return _let(_shingle_hashes(words), hits)

    inspected = docs.select(F.col("doc_id").cast("long"), F.explode(F.array(_let(_words(F.col("text")), inspect))).alias("found"))
    suspects = stored(with_row_order(inspected.where(F.size("found.places") > 0).select("doc_id", "found.*")), "passage_suspects")

    # The least similarity of a text and its window: the text just over half its class.
    bands = bands_needed(0.5 * containment / (1.5 + 0.5 * (1 - containment)))
    # At most one class for each power of two.
    classes = [row["class"] for row in sets.select("class").distinct().collect()]
    windows = suspects.select("row_order", "hashes", "places", F.explode(F.array(*map(F.lit, classes)).cast("array<int>")).alias("class"))
    # A text has more than half its class in shingles, so fewer hits cannot hold it.
    windows = windows.where(F.size("places") >= F.col("class") * (containment / 2))
    stride = F.greatest(F.lit(1), F.floor(F.col("class") / 2)).cast("int")
    windows = windows.withColumn("stride", stride).select(
        "row_order",
        "class",
        "hashes",
        "stride",
        F.explode(F.array_distinct(F.transform("places", lambda p: F.floor(p / F.col("stride")).cast("int")))).alias("window"),
    )
    inside = F.array_distinct(F.slice("hashes", F.col("window") * F.col("stride") + 1, F.col("class") + F.col("stride")))
    signed = windows.select("row_order", "class", F.explode(_signature(inside, bands)).alias("of"))
    listed = sets.select("item", "class", F.explode(_signature(F.col("hashes"), bands)).alias("of"))
    candidates = signed.join(listed, ["class", "of"]).select("row_order", "item").distinct()

    shared = F.size(F.array_intersect("found", "shingles"))
    needed = F.size(F.array_except("needed", "found")) == 0 if "needed" in sets.columns else F.lit(True)
    pairs = (
        candidates.join(suspects.select("row_order", "doc_id", F.col("shingles").alias("found")), "row_order")
        .join(sets.drop("hashes", "class"), "item")
        .where(needed)
        .select("doc_id", "item", shared.alias("shared"), F.size("shingles").alias("total"))
        .where(F.col("shared") >= containment * F.col("total"))
    )
    best = pairs.groupBy("doc_id", "item").agg(F.max("shared").alias("shared"), F.max("total").alias("total"))
    return best.withColumn("containment", F.col("shared") / F.col("total"))


def without_passages(docs: DataFrame, texts: DataFrame, containment: float = 0.8) -> DataFrame:
    """The documents, with all their columns, that hold none of the reference texts.
    Rows without a ``doc_id`` cannot be named and stay."""
    found = find_passages(docs, texts, containment).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
