"""Allow and block lists over page URLs."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplet.llm.tables import BloomFilter

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _ascii_lower(text):
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Judge every page by the longest rule that fits its URL.

    ``rules`` holds ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  A
    rule fits its host and all subdomains where the URL's path starts with the
    rule's path.  The longest ``host`` and ``path`` together win, then the longest
    host; a rule listed with both verdicts blocks.  A page that no rule fits is
    allowed.

    Gives one row per page: ``page_id``, ``host`` (A-Z lower-cased), ``path``, ``rule``
    and ``verdict``.  A null URL, or one without ``://``, has an empty host and path.
    Repeated pages and null ids come out as they came in.

    Each URL has one key for every combination of host labels and path length in the
    rules.  A Bloom filter of the listed rules drops nearly all of those that are not
    listed, and a join with the rules removes the false hits.
    """
    listed = (
        rules.where("host is not null")
        .select(_ascii_lower(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "path", "host", "verdict")
    )
    # No more shapes than there are lengths of hosts and paths.
    shapes = listed.select(F.size(F.split("host", r"\.")), F.length("path")).distinct().collect()
    shapes = F.array(*(F.struct(F.lit(labels).alias("labels"), F.lit(length).alias("length")) for labels, length in shapes))
    shapes = shapes.cast("array<struct<labels: int, length: int>>")
    bloom = BloomFilter(listed.select(F.xxhash64("rule").alias("key")), inline=True)

    located = pages.select(
        "page_id",
        F.coalesce(_ascii_lower(F.regexp_extract("url", PARTS, 1)), F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract("url", PARTS, 2), F.lit("")).alias("path"),
    )
    fitting = F.filter(shapes, lambda s: (s["labels"] <= F.size("labels")) & (s["length"] <= F.length("path")))
    keys = F.transform(
        fitting,
        lambda s: F.concat(F.array_join(F.slice("labels", -s["labels"], s["labels"]), "."), F.substring(F.col("path"), F.lit(1), s["length"])),
    )
    candidates = (
        located.select("host", "path", F.split("host", r"\.").alias("labels"))
        .select("host", "path", F.explode(F.filter(keys, lambda k: bloom.might_contain(F.xxhash64(k)))).alias("rule"))
        .distinct()
    )
    order = F.struct(F.length("rule").alias("length"), "host_length", "rule", "verdict")
    judged = (
        candidates.join(listed.select("rule", "host_length", "verdict"), "rule")
        .groupBy("host", "path")
        .agg(F.max(order).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return located.join(judged, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict")
    )
