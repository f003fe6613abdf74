"""What customers buy: scores of loyalty cards, items bought together, best sellers
and recommendations, over nested invoices.

Copies of an invoice that were delivered again count once in all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripplet.functions.time import timestamp_from_millis
from ripplet.operators.retail import row_digest
from ripplet.session import run_dir

SCORES = 5


def delivered_once(invoices: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of every different invoice row.  Rows are told apart by a digest, so
    that whole invoices are not shuffled."""
    return invoices.select(*columns, row_digest(invoices).alias("__row")).distinct().drop("__row")


def _cuts(rows: DataFrame, column: str, parts: int) -> list:
    """The values that end each ``1 / parts`` of the rows in ascending order, but for the last.

    The column is sorted into files, so that a row's place follows from its file
    and its row number there; only the files' row counts reach the driver.
    """
    path = run_dir(rows.sparkSession, "sorted_values")
    rows.select(column).orderBy(column).write.parquet(path)
    stored = rows.sparkSession.read.schema(rows.select(column).schema).parquet(path)
    placed = stored.select(column, F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    counts = placed.groupBy("file").count().orderBy("file").collect()
    total = sum(c["count"] for c in counts)
    wanted, start = F.lit(False), 0
    for file, count in counts:
        places = [-(-k * total // parts) - 1 - start for k in range(1, parts)]
        inside = [p for p in places if 0 <= p < count]
        if inside:
            wanted = wanted | ((F.col("file") == file) & F.col("row").isin(inside))
        start += count
    ends = {(r["file"], r["row"]): r[column] for r in placed.where(wanted).collect()}
    return [ends[place] for place in sorted(ends)]


def card_scores(invoices: DataFrame, scores: int = SCORES) -> DataFrame:
    """Score every loyalty card from 1 to ``scores`` (best) by how recently, how often
    and for how much it bought.

    A card's score is 1 more than the whole ``scores``-ths of all cards that lie strictly
    below it, so equal cards have equal scores.  Invoices without a card or a time
    are left out, and a null amount counts as 0.
    """
    bought = delivered_once(invoices, "CustomerCardNo", "CreatedTime", "TotalAmount")
    cards = (
        bought.where("CustomerCardNo is not null and CreatedTime is not null")
        .groupBy("CustomerCardNo")
        .agg(
            timestamp_from_millis(F.max("CreatedTime")).alias("last_purchase"),
            F.count("*").alias("invoices"),
            F.round(F.sum(F.coalesce("TotalAmount", F.lit(0.0))), 2).alias("spend"),
        )
    )
    path = run_dir(invoices.sparkSession, "card_totals")
    cards.write.parquet(path)
    cards = invoices.sparkSession.read.schema(cards.schema).parquet(path)

    def score(column: str) -> Column:
        above = F.lit(1)
        for cut in _cuts(cards, column, scores):
            above = above + (F.col(column) > F.lit(cut)).cast("int")
        return above

    return cards.select(
        "*", score("last_purchase").alias("recency"), score("invoices").alias("frequency"), score("spend").alias("monetary")
    )


def _items(lines: Column) -> Column:
    """The different item codes of an invoice's lines, in byte order."""
    codes = F.filter(F.transform(lines, lambda line: line["ItemCode"]), lambda code: code.isNotNull())
    return F.sort_array(F.array_distinct(codes))


def item_pairs(invoices: DataFrame) -> DataFrame:
    """How often each two items are in one basket, with support, confidence both ways
    and lift.

    A basket is the set of items on one invoice; pairs are formed within it, so
    their number grows with the invoices and not with the catalogue.
    """
    baskets = delivered_once(invoices, _items(F.col("InvoiceLineItems")).alias("items")).where(F.size("items") > 0)
    held = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("held"))
    total = baskets.agg(F.count("*").alias("total")).scalar()
    pairs = (
        baskets.select("items", F.posexplode("items").alias("at", "item_a"))
        .select("item_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("baskets"))
    )
    return (
        pairs.join(held.select(F.col("item").alias("item_a"), F.col("held").alias("held_a")), "item_a")
        .join(held.select(F.col("item").alias("item_b"), F.col("held").alias("held_b")), "item_b")
        .select(
            "item_a",
            "item_b",
            "baskets",
            (F.col("baskets") / total).alias("support"),
            (F.col("baskets") / F.col("held_a")).alias("confidence_ab"),
            (F.col("baskets") / F.col("held_b")).alias("confidence_ba"),
            (F.col("baskets") / F.col("held_a") / (F.col("held_b") / total)).alias("lift"),
        )
    )


def store_top_items(invoices: DataFrame, best: int = 10) -> DataFrame:
    """Each store's ``best`` items by sales value, equal sales in order of item code.

    A null store is a store of its own, lines without an item code are left out, and
    null values and quantities count as 0.  Sales are summed per task before the
    shuffle, and each task passes on only its own best items of a store.
    """
    brief = F.transform("InvoiceLineItems", lambda line: F.struct(line["ItemCode"], line["TotalValue"], line["ItemQty"]))
    lines = delivered_once(invoices, "StoreID", brief.alias("lines")).select("StoreID", F.inline("lines"))
    lines = lines.toDF("StoreID", "ItemCode", "value", "count")
    sold = (
        lines.where("ItemCode is not null")
        .groupBy("StoreID", "ItemCode")
        .agg(
            F.round(F.sum(F.coalesce("value", F.lit(0.0))), 2).alias("sales"),
            F.sum(F.coalesce("count", F.lit(0)).cast("bigint")).alias("quantity"),
        )
    )
    order = Window.partitionBy("StoreID").orderBy(F.desc("sales"), "ItemCode")
    ranked = sold.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("StoreID", "rank", "ItemCode", "sales", "quantity")


def card_recommendations(invoices: DataFrame, best: int = 5) -> DataFrame:
    """The ``best`` items that each loyalty card has not bought yet and is likely to.

    Items are tied by the cosine of the baskets that hold them.  An item's score for a
    card is the sum of its ties to everything the card has bought; ``rank`` runs from 1,
    equal scores in order of item code.  Cards whose items have no ties get no row.
    """
    cosine = F.sqrt(F.col("confidence_ab") * F.col("confidence_ba")).alias("tie")
    pairs = item_pairs(invoices)
    both = pairs.select(F.col("item_a").alias("bought"), F.col("item_b").alias("ItemCode"), cosine).unionAll(
        pairs.select("item_b", "item_a", cosine)
    )
    bought = (
        invoices.where("CustomerCardNo is not null")
        .select("CustomerCardNo", F.explode(_items(F.col("InvoiceLineItems"))).alias("bought"))
        .distinct()
    )
    scored = bought.join(both, "bought").groupBy("CustomerCardNo", "ItemCode").agg(F.round(F.sum("tie"), 9).alias("score"))
    new = scored.join(bought.withColumnRenamed("bought", "ItemCode"), ["CustomerCardNo", "ItemCode"], "left_anti")
    order = Window.partitionBy("CustomerCardNo").orderBy(F.desc("score"), "ItemCode")
    ranked = new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("CustomerCardNo", "rank", "ItemCode", "score")
