"""Loyalty card scores, recommendations and invoice intake on made-up invoices."""

from __future__ import annotations

import json

import pytest
from ripplet.operators import baskets


def invoices(spark, rows):
    """Rows of card, time in milliseconds, amount and item codes."""
    given = [(f"n{i}", card, at, amount, [(c,) for c in codes]) for i, (card, at, amount, codes) in enumerate(rows)]
    schema = "InvoiceNumber string, CustomerCardNo string, CreatedTime bigint, TotalAmount double, items array<struct<ItemCode:string>>"
    return spark.createDataFrame(given, schema).withColumnRenamed("items", "InvoiceLineItems")


@pytest.mark.parametrize("cards", [1, 4, 5, 23])
def test_scores_follow_the_share_of_lower_cards(spark, cards):
    amounts = [float(i * i % 7) for i in range(cards)]
    table = invoices(spark, [(f"c{i}", 1000 * i, a, []) for i, a in enumerate(amounts)])
    got = {r.CustomerCardNo: (r.recency, r.frequency, r.monetary) for r in baskets.card_scores(table.union(table)).collect()}
    below = lambda i: sum(a < amounts[i] for a in amounts)
    assert got == {f"c{i}": (1 + 5 * i // cards, 1, 1 + 5 * below(i) // cards) for i in range(cards)}
    assert baskets.card_scores(table.limit(0)).collect() == []


def test_recommends_what_goes_with_past_purchases(spark):
    together = [("x", 1, 1.0, ["bread", "butter"])] * 3 + [("y", 1, 1.0, ["nails", "hammer"])] * 3
    table = invoices(spark, [*together, ("a", 1, 1.0, ["bread", None]), ("b", 1, 1.0, ["hammer"]), (None, 1, 1.0, ["nails"])])
    got = baskets.card_recommendations(table).collect()
    assert {(r.CustomerCardNo, r["rank"], r.ItemCode) for r in got} == {("a", 1, "butter"), ("b", 1, "nails")}


def test_weak_ties_to_all_past_purchases_add_up(spark):
    strong = [(None, 1, 1.0, [bought, f"{bought}{i}"]) for bought in ("p", "q") for i in range(50)]
    weak = [(None, 1, 1.0, [bought, "w"]) for bought in ("p", "q")]
    table = invoices(spark, [*strong, *weak, ("a", 1, 1.0, ["p"]), ("a", 1, 1.0, ["q"])])
    first = baskets.card_recommendations(table).where("rank = 1").collect()
    assert [(r.CustomerCardNo, r.ItemCode, r.score) for r in first] == [("a", "w", pytest.approx(2 / (52 * 2) ** 0.5))]
