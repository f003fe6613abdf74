"""Invoice operators on small invented invoices, including odd rows."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ripplet import schemas
from ripplet.functions.messages import from_messages, to_messages
from ripplet.operators import retail


def _invoice(num, card, ctype, lines, address=True, total=None, created=1_700_000_000_000):
    return {
        "InvoiceNumber": num,
        "CreatedTime": created,
        "StoreID": "S1",
        "PosID": "P1",
        "CashierID": "C1",
        "CustomerType": ctype,
        "CustomerCardNo": card,
        "TotalAmount": float(total if total is not None else sum(v for _, v in (lines or []))),
        "NumberOfItems": len(lines or []),
        "PaymentMethod": "CARD",
        "CGST": 1.0,
        "SGST": 1.0,
        "CESS": 0.5,
        "DeliveryType": "HOME-DELIVERY" if address else "TAKEAWAY",
        "DeliveryAddress": {
            "AddressLine": "1 Road",
            "City": "Zürich",
            "State": "ZH",
            "PinCode": "8000",
            "ContactNumber": "000",
        }
        if address
        else None,
        "InvoiceLineItems": None
        if lines is None
        else [
            {"ItemCode": c, "ItemDescription": "thing", "ItemPrice": v, "ItemQty": 1, "TotalValue": v}
            for c, v in lines
        ],
    }


def _frame(spark, rows):
    return spark.createDataFrame(rows, schemas.INVOICE)


def test_flatten_counts_lines_and_keeps_nulls(spark):
    rows = [
        _invoice("1", "c1", "PRIME", [("a", 10.0), ("b", 20.0)]),
        _invoice("2", "c2", "NONPRIME", [("c", 5.0)], address=False),
        _invoice("3", "c3", "PRIME", None),
        _invoice("4", "c4", "PRIME", []),
        _invoice("1", "c1", "PRIME", [("a", 10.0), ("b", 20.0)]),  # re-delivered copy
    ]
    lines = retail.flatten_invoices(_frame(spark, rows))
    assert lines.columns == list(schemas.field_names(schemas.FLAT_LINE))
    got = lines.collect()
    assert len(got) == 5
    takeaway = [r for r in got if r.InvoiceNumber == "2"][0]
    assert takeaway.City is None and takeaway.PinCode is None and takeaway.TotalValue == 5.0
    assert {r.City for r in got if r.InvoiceNumber == "1"} == {"Zürich"}


def test_rewards_truncate_per_line_and_group_by_card(spark):
    rows = [
        _invoice("1", "c1", "PRIME", [("a", 9.9), ("b", 9.9)]),
        _invoice("2", "c1", "PRIME", [("c", 4.0)]),
        _invoice("3", None, "PRIME", [("d", 7.0)]),
        _invoice("4", "c2", "prime", [("e", 100.0)]),
        _invoice("5", "c3", "PRIME ", [("f", 100.0)]),
        _invoice("6", "c4", None, [("g", 100.0)]),
    ]
    lines = retail.flatten_invoices(_frame(spark, rows), extra=["CustomerCardNo"])
    got = {r.CustomerCardNo: r for r in retail.customer_rewards(lines).collect()}
    assert set(got) == {"c1", None}
    # 9.9 * 0.2 = 1.98 -> 1 per line; 4.0 * 0.2 = 0.8 -> 0
    assert got["c1"].AggregatedRewards == 2
    assert abs(got["c1"].TotalPurchase - 23.8) < 1e-9
    assert got[None].AggregatedRewards == 1


def test_loyalty_points_every_invoice(spark):
    rows = [_invoice("1", None, "NONPRIME", [("a", 10.0)]), _invoice("2", "c", "PRIME", [("b", 5.5)])]
    got = {r.InvoiceNumber: r.EarnedLoyaltyPoints for r in retail.loyalty_points(_frame(spark, rows)).collect()}
    assert got == {"1": 10.0 * 0.2, "2": 5.5 * 0.2}


def test_envelope_round_trip_is_exact(spark):
    rows = [
        _invoice("1", "c1", "PRIME", [("a", 0.1), ("b", 1e-7)]),
        _invoice("2", None, None, None, address=False),
        _invoice(None, "c3", "PRIME", []),
    ]
    df = _frame(spark, rows)
    env = to_messages(df, "InvoiceNumber")
    assert [r.key for r in env.collect()] == ["1", "2", None]
    # Null fields are left out of the text.
    assert "DeliveryAddress" not in json.loads(env.collect()[1].value)
    back = from_messages(env, schemas.INVOICE)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_decode_tolerates_bad_messages(spark):
    # Made-up message values: one good, one truncated, one empty, one null,
    # one with an undeclared field and a wrongly-cased name.
    good = json.dumps({"InvoiceNumber": "9", "TotalAmount": 3.5, "TaxableAmount": 1})
    cut_in_lines = '{"InvoiceNumber": "8", "TotalAmount": 1.0, "InvoiceLineItems": [{"ItemCode": "1", "TotalValue": 21.'
    wrong_type = '{"InvoiceNumber": "7", "TotalAmount": "lots", "StoreID": "S7"}'
    values = [good, good[:10], "", None, '{"invoicenumber": "x", "StoreID": "S"}', cut_in_lines, wrong_type]
    env = spark.createDataFrame([(v,) for v in values], "value string").select(
        F.col("value").cast("binary").alias("value")
    )
    got = from_messages(env, schemas.INVOICE).select("InvoiceNumber", "TotalAmount", "StoreID").collect()
    assert [tuple(r) for r in got] == [
        ("9", 3.5, None),
        (None, None, None),
        (None, None, None),
        (None, None, None),
        (None, None, "S"),
        (None, None, None),
        ("7", None, "S7"),
    ]


def test_store_daily_sales_counts_copies_once(spark):
    day_ms = 86_400_000
    rows = [
        _invoice("1", "c1", "PRIME", [("a", 10.0)], created=day_ms * 20000 + 5),
        _invoice("1", "c1", "PRIME", [("a", 10.0)], created=day_ms * 20000 + 5),
        _invoice("2", "c1", "PRIME", [("a", 1.0)], created=day_ms * 20001 - 1),
        _invoice("3", "c1", "PRIME", [("a", 2.0)], created=day_ms * 20001),
    ]
    got = sorted(tuple(r) for r in retail.store_daily_sales(_frame(spark, rows)).collect())
    import datetime as dt

    d0 = dt.date(1970, 1, 1) + dt.timedelta(days=20000)
    assert got == [("S1", d0, 2, 11.0, 2), ("S1", d0 + dt.timedelta(days=1), 1, 2.0, 1)]


def test_distinct_cards_estimate_within_five_percent(spark):
    rows = [(f"S{i % 3}", 1_700_000_000_000, f"card-{i % 1500}") for i in range(9000)]
    rows += [("S9", 1_700_000_000_000, None)]
    df = spark.createDataFrame(rows, "StoreID string, CreatedTime bigint, CustomerCardNo string")
    got = {r.StoreID: r.cards for r in retail.store_daily_distinct_cards(df).collect()}
    assert got["S9"] == 0
    for store in ("S0", "S1", "S2"):
        assert abs(got[store] - 500) <= 25


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(cuts=st.lists(st.floats(min_value=0.0, max_value=0.999), min_size=5, max_size=20))
def test_any_truncation_decodes_to_all_nulls(spark, cuts):
    whole = json.dumps(
        _invoice("5", "c5", "PRIME", [("a", 10.25), ("b", 3.0)], total=13.25), ensure_ascii=False
    )
    values = [whole] + [whole[: int(c * len(whole))] for c in cuts]
    env = spark.createDataFrame([(v,) for v in values], "value string")
    rows = from_messages(env, schemas.INVOICE).collect()
    assert rows[0].InvoiceNumber == "5" and len(rows[0].InvoiceLineItems) == 2
    for r in rows[1:]:
        assert all(v is None for v in r)


def test_time_conversions_never_fail(spark):
    import datetime as dt

    from ripplet.functions.time import timestamp_from_millis, utc_date_from_millis

    df = spark.createDataFrame([(0,), (86_400_000 * 2 - 1,), (None,), (9_000_000_000_000_000_000,)], "ms bigint")
    got = [tuple(r) for r in df.select(utc_date_from_millis("ms"), timestamp_from_millis("ms")).collect()]
    assert got[0] == (dt.date(1970, 1, 1), dt.datetime(1970, 1, 1))
    assert got[1][0] == dt.date(1970, 1, 2)
    assert got[2] == (None, None) and got[3] == (None, None)
