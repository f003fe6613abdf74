"""Published messages: keys, JSON values and exact round trips on the tables."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ripplet import schemas
from ripplet.functions.messages import from_messages
from ripplet.plans import retail
from ripplet.plans.reference_sql import load, over_decoded_invoices
from ripplet.sources.files import read_table
from support import diff_rows, duck, duck_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = data_root / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} tables")
    return str(path)


def test_published_notifications(spark, folder):
    out = retail.loyalty_points_publish(spark, folder)
    assert out.columns == ["key", "value", *retail.NOTIFICATION_FIELDS]
    rows = out.collect()
    for r in rows:
        assert r.key == r.InvoiceNumber
        if r.value is not None:
            body = json.loads(r.value)
            assert list(body) == [f for f in retail.NOTIFICATION_FIELDS if body.get(f) is not None]
    _, want = duck_rows(duck(folder), over_decoded_invoices("loyalty_points"))
    assert diff_rows(spark_rows(out.select(*retail.NOTIFICATION_FIELDS)), want) is None


def test_envelope_reads_back_exactly(spark, folder):
    invoices = read_table(spark, folder, "invoices")
    env = retail.invoice_envelope_encode(spark, folder)
    assert env.columns == ["key", "value"]
    back = from_messages(env, schemas.INVOICE, keep=["key"])
    mismatched = back.where(~F.col("key").eqNullSafe(F.col("InvoiceNumber"))).count()
    assert mismatched == 0
    assert diff_rows(spark_rows(back.drop("key")), spark_rows(invoices)) is None


def test_short_loyalty_messages(spark, folder):
    out = retail.loyalty_message_fields(spark, folder)
    assert out.columns == ["key", "value", "CustomerCardNo", "TotalAmount", "EarnedLoyaltyPoints"]
    for r in out.limit(500).collect():
        assert "InvoiceNumber" not in json.loads(r.value)
    _, want = duck_rows(duck(folder), load("loyalty_points"))
    got = spark_rows(out.select("key", "CustomerCardNo", "TotalAmount", "EarnedLoyaltyPoints"))
    assert diff_rows(got, want) is None


def test_malformed_messages_are_null_as_a_whole(spark):
    good = '{"InvoiceNumber": "1", "CreatedTime": 5}'
    broken = [good + " x", good + "}", good + good, f"{good}, {good}", good[:-1], good.replace('"', "'"), "", "7", None]
    broken += [f"{good},null] trailing", f"{good}]", f'{good},{{"x":1}}] x']
    values = [good, f" {good} ", good.replace("5", '"five"'), *broken]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    got = from_messages(rows, "InvoiceNumber string, CreatedTime bigint", keep=["i"]).collect()
    assert {r.i: (r.InvoiceNumber, r.CreatedTime) for r in got} == {
        0: ("1", 5), 1: ("1", 5), 2: ("1", None), **{i: (None, None) for i in range(3, len(values))}
    }
