"""Shared test helpers: Spark and DuckDB sessions over the test tables, and
row-multiset comparison with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

TABLES = (
    "invoices invoice_messages trade_messages sensor_lines users logins impressions "
    "ad_clicks weather_events survey_responses text_lines "
    "impression_messages click_messages"
).split()


def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 tables (no default)."""
    return Path(os.environ["TEST_DATA_DIR"])


def duck(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """DuckDB with every test table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):  # lists, tuples and Spark rows
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).decode("utf-8", "replace")
    return v


def _key(v):
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{v:.4e}")
    if isinstance(v, tuple):
        return (2, tuple(_key(x) for x in v))
    if v is None:
        return (0, "")
    return (3, type(v).__name__, str(v))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return [_norm(tuple(r)) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [_norm(r) for r in rel.fetchall()]


def diff_rows(got: list[tuple], want: list[tuple], limit: int = 5) -> str | None:
    """None when the multisets match; else a short description."""
    if len(got) != len(want):
        extra = _sample_difference(got, want, limit)
        return f"row count {len(got)} != {len(want)}; {extra}"
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b)]
    if bad:
        return f"{len(bad)} rows differ, e.g. {bad[:limit]}"
    return None


def _sample_difference(got, want, limit):
    gk = {}
    for r in got:
        gk[_key(r)] = gk.get(_key(r), 0) + 1
    wk = {}
    for r in want:
        wk[_key(r)] = wk.get(_key(r), 0) + 1
    only_g = [k for k in gk if gk[k] > wk.get(k, 0)][:limit]
    only_w = [k for k in wk if wk[k] > gk.get(k, 0)][:limit]
    return f"only in spark: {only_g}; only expected: {only_w}"


def assert_same(df, con, sql: str) -> None:
    cols, want = duck_rows(con, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    problem = diff_rows(spark_rows(df), want)
    assert problem is None, problem
