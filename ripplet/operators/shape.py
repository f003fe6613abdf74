"""Generic shaping: nested projection, struct expansion, column reshaping,
array unnesting and mapping rows to declared record types."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project(df: DataFrame, *paths: str) -> DataFrame:
    """Select dotted paths under their leaf names.

    ``project(df, "a.b.c")`` gives a column ``c``; a null parent gives a null
    leaf.  Only the selected leaves are read from columnar sources.
    """
    return df.select(*[F.col(p).alias(p.rsplit(".", 1)[-1]) for p in paths])


def expand(df: DataFrame, col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Lift every field of struct ``col`` to the top level, keeping ``keep``."""
    return df.select(*keep, f"{col}.*")


def reshape(
    df: DataFrame,
    derive: Mapping[str, Column] | None = None,
    rename: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add or replace columns, then rename, then drop."""
    out = df
    if derive:
        out = out.withColumns(dict(derive))
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    if drop:
        out = out.drop(*drop)
    return out


def unnest(
    df: DataFrame,
    array: str,
    keep: Sequence[str | Column] = (),
    alias: str | None = None,
) -> DataFrame:
    """One row per array element; a null or empty array gives no row.

    An array of structs is expanded into the struct's fields (``inline``);
    other arrays give one column named ``alias`` (default: the array's name).
    """
    element = df.schema[array].dataType
    if not isinstance(element, T.ArrayType):
        raise TypeError(f"{array} is not an array column")
    if isinstance(element.elementType, T.StructType):
        return df.select(*keep, F.inline(array))
    return df.select(*keep, F.explode(array).alias(alias or array))


def map_records(
    df: DataFrame,
    fields: Mapping[str, Column],
    schema: str | T.StructType,
) -> DataFrame:
    """Map each row to a declared record type.

    ``fields`` gives an expression per record field (nested fields are built
    with ``F.struct``); the result is cast to ``schema`` by name, so a missing
    or misspelt field fails at analysis instead of yielding silent nulls.
    """
    st = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    missing = [f.name for f in st.fields if f.name not in fields]
    if missing:
        raise ValueError(f"no expression for record fields {missing}")
    return df.select(*[fields[f.name].alias(f.name) for f in st.fields]).to(st)
