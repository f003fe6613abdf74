"""Message envelopes: decoding and encoding the ``key``/``value`` payload of a
message-bus record.

An envelope is any DataFrame with a binary or string ``key`` and ``value``
column, whether it came from a topic, a folder of message files or a table.
Decoding and encoding are Spark's own JSON expressions; the binary-record
(Avro) form needs the ``spark-avro`` package on the classpath.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Field that marks the end of a decoded array.  It is random, so no message can hold it.
_END = uuid.uuid4().hex


def _struct(schema: str | T.StructType) -> T.StructType:
    return T.StructType.fromDDL(schema) if isinstance(schema, str) else schema


def decode_json(
    df: DataFrame,
    col: str,
    schema: str | T.StructType,
    keep: Sequence[str | Column] = (),
    readable: str | None = None,
) -> DataFrame:
    """Decode UTF-8 JSON text or bytes in ``col`` into top-level columns,
    after the ``keep`` columns.

    Field names match case-sensitively, undeclared fields are ignored, a
    missing field is null, and a value of the wrong type is null.  A null,
    empty, truncated or otherwise malformed document gives null in every
    decoded column, and so does text that holds more than one document.  Each
    document is parsed once, as the first element of an array that ends in a
    marker: the parser rejects an array as a whole, where it would keep the fields
    that it read before a break in a single record.  A value that closes the array
    itself hides the marker and is rejected too.  ``readable`` names a column
    that tells whether the value was one complete JSON object.
    """
    st = _struct(schema)
    text = F.col(col).cast("string")
    kept = [F.col(k) if isinstance(k, str) else k for k in keep]
    parsed = df.select(
        *kept,
        F.from_json(
            F.concat(F.lit("["), text, F.lit(f',{{"{_END}":1}}]')),
            T.ArrayType(T.StructType([*st.fields, T.StructField(_END, T.IntegerType())])),
            {"allowSingleQuotes": "false"},
        ).alias("__parsed"),
    )
    alone = (F.size("__parsed") == 2) & F.get("__parsed", F.lit(1))[_END].isNotNull()
    one = F.when(alone, F.get("__parsed", F.lit(0)))
    names = [c for c in parsed.columns if c != "__parsed"]
    flag = [one.isNotNull().alias(readable)] if readable else []
    return parsed.select(*names, *flag, *[one[f.name].alias(f.name) for f in st.fields])


def encode_json(*cols: Column | str) -> Column:
    """Serialise columns as one JSON object; null fields are left out."""
    return F.to_json(F.struct(*cols))


def from_messages(
    df: DataFrame,
    schema: str | T.StructType,
    key_as: str | None = None,
    keep: Sequence[str] = (),
    value: str = "value",
    fmt: str = "json",
) -> DataFrame:
    """Decode an envelope's ``value`` into top-level columns.

    ``key_as`` keeps the message key as text under that name; ``keep`` carries
    envelope columns such as ``partition`` and ``offset`` in front.  Every
    message gives one row, even when its value cannot be decoded.
    """
    front: list[str | Column] = list(keep)
    if key_as:
        front.append(F.col("key").cast("string").alias(key_as))
    if fmt == "json":
        return decode_json(df, value, schema, front)
    if fmt == "avro":
        decoded = avro_decode(F.col(value), _avro_schema(schema))
        return df.select(*front, decoded.alias("__msg")).select(
            *[c for c in df.select(*front).columns], "__msg.*"
        )
    raise ValueError(f"unknown message format {fmt!r}")


def to_messages(
    df: DataFrame,
    key: str | Column | None,
    fields: Iterable[str] | None = None,
    fmt: str = "json",
    schema: str | T.StructType | None = None,
) -> DataFrame:
    """Pack rows into an envelope ``(key, value)``.

    ``key`` names the column (or expression) that becomes the message key, as
    text.  ``fields`` restricts the value to those columns, in that order;
    by default the whole row is serialised, key field included.  ``fmt`` is
    ``json`` (text value) or ``avro`` (one bare binary record per row).
    """
    names = list(fields) if fields is not None else df.columns
    key_col = (
        F.lit(None).cast("string")
        if key is None
        else (F.col(key) if isinstance(key, str) else key).cast("string")
    )
    if fmt == "json":
        value = encode_json(*names)
    elif fmt == "avro":
        value = avro_encode(F.struct(*names), _avro_schema(schema) if schema else None)
    else:
        raise ValueError(f"unknown message format {fmt!r}")
    return df.select(key_col.alias("key"), value.alias("value"))


def _avro_functions():
    try:
        from pyspark.sql.avro import functions as avro
    except ImportError as exc:  # pragma: no cover - depends on the installation
        raise RuntimeError("Avro support needs the spark-avro package") from exc
    return avro


def avro_encode(col: Column, schema_json: str | None = None) -> Column:
    """Encode a struct as one bare Avro record (needs ``spark-avro``)."""
    avro = _avro_functions()
    return avro.to_avro(col, schema_json) if schema_json else avro.to_avro(col)


def avro_decode(col: Column, schema_json: str) -> Column:
    """Decode one bare Avro record with the writer's schema (needs ``spark-avro``)."""
    return _avro_functions().from_avro(col, schema_json, {"mode": "PERMISSIVE"})


_AVRO_TYPES = {
    "string": "string",
    "bigint": "long",
    "long": "long",
    "int": "int",
    "integer": "int",
    "double": "double",
    "float": "float",
    "boolean": "boolean",
}


def _avro_schema(schema: str | T.StructType | None, name: str = "record") -> str:
    """Avro record schema, every field a union with null, for a flat schema."""
    import json

    if schema is None:
        raise ValueError("an Avro record needs a schema")
    st = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = []
    for f in st.fields:
        avro_type = _AVRO_TYPES.get(f.dataType.simpleString())
        if avro_type is None:
            raise ValueError(f"field {f.name}: {f.dataType} has no flat Avro type")
        fields.append({"name": f.name, "type": ["null", avro_type], "default": None})
    return json.dumps({"type": "record", "name": name, "fields": fields})


def avro_available(spark) -> bool:
    """Whether the session can run Avro expressions."""
    try:
        spark.range(1).select(
            avro_encode(F.struct(F.lit(1).alias("a")))
        ).collect()
        return True
    except Exception:
        return False
