"""File sources: Parquet tables, CSV exports, JSON file streams, text-line
streams and keyed producer lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ripplet.functions.text import split_key
from ripplet.session import table_path


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """Run a batch read, or give None when its path does not exist yet (a
    sink folder before its first batch).  Other errors are raised."""
    try:
        return read()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: T.StructType | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they appear.

    The table is ``<data_dir>/<name>.parquet``: a folder of part files (the
    usual layout, streamed as a folder) or a single file (the folder is
    watched for files of that name).  Each new file is read once, and a
    checkpointed query never reads it again.  The schema is taken from the
    current files unless given.
    """
    path = table_path(data_dir, name)
    current = spark.read.parquet(path)
    if schema is None:
        schema = current.schema
    files = current.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, schema: T.StructType | str, max_files: int | None = None
) -> DataFrame:
    """Stream a folder of Parquet files with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def stream_json(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None,
    max_files: int | None = 1,
) -> DataFrame:
    """Stream new JSON-lines files from a folder, ``max_files`` per micro-batch.

    Declare the schema: inference (``schema=None``) reads the files present
    now, sorts fields by name and widens integers to ``bigint``, and cannot
    change once the query has started.
    """
    if schema is None:
        schema = spark.read.json(path).schema
    reader = spark.readStream.schema(schema).option("mode", "PERMISSIVE")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.json(path)


def stream_lines(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Unbounded text lines, one ``value`` column, from files in a folder."""
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.text(path)


def stream_messages(
    spark: SparkSession, path: str, key_sep: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Text lines as a message envelope ``(key, value)`` of binary columns.

    With ``key_sep``, the key is the text before the first separator; lines
    without one get a null key.  Without it, every key is null.
    """
    lines = stream_lines(spark, path, max_files)
    if key_sep is None:
        return lines.select(
            F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value")
        )
    key, value = split_key("value", key_sep)
    return lines.select(key.cast("binary").alias("key"), value.cast("binary").alias("value"))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a CSV export with a header row.

    Fields are quoted when needed and quotes are doubled (RFC 4180), so text
    holding commas, quotes or line breaks reads back as one field.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("lineSep", "\n")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV with a header, typed by ``schema`` or by inference.

    The text ``NA`` stays a string.  ``multiline`` reads quoted records that
    span several lines whole (each file is then read by one task, so write
    exports as many files).
    """
    reader = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
    )
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_dimension(spark: SparkSession, fmt: str, **options: str) -> DataFrame:
    """Read the current rows of a keyed table from any batch source
    (``parquet`` with ``path``, ``jdbc`` with ``url`` and ``dbtable``, ...)."""
    return spark.read.format(fmt).options(**options).load()
