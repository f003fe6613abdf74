"""Streaming sinks with checkpointed, replay-safe delivery.

* :func:`write_files`   appends rows as files (JSON, Parquet, ...);
* :func:`write_topic`   publishes an envelope to a message-bus topic;
* :func:`write_batches` hands each micro-batch, cached once, to several writers;
* :func:`write_versions` keeps each key's current row: update output as one
  folder per batch, so that a replayed batch changes nothing, and complete
  output as whole versions that readers see only when they are finished.  Batches take
  turns in a fixed number of folders, also over restarts;
* :func:`register_result_table` exposes such output as a named SQL view.

Result tables live in files on shared storage, never in driver memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ripplet.streaming.run import with_trigger

BATCH_COLUMN = "batch_id"


def write_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "json",
    trigger: str | None = None,
    mode: str = "append",
    name: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to files.  The file sink's log makes output exactly
    once across restarts from ``checkpoint``."""
    writer = (
        df.writeStream.format(fmt)
        .outputMode(mode)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()


def write_topic(
    df: DataFrame,
    servers: str,
    topic: str,
    checkpoint: str,
    mode: str = "append",
    trigger: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Publish an envelope ``(key, value)`` to a topic (at-least-once).
    Needs the ``spark-sql-kafka`` package."""
    writer = (
        df.writeStream.format("kafka")
        .outputMode(mode)
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()


BatchWriter = Callable[[DataFrame, int], None]


def write_batches(
    df: DataFrame,
    writers: Sequence[BatchWriter],
    checkpoint: str,
    mode: str = "append",
    trigger: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Give each micro-batch to several batch writers.

    The batch is cached once so the writers do not recompute it, and always
    released afterwards, also when a writer fails.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for write in writers:
                write(batch, batch_id)
        finally:
            batch.unpersist()

    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()


def batch_folder_writer(path: str, fmt: str = "parquet") -> BatchWriter:
    """A batch writer that overwrites ``<path>/batch_id=<id>``.

    Replaying a batch after a failure rewrites the same folder, so the
    result is the same as one clean run.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/{BATCH_COLUMN}={batch_id}")

    return write


SLOT = "slot"
# Sub-folders with the compacted copies of a result, and with a mark for each finished
# one.  Spark skips names that start with an underscore when it lists a folder.
COMPACTED = "_compacted"
FINISHED = "_finished"
# The slot of the empty result that a table starts with.  It sorts first, so Spark takes
# the schema from its file, which no batch replaces.
SEED = "0"
# Complete results kept for readers that are still busy with them, and compacted copies.
VERSIONS_KEPT = 10
COPIES_KEPT = 3
# Most batches that can follow a compacted copy before the next one.
MOST_BATCHES = 10_000


def file_system(spark: SparkSession, path: str):
    """Spark's file system for ``path``, and the path as its own type."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def _take_turn(rows: DataFrame, path: str, batch_id: int, turn: str) -> None:
    """Write ``<path>/slot=<turn>/batch_id=<id>`` in place of what the slot held."""
    numbered = rows.withColumn(BATCH_COLUMN, F.lit(batch_id))
    numbered.write.mode("overwrite").partitionBy(BATCH_COLUMN).parquet(f"{path}/{SLOT}={turn}")


def write_whole(rows: DataFrame, path: str, batch_id: int, turn: str) -> None:
    """Write a result that counts once it is finished.  One that is finished already, by a
    batch that is now repeated, stays as it is for its readers."""
    spark = rows.sparkSession
    marks = f"{path}/{FINISHED}"
    fs, mark = file_system(spark, f"{marks}/{SLOT}={turn}/{BATCH_COLUMN}={batch_id}")
    if not fs.exists(mark):
        _take_turn(rows, path, batch_id, turn)
        _take_turn(spark.range(0, 1, 1, 1), marks, batch_id, turn)


def newest_whole(spark: SparkSession, path: str, before: float = float("inf")) -> int | None:
    """The batch of the newest finished result under ``path``, if there is one."""
    fs, marks = file_system(spark, f"{path}/{FINISHED}/*/{BATCH_COLUMN}=*")
    names = [f.getPath().getName() for f in fs.globStatus(marks) or []]
    return max((n for n in (int(name.split("=")[1]) for name in names) if n < before), default=None)


def _create_empty(df: DataFrame, path: str, mode: str) -> None:
    """Write an empty result (batch -1) with the stream's schema, unless there is a result
    already, so readers and SQL views work before the first micro-batch lands."""
    spark = df.sparkSession
    empty = spark.createDataFrame([], df.schema)
    empty.write.mode("ignore").parquet(f"{path}/{SLOT}={SEED}/{BATCH_COLUMN}=-1")
    whole = path if mode == "complete" else f"{path}/{COMPACTED}"
    if whole != path:
        empty.write.mode("ignore").parquet(f"{whole}/{SLOT}={SEED}/{BATCH_COLUMN}=-1")
    spark.range(0, 1, 1, 1).write.mode("ignore").parquet(f"{whole}/{FINISHED}/{SLOT}={SEED}/{BATCH_COLUMN}=-1")


def write_versions(
    df: DataFrame,
    path: str,
    checkpoint: str,
    mode: str = "update",
    trigger: str | None = None,
    name: str | None = None,
    keys: Sequence[str] | None = None,
    compact_every: int = 100,
    versions_kept: int = VERSIONS_KEPT,
) -> StreamingQuery:
    """Store update- or complete-mode output for readers.

    Update output is kept as one folder per micro-batch.  With ``keys``,
    every ``compact_every`` batches the current rows are also written to
    ``<path>/_compacted``, so a reader combines one compacted copy
    with at most ``compact_every`` batch folders however long the stream
    runs.  A batch takes the folder of one that a copy has long superseded, also after a
    restart, so there are at most twice ``compact_every`` of them.

    Complete output is the whole result every batch.  Readers take the newest that is
    finished, and the latest ``versions_kept`` stay for readers that have already started:
    raise it for reads that take longer than so many batches.
    """
    _create_empty(df, path, mode)
    spark = df.sparkSession
    if mode == "complete":
        whole = lambda batch, batch_id: write_whole(batch, path, batch_id, f"{versions_kept}-{batch_id % versions_kept}")
        return write_batches(df, [whole], checkpoint, mode, trigger, name)
    if not keys:
        return write_batches(df, [batch_folder_writer(path)], checkpoint, mode, trigger, name)
    current = lambda upto: read_current(spark, path, keys, upto=upto, compacting=True)
    return write_batches(df, [compacting_writer(path, current, compact_every)], checkpoint, mode, trigger, name)


def compacting_writer(path: str, current: Callable[[int], DataFrame], every: int) -> BatchWriter:
    """A batch writer that stores ``current(batch_id)`` as a compacted copy every ``every``
    batches, and lets batches take turns in twice as many folders.

    The number of folders is part of their names, so that a run with another setting does
    not take one that is still needed."""
    if every > MOST_BATCHES:
        raise ValueError(f"a compacted copy is needed every {MOST_BATCHES} batches at least")

    def write(batch: DataFrame, batch_id: int) -> None:
        _take_turn(batch, path, batch_id, f"{2 * every}-{batch_id % (2 * every)}")
        if batch_id > 0 and batch_id % every == 0:
            turn = f"{every}-{batch_id // every % COPIES_KEPT}"
            write_whole(current(batch_id), f"{path}/{COMPACTED}", batch_id, turn)

    return write


def latest_compacted(spark: SparkSession, path: str, upto: int | None, strict: bool = False):
    """The newest compacted copy at or before ``upto`` (before it, when
    ``strict``) as (rows, its batch).  Compaction reads strictly older
    copies, so a replayed batch never reads the folder it rewrites."""
    copies = f"{path}/{COMPACTED}"
    before = float("inf") if upto is None else upto if strict else upto + 1
    newest = newest_whole(spark, copies, before)
    if newest is None:
        return None, None
    return spark.read.parquet(copies).where(F.col(BATCH_COLUMN) == newest).drop(SLOT, BATCH_COLUMN), newest


def read_current(
    spark: SparkSession,
    path: str,
    keys: Sequence[str] | None,
    schema=None,
    upto: int | None = None,
    compacting: bool = False,
) -> DataFrame:
    """Current rows of a versioned result written by :func:`write_versions`.

    With ``keys`` (update output), each key's row from its latest batch,
    starting from the newest compacted copy; the choice is a ``max_by``
    aggregate, partial per task, so no key's history is gathered in one
    place.  Complete output gives the rows of the newest finished version, which
    already hold one row per key.  ``upto`` reads update output
    as it stood after that batch.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    whole = newest_whole(spark, path)
    versions = reader.parquet(path)
    data_cols = [c for c in versions.columns if c not in (SLOT, BATCH_COLUMN)]
    if whole is not None:
        return versions.where(F.col(BATCH_COLUMN) == whole).select(*data_cols)
    if upto is not None:
        versions = versions.where(F.col(BATCH_COLUMN) <= upto)
    versions = versions.select(*data_cols, BATCH_COLUMN)
    if keys:
        base, since = latest_compacted(spark, path, upto, strict=compacting)
        if base is not None:
            versions = versions.where(F.col(BATCH_COLUMN) > since).unionByName(
                base.select(*data_cols).withColumn(
                    BATCH_COLUMN, F.lit(since).cast(versions.schema[BATCH_COLUMN].dataType)
                )
            )
        values = [c for c in data_cols if c not in keys]
        latest = versions.groupBy(*keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("__row")
        )
        return latest.select(*keys, "__row.*").select(*data_cols)
    last = versions.agg(F.max(BATCH_COLUMN).alias("__last"))
    return versions.join(F.broadcast(last), F.col(BATCH_COLUMN) == F.col("__last")).select(
        *data_cols
    )


def register_result_table(
    spark: SparkSession, name: str, path: str, keys: Sequence[str] | None
) -> DataFrame:
    """Register the current rows under ``path`` as the temp view ``name``.

    The view is SQL text over the folder, so every query of it lists the
    folder again and sees the batches written so far while the stream runs.
    It picks rows as :func:`read_current` does, with the stored schema.
    """
    stored = spark.read.parquet(path).columns
    cols = [c for c in stored if c not in (SLOT, BATCH_COLUMN)]
    q = lambda c: f"`{c}`"
    listed = ", ".join(map(q, cols))
    source = f"parquet.`{path}`"
    # The marks are listed first, so each result they name is there when the results are.
    # Spark reads only the folders that a join with so few rows finds, and not those that
    # batches are replacing; it looks for a filter on the side with few rows to do so.
    # An old mark that is replaced meanwhile is not missed.
    newest = "SELECT max({0}) AS u FROM parquet.`{1}/{2}` WITH ('ignoreMissingFiles' = 'true') WHERE {0} >= -1"
    if newest_whole(spark, path) is not None:
        marked = newest.format(BATCH_COLUMN, path, FINISHED)
        text = f"SELECT {listed} FROM ({marked}) m JOIN {source} ON {BATCH_COLUMN} = u"
    elif not keys:
        text = (
            f"WITH v AS (SELECT * FROM {source}) "
            f"SELECT {listed} FROM v "
            f"WHERE {BATCH_COLUMN} = (SELECT max({BATCH_COLUMN}) FROM v)"
        )
    else:
        values = [c for c in cols if c not in keys]
        copies = f"{path}/{COMPACTED}"
        text = (
            f"WITH m AS ({newest.format(BATCH_COLUMN, copies, FINISHED)}), "
            f"b AS (SELECT explode(sequence(u + 1, u + {MOST_BATCHES})) AS n FROM m), "
            f"v AS (SELECT {listed}, {BATCH_COLUMN} FROM b JOIN {source} ON {BATCH_COLUMN} = n "
            f"UNION ALL SELECT {listed}, {BATCH_COLUMN} FROM m JOIN parquet.`{copies}` ON {BATCH_COLUMN} = u) "
            f"SELECT {', '.join(q(c) if c in keys else f'r.{q(c)}' for c in cols)} FROM ("
            f"SELECT {', '.join(map(q, keys))}, "
            f"max_by(struct({', '.join(map(q, values))}), {BATCH_COLUMN}) AS r "
            f"FROM v GROUP BY {', '.join(map(q, keys))})"
        )
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {text}")
    return spark.table(name).select(*cols)
