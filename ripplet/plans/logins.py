"""Login jobs: enrichment from the users table and keyed upserts into it.

The users table is kept as a seed table plus one folder of updates per
micro-batch.  Each batch reduces its logins to the latest time per user
before writing, and the current table is the seed with every user's time
raised to the latest update (see :func:`current_users`).  Replaying a batch
rewrites its own folder, so a restart cannot change the result, and a late
or repeated login can never move a time backwards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ripplet import schemas
from ripplet.operators import joins, retention
from ripplet.session import run_dir
from ripplet.sources.files import read_if_present, read_table, stream_table
from ripplet.streaming.run import drain
from ripplet.streaming.sinks import (
    BATCH_COLUMN,
    batch_folder_writer,
    compacting_writer,
    latest_compacted,
    write_batches,
)

UPDATE = "login_id string, last_login timestamp"


def login_user_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each login of a known user with the user's name and the login time."""
    logins = joins.parse_logins(read_table(spark, data_dir, "logins"))
    return joins.enrich(logins, read_table(spark, data_dir, "users"))


def latest_updates(
    spark: SparkSession, updates: str, upto: int | None = None, compacting: bool = False
) -> DataFrame | None:
    """Every stored update, as ``(login_id, last_login)`` rows: the newest
    compacted copy plus the batch folders written after it (up to batch
    ``upto``).  None before the first batch."""
    base, since = latest_compacted(spark, updates, upto, strict=compacting)
    changes = read_if_present(
        lambda: spark.read.schema(UPDATE + ", batch_id bigint").parquet(updates)
    )
    if changes is not None:
        if since is not None:
            changes = changes.where(F.col(BATCH_COLUMN) > since)
        if upto is not None:
            changes = changes.where(F.col(BATCH_COLUMN) <= upto)
        changes = changes.select("login_id", "last_login")
    if base is not None:
        base = base.select("login_id", "last_login")
        return base if changes is None else base.unionByName(changes)
    return changes


def current_users(
    spark: SparkSession, seed: DataFrame, updates: str, upto: int | None = None
) -> DataFrame:
    """The keyed users table: ``seed`` with each user's latest stored login
    time applied (optionally as it stood after batch ``upto``).  Pass a fresh
    read of the seed table to see users added to it since."""
    table = seed.select("login_id", "user_name", "last_login")
    changes = latest_updates(spark, updates, upto)
    return table if changes is None else joins.apply_latest(table, changes)


def run_login_upsert(
    spark: SparkSession,
    logins: DataFrame,
    users: Callable[[], DataFrame],
    updates: str,
    checkpoint: str,
    trigger: str | None = "1 minute",
    enriched: str | None = None,
    compact_every: int = 100,
) -> StreamingQuery:
    """Stream logins, enrich each micro-batch from a fresh read of ``users()``
    and upsert the latest login time per user into ``updates``.

    ``enriched`` also stores each batch's enriched logins.  The batch is
    cached while its writers run and released afterwards.  Every
    ``compact_every`` batches the stored updates are reduced to one row per
    user in ``<updates>/_compacted``, so reads combine one compacted copy with a
    bounded number of update folders, also over many restarts.
    """

    def enrich_batch(batch: DataFrame) -> DataFrame:
        return joins.enrich(joins.parse_logins(batch), users())

    reduced = lambda upto: joins.latest_per_key(latest_updates(spark, updates, upto, compacting=True))
    store = compacting_writer(updates, reduced, compact_every)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store(joins.latest_known_logins(joins.parse_logins(batch), users()), batch_id)

    writers = [upsert]
    if enriched:
        keep_enriched = batch_folder_writer(enriched)
        writers.append(lambda batch, batch_id: keep_enriched(enrich_batch(batch), batch_id))
    return write_batches(logins, writers, checkpoint, "append", trigger)


def login_enrich_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream logins, enrich them from the users table, and write each user's
    latest login time back into that keyed table.  Production trigger: one
    minute."""
    base = run_dir(spark, "login_enrich_upsert")
    updates = f"{base}/updates"

    def users() -> DataFrame:
        return read_table(spark, data_dir, "users")

    logins = stream_table(spark, data_dir, "logins")
    drain(run_login_upsert(spark, logins, users, updates, f"{base}/checkpoint", None))
    return current_users(spark, users(), updates)


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """Enriched logins stored by :func:`run_login_upsert`."""
    return spark.read.schema(schemas.USER + ", batch_id bigint").parquet(path).select(
        "login_id", "user_name", "last_login"
    )


def login_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """What share of the users who first log in on a day come back on each later day."""
    logins = joins.parse_logins(read_table(spark, data_dir, "logins"))
    return retention.login_retention(logins, read_table(spark, data_dir, "users"))
