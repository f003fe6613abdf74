"""Starting, draining and supervising streaming queries."""

from __future__ import annotations

import contextlib
import time
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``trigger=None`` processes what is available now and stops (bounded
    runs, backfills and tests); otherwise a processing-time interval such as
    ``"1 minute"``."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def drain(query: StreamingQuery, timeout: float | None = None) -> StreamingQuery:
    """Wait until a bounded query has processed all its input and stopped.

    Raises the query's error if it failed.  With ``timeout`` (seconds), stops it
    and raises if it takes longer.
    """
    finished = query.awaitTermination(timeout)
    if timeout is not None and not finished:
        query.stop()
        raise TimeoutError(f"query {query.name or query.id} did not finish in {timeout}s")
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"query {query.name or query.id} failed: {err}")
    return query


def await_all(
    queries: Iterable[StreamingQuery], timeout: float | None = None
) -> list[StreamingQuery]:
    """Wait for every query; if one fails, or ``timeout`` seconds pass, stop the
    others and raise."""
    pending = list(queries)
    deadline = float("inf") if timeout is None else time.monotonic() + timeout
    while True:
        failed = [q for q in pending if not q.isActive and q.exception() is not None]
        if failed:
            for q in pending:
                if q.isActive:
                    q.stop()
            raise RuntimeError(
                f"query {failed[0].name or failed[0].id} failed: {failed[0].exception()}"
            )
        if all(not q.isActive for q in pending):
            return pending
        if time.monotonic() > deadline:
            for q in pending:
                if q.isActive:
                    q.stop()
            raise TimeoutError("queries did not finish in time")
        time.sleep(0.2)


def dropped_late_rows(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as late, over the
    progress reports the query still holds (the last 100 by default); use
    :class:`LateRowCounter` for an exact count over any number of batches."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.stateOperators:
            total += op.numRowsDroppedByWatermark or 0
    return total


class LateRowCounter(StreamingQueryListener):
    """Adds up, per query id, the rows dropped behind the watermark in every
    micro-batch, however many batches a query runs.  Register it with
    ``spark.streams.addListener`` before starting the queries."""

    def __init__(self) -> None:
        self.dropped: dict[str, int] = {}
        self.finished: set[str] = set()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        late = sum(op.numRowsDroppedByWatermark or 0 for op in progress.stateOperators)
        key = str(progress.id)
        self.dropped[key] = self.dropped.get(key, 0) + late

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.finished.add(str(event.id))

    def count(self, query: StreamingQuery, timeout: float = 30.0) -> int:
        """Rows dropped by ``query``; for a stopped query, waits until its
        termination event (which follows all of its progress events) has
        arrived."""
        deadline = time.monotonic() + timeout
        while (
            not query.isActive
            and str(query.id) not in self.finished
            and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        return self.dropped.get(str(query.id), 0)


def drain_counting_late(spark: SparkSession, start: Callable[[], StreamingQuery]) -> int:
    """Drain the query that ``start`` begins and return how many rows its stateful
    operators dropped behind the watermark, over all micro-batches."""
    counter = LateRowCounter()
    spark.streams.addListener(counter)
    try:
        return counter.count(drain(start()))
    finally:
        spark.streams.removeListener(counter)


@contextlib.contextmanager
def _setting(spark: SparkSession, key: str, value: str | None):
    """Start queries inside this block with a session setting; ``None`` leaves it as it is.

    A query copies the session settings when it starts, so the setting is restored
    right after."""
    if value is None:
        yield
        return
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


# Session setting that lets a query run a batch without new input, only to
# advance its watermark and evict state.
IDLE_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def idle_batches(spark: SparkSession, enabled: bool = True):
    """Start queries inside this block with idle (no-data) batches on or off.

    Turning idle batches off keeps a stopped and restarted query's watermark where an
    uninterrupted run would have it: the next run's first batch then drops exactly the
    rows an uninterrupted run would drop.  Append-mode output that waits for the
    watermark needs idle batches on.
    """
    return _setting(spark, IDLE_BATCHES, None if enabled else "false")


# Session setting that allows a stateful operator after another one.
OPERATOR_CHAINS = "spark.sql.streaming.statefulOperator.allowMultiple"


def newest_watermark(spark: SparkSession, enabled: bool = True):
    """Start queries inside this block that judge rows late by the newest watermark.

    By default Spark drops rows by the watermark of the batch before, so that rows
    which one stateful operator emits are not late for the next.  A query with a single
    such operator does not need that.
    """
    return _setting(spark, OPERATOR_CHAINS, "false" if enabled else None)


def fan_out(
    df: DataFrame,
    branches: Mapping[str, Callable[[DataFrame, str], StreamingQuery]],
    wait: bool = True,
    timeout: float | None = None,
) -> list[StreamingQuery]:
    """Start one query per branch over the same stream and supervise them.

    Each branch gets the stream and its query name, and starts its own sink
    with its own checkpoint.  If one cannot start, those already running are
    stopped.  Then waits for all of them (for bounded runs) and stops the rest
    if one fails; without ``wait``, returns the running queries.
    """
    queries = []
    try:
        for name, start in branches.items():
            queries.append(start(df, name))
    except Exception:
        for query in queries:
            query.stop()
        raise
    return await_all(queries, timeout) if wait else queries


# State store setting and the provider that keeps state off the JVM heap.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def state_store(spark: SparkSession, provider: str | None):
    """Start queries inside this block with the given state store provider
    (``"rocksdb"`` or a provider class; ``None`` keeps the session's).

    Large or unbounded state (a stream-stream join without a time bound,
    running counts over many keys) belongs in RocksDB, which keeps it on
    local disk and off the heap.  A query keeps the provider it first started
    with, so choose it before the first start of a checkpoint.
    """
    return _setting(spark, STATE_STORE, ROCKSDB_STATE if provider == "rocksdb" else provider)


# Session setting for whether RocksDB counts the rows that it keeps.
COUNT_STATE = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def uncounted_state(spark: SparkSession, enabled: bool = True):
    """Start queries inside this block with RocksDB state whose rows are not counted.

    To keep count, RocksDB looks up every key before it writes it.  Without that, progress
    reports give no total of state rows; updated and late rows are still counted.
    """
    return _setting(spark, COUNT_STATE, "false" if enabled else None)


# Session settings for the state of a join: RocksDB saves what a batch changed instead of
# whole files, and one store per partition holds both sides instead of four stores.
SAVE_CHANGES = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
JOIN_STATE_FORMAT = "spark.sql.streaming.join.stateFormatVersion"
PARTITIONS = "spark.sql.shuffle.partitions"


@contextlib.contextmanager
def growing_join_state(spark: SparkSession, partitions: int | None):
    """Start queries inside this block with join state for many batches, each of which adds
    little to all that is kept; ``None`` leaves the session's settings.

    Every batch saves every state partition, so choose ``partitions`` by the rows that
    the join will keep and not by the tables that other jobs shuffle.  A query keeps the
    number it first started with.
    """
    if partitions is None:
        yield
        return
    with (
        state_store(spark, "rocksdb"),
        _setting(spark, SAVE_CHANGES, "true"),
        _setting(spark, JOIN_STATE_FORMAT, "3"),
        _setting(spark, PARTITIONS, str(partitions)),
    ):
        yield
