"""Where envelopes are published and read back.

A :class:`Topic` is either a message-bus topic (``servers`` set; needs the
``spark-sql-kafka`` package) or a folder of envelope Parquet files on shared
storage (``folder`` set), which also serves to chain jobs where no message
bus is deployed.  Jobs publish and subscribe through it, so the same job runs
against either.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ripplet.sources.files import stream_parquet
from ripplet.sources.kafka import stream_topic
from ripplet.streaming.sinks import read_current, write_files, write_topic, write_versions

# Envelope columns written to a folder topic.
FOLDER_ENVELOPE = "key binary, value binary"


@dataclass(frozen=True)
class Topic:
    name: str
    servers: str | None = None
    folder: str | None = None

    def __post_init__(self) -> None:
        if (self.servers is None) == (self.folder is None):
            raise ValueError("a topic has either servers or a folder")

    def publish(
        self,
        envelope: DataFrame,
        checkpoint: str,
        mode: str = "append",
        trigger: str | None = None,
        query_name: str | None = None,
    ) -> StreamingQuery:
        """Start a query publishing ``(key, value)`` rows to the topic.

        Complete or update output to a folder is kept as one folder per
        micro-batch; readers take each key's latest message, as a compacted
        topic would give them.
        """
        env = envelope.select(
            envelope["key"].cast("binary").alias("key"),
            envelope["value"].cast("binary").alias("value"),
        )
        if self.servers:
            return write_topic(env, self.servers, self.name, checkpoint, mode, trigger, query_name)
        if mode == "append":
            return write_files(env, self.folder, checkpoint, "parquet", trigger, "append", query_name)
        return write_versions(env, self.folder, checkpoint, mode, trigger, query_name)

    def subscribe(self, spark: SparkSession, max_files: int | None = None) -> DataFrame:
        """Stream the topic's envelopes from the earliest message."""
        if self.servers:
            return stream_topic(spark, self.servers, self.name, start="earliest")
        return stream_parquet(spark, self.folder, FOLDER_ENVELOPE, max_files)

    def messages(self, spark: SparkSession, compacted: bool = False) -> DataFrame:
        """Batch read of the messages in a folder topic (``compacted``: the
        latest message per key)."""
        if self.servers:
            return (
                spark.read.format("kafka")
                .option("kafka.bootstrap.servers", self.servers)
                .option("subscribe", self.name)
                .load()
            )
        if compacted:
            return read_current(spark, self.folder, ["key"])
        return spark.read.schema(FOLDER_ENVELOPE).parquet(self.folder)
