"""Message-bus (Kafka) source.  Needs the ``spark-sql-kafka`` package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def topic_options(
    servers: str,
    topic: str,
    start: str = "earliest",
    fail_on_data_loss: bool = False,
    group_prefix: str | None = None,
    max_offsets: int | None = None,
) -> dict[str, str]:
    """Reader options for subscribing to one topic."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": start,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if group_prefix:
        opts["groupIdPrefix"] = group_prefix
    if max_offsets:
        opts["maxOffsetsPerTrigger"] = str(max_offsets)
    return opts


def stream_topic(spark: SparkSession, servers: str, topic: str, **kwargs) -> DataFrame:
    """Subscribe to ``topic``; gives the envelope
    ``(key, value, topic, partition, offset, timestamp, timestampType)``."""
    return spark.readStream.format("kafka").options(**topic_options(servers, topic, **kwargs)).load()
