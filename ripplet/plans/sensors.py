"""Temperature sensor jobs over raw producer lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ripplet.operators import sensors
from ripplet.session import run_dir
from ripplet.sources.files import read_table, stream_table
from ripplet.streaming.run import drain, idle_batches
from ripplet.streaming.sinks import read_current, write_files, write_versions

SENSOR_WINDOWS = "SensorID string, start timestamp, end timestamp, Max_Temp double"


def sensor_line_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer lines split into key and value at the first colon."""
    return sensors.line_messages(read_table(spark, data_dir, "sensor_lines"))


def sensor_reading_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor id, parsed event time and reading of every line."""
    messages = sensors.line_messages(read_table(spark, data_dir, "sensor_lines"))
    return sensors.decode_readings(messages)


def run_sliding_max(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    mode: str = "update",
    trigger: str | None = "30 seconds",
    idle: bool = True,
) -> StreamingQuery:
    """Keyed lines -> maximum reading per sensor per 15-minute window sliding
    every 5 minutes, 30-minute watermark.  Production trigger: 30 seconds.
    ``idle=False`` runs no batch without input (see :func:`idle_batches`)."""
    readings = sensors.decode_readings(sensors.line_messages(lines))
    maxima = sensors.sliding_max(readings)
    with idle_batches(lines.sparkSession, idle):
        if mode == "append":
            return write_files(maxima, out, checkpoint, "parquet", trigger, "append")
        return write_versions(maxima, out, checkpoint, mode, trigger, keys=["SensorID", "start"])


def read_sliding_max(spark: SparkSession, out: str, mode: str = "update") -> DataFrame:
    """Final state of every (sensor, window) stored by :func:`run_sliding_max`."""
    if mode == "append":
        return spark.read.schema(SENSOR_WINDOWS).parquet(out)
    return read_current(spark, out, ["SensorID", "start"])


def sliding_sensor_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding sensor maxima from a stream of producer lines, update mode."""
    base = run_dir(spark, "sliding_sensor_max")
    lines = stream_table(spark, data_dir, "sensor_lines")
    drain(run_sliding_max(lines, f"{base}/out", f"{base}/checkpoint", "update", None))
    return read_sliding_max(spark, f"{base}/out")


def sliding_sensor_max_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding sensor maxima in append mode: windows the watermark closed."""
    base = run_dir(spark, "sliding_sensor_max_append")
    lines = stream_table(spark, data_dir, "sensor_lines")
    drain(run_sliding_max(lines, f"{base}/out", f"{base}/checkpoint", "append", None))
    return read_sliding_max(spark, f"{base}/out", "append")


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of more than 30 minutes without a reading, so that dead sensors are noticed."""
    return sensors.outages(sensor_reading_decode(spark, data_dir))


def sensor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings far from the sensor's last 24 hours, so that faults are noticed."""
    return sensors.anomalies(sensor_reading_decode(spark, data_dir))
