"""Weather station jobs: typed records and per-station count-window averages
kept as keyed streaming state and exposed as a SQL table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ripplet import schemas
from ripplet.operators import stations
from ripplet.operators.shape import map_records
from ripplet.session import run_dir
from ripplet.sources.files import read_table, stream_table
from ripplet.streaming.run import drain, state_store
from ripplet.streaming.sinks import register_result_table, write_versions

# Name of the SQL table of current station averages.
RESULT_TABLE = "station_averages"
AVERAGE_COLUMNS = ("stationId", "startTime", "endTime", "pressureAvg", "tempAvg")


def weather_record_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw weather rows mapped to the declared weather record type, with the
    location rebuilt as a nested ``(lon, lat)`` field."""
    raw = read_table(spark, data_dir, "weather_events")
    location = F.when(
        F.col("location").isNotNull(),
        F.struct(F.col("location.lon").alias("lon"), F.col("location.lat").alias("lat")),
    )
    return map_records(
        raw,
        {
            "stationId": F.col("stationId"),
            "timestamp": F.col("timestamp"),
            "location": location,
            "pressure": F.col("pressure"),
            "temp": F.col("temp"),
        },
        schemas.WEATHER_EVENT,
    )


def run_station_averages(
    events: DataFrame,
    out: str,
    checkpoint: str,
    keep: str = "last",
    trigger: str | None = "1 minute",
    state: str | None = "rocksdb",
) -> StreamingQuery:
    """Fold a weather event stream into per-station state and store each
    batch's changed stations.  ``keep='last'`` gives the moving average over
    the latest 10 events, ``'first'`` the frozen average over the first 10.
    The per-station state is kept in RocksDB by default."""
    averages = stations.count_window_state(events, keep=keep)
    with state_store(events.sparkSession, state):
        return write_versions(averages, out, checkpoint, "update", trigger, keys=["stationId"])


def station_table(spark: SparkSession, out: str, name: str = RESULT_TABLE) -> DataFrame:
    """Register the stored station averages as SQL table ``name``."""
    return register_result_table(spark, name, out, ["stationId"])


def _station_job(
    spark: SparkSession, data_dir: str, keep: str, job: str
) -> str:
    base = run_dir(spark, job)
    events = stream_table(spark, data_dir, "weather_events")
    drain(run_station_averages(events, f"{base}/out", f"{base}/checkpoint", keep, None))
    return f"{base}/out"


def station_moving_average(
    spark: SparkSession, data_dir: str, name: str = RESULT_TABLE
) -> DataFrame:
    """Per station, means over its latest 10 events, from keyed state over a
    stream, queried through the SQL table ``name`` once input is drained."""
    station_table(spark, _station_job(spark, data_dir, "last", "station_moving_average"), name)
    return spark.sql(f"SELECT {', '.join(AVERAGE_COLUMNS)} FROM {name}")


def station_first_n_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, means over its first 10 events (a frozen count window)."""
    name = "station_first_averages"
    station_table(spark, _station_job(spark, data_dir, "first", "station_first_n_average"), name)
    return spark.sql(f"SELECT {', '.join(AVERAGE_COLUMNS)} FROM {name}")


# Stations still warming up, as listed from the averages table.
WARMUP_QUERY = (
    "SELECT stationId, startTime, endTime, pressureAvg, tempAvg "
    f"FROM {{table}} WHERE kept_events < {stations.WARMUP_EVENTS}"
)


def warming_up(spark: SparkSession, table: str = RESULT_TABLE) -> DataFrame:
    """Stations with fewer than the warm-up count of events, by SQL over the
    averages table."""
    return spark.sql(WARMUP_QUERY.format(table=table))


def warmup_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations still warming up after the moving-average job drained."""
    name = "station_averages_warmup"
    station_table(spark, _station_job(spark, data_dir, "last", "warmup_stations"), name)
    return warming_up(spark, name)


def station_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's hourly means with gaps filled, for charts and comparisons."""
    return stations.hourly_series(read_table(spark, data_dir, "weather_events"))
