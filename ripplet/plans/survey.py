"""Survey jobs: the CSV export, reading it back typed, and SQL over views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ripplet import schemas
from ripplet.functions.time import parse_event_time
from ripplet.operators.aggregates import count_by
from ripplet.sources.files import read_csv, read_table, write_csv

# Respondents younger than this are counted per country.
AGE_LIMIT = 40

# Respondents under the age limit per country, over the view ``survey``.
COUNTRY_COUNT_SQL = (
    "SELECT trim(Country) AS Country, count(*) AS count FROM {view} "
    f"WHERE Age < {AGE_LIMIT} GROUP BY trim(Country)"
)


def sql(spark: SparkSession, text: str, **views: DataFrame) -> DataFrame:
    """Run SQL ``text`` after registering each keyword argument as a temp view
    of that name.  Views may be tables or streams; SQL over a stream gives a
    streaming DataFrame to start with a sink."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


def export_csv(survey: DataFrame, path: str) -> None:
    """Write the survey as CSV files with a header row."""
    write_csv(survey, path)


def read_survey_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a survey CSV export typed by the survey schema.

    ``Timestamp`` is parsed as ``yyyy-MM-dd HH:mm:ss`` UTC text; strings are
    trimmed and an empty field is null, while the text ``NA`` stays a string.
    Quoted records spanning several lines are read whole.
    """
    typed = schemas.struct_type(schemas.SURVEY)
    as_text = T.StructType(
        [
            T.StructField(f.name, T.StringType() if f.name == "Timestamp" else f.dataType)
            for f in typed.fields
        ]
    )
    raw = read_csv(spark, path, as_text)
    cols = []
    for f in typed.fields:
        if f.name == "Timestamp":
            cols.append(parse_event_time(F.trim(F.col(f.name))).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            trimmed = F.trim(F.col(f.name))
            cols.append(F.when(trimmed != "", trimmed).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return raw.select(*cols)


def country_counts(spark: SparkSession, survey: DataFrame, view: str = "survey") -> DataFrame:
    """Respondents under the age limit per trimmed country, by SQL over a
    named view of ``survey``."""
    return sql(spark, COUNTRY_COUNT_SQL.format(view=view), **{view: survey})


def under_age_by_country(survey: DataFrame) -> DataFrame:
    """The same count with the DataFrame API."""
    return count_by(
        survey, [F.trim(F.col("Country")).alias("Country")], F.col("Age") < AGE_LIMIT
    )


def sql_over_view(spark: SparkSession, data_dir: str, text: str | None = None) -> DataFrame:
    """Caller-supplied SQL over the survey table registered as view
    ``survey_responses``; by default the under-age count per country."""
    survey = read_table(spark, data_dir, "survey_responses")
    query = text or COUNTRY_COUNT_SQL.format(view="survey_responses")
    return sql(spark, query, survey_responses=survey)
