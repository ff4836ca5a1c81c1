"""Readers for the landed weather tables, with declared schemas.

Declaring the schema keeps the scan from inferring types and lets Catalyst
prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meteolake.functions.scalars import DAILY_MEASURES, MEASURES

_D = T.DoubleType()

SCHEMAS: dict[str, T.StructType] = {
    "observations": T.StructType(
        [T.StructField("station", T.StringType()), T.StructField("time", T.TimestampNTZType())]
        + [T.StructField(m, _D) for m in MEASURES]
        + [T.StructField("ingested_at", T.TimestampNTZType())]
    ),
    "daily_observations": T.StructType(
        [T.StructField("station", T.StringType()), T.StructField("date", T.DateType())]
        + [T.StructField(m, _D) for m in DAILY_MEASURES]
    ),
    "stations": T.StructType(
        [
            T.StructField("station", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("country", T.StringType()),
            T.StructField("region", T.StringType()),
            T.StructField("lat", _D),
            T.StructField("lon", _D),
            T.StructField("elevation", _D),
        ]
    ),
    "station_links": T.StructType(
        [
            T.StructField("target", T.StringType()),
            T.StructField("neighbor", T.StringType()),
            T.StructField("role", T.StringType()),
        ]
    ),
    "landed_lines": T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "sites": T.StructType(
        [
            T.StructField("site_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("lat", _D),
            T.StructField("lon", _D),
            T.StructField("elevation", _D),
        ]
    ),
    "condition_codes": T.StructType(
        [
            T.StructField("code", T.IntegerType()),
            T.StructField("label", T.StringType()),
            T.StructField("category", T.StringType()),
        ]
    ),
}

SCHEMAS["hourly_archive"], SCHEMAS["daily_archive"] = SCHEMAS["observations"], SCHEMAS["daily_observations"]

#: Most bytes that a task reads of a table, and that it is dealt by a shuffle.
READ_BYTES, TASK_BYTES = 8 << 20, 16 << 20
#: Parts into which a shuffle deals rows before small parts are joined up to ``TASK_BYTES``.
SHUFFLE_PARTS = 2000


def bound_tasks(spark: SparkSession) -> None:
    """Let the session deal rows out in more tasks, not in larger ones, as
    tables grow: a station's windows sort all rows of their task in memory,
    where they take many times their shuffled size.  So many parts need rows
    sorted before they are written, which small reads keep small, too."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(READ_BYTES))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(TASK_BYTES))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(SHUFFLE_PARTS))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table by name with its declared schema."""
    bound_tasks(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def daily_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_observations")


def station_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_links")
