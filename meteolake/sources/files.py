"""CSV series files: reading one headed file, reading one file per station
with differing column sets, and writing tables back as headed CSV.

The library's own tables are Parquet; these readers and writers exist for
exchanging series with tools that expect one CSV file per station.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.config import job_output
from meteolake.operators.columns import numeric_features


def read_series_csv(spark: SparkSession, path: str, time: str = "time") -> DataFrame:
    """A headed CSV series with ``time`` parsed as a timestamp without zone
    and every other column numeric (unparsable values become null).  A
    missing file is an error."""
    raw = spark.read.option("header", True).option("mode", "PERMISSIVE").csv(path)
    if time not in raw.columns:
        raise ValueError(f"{path} has no {time!r} column")
    parsed = raw.withColumn(time, F.to_timestamp_ntz(F.col(time)))
    return numeric_features(parsed, exclude=[time])


def read_stations(spark: SparkSession, files: Mapping[str, str], time: str = "time") -> DataFrame:
    """One long table from one CSV file per station (``{station: path}``):
    each file is read with its own header, tagged with its station, and the
    files are unioned by column name, so a column absent from some files is
    null there."""
    out = None
    for station, path in files.items():
        df = read_series_csv(spark, path, time).select(F.lit(station).alias("station"), "*")
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    if out is None:
        raise ValueError("no station files given")
    return out


def write_series_csv(df: DataFrame, path: str, partition_by: str | None = "station") -> None:
    """Write a table as headed CSV, one folder per station by default.
    ``path`` must not exist yet."""
    w = df.write.option("header", True)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.csv(path)


def folder_name(station: str) -> Column:
    """A station id as a folder name that every file system takes.  Letters and
    digits stay; ``~`` and two hex digits stand for a byte of anything else."""
    return F.concat(F.lit("id-"), F.replace(F.replace(F.url_encode(F.col(station)), F.lit("%"), F.lit("~")), F.lit("*"), F.lit("~2A")))


def station_of(path: Column) -> Column:
    """The station id in the path of a file below ``folder_name``."""
    return F.url_decode(F.replace(F.regexp_extract(path, "/series=id-([^/]*)/", 1), F.lit("~"), F.lit("%")))


def write_station_files(df: DataFrame, path: str, measures: Sequence[str], station: str = "station", time: str = "time") -> None:
    """Write each station's series as headed CSV in a folder of its own below
    ``path``: the time and those measures that have a value at the station.

    Stations with the same measures are written together, so there is one
    write for each set of measures that occurs, however many stations there
    are.  The series are worked out once and written as a table of their own,
    from which each of these writes takes its stations.  ``path`` must not
    exist yet."""
    spark, held = df.sparkSession, job_output(df.sparkSession, "station_files")
    df = df.select(station, time, *measures)
    df.write.parquet(f"{held}/series")
    df = spark.read.schema(df.schema).parquet(f"{held}/series")
    has = F.concat_ws(",", *[F.when(F.count(m) > 0, m) for m in measures])
    df.groupBy(station).agg(has.alias("_set")).write.parquet(f"{held}/sets")
    sets = spark.read.parquet(f"{held}/sets")
    for r in sets.select("_set").distinct().orderBy("_set").collect():
        own = df.join(sets.where(F.col("_set") == r["_set"]), station).repartition(station)
        own = own.select(folder_name(station).alias("series"), F.date_format(time, "yyyy-MM-dd HH:mm:ss").alias(time), *filter(None, r["_set"].split(",")))
        own.sortWithinPartitions("series", time).write.mode("append").option("header", True).partitionBy("series").csv(path)


def read_station_files(spark: SparkSession, path: str, measures: Sequence[str], time: str = "time") -> DataFrame:
    """One typed table from the headed CSV files of all stations, whatever
    columns each file has and in whatever order: a measure is null where the
    file lacks it or its field is empty.  The station comes from the path.

    All files are read in one scan as plain fields; each file's header then
    tells which field holds which measure."""
    fields = [f"c{i}" for i in range(len(measures) + 1)]
    schema = ", ".join(f"{f} string" for f in fields)
    lines = spark.read.schema(schema).option("recursiveFileLookup", True).csv(path)
    lines = lines.select(F.col("_metadata.file_path").alias("file"), F.array(*fields).alias("fields"))
    is_header = F.coalesce(F.array_contains("fields", time), F.lit(False))
    headers = lines.where(is_header).groupBy("file").agg(F.first("fields").alias("names"))
    rows = lines.where(~is_header).join(headers, "file")
    value = lambda name: F.try_element_at("fields", F.nullif(F.array_position("names", name).cast("int"), F.lit(0)))
    return rows.select(
        station_of(F.col("file")).alias("station"), F.to_timestamp_ntz(value(time), F.lit("yyyy-MM-dd HH:mm:ss")).alias(time), *[value(m).cast("double").alias(m) for m in measures]
    )
