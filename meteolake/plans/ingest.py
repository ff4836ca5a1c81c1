"""Ingest jobs: parsing landed files, matching sites to stations, and
merging late and revised reports into a readings table, in batch and as a
restartable stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.config import job_output, stream_output
from meteolake.functions.scalars import MEASURES
from meteolake.operators.spatial import nearest, nearest_by_direction
from meteolake.plans.inputs import series
from meteolake.sources.files import read_station_files, write_station_files
from meteolake.sources.landed import parse_landed_lines
from meteolake.sources.tables import SCHEMAS, observations, read_table
from meteolake.streaming.merge import ReadingsTable


def ingest_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed CSV lines into typed readings and a quarantine; write the
    readings partitioned by station.  Every run writes folders of its own, so a
    restart writes no duplicates.  Rows are brought together by station, and a
    station with very many is split over tasks."""
    lines = read_table(spark, data_dir, "landed_lines")
    readings, quarantine = parse_landed_lines(lines)
    path = job_output(spark, "ingest_station_files")
    quarantine.write.parquet(f"{path}/quarantine")
    readings.hint("rebalance", "station").write.partitionBy("station").parquet(f"{path}/readings")
    out = spark.read.schema(readings.schema).parquet(f"{path}/readings")
    return out.select(*readings.columns)


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the landed files that failed validation."""
    _, quarantine = parse_landed_lines(read_table(spark, data_dir, "landed_lines"))
    return quarantine


def nearest_stations(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """The four nearest registered stations of every site."""
    sites = read_table(spark, data_dir, "sites")
    stations = read_table(spark, data_dir, "stations")
    return nearest(spark, sites, stations, k, "site_id")


def link_neighbor_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links table of a new network: each reporting station's nearest
    reporting neighbour to the west, east, north and south."""
    reporting = observations(spark, data_dir).select("station").distinct()
    links = nearest_by_direction(read_table(spark, data_dir, "stations").join(reporting, "station", "left_semi"))
    path = job_output(spark, "link_neighbor_stations")
    links.write.parquet(path)
    return spark.read.parquet(path)


def station_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every station's hourly series as headed CSV files for tools
    that take one file per station, and read all of them back."""
    path = job_output(spark, "station_csv_round_trip")
    write_station_files(series(spark, data_dir), path, MEASURES)
    return read_station_files(spark, path, MEASURES)


def merge_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the reports in batches of landing year to an empty readings
    table; the latest landed version of each reading wins.  Every run builds
    a table of its own, so reports that landed since the last run are seen."""
    obs = observations(spark, data_dir)
    table = ReadingsTable(spark, job_output(spark, "merge_late_readings"))
    year = F.year("ingested_at")
    for r in obs.select(year.alias("year")).distinct().orderBy("year").collect():
        table.merge(obs.where(year == r["year"]))
    return table.readings()


def stream_merge_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reports as a stream and upsert each micro-batch into the
    readings table.  Progress is checkpointed, so a restart resumes after the
    last whole batch; late rows are applied, never dropped, since the stream
    itself keeps no state."""
    path = stream_output(spark, "stream_merge_readings", data_dir)
    table = ReadingsTable(spark, f"{path}/reports")
    # a pattern, since a plain path may only name a folder, and the table may be a single file
    stream = (
        spark.readStream.schema(SCHEMAS["observations"])
        .option("maxFilesPerTrigger", 64)
        .parquet(f"{data_dir}/observations.parque[t]")
    )
    query = (
        stream.writeStream.foreachBatch(lambda df, _: table.merge(df))
        .option("checkpointLocation", f"{path}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.readings()
