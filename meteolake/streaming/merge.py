"""Upserting late and revised hourly reports into a readings table.

Every batch of reports is appended as plain Parquet, and one grouping by
station and time picks each reading's winning version when the table is read.
A repeat of a report counts once, so the result depends neither on the size or
order of batches nor on whether a batch was written again after a stop, even
one that had been written in part.  A filter on station or time reaches the
files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.scalars import MEASURES, epoch_micros, missing_to_null

KEYS = ("station", "time")


def latest_readings(reports: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """One row per station and time: the measures of the report that landed last,
    when it landed, and the number of distinct reports (``n_versions``).

    NaN counts as null.  Where distinct reports landed last together, nothing
    tells which is right, and the measures are null.
    """
    rows = reports.select(*KEYS, "ingested_at", *[missing_to_null(c).alias(c) for c in measures])
    values, landed = F.struct(*measures), epoch_micros("ingested_at")
    version = F.xxhash64("ingested_at", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in measures])
    # the greatest and the least of the reports that landed last; they differ where distinct ones tie
    found = rows.groupBy(*KEYS).agg(
        F.max(F.struct(landed.alias("landed"), values.alias("values"))).alias("high"),
        F.min(F.struct((-landed).alias("landed"), values.alias("values"))).alias("low"),
        F.max("ingested_at").alias("ingested_at"),
        F.size(F.collect_set(version)).cast("long").alias("n_versions"),
    )
    same = F.col("high.values").eqNullSafe(F.col("low.values"))
    return found.select(*KEYS, *[F.when(same, F.col(f"high.values.{c}")).alias(c) for c in measures], "ingested_at", "n_versions")


class ReadingsTable:
    """A readings table whose reports are stored as Parquet in ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def merge(self, batch: DataFrame) -> None:
        """Apply one batch; batches may come in any order and repeatedly."""
        batch.select(*KEYS, "ingested_at", *MEASURES).write.mode("append").parquet(self.path)

    def readings(self) -> DataFrame:
        """The table after all batches so far; empty before the first."""
        try:
            reports = self.spark.read.parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            columns = ", ".join(f"{c} double" for c in MEASURES)
            reports = self.spark.createDataFrame([], f"station string, time timestamp_ntz, ingested_at timestamp_ntz, {columns}")
        return latest_readings(reports)
