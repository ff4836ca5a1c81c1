"""Parsing landed CSV files that arrive as one row per line.

Each file names its station only in its path and declares its own column
set and order in its first line.  Every line is joined to its file's header
(one row per file; adaptive execution broadcasts the header table when it is
small and splits a skewed file across tasks otherwise), validated with
built-in string functions, and either typed into a reading or sent to the
quarantine.  No Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions.scalars import MEASURES

PATH_STATION = r"landing/hourly/([^/]+)/"
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
MISSING_TOKENS = ("", "NaN", "nan")
BOM_PATTERN = "^\\x{FEFF}"


def _clean(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def _fields(text: Column) -> Column:
    return F.transform(F.split(text, ",", -1), lambda x: F.trim(x))


def parse_landed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed lines into typed readings and quarantined lines.

    Returns ``(readings, quarantine)``: readings have station, time, the
    eleven measures (null when the file lacks the column or the field is
    empty or NaN), file_name and line_no; the quarantine holds file_name,
    line_no and the line's text for every data line that fails validation.
    Blank lines, comment lines (``#``) and repeated headers are skipped.
    """
    x = lines.select("file_name", "line_no", "line", _clean(F.col("line")).alias("_text"))
    headers = x.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("_hf"),
        F.regexp_replace(F.col("_text"), BOM_PATTERN, "").alias("_header"),
    )
    headers = headers.withColumn("_names", F.transform(_fields(F.col("_header")), lambda n: F.lower(n)))
    body = x.where(F.col("line_no") > 1)
    body = body.join(headers, body["file_name"] == headers["_hf"], "left")
    t = F.col("_text")
    skip = (F.trim(t) == "") | t.startswith("#") | (F.regexp_replace(t, BOM_PATTERN, "") == F.col("_header"))
    body = body.where(~skip | F.col("_header").isNull())
    f = _fields(t)
    body = body.withColumn("_f", f)
    names = F.col("_names")

    def field(name: str) -> Column:
        pos = F.array_position(names, name)
        return F.when(pos > 0, F.element_at(F.col("_f"), pos.cast("int")))

    time_str = field("time")
    parsed_time = F.try_to_timestamp(time_str, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    others_ok = F.forall(
        F.zip_with(names, F.col("_f"), lambda n, v: F.struct(n.alias("n"), v.alias("v"))),
        lambda s: (s["n"] == "time") | s["v"].isin(*MISSING_TOKENS) | s["v"].rlike(NUMBER_PATTERN),
    )
    valid = (
        F.col("_header").isNotNull()
        & (F.size(F.col("_f")) == F.size(names))
        & time_str.isNotNull()
        & time_str.rlike(TIME_PATTERN)
        & parsed_time.isNotNull()
        & F.coalesce(others_ok, F.lit(False))
    )
    body = body.withColumn("_valid", valid)

    def measure(name: str) -> Column:
        v = field(name)
        return F.when(v.isin(*MISSING_TOKENS), F.lit(None)).otherwise(v).cast("double")

    readings = body.where("_valid").select(
        F.regexp_extract("file_name", PATH_STATION, 1).alias("station"),
        parsed_time.alias("time"),
        *[measure(m).alias(m) for m in MEASURES],
        "file_name",
        "line_no",
    )
    quarantine = body.where(~F.col("_valid")).select("file_name", "line_no", "line")
    return readings, quarantine
