"""Classification metrics against direct counts, and the readings merge:
any split of the reports into batches, in any order, applied any number of
times, gives the table of one batch."""

import datetime as dt
import itertools
import tempfile

import pytest
from pyspark.sql import functions as F

from meteolake.functions.scalars import MEASURES
from meteolake.operators import metrics as M
from meteolake.plans.ingest import merge_late_readings, stream_merge_readings
from meteolake.streaming.merge import ReadingsTable, latest_readings


def test_roc_auc_matches_pair_count(spark):
    rows = [("a", 0.9, 1), ("a", 0.8, 0), ("a", 0.8, 1), ("a", 0.3, 0), ("a", 0.1, 1), ("a", 0.1, 0), ("b", 0.5, 1)]
    df = spark.createDataFrame(rows, "k string, s double, y_true int")
    got = {r["k"]: r for r in M.roc_auc(df, ["k"], "s").collect()}
    pos = [s for k, s, y in rows if k == "a" and y == 1]
    neg = [s for k, s, y in rows if k == "a" and y == 0]
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg)) / (len(pos) * len(neg))
    assert got["a"]["auc"] == pytest.approx(want)
    assert got["b"]["auc"] is None


def test_confusion_and_report(spark):
    rows = [(0.9, 1), (0.6, 0), (0.5, 1), (0.2, 0), (0.1, 0), (0.7, 1)]
    df = spark.createDataFrame([("a", s, y) for s, y in rows], "k string, s double, y_true int")
    c = M.confusion_counts(df, ["k"], "s").collect()[0]
    assert (c["tn"], c["fp"], c["fn"], c["tp"]) == (2, 1, 1, 2)
    rep = {r["label"]: r for r in M.classification_report(M.confusion_counts(df, ["k"], "s"), ["k"]).collect()}
    assert rep["1"]["precision"] == pytest.approx(2 / 3)
    assert rep["1"]["recall"] == pytest.approx(2 / 3)
    assert rep["accuracy"]["precision"] == pytest.approx(4 / 6)
    assert rep["macro avg"]["support"] == 6


def _reports(spark):
    t0 = dt.datetime(2024, 1, 1, 0, 0)
    base = {m: None for m in MEASURES}
    rows = []

    def add(st, h, landed, **vals):
        rows.append({"station": st, "time": t0 + dt.timedelta(hours=h), "ingested_at": t0 + dt.timedelta(hours=landed), **base, **vals})

    add("A", 0, 1, temp=1.0)
    add("A", 0, 5, temp=1.5)  # a later revision wins
    add("A", 1, 2, temp=2.0)
    add("A", 1, 2, temp=2.0)  # an exact repeat counts once
    add("B", 0, 3, temp=4.0)
    add("B", 0, 3, temp=4.5)  # two differing versions landed together: open
    add("B", 2, 4, temp=float("nan"), rhum=50.0)  # NaN is missing
    schema = "station string, time timestamp_ntz, ingested_at timestamp_ntz, " + ", ".join(f"{m} double" for m in MEASURES)
    return [tuple(r[c.split()[0]] for c in schema.split(", ")) for r in rows], schema


def _sorted(df):
    return sorted(tuple(r) for r in df.select("station", "time", "temp", "rhum", "ingested_at", "n_versions").collect())


def test_merge_is_independent_of_batching(spark):
    rows, schema = _reports(spark)
    whole = _sorted(latest_readings(spark.createDataFrame(rows, schema)))
    by_key = {(r[0], r[1]): r for r in whole}
    assert by_key[("A", dt.datetime(2024, 1, 1, 0))][2] == 1.5
    assert by_key[("A", dt.datetime(2024, 1, 1, 1))][5] == 1
    assert by_key[("B", dt.datetime(2024, 1, 1, 0))][2] is None
    assert by_key[("B", dt.datetime(2024, 1, 1, 2))][2] is None
    for order in (rows, rows[::-1]):
        table = ReadingsTable(spark, f"{tempfile.mkdtemp(prefix='readings-', dir='/tmp')}/table")
        assert table.readings().count() == 0
        for chunk in (order[:3], order[3:5], order[5:]):
            table.merge(spark.createDataFrame(chunk, schema))
        table.merge(spark.createDataFrame(order[3:5], schema))  # an older batch again, after a restart
        assert _sorted(table.readings()) == whole


def test_merges_see_new_rows_and_folders_of_parts(spark, data_root, tmp_path):
    observations = spark.read.parquet(f"{data_root}/sf0.001/observations.parquet")
    path = f"{tmp_path}/observations.parquet"
    observations.limit(400).repartition(3).write.parquet(path)
    keys = lambda: observations.sparkSession.read.parquet(path).select("station", "time").distinct().count()
    assert merge_late_readings(spark, str(tmp_path)).count() == keys()
    assert stream_merge_readings(spark, str(tmp_path)).count() == keys()
    # a report of an hour not seen before lands in a month already merged
    late = observations.limit(1).withColumn("time", F.lit(dt.datetime(2014, 1, 1)).cast("timestamp_ntz"))
    late.write.mode("append").parquet(path)
    assert merge_late_readings(spark, str(tmp_path)).count() == keys()
    assert stream_merge_readings(spark, str(tmp_path)).count() == keys()
