"""What keeps the memory of one task small when tables grow."""

import datetime as dt

from meteolake.operators.joins import align_stations
from meteolake.operators.series import interpolate_linear, row_position
from meteolake.plans.features import dropped_rows
from meteolake.sources.tables import observations


def test_reading_a_table_bounds_what_a_task_is_dealt(spark, tmp_path):
    spark.createDataFrame([("A", dt.datetime(2024, 1, 1))], "station string, time timestamp_ntz").write.parquet(f"{tmp_path}/observations.parquet")
    spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert observations(spark, str(tmp_path)).count() == 1
    assert int(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")) <= 16 << 20


def test_interpolation_sorts_plain_columns(spark):
    gaps = spark.createDataFrame([("A", i, v) for i, v in enumerate([None, 1.0, None, None, 4.0, None])], "station string, at int, temp double")
    filled = interpolate_linear(gaps, ["temp"], position="at")
    assert [r.temp for r in filled.orderBy("at").collect()] == [None, 1.0, 2.0, 3.0, 4.0, 4.0]
    assert "struct" not in filled._jdf.queryExecution().optimizedPlan().toString()


def test_large_shuffles_are_dealt_to_more_tasks_than_the_session_names(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("concat('S', id) station", "timestamp_ntz'2024-01-01 00:00:00' time")
    rows.write.parquet(f"{tmp_path}/observations.parquet")
    read = observations(spark, str(tmp_path))
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        assert read.groupBy("station").count().rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        for name in small:
            spark.conf.unset(name)


def test_aligned_stations_are_dealt_once_for_windows_over_a_target(spark):
    series = spark.createDataFrame([("A", dt.datetime(2024, 1, 1), 1.0), ("B", dt.datetime(2024, 1, 1), 2.0)], "station string, time timestamp_ntz, temp double")
    links = spark.createDataFrame([("A", "B", "west")], "target string, neighbor string, role string")
    wide = row_position(align_stations(series, links, ["temp"], ["temp"]), ["target"], "time")
    assert [(r.target, r.temp, r.temp_west, r._pos) for r in wide.collect()] == [("A", 1.0, 2.0, 1)]
    plan = wide._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("hashpartitioning(target") == 1


def test_dropped_rows_are_counted_from_what_was_kept(spark):
    wide = spark.createDataFrame([("A", 1), ("A", 2), ("A", 3), ("B", 1)], "target string, time int")
    found = dropped_rows(wide, wide.where("target = 'A' AND time < 3"))
    assert sorted(map(tuple, found.collect())) == [("A", 1, 3), ("B", 1, 1)]
