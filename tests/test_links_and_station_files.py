"""Neighbour links against all pairs, and station files read back, on invented stations."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from meteolake.operators import spatial
from meteolake.sources.files import read_station_files, write_station_files

T0 = dt.datetime(2024, 3, 1)


def stations(spark):
    """A crowded region, a sparse one, two stations at one place and one without a position."""
    rng = random.Random(4)
    rows = [(f"S{i:03d}", 50 + rng.gauss(0, 0.01), 20 + rng.gauss(0, 0.01)) for i in range(60)]
    rows += [(f"T{i:03d}", rng.uniform(-80, 80), rng.uniform(-180, 180)) for i in range(20)]
    rows += [("twin", rows[0][1], rows[0][2]), ("lost", None, None), ("pole", 90.0, 0.0), ("east", 0.0, 180.0), ("west", 0.0, -179.9)]
    return rows, spark.createDataFrame(rows, "station string, lat double, lon double")


def distance(a, b):
    (p, q), (r, s) = map(lambda x: [math.radians(v) for v in x[1:]], (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def role(a, b):
    (p, q), (r, s) = map(lambda x: [math.radians(v) for v in x[1:]], (a, b))
    angle = math.degrees(math.atan2(math.sin(s - q) * math.cos(r), math.cos(p) * math.sin(r) - math.sin(p) * math.cos(r) * math.cos(s - q))) % 360
    return ("north", "east", "south", "west", "north")[int((angle + 45) // 90)]


def test_links_equal_those_of_all_pairs(spark):
    rows, table = stations(spark)
    placed, wanted = [r for r in rows if r[1] is not None], {}
    for a in placed:
        for b in placed:
            if a[1:] != b[1:]:
                key = a[0], role(a, b)
                wanted[key] = min(wanted.get(key, (math.inf, "")), (round(distance(a, b), 6), b[0]))
    got = {(r.target, r.role): (round(r.distance_km, 6), r.neighbor) for r in spatial.nearest_by_direction(table.unionByName(table.limit(5))).collect()}
    assert got == wanted
    assert spatial.nearest_by_direction(table.limit(1)).count() == 0


def test_nearest_stations_equal_those_of_all_pairs(spark):
    rows, table = stations(spark)
    placed = [r for r in rows if r[1] is not None]
    sites = [(i, *r[1:]) for i, r in enumerate(placed[::7])] + [(100, 50.0, 20.0), (101, -89.0, 10.0)]
    found = spatial.nearest(spark, spark.createDataFrame(sites, "site_id long, lat double, lon double"), table.where("lat IS NOT NULL"), 4)
    got = {(r.site_id, r["rank"]): r.station for r in found.collect()}
    for site in sites:
        best = sorted((round(distance(site, r), 9), r[0]) for r in placed)[:4]
        assert [got[site[0], k] for k in (1, 2, 3, 4)] == [s for _, s in best]


def test_crowded_stations_start_with_small_cells(spark):
    spread = lambda degrees: spatial._placed(spark.range(400).select(F.col("id"), (F.rand(1) * degrees).alias("s_lat"), (F.rand(2) * degrees).alias("s_lon")), "s")
    wide, narrow = spatial.first_edge(spread(80)), spatial.first_edge(spread(0.08))
    assert narrow < wide / 100
    assert spatial.first_edge(spread(0)) <= 2 * spatial.SMALLEST_EDGE


def test_station_files_come_back_unchanged(spark, tmp_path):
    names = ["Q1", "007", "", "a/b c%2F", "ż=*~'\"", "..", "x+y&z?", "A", "a~b"]
    rows = []
    for i, name in enumerate(names):
        for h in range(4):
            rain = None if i % 2 or h == 1 else 0.1 * h
            rows.append((name, T0 + dt.timedelta(hours=h), None if i == 3 else 1 / 3 * (h - 1.7) * 10 ** (i - 5), rain, None))
    df = spark.createDataFrame(rows, "station string, time timestamp_ntz, temp double, prcp double, tsun double")
    measures = ["temp", "prcp", "tsun"]
    write_station_files(df, f"{tmp_path}/files", measures)
    assert sorted(map(tuple, read_station_files(spark, f"{tmp_path}/files", measures).collect()), key=str) == sorted(rows, key=str)
    [own] = (tmp_path / "files" / "series=id-Q1").glob("*.csv")
    lines = own.read_text().splitlines()
    assert lines[0] == "time,temp,prcp" and lines[2].startswith("2024-03-01 01:00:00,-2.3333") and lines[2].endswith(",")
    # columns may come in any order
    (tmp_path / "files" / "series=id-new").mkdir()
    (tmp_path / "files" / "series=id-new" / "a.csv").write_text("prcp,time\n1.5,2024-03-01 05:00:00\n")
    [new] = read_station_files(spark, f"{tmp_path}/files", measures).where("station = 'new'").collect()
    assert (new.time, new.temp, new.prcp) == (T0 + dt.timedelta(hours=5), None, 1.5)


def test_station_files_work_out_the_series_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = [(name, T0 + dt.timedelta(hours=h), 1.0 if name != "B" else None, 2.0 if name != "A" else None) for name in "ABC" for h in range(5)]
    df = spark.createDataFrame(rows, "station string, time timestamp_ntz, temp double, prcp double")
    write_station_files(df.mapInArrow(counted, df.schema), f"{tmp_path}/files", ["temp", "prcp"])
    assert seen.value == len(rows)
    assert read_station_files(spark, f"{tmp_path}/files", ["temp", "prcp"]).count() == len(rows)
