"""Exact nearest stations for many points without comparing all pairs: the
nearest few, or the nearest in each compass direction.

Points and stations are mapped to unit vectors and bucketed into cubic
cells of the 3-D space.  A point looks only at the 27 cells around its own;
any station outside that block is farther (in chord distance, which orders
exactly like great-circle distance) than one cell edge, so when the k-th
candidate lies within one edge the answer is exact.  Points that are not yet
resolved retry with cells twice as large.  The first cells are small enough
that a station shares its own with few others even where stations crowd.
Every step is an equi-join on a cell id; no cross join is formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.functions.scalars import haversine_km


def _unit(lat: str, lon: str):
    la, lo = F.radians(F.col(lat)), F.radians(F.col(lon))
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def _cells(x, y, z, edge: float):
    return [F.floor(c / F.lit(edge)).cast("long") for c in (x, y, z)]


#: Other stations that a station's first cell may hold on average, the smallest
#: cell edge (under a metre, for stations at one place) and the largest, which
#: lets every point see all stations.
CROWD, SMALLEST_EDGE, LARGEST_EDGE = 8, 1e-7, 2.0


def _placed(df: DataFrame, prefix: str) -> DataFrame:
    """Add the unit vector of ``<prefix>_lat`` and ``<prefix>_lon`` as ``<prefix>x``, ``y``, ``z``."""
    return df.select("*", *[c.alias(f"{prefix}{axis}") for c, axis in zip(_unit(f"{prefix}_lat", f"{prefix}_lon"), "xyz", strict=True)])


def first_edge(stations: DataFrame) -> float:
    """The largest cell edge of 2, 1, 1/2, ... with which stations share their
    cell with at most ``CROWD`` stations on average."""
    edge = LARGEST_EDGE
    while edge > SMALLEST_EDGE:
        cells = stations.groupBy(*_cells(F.col("sx"), F.col("sy"), F.col("sz"), edge)).count()
        sums = cells.agg(F.sum("count").alias("n"), F.sum(F.col("count").cast("double") ** 2).alias("pairs")).first()
        if not sums["n"] or sums["pairs"] / sums["n"] <= CROWD:
            break
        edge /= 2
    return edge


def _candidates(points: DataFrame, stations: DataFrame, edge: float) -> DataFrame:
    """Pairs of a point and a station in the 27 cells around it, with their
    distance and ``near``: whether no station outside can be closer."""
    cells = stations.select("*", *[c.alias(n) for c, n in zip(_cells(F.col("sx"), F.col("sy"), F.col("sz"), edge), ("cx", "cy", "cz"), strict=True)])
    own = _cells(F.col("px"), F.col("py"), F.col("pz"), edge)
    steps = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]
    around = F.array(*[F.struct(*[(c + d).alias(n) for c, d, n in zip(own, step, ("cx", "cy", "cz"), strict=True)]) for step in steps])
    pairs = points.select("*", F.explode(around).alias("_c")).select("*", "_c.*").drop("_c").join(cells, ["cx", "cy", "cz"])
    chord = F.sqrt(F.pow(F.col("px") - F.col("sx"), 2) + F.pow(F.col("py") - F.col("sy"), 2) + F.pow(F.col("pz") - F.col("sz"), 2))
    near = F.lit(True) if edge >= LARGEST_EDGE else chord <= edge * (1 - 1e-9)
    return pairs.withColumns({"distance_km": haversine_km("p_lat", "p_lon", "s_lat", "s_lon"), "near": near})


def nearest(spark: SparkSession, points: DataFrame, stations: DataFrame, k: int = 4, point_id: str = "site_id") -> DataFrame:
    """For each point, the ``k`` nearest stations by haversine distance
    (radius 6371 km), ranked with ties broken by station id.  Output:
    point id, rank, station, distance_km."""
    st = _placed(stations.select("station", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon")), "s").checkpoint()
    want = min(k, st.count())
    if want == 0:
        id_type = points.schema[point_id].dataType.simpleString()
        return spark.createDataFrame([], f"{point_id} {id_type}, rank int, station string, distance_km double")
    pending = _placed(points.select(point_id, F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon")), "p")
    edge, found = first_edge(st), None
    while True:
        order = Window.partitionBy(point_id).orderBy("distance_km", "station")
        top = _candidates(pending, st, edge).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= want)
        sure = F.count_if("near").over(Window.partitionBy(point_id)) == want
        top = top.where(F.col("near")).withColumn("_sure", sure).where("_sure").select(point_id, "rank", "station", "distance_km").checkpoint()
        found = top if found is None else found.unionByName(top)
        pending = pending.join(top.select(point_id).distinct(), point_id, "left_anti").checkpoint()
        if edge >= LARGEST_EDGE or pending.isEmpty():
            return found
        edge *= 2


def bearing(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Initial great-circle bearing in degrees clockwise from north, 0 to below 360."""
    a, b = F.radians(F.col(lat1)), F.radians(F.col(lat2))
    turn = F.radians(F.col(lon2)) - F.radians(F.col(lon1))
    angle = F.degrees(F.atan2(F.sin(turn) * F.cos(b), F.cos(a) * F.sin(b) - F.sin(a) * F.cos(b) * F.cos(turn)))
    return F.pmod(angle + 360.0, F.lit(360.0))


def compass_role(degrees: Column) -> Column:
    """The quarter of the compass that a bearing lies in; each is centred on its name."""
    return F.when(degrees < 45, "north").when(degrees < 135, "east").when(degrees < 225, "south").when(degrees < 315, "west").otherwise("north")


def nearest_by_direction(stations: DataFrame) -> DataFrame:
    """Each station's nearest other station to the west, east, north and
    south, however far; ties go to the smaller id, and a station at the same
    place lies in no direction.  Stations without a position take no part.

    Output: target, role, neighbor, distance_km.  Only directions in which no
    station is known yet go on to larger cells.
    """
    at = stations.where("lat IS NOT NULL AND lon IS NOT NULL").dropDuplicates(["station"])
    st = _placed(at.select("station", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon")), "s").checkpoint()
    roles = F.explode(F.array(*map(F.lit, ("west", "east", "north", "south"))))
    pending = _placed(at.select(F.col("station").alias("target"), F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"), roles.alias("wanted")), "p")
    edge, found, key = first_edge(st), None, ["target", "role"]
    while True:
        # one row per point, with the directions still open
        points = pending.groupBy("target", "p_lat", "p_lon", "px", "py", "pz").agg(F.collect_set("wanted").alias("wanted"))
        pairs = _candidates(points, st, edge).where("near AND (p_lat != s_lat OR p_lon != s_lon)")
        pairs = pairs.withColumn("role", compass_role(bearing("p_lat", "p_lon", "s_lat", "s_lon"))).where(F.array_contains("wanted", F.col("role")))
        best = pairs.groupBy(*key).agg(F.min(F.struct("distance_km", "station")).alias("b"))
        best = best.select(*key, F.col("b.station").alias("neighbor"), F.col("b.distance_km").alias("distance_km")).checkpoint()
        found = best if found is None else found.unionByName(best)
        pending = pending.join(best.select("target", F.col("role").alias("wanted")), ["target", "wanted"], "left_anti").checkpoint()
        if edge >= LARGEST_EDGE or pending.isEmpty():
            return found
        edge *= 2
