"""Clusters of vectors around centroids, in whole numbers throughout."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.storage import written

#: Components from this magnitude on would have distances beyond 64 bits.
LIMIT = 1 << 17


def to_binary(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of a table."""
    rows = np.ascontiguousarray(rows)
    return pa.Array.from_buffers(pa.binary(rows.itemsize * rows.shape[1]), len(rows), [None, pa.py_buffer(rows)]).cast(pa.binary())


def from_binary(column: pa.Array, width: int, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)


def to_integers(vectors: list, scale: int) -> np.ndarray:
    return np.floor(np.asarray(vectors, np.float64) * scale).astype(np.int32)


def _start(batches: Iterator[pa.RecordBatch], width: int, scale: int, k: int) -> Iterator[pa.RecordBatch]:
    """(id, components) to (id, integers, dot products with k centroids at the origin)."""
    for batch in batches:
        vectors = to_integers(batch.column(1).flatten().to_numpy().reshape(-1, width), scale)
        yield pa.RecordBatch.from_arrays([batch.column(0), to_binary(vectors), to_binary(np.zeros((len(batch), k), np.int64))], names=["id", "vector", "dots"])


def _advance(batches: Iterator[pa.RecordBatch], change: np.ndarray, norms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Carry dot products over to centroids that moved by ``change`` and now
    have squared lengths ``norms``, and assign every vector to the nearest."""
    moved = [(j, np.flatnonzero(row)) for j, row in enumerate(change) if row.any()]
    for batch in batches:
        vectors = from_binary(batch.column("vector"), change.shape[1], np.int32)
        dots = from_binary(batch.column("dots"), len(change), np.int64).copy()
        wide = vectors.astype(np.int64)
        for j, at in moved:
            dots[:, j] += wide[:, at] @ change[j, at]
        beyond = norms - 2 * dots  # squared distance less the vector's own squared length
        cluster = beyond.argmin(axis=1)
        distance = (wide * wide).sum(axis=1) + beyond[np.arange(len(cluster)), cluster]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("vector"), to_binary(dots), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
            names=["id", "vector", "dots", "cluster", "distance"],
        )


def _sum_clusters(batches: Iterator[pa.RecordBatch], k: int, width: int) -> Iterator[pa.RecordBatch]:
    """Every cluster's vectors and their sum, as rows (cluster, place, total);
    the place after the last component holds the number of vectors."""
    total = np.zeros((k, width + 1), np.int64)
    for batch in batches:
        vectors, cluster = from_binary(batch.column("vector"), width, np.int32), batch.column("cluster").to_numpy()
        for j in np.unique(cluster):
            own = vectors[cluster == j]
            total[j, :width] += own.sum(axis=0, dtype=np.int64)
            total[j, width] += len(own)
    cluster, place = np.divmod(np.arange(total.size), width + 1)
    yield pa.RecordBatch.from_arrays([pa.array(cluster, pa.int32()), pa.array(place, pa.int32()), pa.array(total.ravel())], names=["cluster", "place", "total"])


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024, seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Group vectors around ``k`` centroids.

    Components become floor(scale * x).  Centroids start as the vectors whose
    ``seed:id`` has the smallest SHA-256.  In each round every vector joins
    the nearest centroid (the first of several), then centroids move to the
    floor of their vectors' mean; one without vectors stays.

    Returns per vector ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (sums of distances over the cluster and over all) and
    ``centroid_sha256``, the digest of the centroid's comma-joined components.
    Left out are null vectors, those of another width and those with a
    component that is null, not finite or at least 2**17 in magnitude.
    Repeated rows count each; a vector without id is clustered, but starts no
    centroid unless others lack.  With fewer than ``k`` vectors there are
    fewer centroids, with none the result is empty.

    Every vector's dot products with all centroids are persisted, and each
    round updates them by the components in which a centroid moved.  All
    rounds are narrow steps, so what a lost executor held is computed anew
    from its own part of the input.  Only sums per cluster reach the driver.
    """
    value = F.col(vector_col)
    usable = (F.size(value) == width) & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < LIMIT))
    rows = vectors.filter(usable).select(F.col(id_col).alias("id"), value.cast("array<double>").alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    id_type = rows.schema["id"].dataType.simpleString()
    if not first:
        return rows.select(
            F.col("id").alias(id_col), F.lit(0).alias("cluster"), *[F.lit(0).cast("long").alias(c) for c in ("distance", "cluster_inertia", "inertia")], F.lit("").alias("centroid_sha256")
        )
    centers = to_integers([r.vector for r in first], scale).astype(np.int64)
    k, change = len(centers), centers
    state = rows.mapInArrow(partial(_start, width=width, scale=scale, k=k), f"id {id_type}, vector binary, dots binary")
    for turn in range(rounds + 1):
        step = partial(_advance, change=change, norms=(centers * centers).sum(axis=1))
        before, state = state, state.mapInArrow(step, f"id {id_type}, vector binary, dots binary, cluster int, distance long").persist()
        if turn < rounds:
            parts = state.select("vector", "cluster").mapInArrow(partial(_sum_clusters, k=k, width=width), "cluster int, place int, total long")
            sums = np.zeros((k, width + 1), object)
            for r in parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
                sums[r.cluster, r.place] = int(r.total)
            moved = np.array([row[:-1] // row[-1] if row[-1] else old for row, old in zip(sums, centers, strict=True)]).astype(np.int64)
            centers, change = moved, moved - centers
            before.unpersist()
            if not change.any():
                break
    found = written(state.select("id", "cluster", "distance"), "clusters")
    before.unpersist()
    state.unpersist()
    inertia = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centers.tolist()]
    of_cluster = lambda values: F.array(*[F.lit(x) for x in values])[F.col("cluster")]
    return found.select(
        F.col("id").alias(id_col), "cluster", "distance",
        of_cluster([inertia.get(j, 0) for j in range(k)]).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        of_cluster(digests).alias("centroid_sha256"),
    )
