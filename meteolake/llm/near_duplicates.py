"""Near-duplicate groups by SetSketch: registers are truncated minima on an
exponential scale; bands of registers propose pairs, the registers' low bits
and a joint likelihood estimate thin them out, and full shingle sets decide."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.graph import connected_components
from meteolake.llm.shingles import mix, shingle_sets
from meteolake.llm.storage import bound_batches, written

#: Bands of registers, and the chance that two documents at the threshold share none of them.
BANDS, MISSED = 40, 2e-4
REGISTERS = 1024
#: Base and rate of the registers' scale, and the largest register value.
BASE, RATE, TOP = 1.001, 20.0, 65535
#: Standard errors by which an estimate may lie below the threshold before a pair is given up.
ERRORS = 4.5
#: 64-bit words that hold one low bit of every register.
_WORDS = REGISTERS // 64

_FACTORS = (mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_MOST_ROWS = REGISTERS // BANDS
_BAND_FACTORS = mix(np.arange(1001, 1001 + BANDS * _MOST_ROWS, dtype=np.uint64)).reshape(BANDS, _MOST_ROWS) | np.uint64(1)


def rows_per_band(percent: int) -> int:
    """The most registers in a band with which two documents whose similarity
    is ``percent`` share no band with a probability of at most ``MISSED``."""
    rows = _MOST_ROWS
    while rows > 1 and (1 - (percent / 100) ** rows) ** BANDS > MISSED:
        rows -= 1
    return rows


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of 64-bit hashes.  The sketch of a union
    is the elementwise maximum of its parts' sketches."""
    low = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 64):
        np.minimum(low, (values[at : at + 64, None] * _FACTORS).min(axis=0), out=low)
    exponential = -np.log1p(-(low + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP).astype(np.uint16)


def low_bits(sketch: np.ndarray) -> np.ndarray:
    """The two lowest bits of all registers, as 64-bit words: first bits, then second bits."""
    return np.packbits(np.concatenate([sketch & 1, sketch >> 1 & 1]).astype(bool)).view(np.int64)


def list_column(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *parts])))


def sketch_rows(batches: Iterator[pa.RecordBatch], band_rows: int) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, size of the shingle set, its digest, band keys, low bits of the registers)."""
    nothing, factors = np.zeros(0, np.int64), _BAND_FACTORS[:, :band_rows]
    for batch in batches:
        for at in range(0, len(batch), 2000):
            part = batch.slice(at, 2000)
            sizes, digests, bands, bits = [], [], [], []
            for shingles in shingle_sets(part.column(1)):
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                if len(shingles):
                    sketch = registers(shingles)
                    rows = sketch[: BANDS * band_rows].reshape(BANDS, band_rows).astype(np.uint64)
                    bands.append(mix((rows * factors).sum(axis=1) + factors[:, 0]).view(np.int64))
                    bits.append(low_bits(sketch))
                else:
                    bands.append(nothing)
                    bits.append(nothing)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), list_column(bands), list_column(bits)],
                names=["id", "n_shingles", "digest", "bands", "bits"],
            )


def set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, the registers and the shingle set's sorted hashes)."""
    for batch in batches:
        for at in range(0, len(batch), 2000):
            part = batch.slice(at, 2000)
            sets = pa.array([registers(x).tobytes() + x.tobytes() for x in shingle_sets(part.column(1))], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), sets], names=["id", "shingles"])


def screen(a: str, b: str, similarity: float) -> Column:
    """Whether the low bits of two sketches allow for ``similarity``.  Equal
    registers have equal bits, others agree in both by chance once in four."""
    agree = similarity + (1 - similarity) / 4
    least = REGISTERS * agree - ERRORS * (REGISTERS * agree * (1 - agree)) ** 0.5
    differ = [f"bit_count(({a}[{k}] ^ {b}[{k}]) | ({a}[{k + _WORDS}] ^ {b}[{k + _WORDS}]))" for k in range(_WORDS)]
    return F.expr(" + ".join(differ)) <= int(REGISTERS - least)


def likely(a: np.ndarray, b: np.ndarray, n_a: int, n_b: int, similarity: float) -> np.ndarray:
    """Whether the maximum-likelihood estimate of the Jaccard similarity,
    jointly from the registers of ``a`` that are larger, smaller and equal and
    from both set sizes, reaches ``similarity``: the log-likelihood is concave,
    so its slope there tells."""
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    u = n_a / (n_a + n_b)
    v = 1 - u
    only_a, only_b = np.maximum(u - v * similarity, 1e-9), np.maximum(v - u * similarity, 1e-9)
    return (a.shape[1] - above - below) / similarity >= above * v / only_a + below * u / only_b


def linked_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) whose shingle sets overlap by ``percent``; sets are only
    compared where the likelihood estimate allows for that."""
    share, head = percent / 100, 2 * REGISTERS
    least = share - ERRORS * (share * (1 - share) / REGISTERS) ** 0.5
    for batch in batches:
        found = []
        for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
            x, y = x.as_buffer(), y.as_buffer()
            sketches = [np.frombuffer(z, np.uint16, REGISTERS)[None] for z in (x, y)]
            x, y = np.frombuffer(x, np.uint64, offset=head), np.frombuffer(y, np.uint64, offset=head)
            if not likely(*sketches, len(x), len(y), least)[0]:
                found.append(False)
                continue
            both = np.concatenate([x, y])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            found.append(100 * common >= percent * (len(both) - common))
        yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))


def with_both(pairs: DataFrame, values: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``column`` of both ends of each pair as ``name_a`` and ``name_b``."""
    for end in "ab":
        pairs = pairs.join(values.select(F.col("id").alias(end), F.col(column).alias(f"{name}_{end}")), end)
    return pairs


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles overlap by at least
    ``percent`` of their union.

    Returns per row the set's size ``n_shingles``, ``component_id`` (smallest
    id that links reach, itself included) and ``kept`` (its own id is that
    one).  Words are compared without ASCII case; a text of fewer than five
    words is one shingle; one without words, or null, is linked with nothing.
    Rows that repeat an id count as one document; a row without id is linked
    with nothing and kept.

    Equal sets are joined first and only one document of each goes on.  Its
    register bands put it into buckets; two documents at a threshold of 20% or
    more share one with a probability of at least 0.9998.  In every bucket a few members are
    compared with all others that are not yet in their component, then leave
    it; the number of those grows sixteenfold in each pass until no bucket holds
    two components.  A pair is compared in the first of its common buckets.  Members that meet the most documents go first: in a group
    of copies that is the text they were made from, in all buckets the same.
    So large groups of copies need few comparisons, yet no pair in a bucket
    stays undecided.
    """
    docs = bound_batches(docs)
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = written(texts.mapInArrow(partial(sketch_rows, band_rows=rows_per_band(percent)), f"id {id_type}, n_shingles long, digest binary, bands array<long>, bits array<long>"), "sketches")
    able = sketches.filter("n_shingles > 0 AND id IS NOT NULL")
    equal = written(able.groupBy("digest").agg(F.min("id").alias("same")), "equal")
    single = able.join(equal.select("digest", F.col("same").alias("id")), ["digest", "id"], "left_semi")

    placed = single.select("id", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("size"), F.min("id").alias("least"), F.max("id").alias("most")).filter("least < most")
    members = written(placed.join(shared.select("bucket", "size"), "bucket"), "members")
    involved = written(members.groupBy("id").agg(F.sum("size").alias("company")), "involved")
    members = members.select("bucket", "id")
    traits = written(single.select("id", "n_shingles", "bits", "bands").dropDuplicates(["id"]).join(involved, "id"), "traits")
    sets = written(texts.join(involved, "id", "left_semi").mapInArrow(set_rows, f"id {id_type}, shingles binary"), "sets")

    pair_type = f"a {id_type}, b {id_type}"
    labels = traits.select("id", F.col("id").alias("label"))
    turn = 0
    while True:
        rows = members.join(labels, "id")
        mixed = rows.groupBy("bucket").agg(F.min("label").alias("least"), F.max("label").alias("most")).filter("least < most")
        rows = written(rows.join(mixed, "bucket", "left_semi"), "mixed")
        if rows.isEmpty():
            break
        rows = rows.join(traits, "id")
        seat = F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(16**turn))
        chosen = rows.groupBy("bucket", seat.alias("seat")).agg(F.max(F.struct("company", F.xxhash64("id").alias("rank"), "id")).alias("p"))
        chosen = written(chosen.select("bucket", F.col("p.id").alias("id")), "chosen")
        others = chosen.join(rows.distinct(), ["bucket", "id"]).select("bucket", *[F.col(c).alias(f"other_{c}") for c in ("id", "label", "n_shingles", "bits", "bands")])
        near = F.least("n_shingles", "other_n_shingles") * 100 >= F.greatest("n_shingles", "other_n_shingles") * percent
        wanted = (rows["bucket"] == others["bucket"]) & (F.col("label") != F.col("other_label")) & near & screen("bits", "other_bits", percent / 100)
        wanted &= rows["bucket"] == F.array_min(F.array_intersect("bands", "other_bands"))  # in one bucket only
        pairs = rows.join(others, wanted).select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()
        links = written(with_both(pairs, sets, "shingles", "set").mapInArrow(partial(linked_pairs, percent=percent), pair_type), "links")
        ends = with_both(links, labels, "label", "label").select(F.col("label_a").alias("a"), F.col("label_b").alias("b"))
        moved = connected_components(ends).select(F.col("node").alias("label"), "root")
        labels = written(labels.join(moved, "label", "left").select("id", F.coalesce("root", "label").alias("label")), "labels")
        members = rows.select("bucket", "id").join(chosen, ["bucket", "id"], "left_anti")
        turn += 1

    smallest = labels.groupBy("label").agg(F.min("id").alias("component"))
    found = equal.join(labels.withColumnRenamed("id", "same"), "same", "left").join(smallest, "label", "left")
    found = found.select("digest", F.coalesce("component", "same").alias("component"))
    able_here = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    component = F.when(able_here, F.col("component")).otherwise(F.col("id"))
    return sketches.join(found, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")
    )
