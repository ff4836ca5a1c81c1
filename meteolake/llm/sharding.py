"""Sharding by longest-processing-time scheduling: groups that must stay
together go, largest first, to the least-loaded shard."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.llm.storage import written


def schedule(items: Iterable[tuple[object, int]], shards: int) -> dict[object, int]:
    """Assign (key, size) items, largest first, to the least-loaded shard;
    ties go by key and by shard number."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for key, size in sorted(items, key=lambda x: (-x[1], x[0])):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        placed[key] = shard
    return placed


def assign_shards(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", row_bytes: int = 8, pieces: int = 500,
) -> DataFrame:
    """Put every row into a shard so that the shards' sizes in bytes are near
    equal and equal texts share a shard.

    A row's ``size`` is its text's UTF-8 bytes (none for a null) plus
    ``row_bytes``.  Groups of at least 1/``pieces`` of a shard are scheduled
    one by one; there are at most ``shards * pieces`` of them.  Smaller ones
    are first packed by hash into ``shards * pieces`` packs, so the heap holds
    a bounded number of items however many rows there are.  ``slot`` counts
    each shard's rows from 0 without gaps.  Null texts form one group, empty
    texts another; repeated rows each get a slot; an empty table gives an
    empty result.
    """
    packs = shards * pieces
    text = F.col(text_col)
    sized = written(
        docs.select(
            F.col(id_col).alias("id"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + row_bytes).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.coalesce(F.md5(text.cast("binary")), F.lit("")).alias("text_key"),
        ).withColumn("pack", F.pmod(F.xxhash64("text_key"), F.lit(packs)).cast("int")),
        "sized",
    )
    total = sized.agg(F.sum("size")).first()[0] or 0
    groups = sized.groupBy("text_key", "pack").agg(F.sum("size").alias("size"))
    alone = F.col("size") * packs >= total
    items = (
        groups.groupBy(F.when(alone, F.col("text_key")).alias("text_key"), F.when(~alone, F.col("pack")).alias("pack"))
        .agg(F.sum("size").alias("size")).collect()
    )
    placed = schedule(((x.text_key if x.pack is None else f"pack {x.pack:09d}", x.size) for x in items), shards)
    by_pack = {int(k[5:]): v for k, v in placed.items() if k.startswith("pack ")}
    by_text = {k: v for k, v in placed.items() if not k.startswith("pack ")}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, seen = TaskContext.get().partitionId(), [0] * shards
        for batch in batches:
            shard = batch["text_key"].map(by_text).fillna(batch["pack"].map(by_pack)).astype("int32")
            batch["shard"], batch["part"] = shard, part
            batch["nth"] = batch.groupby("shard").cumcount() + shard.map(dict(enumerate(seen)))
            for k, n in shard.value_counts().items():
                seen[k] += int(n)
            yield batch[["id", "size", "text_crc32", "shard", "part", "nth"]]

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = written(
        sized.mapInPandas(place, f"id {id_type}, size long, text_crc32 long, shard int, part int, nth long"), "sharded"
    )
    # a row's slot: rows of its shard in earlier parts, then those before it in its own
    counts = rows.groupBy("part", "shard").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return rows.join(offsets, ["part", "shard"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("offset") + F.col("nth")).alias("slot")
    )
