"""Benchmark decontamination: item-sized windows of documents are matched to
benchmark items by SimHash fingerprints, then by their weighted shingles."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.storage import written

#: Words in a shingle, and least similarity of a match.
WIDTH, SIMILARITY = 5, 0.8
#: A 64-bit fingerprint has 4 blocks of 16 bits.  Two fingerprints that differ in at most 15 bits differ in at most 3 bits of some block.
BLOCKS, BLOCK_BITS, RADIUS = 4, 16, 15
FLIPS = [sum(1 << i for i in bits) for n in range(RADIUS // BLOCKS + 1) for bits in itertools.combinations(range(BLOCK_BITS), n)]


def with_shingles(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by ``shingles``, the hashes of its five-word shingles in
    order.  Words are runs of letters and digits in lower case."""
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def hashed(words: Column) -> Column:
        heads = F.slice(words, 1, F.greatest(F.size(words) - (WIDTH - 1), F.lit(0)))
        return F.transform(heads, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WIDTH)]))

    # as a lambda's argument the words are split once, wherever the optimizer moves this expression
    return texts.withColumn("shingles", F.transform(F.array(words), hashed)[0]).drop("text")


def fingerprints(shingles: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash of each group of rows (columns ``shingle`` and ``weight``)."""
    ones = [F.sum(F.getbit("shingle", F.lit(i)) * F.col("weight")).alias(f"ones{i}") for i in range(64)]
    sums = shingles.groupBy(*keys).agg(*ones, F.sum("weight").alias("weight"))
    bits = " | ".join(f"shiftleft(CAST(2 * ones{i} > weight AS BIGINT), {i})" for i in range(64))
    return sums.select(*keys, "weight", F.expr(bits).alias("fingerprint"))


def by_block(prints: DataFrame, flips: list[int]) -> DataFrame:
    """A row for each block of each fingerprint and each pattern of flipped bits."""
    value = F.expr(f"CAST(shiftrightunsigned(fingerprint, block * {BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1} AS INT)")
    rows = prints.withColumn("block", F.explode(F.array(*map(F.lit, range(BLOCKS))))).withColumn("value", value)
    if flips == [0]:
        return rows
    return rows.withColumn("flip", F.explode(F.array(*map(F.lit, flips)))).withColumn("value", F.col("value").bitwiseXOR(F.col("flip"))).drop("flip")


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Benchmark items that stand in documents: one row per document and item
    (columns ``item_id`` and ``text``), with the best window's ``similarity``
    and ``first_shingle``.

    Similarity is that of the multisets of five-word shingles of the item and
    of a window with as many words: smaller counts over larger counts.  A
    window that shares no shingle with any item cannot reach it, so windows
    are laid only where an item's shingle stands, as the item would lie
    around it.  Each gets a SimHash and meets all items whose fingerprint is
    within ``RADIUS`` bits, whichever item laid it; shingles then decide.

    Texts or items that are null or have fewer than five words match nothing.
    Rows that repeat an id count as one document, whose different texts are
    searched apart; rows without id are left out.
    """
    texts = docs.filter(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = texts.withColumn("version", F.xxhash64("text"))
    source = ["id", "version"]
    item_rows = with_shingles(items.filter("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").dropDuplicates(["item_id"]))
    placed = written(item_rows.select("item_id", F.size("shingles").alias("size"), F.posexplode("shingles").alias("at", "shingle")), "items")
    item_shingles = placed.groupBy("item_id", "shingle").agg(F.count("*").alias("weight"))
    item_prints = fingerprints(item_shingles, ["item_id"])

    seeds = placed.select("shingle", "at", "size").distinct()
    hits = with_shingles(texts).select(*source, F.posexplode("shingles").alias("place", "shingle")).join(seeds, "shingle")
    windows = written(hits.select(*source, F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("start"), "size").distinct(), "windows")

    touched = texts.join(windows.select(*source).distinct(), source, "left_semi").dropDuplicates(source)
    laid = with_shingles(touched).join(windows, source).select(*source, "start", "size", F.explode(F.slice("shingles", F.col("start") + 1, F.col("size"))).alias("shingle"))
    window = [*source, "start", "size"]
    laid = written(laid.groupBy(*window, "shingle").agg(F.count("*").alias("weight")), "laid")

    ours = by_block(fingerprints(laid, window), [0]).alias("w")
    theirs = by_block(item_prints, FLIPS).alias("i")
    close = F.expr(f"w.block = i.block AND w.value = i.value AND bit_count(w.fingerprint ^ i.fingerprint) <= {RADIUS}")
    pairs = ours.join(theirs, close).select(*[f"w.{c}" for c in window], "item_id", (F.col("w.weight") + F.col("i.weight")).alias("total")).distinct()
    common = (
        pairs.join(laid, window).join(item_shingles.withColumnRenamed("weight", "item_weight"), ["item_id", "shingle"])
        .groupBy(*window, "item_id", "total").agg(F.sum(F.least("weight", "item_weight")).alias("common"))
    )
    scored = common.withColumn("similarity", F.col("common") / (F.col("total") - F.col("common"))).filter(F.col("similarity") >= similarity)
    best = F.max_by("start", F.struct("similarity", -F.col("start")))
    return scored.groupBy("id", "item_id").agg(F.max("similarity").alias("similarity"), best.alias("first_shingle")).withColumnRenamed("id", id_col)
