"""How the sources of each language differ in their use of words."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.llm.storage import bound_batches, written

#: Lower-cases A-Z and blanks every other ASCII byte but a-z; bytes of other letters stay.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
#: Bytes of a text split into words at a time.
SLICE_BYTES = 1 << 20
#: Words that a worker counts before it hands its counts on.
WORDS_HELD = 300_000
#: Shares are in parts of this, and every count is raised by SMOOTHING.
SCALE, SMOOTHING = 1_000_000_000, 5
#: Shares compared in one task: sources of a language times words.
CELLS = 500_000


def count_words(text: bytes) -> Counter:
    """Occurrences of every word of a UTF-8 text.  Words are runs of ASCII
    letters and all characters beyond ASCII; A-Z count as a-z."""
    plain, words, at = text.translate(LETTERS), Counter(), 0
    while at < len(plain):
        to = plain.find(b" ", at + SLICE_BYTES)
        to = len(plain) if to < 0 else to
        words.update(plain[at:to].split())
        at = to
    return words


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, text) to (lang, source, term, documents with it, occurrences),
    summed over as many documents as memory allows.  A null term names a
    group, which may have no words."""
    groups: dict[tuple, tuple[Counter, Counter]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (holders, found) in groups.items():
            terms = pa.array([None, *found], pa.binary()).view(pa.string())
            n = len(terms)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), terms,
                 pa.array([0, *map(holders.__getitem__, found)], pa.int64()), pa.array([0, *found.values()], pa.int64())],
                names=["lang", "source", "term", "docs", "n"],
            )
        groups.clear()

    for batch in batches:
        texts = batch.column("text").view(pa.binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts, strict=True):
            holders, found = groups.setdefault((lang, source), (Counter(), Counter()))
            words = count_words(text.as_py())
            holders.update(words.keys())
            found.update(words)
        if sum(len(found) for _, found in groups.values()) > WORDS_HELD:
            yield from rows()
    yield from rows()


def _distances(shares: pd.DataFrame) -> pd.DataFrame:
    """Sum over words of the absolute differences between the shares of each
    two sources.  A row without term has the share of words that its source lacks."""
    base = shares[shares["term"].isna()].sort_values("source", ignore_index=True)
    known = shares[shares["term"].notna()]
    column, terms = pd.factorize(known["term"])
    table = np.repeat(base["p"].fillna(0).to_numpy(np.int64)[:, None], len(terms), axis=1)
    table[pd.Index(base["source"]).get_indexer(known["source"]), column] = known["p"].to_numpy(np.int64)
    names, (a, b) = base["source"].to_numpy(), np.triu_indices(len(base), 1)
    sums = [np.abs(table[i + 1 :] - table[i]).sum(axis=1) for i in range(len(base))]
    return pd.DataFrame({"lang": base["lang"].iloc[0], "a": names[a], "b": names[b], "value": np.concatenate(sums).astype(np.int64)})


def compare_sources(docs: DataFrame, min_docs: int = 30, top: int = 50, text_col: str = "text") -> DataFrame:
    """Compare the sources of each language by their shares of its words.

    A language keeps the words in at least ``min_docs`` of its documents.  A
    source's share of a word is 1 + floor(SCALE * (count + 5) / (all counts +
    5 * kept words)), in whole numbers; the language as a whole has shares too.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``
    (by value, then item).  Part ``pair`` has each other source of the
    language and the sum of all differences between the two sources' shares;
    part ``term`` the ``top`` words of the source whose share exceeds the
    language's most.  Null languages, sources and texts count as empty
    strings.  A source without kept words has pairs, but no terms; a language
    with one source has no pairs.  An empty table gives an empty result; a
    repeated row counts again, and texts may have any length.

    Counts are summed in the workers before they are shuffled, so a source
    with most of the documents costs no more than others.  Pairs are summed
    over slices of the vocabulary.
    """
    plain = bound_batches(docs).select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in (("lang", "lang"), ("source", "source"), (text_col, "text"))])
    parts = plain.mapInArrow(_count_batches, "lang string, source string, term string, docs long, n long")
    counts = written(parts.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n")), "word-counts")

    terms = counts.filter("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n_lang"))
    kept = written(counts.drop("docs").join(terms.filter(F.col("docs") >= min_docs).drop("docs"), ["lang", "term"]), "kept-words")

    languages = kept.select("lang", "term", "n_lang").distinct().groupBy("lang").agg(F.count("*").alias("v"), F.sum("n_lang").alias("all_lang"))
    sources = kept.groupBy("lang", "source").agg(F.sum("n").alias("all_source"))
    groups = counts.filter("term IS NULL").select("lang", "source").join(languages, "lang", "left").join(sources, ["lang", "source"], "left")
    groups = written(groups.fillna(0, ["v", "all_lang", "all_source"]), "sources")

    def share(count: str, total: str):
        return F.expr(f"1 + (CAST({count} AS DECIMAL(20, 0)) + {SMOOTHING}) * {SCALE} DIV NULLIF({total} + {SMOOTHING} * v, 0)")

    shares = kept.join(groups, ["lang", "source"]).select("lang", "source", "term", share("n", "all_source").alias("p"), share("n_lang", "all_lang").alias("q"))

    slices = groups.withColumn("slices", (F.col("v") * F.count("*").over(Window.partitionBy("lang")) / CELLS).cast("int") + 1)
    absent = slices.select("lang", "source", F.lit(None).cast("string").alias("term"), share("0", "all_source").alias("p"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    number = slices.select("lang", "slices").distinct()
    present = shares.join(number, "lang").select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), "slices").cast("int").alias("slice"))
    sums = present.unionByName(absent).groupBy("lang", "slice").applyInPandas(_distances, "lang string, a string, b string, value long")
    pairs = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    ends = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = pairs.select("lang", ends.alias("ends"), "value").select("lang", "ends.source", F.lit("pair").alias("part"), "ends.item", "value")

    typical = shares.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", order).unionByName(typical.withColumn("rank", order).filter(F.col("rank") <= top))
