"""Language identification in two levels: linear support vector machines pick
the language family, then machines for each pair of its languages vote."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.llm.storage import bound_batches, written

#: Closely related languages by family; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("pl", "cs", "sk", "ru", "uk", "be", "bg", "sr", "hr", "sl", "mk"),
    "uralic": ("fi", "et", "hu"),
    "baltic": ("lt", "lv"),
}
UNDETERMINED = "und"
#: Bound of the training sample: documents of each language.
SAMPLE_DOCUMENTS = 300

BUCKETS = 4096
_CHUNK = 1 << 20
_LETTER = regex.compile(r"\p{L}")
_NORMAL = bytes(b if b >= 0x80 or 97 <= b <= 122 else 32 for b in range(256))


class Machine(NamedTuple):
    """Separates ``left`` (positive) from ``right``."""

    left: str
    right: str
    weights: np.ndarray
    bias: float


class LanguageModel(NamedTuple):
    family: dict[str, str]  # of each language
    families: list[Machine]
    languages: dict[str, list[Machine]]  # by family


def profile(text: str) -> np.ndarray:
    """Share of each bucket of hashed byte trigrams in a whole text."""
    data = np.frombuffer(b" %b " % text.lower().encode("utf-8", "surrogatepass").translate(_NORMAL), np.uint8)
    counts = np.zeros(BUCKETS)
    for at in range(0, max(1, len(data) - 2), _CHUNK):
        x = data[at : at + _CHUNK + 2].astype(np.uint32)
        key = (x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(0x9E3779B1)
        counts += np.bincount(key >> np.uint32(20), minlength=BUCKETS)
    return counts / counts.sum()


def fit_machine(left: str, right: str, x: np.ndarray, is_left: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> Machine:
    """Linear machine with squared hinge loss, both sides weighing the same,
    fitted by accelerated gradient descent on columns of equal scale."""
    scale = 1 / np.sqrt(x.mean(axis=0) + 1e-6)
    z, y = np.column_stack([x * scale, np.ones(len(x))]), np.where(is_left, 1.0, -1.0)
    share = np.where(is_left, 0.5 / is_left.sum(), 0.5 / (~is_left).sum())
    rate = 1 / (2 * (share * (z**2).sum(axis=1)).sum() + penalty)
    w = ahead = np.zeros(z.shape[1])
    for step in range(steps):
        short = np.maximum(0, 1 - y * (z @ ahead))
        moved = ahead + rate * (2 * (share * short * y) @ z - penalty * ahead)
        w, ahead = moved, moved + step / (step + 3) * (moved - w)
    return Machine(left, right, w[:-1] * scale, float(w[-1]))


def fit_languages(x: np.ndarray, langs: np.ndarray) -> LanguageModel:
    """Fit machines for each pair of families and for each pair of languages in a family."""
    named = {lang: family for family, members in FAMILIES.items() for lang in members}
    family = {lang: named.get(lang, lang) for lang in sorted(set(langs))}
    of = np.array([family[lang] for lang in langs])

    def pairs(classes: list[str], label: np.ndarray) -> list[Machine]:
        chosen = {(a, b): np.isin(label, (a, b)) for a, b in itertools.combinations(classes, 2)}
        return [fit_machine(a, b, x[rows], label[rows] == a) for (a, b), rows in chosen.items()]

    names = sorted(set(family.values()))
    return LanguageModel(family, pairs(names, of), {f: pairs([k for k, v in family.items() if v == f], langs) for f in names})


def vote(x: np.ndarray, classes: list[str], machines: list[Machine]) -> tuple[str, float]:
    """Winner of most pairs (then by margin) and its least certain win as a
    probability-like number."""
    if len(classes) == 1:
        return classes[0], 1.0
    wins, least = dict.fromkeys(classes, 0.0), dict.fromkeys(classes, np.inf)
    for m in machines:
        margin = float(m.weights @ x + m.bias)
        for name, value in ((m.left, margin), (m.right, -margin)):
            wins[name] += (value > 0) + 1e-3 * np.tanh(value)
            least[name] = min(least[name], value)
    best = max(classes, key=lambda k: wins[k])
    return best, float(1 / (1 + np.exp(-3 * np.clip(least[best], -50, 50))))


def predict(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """Language and certainty of one text."""
    if not model.family or not text or not _LETTER.search(text):
        return UNDETERMINED, 0.0
    x = profile(text)
    family, sure = vote(x, list(model.languages), model.families)
    language, surer = vote(x, [k for k, v in model.family.items() if v == family], model.languages[family])
    return language, sure * surer


def held_out(id_col: str) -> Column:
    """Whether a document is kept from training: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_languages(docs: DataFrame) -> LanguageModel:
    """Learn from documents with a language that are not held out, at most
    ``SAMPLE_DOCUMENTS`` of each language, picked by a hash of the id."""
    docs = bound_batches(docs)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    able = docs.filter(~held_out("doc_id") & F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "lang")
    picked = written(able.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= SAMPLE_DOCUMENTS).select("doc_id", "lang").distinct(), "labelled")

    def profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["profile"] = [profile(x).astype(np.float32).tobytes() for x in batch.pop("text")]
            yield batch

    rows = docs.select("doc_id", "lang", "text").filter("text IS NOT NULL").join(picked, ["doc_id", "lang"])
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sample = sorted(rows.mapInPandas(profiles, f"doc_id {id_type}, lang string, profile binary").collect())
    if not sample:
        return LanguageModel({}, [], {})
    return fit_languages(np.array([np.frombuffer(x.profile, np.float32) for x in sample]), np.array([x.lang for x in sample]))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language ``lang_pred`` of every whole text, with a ``score`` from 0 to 1.

    A null text, one without a letter, or any text when no language was
    learned is ``und`` with score 0.  Repeated rows each give their row;
    other columns are not read.
    """
    docs = bound_batches(docs)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [predict(x, model) for x in batch.pop("text")]
            batch["lang_pred"], batch["score"] = [x[0] for x in found], [x[1] for x in found]
            yield batch

    rows = docs.select(F.col(id_col).alias("id"), held_out(id_col).alias("held_out"), F.col(text_col).alias("text"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, held_out boolean, lang_pred string, score double"
    return rows.mapInPandas(run, schema).withColumnRenamed("id", id_col)
