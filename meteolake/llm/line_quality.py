"""Document quality: a linear-chain conditional random field labels each line
as content or boilerplate, and the share of content decides."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.shingles import EXACT, mix, word_hashes
from meteolake.llm.storage import bound_batches, written

#: Limits of the plain rules: fewest words, and the largest share of words in repeated three-word windows.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: Least share of a document's words that must stand in content lines.
LEAST_CONTENT = 0.5
#: Bounds of the training sample: documents, and lines of each.
SAMPLE_DOCUMENTS, SAMPLE_LINES = 1000, 100

_LETTER, _UPPER, _SYMBOL, _BANG, _DIGIT, _MARK, _SPACE, _MORE = range(8)  # kinds of bytes; the last continue a character


def _kinds() -> np.ndarray:
    kinds = np.full(256, _MARK, np.int64)
    kinds[97:123] = kinds[0xC0:] = _LETTER
    kinds[65:91], kinds[48:58], kinds[33] = _UPPER, _DIGIT, _BANG
    kinds[0x80:0xC0] = _MORE
    kinds[[9, 10, 11, 12, 13, 32]] = _SPACE
    kinds[list(b"#*$%&|<>")] = _SYMBOL
    return kinds


_KIND = _kinds()
N_FEATURES = 10


class LineModel(NamedTuple):
    """Weights of a two-label chain: ``content`` scores features for content
    against boilerplate; ``change`` is the score of two neighbouring lines,
    indexed by their labels (0 boilerplate, 1 content)."""

    content: np.ndarray
    change: np.ndarray


class Measures(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    features: np.ndarray  # of each line with a word
    line_words: np.ndarray


def repeated_words(data: np.ndarray) -> int:
    """Words that stand in a three-word window found twice or more."""
    words, _ = word_hashes(data, np.array([0, len(data)]), EXACT)
    if len(words) < 4:
        return 0
    windows = mix(words[:-2] * np.uint64(3) + mix(words[1:-1] * np.uint64(5) + words[2:]))
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    inside = np.zeros(len(words), bool)
    for at in (order[1:][same], order[:-1][same]):
        inside[at] = inside[at + 1] = inside[at + 2] = True
    return int(inside.sum())


def measure(text: str | None) -> Measures:
    """Counts over a whole text, and features of its lines."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    data = np.frombuffer(raw, np.uint8)
    kind = _KIND[data]
    line = np.cumsum(data == 10)
    n_lines = int(line[-1]) + 1 if len(line) else 1
    counts = np.bincount(line * 8 + kind, minlength=8 * n_lines).reshape(n_lines, 8)
    word = kind != _SPACE
    starts = word & ~np.r_[False, word[:-1]] if len(word) else word
    words = np.bincount(line[starts], minlength=n_lines)

    lines = [x for x in raw.split(b"\n") if x.strip()]
    seen: set[bytes] = set()
    again = np.array([x in seen or seen.add(x) is not None for x in lines], float)

    full = words > 0
    counts, words = counts[full], words[full]
    chars = counts[:, :_SPACE].sum(axis=1)
    letters = counts[:, _LETTER] + counts[:, _UPPER]
    features = np.column_stack([
        np.ones(len(words)),
        np.minimum(1, 5 * counts[:, _SYMBOL] / np.maximum(chars, 1)),
        counts[:, _UPPER] / np.maximum(letters, 1),
        np.minimum(1, counts[:, _BANG] / np.maximum(words, 1)),
        counts[:, _DIGIT] / np.maximum(chars, 1),
        np.minimum(1, 5 * counts[:, _MARK] / np.maximum(chars, 1)),
        np.log1p(words) / 5,
        words < 4,
        np.minimum(2, chars / np.maximum(words, 1) / 10),
        again,
    ])
    return Measures(int(words.sum()), int(chars.sum()), int(counts[:, _SYMBOL].sum()), int(again.sum()), repeated_words(data), features, words)


def line_sequences(documents: list[np.ndarray], labels: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Line features and line labels to learn from.  Each document of the rarer
    label stands once before and once behind one of the other label, so that
    labels are seen to change inside a text; the others stand alone, so that
    both labels stay about as frequent as they are.  Empty without both labels."""
    full = [(x, np.full(len(x), int(y))) for x, y in zip(documents, labels, strict=True) if len(x)]
    few, many = sorted(([p for p in full if p[1][0] == k] for k in (0, 1)), key=len)
    if not few:
        return []
    join = lambda a, b: (np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]]))
    around = [many[i % len(many)] for i in range(2 * len(few))]
    return many[2 * len(few) :] + [join(a, b) for a, b in zip(around[::2], few, strict=True)] + [join(b, a) for a, b in zip(around[1::2], few, strict=True)]


def fit_chain(documents: list[np.ndarray], labels: np.ndarray, steps: int = 100, penalty: float = 0.5, rate: float = 0.1) -> LineModel:
    """Fit the chain by penalised conditional likelihood.  ``documents`` holds
    each document's line features; every line bears its document's label.  Without both labels all weights are
    zero, which reads as content."""
    pairs = line_sequences(documents, labels)
    if not pairs:
        return LineModel(np.zeros(N_FEATURES), np.zeros((2, 2)))
    longest = max(len(x) for x, _ in pairs)
    lines, there = np.zeros((len(pairs), longest, N_FEATURES)), np.zeros((len(pairs), longest), bool)
    label = np.zeros((len(pairs), longest), int)
    for i, (x, y) in enumerate(pairs):
        lines[i, : len(x)], there[i, : len(x)], label[i, : len(x)] = x, True, y
    follows = there[:, 1:]
    # observed sums of features and of label pairs
    seen_content = lines[label == 1].sum(axis=0)
    seen_change = np.bincount((2 * label[:, :-1] + label[:, 1:])[follows], minlength=4).reshape(2, 2).astype(float)

    def logsum(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis=axis, keepdims=True)
        return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)

    theta = np.zeros(N_FEATURES + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        content, change = theta[:N_FEATURES], theta[N_FEATURES:].reshape(2, 2)
        score = np.zeros((*there.shape, 2))
        score[..., 1] = lines @ content
        ahead, back = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            moved = logsum(ahead[:, t - 1, :, None] + change, 1) + score[:, t]
            ahead[:, t] = np.where(there[:, t, None], moved, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            moved = logsum(change + (score[:, t + 1] + back[:, t + 1])[:, None, :], 2)
            back[:, t] = np.where(there[:, t + 1, None], moved, 0)
        whole = logsum(ahead[:, -1], 1)
        is_content = np.exp(ahead[..., 1] + back[..., 1] - whole[:, None]) * there
        both = np.exp(ahead[:, :-1, :, None] + change + (score + back)[:, 1:, None, :] - whole[:, None, None, None])
        slope = np.r_[
            seen_content - np.einsum("dl,dlf->f", is_content, lines), (seen_change - (both * follows[..., None, None]).sum(axis=(0, 1))).ravel()
        ] / len(pairs) - penalty * theta / len(pairs)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta = theta + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineModel(theta[:N_FEATURES], theta[N_FEATURES:].reshape(2, 2))


def decode(features: np.ndarray, model: LineModel) -> np.ndarray:
    """Most likely labels of a document's lines (Viterbi); ties go to content."""
    (stay0, to1), (to0, stay1) = model.change.tolist()
    zero, one, back = 0.0, 0.0, []
    for i, score in enumerate((features @ model.content).tolist()):
        if i:
            from0 = (0, zero + stay0) if zero + stay0 > one + to0 else (1, one + to0)
            from1 = (0, zero + to1) if zero + to1 > one + stay1 else (1, one + stay1)
            back.append((from0[0], from1[0]))
            zero, one = from0[1], from1[1]
        one += score
    labels = [int(one >= zero)] if len(features) else []
    for step in reversed(back):
        labels.append(step[labels[-1]])
    return np.array(labels[::-1], int)


def judge(text: str | None, model: LineModel) -> tuple:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, content_share) of one text."""
    m = measure(text)
    failed = m.n_words < LEAST_WORDS or m.n_repeat_words > MOST_REPEATED * m.n_words
    share = float((decode(m.features, model) * m.line_words).sum() / m.n_words) if m.n_words else 0.0
    return *m[:5], failed, not failed and share >= LEAST_CONTENT, share


def train_line_model(docs: DataFrame, labels: DataFrame) -> LineModel:
    """Fit the line model on documents with a quality label (1 good, 0 not).

    At most ``SAMPLE_DOCUMENTS`` labelled documents are used, picked by a hash
    of their id, and of each at most ``SAMPLE_LINES`` lines."""
    docs = bound_batches(docs)
    picked = labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    picked = written(picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS), "labelled")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["features"] = [measure(x).features[:SAMPLE_LINES].astype(np.float32).tobytes() for x in batch.pop("text")]
            yield batch

    rows = docs.select("doc_id", "text").join(picked, "doc_id").select("doc_id", "quality", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sample = sorted(rows.mapInPandas(features, f"doc_id {id_type}, quality int, features binary").collect())
    return fit_chain([np.frombuffer(x.features, np.float32).reshape(-1, N_FEATURES) for x in sample], np.array([x.quality for x in sample]))


def judge_quality(docs: DataFrame, model: LineModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, verdict and content share of every whole text.

    A text fails the plain rules with fewer than 50 words or with more than
    half of its words in repeated three-word windows; otherwise it is kept if
    at least half of its words stand in lines labelled as content.  A null or
    empty text has no words and fails.  Repeated rows each give their row;
    other columns are not read.
    """
    docs = bound_batches(docs)
    names = ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            frame = pd.DataFrame([(None, *judge(x, model)) for x in batch["text"]], columns=names)
            frame["id"] = batch["id"].to_numpy()
            yield frame

    schema = (
        f"id {docs.schema[id_col].dataType.simpleString()}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, kept boolean, content_share double"
    )
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(run, schema).withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, model: LineModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text ``judge_quality`` keeps, all columns unchanged."""
    docs = bound_batches(docs)
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([judge(x.as_py(), model)[6] for x in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
