"""SentencePiece encoding and decoding.  A text's pieces are those of highest
total score.  Giant texts are cut into chunks whose max-plus transfer matrices
are combined, after which every chunk is traced back on its own."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import accumulate

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.storage import bound_batches, written

#: Longest text encoded in one go, and characters in each chunk of a longer one.
CHUNK = 20_000
#: Ways to split a text where no piece goes on: between letters and other characters, between words, or nowhere.
_UNITS = tuple(re.compile(x, re.DOTALL) for x in (r" *(?:[^\W\d_¹²³]+|(?:(?! )[\W\d_¹²³])+)| +", r" +[^ ]*|[^ ]+", r".+"))
_LONG_UNIT, _CACHED = 64, 200_000
#: Characters of the texts whose best pieces are searched together.
_SLICE_CHARS = 1 << 16
_NEVER = -1e18


class Pieces:
    """A vocabulary with scores.  Characters that no piece covers are encoded
    as bytes; each costs 10 more than the worst piece.

    Models made by merging have merge ranks for scores: distinct whole numbers
    from 0 down.  Sums of those mean nothing, so they are read as
    log-probabilities that fall with the rank by Zipf's law."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor) -> None:
        size = range(model.get_piece_size())
        self.bytes_of = [model.id_to_piece(i).replace("▁", " ").encode() for i in size]
        plain = [i for i in size if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        score = {i: model.get_score(i) for i in plain}
        ranks = sorted((i for i in plain if score[i] > -1e8), key=lambda i: -score[i])
        if ranks and len({score[i] for i in ranks}) == len(ranks) and all(score[i] <= 0 and score[i] % 1 == 0 for i in ranks):
            mass = math.log(sum(1 / (rank + 3) for rank in range(len(plain))))
            score = {i: -math.log(3 - max(x, -len(plain))) - mass for i, x in score.items()}
        self.score = {self.bytes_of[i].decode(): (score[i], i) for i in plain}
        self.byte_id = {}
        for i in size:
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:5], 16)
                self.byte_id[value], self.bytes_of[i] = i, bytes([value])
        self.longest = max(map(len, self.score))
        self.unknown = min(s for s, _ in self.score.values()) - 10
        #: Scores of pieces, and None for what only begins one.
        self.known: dict[str, float | None] = {piece[:n]: None for piece in self.score for n in range(1, len(piece))}
        self.known |= {piece: x for piece, (x, _) in self.score.items()}
        self.units = next(x for x in _UNITS if all(x.match(piece).end() == len(piece) for piece in self.score))
        self.cache: dict[str, bytes] = {}
        #: The same prefixes as states: (state, next character) in order, and where each leads; 0 is the empty one.
        state = {"": 0} | {piece: i for i, piece in enumerate(self.known, 1)}
        edges = sorted((state[piece[:-1]] << 21 | ord(piece[-1]), i) for piece, i in state.items() if i)
        self.edges, self.leads = np.array(edges, np.int64).T.copy()
        self.state_score = np.array([_NEVER, *(_NEVER if x is None else x for x in self.known.values())])
        self.state_id = np.array([-1, *(self.score[piece][1] if piece in self.score else -1 for piece in self.known)], np.int32)

    def steps(self, text: str, at: int) -> list[tuple[int, float]]:
        """(end, score) of every piece that can start at ``at``; a single character always can."""
        known, found = self.known, []
        if known.get(text[at]) is None:
            found.append((at + 1, self.unknown))
        for end in range(at + 1, min(at + self.longest, len(text)) + 1):
            score = known.get(text[at:end], self)
            if score is self:
                break
            if score is not None:
                found.append((end, score))
        return found

    def ids(self, piece: str) -> list[int]:
        found = self.score.get(piece)
        return [found[1]] if found else [self.byte_id[b] for b in piece.encode("utf-8", "surrogatepass")]

    def best(self, text: str) -> bytes:
        """Ids (32-bit) of the best pieces of a text; ties go to the shorter last piece."""
        total, start = [0.0] + [_NEVER] * len(text), [0] * (len(text) + 1)
        known, size = self.known.get, len(text)
        for at in range(size):  # the loop of steps(), written out for speed
            here = total[at]
            for end in range(at + 1, min(at + self.longest, size) + 1):
                score = known(text[at:end], self)
                if score is self or score is None:
                    if end == at + 1:
                        score = self.unknown
                    elif score is None:
                        continue
                    else:
                        break
                if here + score >= total[end]:
                    total[end], start[end] = here + score, at
        pieces, end = [], len(text)
        while end:
            pieces.append(text[start[end] : end])
            end = start[end]
        return np.array([i for piece in reversed(pieces) for i in self.ids(piece)], np.int32).tobytes()

    def best_each(self, units: list[str]) -> dict[str, bytes]:
        """``best`` of many texts.  Short ones go in slices of near-equal length,
        so that memory doesn't grow with their number."""
        single = self.score.keys()
        found = {x: self.best(x) for x in units if len(x) > _LONG_UNIT or not single >= set(x)}
        units = sorted((x for x in units if x not in found), key=len, reverse=True)
        at = 0
        while at < len(units):
            to = at + max(1, _SLICE_CHARS // len(units[at]))
            found |= self._best_slice(units[at:to])
            at = to
        return found

    def _best_slice(self, units: list[str]) -> dict[str, bytes]:
        """``best`` of short texts, longest first, position by position over all of them."""
        size = np.array([len(x) for x in units])
        first = np.cumsum(size) - size
        codes = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32).astype(np.int64)
        left = np.repeat(first + size, size) - np.arange(len(codes))
        states = np.zeros((self.longest + 1, len(codes)), np.int32)  # of the piece of each length from each character
        at = np.arange(len(codes))
        for n in range(1, self.longest + 1):
            at = at[left[at] >= n]
            key = states[n - 1, at].astype(np.int64) << 21 | codes[at + n - 1]
            edge = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            known = self.edges[edge] == key
            at = at[known]
            states[n, at] = self.leads[edge[known]]

        rows = np.arange(len(units))
        total = np.full((size[0] + 1, len(units)), _NEVER)
        total[0] = 0.0
        length = np.zeros((size[0] + 1, len(units)), np.int32)
        for start in range(size[0]):
            for n in range(1, min(self.longest, size[0] - start) + 1):
                live = rows[: np.searchsorted(-size, -(start + n), "right")]
                reached = total[start, live] + self.state_score[states[n, first[live] + start]]
                better = live[reached >= total[start + n, live]]
                total[start + n, better] = reached[better]
                length[start + n, better] = n

        ids, count, end = np.zeros((len(units), size[0]), np.int32), np.zeros(len(units), np.int64), size.copy()
        while len(rows):
            n = length[end[rows], rows]
            end[rows] -= n
            count[rows] += 1
            ids[rows, -count[rows]] = self.state_id[states[n, first[rows] + end[rows]]]
            rows = rows[end[rows] > 0]
        return {x: row[-n:].tobytes() for x, row, n in zip(units, ids, count.tolist(), strict=True)}

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text as it stands (no space is put before it)."""
        split = [self.units.findall(text) for text in texts]
        seen = set().union(*split)
        if len(self.cache) + len(seen) > _CACHED:
            self.cache.clear()
        self.cache |= self.best_each([x for x in seen if x not in self.cache])
        ids = [np.frombuffer(b"".join(map(self.cache.__getitem__, units)), np.int32) for units in split]
        for x in seen:
            if len(x) > _LONG_UNIT:
                del self.cache[x]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")

    def transfer(self, text: str, length: int) -> np.ndarray:
        """Max-plus matrix of a chunk of ``length`` characters, which ``text``
        continues by what a piece can reach.  Entry (i, j) is the best score
        of pieces from character i up to j characters beyond the chunk, less
        what all paths have in common: only differences choose a path."""
        states = self.longest
        matrix = np.full((states, states), _NEVER)

        def ahead(start: int) -> np.ndarray:
            total = np.full(len(text) + 1, _NEVER)
            total[start] = 0.0
            for at in range(start, length):
                if total[at] > _NEVER / 2:
                    for end, score in self.steps(text, at):
                        total[end] = max(total[end], total[at] + score)
            beyond = total[length : length + states]
            return np.pad(beyond, (0, states - len(beyond)), constant_values=_NEVER)

        words = [m.start() for m in self.units.finditer(text[:length])][1:]
        if not words:
            for i in range(min(states, length + 1)):
                matrix[i] = ahead(i)
            return matrix
        # every path passes the starts of units and has the same pieces between the first and the last
        first, last = words[0], words[-1]
        into = np.full(first + 1, _NEVER)
        into[first] = 0.0
        for at in range(first - 1, -1, -1):
            into[at] = max(score + into[end] for end, score in self.steps(text[:first], at))
        into = into[:states]
        matrix[: len(into)] = into[:, None] + ahead(last)
        return matrix


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus product: the transfer matrix of two neighbouring chunks."""
    return np.maximum((a[:, :, None] + b[None]).max(axis=1), _NEVER)


def crossings(matrices: list[np.ndarray]) -> list[int]:
    """How far the best path reaches into each chunk, and 0 for the text's end."""
    ahead = [x[0] for x in accumulate(matrices, combine)]
    states = [0]
    for k in range(len(matrices) - 1, 0, -1):
        states.append(int(np.argmax(ahead[k - 1] + matrices[k][:, states[-1]])))
    return [0, *reversed(states)]


@lru_cache(maxsize=2)
def _pieces(serialized: bytes) -> Pieces:
    return Pieces(sentencepiece.SentencePieceProcessor(model_proto=serialized))


def read_model(path: str) -> bytes:
    """A SentencePiece model file, to be handed to tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode_whole(batches: Iterator[pd.DataFrame], model: bytes) -> Iterator[pd.DataFrame]:
    pieces = _pieces(model)
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.iloc[at : at + 1000].copy()
            texts = part.pop("text")
            tokens = pieces.encode_all([f" {x}" if x else "" for x in texts])
            part["tokens"] = pd.Series([None if x is None else ids for x, ids in zip(texts, tokens, strict=True)], part.index, object)
            yield part


def cut(batches: Iterator[pd.DataFrame], reach: int) -> Iterator[pd.DataFrame]:
    """Chunks of texts (with a space before each), each with the ``reach`` characters that follow."""
    for batch in batches:
        for row, text in zip(batch["row"], batch["text"], strict=True):
            text = f" {text}"
            for nth, at in enumerate(range(0, len(text), CHUNK)):
                yield pd.DataFrame({"row": [row], "nth": [nth], "length": [min(CHUNK, len(text) - at)], "text": [text[at : at + CHUNK + reach]]})


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Piece ids ``tokens`` of every whole text, with a space put before it.

    A null text has null tokens, an empty one none.  Texts longer than
    ``CHUNK`` are spread over tasks in chunks; only their transfer matrices, a
    tenth of their size, meet in one task per text.  Repeated rows each give
    their row; other columns are not read.
    """
    docs = bound_batches(docs)
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    giant = F.coalesce(F.length("text") > CHUNK, F.lit(False))
    short = texts.filter(~giant).mapInPandas(partial(encode_whole, model=model), f"id {id_type}, tokens array<int>")
    reach = _pieces(model).longest - 1

    long = written(texts.filter(giant).withColumn("row", F.monotonically_increasing_id()), "giant")
    chunks = written(long.select("row", "text").mapInPandas(partial(cut, reach=reach), "row long, nth int, length int, text string").repartition("row", "nth"), "chunks")

    def transfers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["matrix"] = [_pieces(model).transfer(text, n).tobytes() for text, n in zip(batch.pop("text"), batch.pop("length"), strict=True)]
            yield batch

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("nth")
        states = crossings([np.frombuffer(x).reshape(reach + 1, reach + 1) for x in group["matrix"]])
        return pd.DataFrame({"row": group["row"], "nth": group["nth"], "enter": states[:-1], "leave": states[1:]})

    def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["part"] = _pieces(model).encode_all([x.text[x.enter : x.length + x.leave] for x in batch.itertuples()])
            yield batch[["row", "nth", "part"]]

    links = chunks.mapInPandas(transfers, "row long, nth int, matrix binary").groupBy("row").applyInPandas(link, "row long, nth int, enter int, leave int")
    parts = chunks.join(links, ["row", "nth"]).mapInPandas(trace, "row long, nth int, part array<int>")
    whole = parts.groupBy("row").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("nth", "part"))), lambda x: x["part"])).alias("tokens"))
    return short.unionByName(long.select("id", "row").join(whole, "row").select("id", "tokens")).withColumnRenamed("id", id_col)


def decode_tokens(rows: DataFrame, model: bytes, tokens_col: str = "tokens") -> DataFrame:
    """Add the ``text`` that each row's tokens stand for; null for null tokens."""

    @F.pandas_udf("string")
    def text_of(tokens: pd.Series) -> pd.Series:
        pieces = _pieces(model)
        return pd.Series([None if x is None else pieces.decode(x)[1:] for x in tokens], dtype=object)

    return rows.withColumn("text", text_of(tokens_col))
