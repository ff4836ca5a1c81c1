"""Personal data: direct identifiers by pattern, and terms that reveal them,
judged by how much information corpus co-occurrence gives away."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.storage import bound_batches, written

KINDS = ("email", "ip", "card", "phone", "term")
#: Words on each side of an identifier that count as its context.
CONTEXT = 8
#: Share of an identifier's information that a term may disclose.
MOST_DISCLOSED = 0.8
#: Documents' worth of doubt in what a term's own documents say about it.
DOUBT = 1.0

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")
_WORD = re.compile(r"[^\W\d_]{3,}")
#: What stands between such words, for Spark's expressions.
_GAP = r"[^\p{L}\p{Nl}\p{No}]+"


def luhn(digits: str) -> bool:
    """Whether the check digit fits."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every direct identifier, in order; ``kind``
    indexes ``KINDS``.  Matches of one kind don't overlap."""
    found, last = [], 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > last and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                found.append((start, 0, m.end()))
                last = m.end()
    for m in _IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def contexts(text: str) -> dict[str, set[str]]:
    """The terms beside each identifier of a text."""
    found: dict[str, set[str]] = {}
    for start, kind, end in identifiers(text):
        before = _WORD.findall(text[max(0, start - 40 * CONTEXT) : start].lower())[-CONTEXT:]
        after = _WORD.findall(text[end : end + 40 * CONTEXT].lower())[:CONTEXT]
        value = text[start:end].lower() if kind == 0 else _NOT_DIGIT.sub("", text[start:end])
        found.setdefault(f"{KINDS[kind]}:{value}", set()).update(before, after)
    return found


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """Terms that give away an identifier, for each document with one (columns
    ``id``, ``terms``); ``docs`` has columns ``id`` and ``text``.

    An identifier e seen in a share p(e) of all documents holds -log p(e) of
    information; a term t beside it discloses log(p(e|t) / p(e)) of that,
    where p(e|t) is the share of documents with the term in which it stands
    beside e.  That share is smoothed: ``DOUBT`` more documents are taken to
    have the term, and e as often as any document.  So a rare name tells an
    address that is used once, while a word that many documents have does not.
    Terms that disclose more than ``MOST_DISCLOSED`` are returned for the
    documents that hold both, wherever the term stands in them.
    """
    docs = bound_batches(docs)
    id_type = docs.schema["id"].dataType.simpleString()

    def mentions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, text in zip(batch["id"], batch["text"], strict=True):
                if text and (found := contexts(text)):
                    rows += [(i, entity, sorted(terms)) for entity, terms in found.items()]
                    rows.append((i, None, sorted(set(_WORD.findall(text.lower())))))  # all terms of the document
            yield pd.DataFrame(rows, columns=["id", "entity", "terms"])

    rows = docs.filter("id IS NOT NULL AND text IS NOT NULL")
    mentioned = written(rows.mapInPandas(mentions, f"id {id_type}, entity string, terms array<string>"), "mentions")
    seen = mentioned.filter("entity IS NOT NULL")
    beside = written(seen.select("entity", F.explode("terms").alias("term")).groupBy("entity", "term").agg(F.count("*").alias("together")), "beside")
    words = F.explode(F.array_distinct(F.split(F.lower("text"), _GAP))).alias("term")
    spread = rows.select(words).groupBy("term").agg(F.count("*").alias("with_term"))
    held = seen.groupBy("entity").agg(F.count("*").alias("with_entity"))
    total = rows.count()
    chance = F.col("with_entity") / F.lit(max(total, 1))
    given = (F.col("together") + DOUBT * chance) / (F.greatest("with_term", "together") + DOUBT)
    disclosed = F.when(chance < 1, F.log(given / chance) / -F.log(chance)).otherwise(0.0)
    telling = written(beside.join(spread, "term", "left").join(held, "entity").filter(disclosed > MOST_DISCLOSED).select("entity", "term"), "telling")
    # a term goes only to documents that have it: an identifier of many documents can have as many telling terms
    present = mentioned.filter("entity IS NULL").select("id", F.explode("terms").alias("term")).join(telling, "term")
    return written(present.join(seen.select("id", "entity").distinct(), ["id", "entity"]).groupBy("id").agg(F.collect_set("term").alias("terms")), "terms")


def spans(text: str, terms: list[str] | None) -> list[tuple[int, int, int]]:
    """Identifiers and occurrences of ``terms``, like ``identifiers``."""
    found = identifiers(text)
    if terms is not None and len(terms):
        wanted = set(terms)
        found += [(m.start(), 4, m.end()) for m in _WORD.finditer(text) if m[0].lower() in wanted]
    return sorted(found)


def name_spans(found: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and places of personal data in every whole text.

    ``spans`` lists all places as kind:start:end (code points, end exclusive)
    by start; ``base_sha256`` is the digest of such a list of the direct
    identifiers alone.  A null text counts as empty.  Rows that repeat an id
    each give their row; a row without id gets no terms.
    """
    docs = bound_batches(docs)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = [f"n_{kind}" for kind in KINDS[:4]]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, terms in zip(batch["text"], batch["terms"], strict=True):
                found = spans(text or "", terms)
                base = [x for x in found if x[1] < 4]
                rows.append((None, *(sum(x[1] == k for x in base) for k in range(4)), hashlib.sha256(name_spans(base).encode()).hexdigest(), name_spans(found)))
            frame = pd.DataFrame(rows, columns=["id", *counts, "base_sha256", "spans"])
            frame["id"] = batch["id"].to_numpy()
            yield frame

    schema = f"id {docs.schema[id_col].dataType.simpleString()}, {', '.join(f'{c} long' for c in counts)}, base_sha256 string, spans string"
    return texts.join(disclosing_terms(texts), "id", "left").mapInPandas(run, schema).withColumnRenamed("id", id_col)


def sanitise(text: str | None, terms: list[str] | None) -> str | None:
    """The text with each identifier and telling term replaced by its kind."""
    if not text or not (found := spans(text, terms)):
        return text
    parts, last = [], 0
    for start, kind, end in found:
        if start >= last:
            parts += [text[last:start], f"[{KINDS[kind].upper()}]"]
        last = max(last, end)
    return "".join([*parts, text[last:]])


def remove_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in its texts generalised to its kind, like
    ``[EMAIL]``; all rows and other columns stay."""
    docs = bound_batches(docs)
    terms = disclosing_terms(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    joined = packed.join(terms, "id", "left").select("row.*", F.col("terms").alias("__terms"))
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns[:-1]
            clean = [sanitise(x.as_py(), t.as_py()) for x, t in zip(columns[place], batch.columns[-1], strict=True)]
            columns[place] = pa.array(clean, columns[place].type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    return joined.mapInArrow(run, docs.schema)
