"""Licence scan: notice phrases and identifier tags found in one pass by an
Aho-Corasick automaton, licence expressions evaluated by a shunting-yard
parser."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.storage import bound_batches

#: Phrases counted as places of their own, with their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Further notice phrases: label and strength of evidence.
NOTICE_PHRASES = {
    "released under the mit license": ("mit", 0.95),
    "licensed under the apache license": ("apache", 0.95),
    "gnu general public license": ("gpl", 0.9),
    "gnu lesser general public license": ("lgpl", 0.9),
    "gnu affero general public license": ("agpl", 0.9),
    "mozilla public license": ("mpl", 0.9),
    "eclipse public license": ("epl", 0.9),
    "bsd license": ("bsd", 0.7),
    "redistribution and use in source and binary forms": ("bsd", 0.95),
    "permission is hereby granted free of charge to any person obtaining a copy": ("mit", 0.95),
    "permission to use copy modify and or distribute this software": ("isc", 0.95),
    "this is free and unencumbered software released into the public domain": ("unlicense", 0.95),
    "cc0 1 0 universal": ("cc0", 0.9),
    "cc by": ("cc-by", 0.7),
    "cc by sa": ("cc-by-sa", 0.8),
    "cc by nc": ("cc-by-nc", 0.8),
    "cc by nd": ("cc-by-nd", 0.8),
    "cc by nc sa": ("cc-by-nc-sa", 0.8),
    "cc by nc nd": ("cc-by-nc-nd", 0.8),
    "all rights reserved": ("proprietary", 0.5),
}
IDENTIFIER_TAG = "spdx license identifier"

#: Identifier prefixes, lower case, with their labels; the longest one counts.
IDENTIFIER_LABELS = {
    "mit": "mit", "apache": "apache", "gpl": "gpl", "lgpl": "lgpl", "agpl": "agpl", "bsd": "bsd", "0bsd": "bsd", "mpl": "mpl", "epl": "epl",
    "isc": "isc", "unlicense": "unlicense", "cc0": "cc0", "cc-by": "cc-by", "cc-by-sa": "cc-by-sa", "cc-by-nc": "cc-by-nc",
    "cc-by-nd": "cc-by-nd", "cc-by-nc-sa": "cc-by-nc-sa", "cc-by-nc-nd": "cc-by-nc-nd",
}
PERMISSIVE = frozenset({"mit", "apache", "bsd", "isc", "unlicense", "cc0", "cc-by"})

_BASE_WEIGHT = 0.6
_SEPARATORS = [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
_NORMAL = bytes(0x20 if b in _SEPARATORS else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
_TAG_VALUE = re.compile(r"spdx-license-identifier[ \t]*:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_LABELS = frozenset(IDENTIFIER_LABELS.values())

SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, permissive boolean"
)


def identifier_label(identifier: str) -> str:
    """Label of one licence identifier; an unknown one is its own label."""
    name = identifier.lower().rstrip("+")
    known = [k for k in IDENTIFIER_LABELS if name == k or name.startswith(f"{k}-")]
    return IDENTIFIER_LABELS[max(known, key=len)] if known else name


def evaluate_expression(expression: str) -> tuple[frozenset[str], bool] | None:
    """Labels named by a licence expression, and whether it can be met with
    permissive licences alone: ``or`` needs one side, ``and`` both; ``with``
    adds an exception to the licence before it.

    Reading stops at the first token that cannot continue an expression, so
    words after it on the line are ignored.  After an operator, a word of small
    letters that names no known licence is such a token: "MIT and see the file"
    names only MIT.  None if nothing can be read.
    """
    values: list[tuple[frozenset[str], bool]] = []
    waiting: list[str] = []

    def apply(operator: str) -> None:
        right, left = values.pop(), values.pop()
        if operator == "with":
            values.append(left)
        else:
            values.append((left[0] | right[0], (left[1] or right[1]) if operator == "or" else (left[1] and right[1])))

    at, operand_next = 0, True
    while token := _TOKEN.match(expression, at):
        word = token[1].lower()
        if word == "(":
            if not operand_next:
                break
            waiting.append(word)
        elif word == ")":
            if operand_next or "(" not in waiting:
                break
            while (operator := waiting.pop()) != "(":
                apply(operator)
        elif word in _PRECEDENCE:
            if operand_next:
                break
            while waiting and waiting[-1] != "(" and _PRECEDENCE[waiting[-1]] >= _PRECEDENCE[word]:
                apply(waiting.pop())
            waiting.append(word)
            operand_next = True
        else:
            label = identifier_label(word)
            is_prose = label not in _LABELS and token[1].isalpha() and token[1].islower()
            if not operand_next or (values and is_prose):
                break
            values.append((frozenset({label}), label in PERMISSIVE))
            operand_next = False
        at = token.end()
    if operand_next:  # a trailing operator has no right side
        while waiting and waiting[-1] == "(":
            waiting.pop()
        if waiting and values:
            waiting.pop()
    while waiting:
        if (operator := waiting.pop()) != "(":
            apply(operator)
    return values[-1] if values else None


def build_automaton(phrases: dict[str, tuple[str, float]], base: dict[str, str]) -> ahocorasick.Automaton:
    """Automaton over single-spaced lower-case words; a phrase's value is
    (phrase, label, strength, whether its places are counted)."""
    automaton = ahocorasick.Automaton()
    rows = {phrase: (phrase, *value, False) for phrase, value in phrases.items()}
    rows |= {phrase: (phrase, label, _BASE_WEIGHT, True) for phrase, label in base.items()}
    rows[IDENTIFIER_TAG] = (IDENTIFIER_TAG, None, 1.0, False)
    for phrase, value in rows.items():
        automaton.add_word(f" {phrase} ".encode().decode("latin-1"), value)
    automaton.make_automaton()
    return automaton


def outermost(places: list[tuple]) -> list[tuple]:
    """The (start, end, ...) places that lie in no other one."""
    kept, reached = [], -1
    for place in sorted(places, key=lambda x: (x[0], -x[1])):
        if place[1] > reached:
            kept.append(place)
            reached = place[1]
    return kept


def words_before(line: str, starts: list[int]) -> list[int]:
    """Number of spaces before each of the ascending ``starts``."""
    counts, at, n = [], 0, 0
    for start in starts:
        n += line.count(" ", at, start)
        counts.append(n)
        at = start
    return counts


def scan_text(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    """One text's row in the order of ``SCHEMA``."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_NORMAL).split()
    line = b" ".join([b"", *words, b""]).decode("latin-1")  # one character a byte, so that bytes are searched as they are
    counted, found, tagged = [], [], False
    for end, (phrase, label, weight, is_base) in automaton.iter(line):
        start = end - len(phrase) - 1
        if phrase == IDENTIFIER_TAG:
            tagged = True
        elif is_base:
            counted.append((start, label))
        else:
            found.append((start, end, label, weight))
    if not (counted or found or tagged):
        return len(words), 0, None, None, "", "", 0.0, None
    base = {label for _, label in counted}
    found = outermost(found)  # "cc by" inside "cc by nc" is no notice of its own
    labels, score = base | {x[2] for x in found}, max([_BASE_WEIGHT * bool(counted), *(x[3] for x in found)])
    permissive = [label in PERMISSIVE for label in labels]
    for value in _TAG_VALUE.findall(text or "") if tagged else ():
        if result := evaluate_expression(value):
            labels |= result[0]
            permissive.append(result[1])
            score = 1.0
    places = words_before(line, sorted(start for start, _ in counted))
    return (
        len(words), len(places), places[0] if places else None, places[-1] if places else None,
        ",".join(sorted(base)), ",".join(sorted(labels)), score, all(permissive) if permissive else None,
    )


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    phrases: dict[str, tuple[str, float]] = NOTICE_PHRASES, base: dict[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Licence evidence in every whole text.

    Words are runs of digits, ASCII letters (lower-cased) and non-ASCII
    characters.  ``n_base``, ``first_word`` and ``last_word`` describe the
    places of the ``base`` phrases; ``labels`` also has those of the further
    notice phrases and of identifier tags.  ``score`` is the strongest piece
    of evidence, ``permissive`` whether every licence found can be met
    permissively (null without any).  A null text counts as empty; repeated
    rows each give their row; other columns of ``docs`` are not read.
    """
    docs = bound_batches(docs)
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton(phrases, base)
        names = ["id", *(x.split()[0] for x in SCHEMA.split(", "))]
        for batch in batches:
            rows = [(i, *scan_text(text, automaton)) for i, text in zip(batch["id"], batch["text"], strict=True)]
            frame = pd.DataFrame(rows, columns=names)
            frame["id"] = batch["id"].to_numpy()
            yield frame.astype({"first_word": "Int64", "last_word": "Int64", "permissive": "boolean"})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(scan, f"id {id_type}, {SCHEMA}").withColumnRenamed("id", id_col)
