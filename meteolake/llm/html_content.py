"""Main text of web pages: the contiguous run of tokens with the largest sum
of scores, where words score positive and tags negative."""

from __future__ import annotations

import html as html_lib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.storage import bound_batches

#: Elements whose content is never main text.
FURNITURE_TAGS = frozenset(
    "head title script style noscript template nav header footer aside form button select option textarea input label fieldset iframe object svg canvas dialog menu map audio video".split()
)
#: Words of a class, id or role attribute that mark such an element.
FURNITURE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising adslot banner sponsor sponsored promo promotion promoted "
    "nav navbar navigation menu submenu breadcrumb breadcrumbs pagination pager toolbar sidebar aside complementary widget "
    "masthead header footer contentinfo copyright cookie cookies consent gdpr notice notices notification alert popup modal overlay dialog "
    "newsletter subscribe subscription signup login search form share sharing social related recommended recommendations "
    "comment comments disqus respond reply replies discussion".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words of such a name that say nothing about the content of an element.
NEUTRAL_WORDS = frozenset(
    "area articles bar block body box btn button buttons container content group icon icons inner item items links list main outer panel posts row section slot tools unit wrap wrapper".split()
)
_LISTS = frozenset(("ul", "ol", "li"))
#: Tags that end an open paragraph.
_END_PARAGRAPH = frozenset(
    "address article blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul aside".split()
)
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>"""
    r"|<[!?/A-Za-z][^<>]*>",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_LETTERS = re.compile(r"[a-z]+")

WORD_SCORE = 1.0
LEAST_TAG_COST, MOST_TAG_COST = 0.001, 20.0


def is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is page furniture by its tag, class, id or role, or
    hidden.

    Outside an article any furniture word in those names tells.  Inside, a name
    must consist of furniture words and neutral ones ("share-buttons", not
    "entry-header" or "share-price"); headings are never furniture there, and
    paragraphs, text-level elements and sections only by a whole class or role.
    """
    if tag in FURNITURE_TAGS:
        return True
    if not attributes or tag in ("body", "html", "main", "article"):
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        value, name = "".join(values).lower(), name.lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name not in ("class", "id", "role") or in_article and tag in HEADINGS:
            continue
        if not in_article:
            if not FURNITURE_WORDS.isdisjoint(_LETTERS.findall(value)):
                return True
        elif tag == "p" or tag == "section" or tag in INLINE_TAGS:
            if name != "id" and not FURNITURE_WORDS.isdisjoint(value.split()):
                return True
        elif any((words := set(_LETTERS.findall(part))) & FURNITURE_WORDS and words <= FURNITURE_WORDS | NEUTRAL_WORDS for part in value.split()):
            return True
    return False


def tokens(page: str) -> Iterator[tuple[str, str]]:
    """A page's tokens outside page furniture: ("text", characters) or
    ("<tag" or "</tag", "")."""
    open_tags: list[str] = []
    lists: list[str] = []  # those of them that are lists or their items
    n_open: Counter = Counter()  # by tag, so that depth costs no time
    hidden_at, at = 0, 0  # depth of the furniture element that is open, 0 if none

    def close(tag: str) -> None:
        nonlocal hidden_at
        last = ""
        while last != tag:
            last = open_tags.pop()
            n_open[last] -= 1
            if last in _LISTS:
                lists.pop()
        if len(open_tags) < hidden_at:
            hidden_at = 0

    for m in _MARKUP.finditer(page):
        if not hidden_at and m.start() > at:
            yield "text", page[at : m.start()]
        at = m.end()
        if not (tag := (m[3] or "").lower()):
            continue
        if m[2]:
            if n_open[tag]:
                was_hidden = hidden_at
                close(tag)
                if not was_hidden:
                    yield f"</{tag}", ""
            continue
        if tag in _END_PARAGRAPH and n_open["p"]:
            close("p")
        elif tag == "li" and lists and lists[-1] == "li":
            close("li")
        skipped = not hidden_at and is_furniture(tag, m[4], bool(n_open["article"] or n_open["main"]))
        if skipped and tag not in INLINE_TAGS:
            yield "text", " "  # words on its two sides stay apart
        elif not skipped and not hidden_at:
            yield f"<{tag}", ""
        if tag not in VOID_TAGS and not m[4].endswith("/"):
            open_tags.append(tag)
            n_open[tag] += 1
            if tag in _LISTS:
                lists.append(tag)
            if skipped:
                hidden_at = len(open_tags)
    if not hidden_at and at < len(page):
        yield "text", page[at:]


def count_tags(pages: pd.Series) -> Counter:
    """Tags inside and outside the ``<article>`` of pages that have one."""
    counts: Counter = Counter()
    for page in pages:
        inside = 0
        for kind, _ in tokens(page):
            if kind == "</article":
                inside -= 1
            if kind != "text":
                counts[kind.strip("</"), bool(inside)] += 1
            if kind == "<article":
                inside += 1
    return counts


def tag_costs(counts: dict[tuple[str, bool], int]) -> dict[str, float]:
    """Cost of each tag in words: the log odds that it lies outside the
    content of labelled pages, within fixed bounds."""
    odds = {tag: math.log((counts.get((tag, False), 0) + 0.5) / (counts.get((tag, True), 0) + 0.5)) for tag, _ in counts}
    return {tag: min(MOST_TAG_COST, max(LEAST_TAG_COST, 3 * x)) for tag, x in odds.items()}


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end (exclusive) of the contiguous run with the largest sum;
    the first and longest one on ties, (0, 0) if nothing is positive."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total < 0:
            total, start = 0.0, i
        total += score
        if total > best or total == best > 0 and found[0] == start:
            best, found = total, (start, i + 1)
    return found


def main_text(page: str | None, costs: dict[str, float]) -> str:
    """Main text of one page; empty for a null page or one without words."""
    blocks: list[list[str]] = [[]]  # text pieces of each block
    scores: list[float] = []
    owner: list[int] = []  # block of each score
    for kind, text in tokens(page or ""):
        if kind == "text":
            text = html_lib.unescape(text)
            blocks[-1].append(text)
            scores.append(WORD_SCORE * len(text.split()))
        else:
            tag = kind.strip("</")
            if tag not in INLINE_TAGS and blocks[-1]:
                blocks.append([])
            scores.append(-costs.get(tag, LEAST_TAG_COST))
        owner.append(len(blocks) - 1)
    start, end = best_run(scores)
    if start == end:
        return ""
    # blocks are kept whole, so a link that ends a paragraph stays
    return " ".join(" ".join("".join(x) for x in blocks[owner[start] : owner[end - 1] + 1]).split())


def extract_content(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", labelled_pages: int = 400) -> DataFrame:
    """Main ``text`` of every page and its length ``n_chars`` in code points.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments are left out by their tags and class names; among the
    rest, the best-scoring contiguous region is kept, in whole blocks.  Tag
    costs are learned from at most ``labelled_pages`` pages whose ``<article>``
    marks the content; without any, all tags cost the least.  A null page
    gives an empty text; repeated rows each give their row.
    """
    pages = bound_batches(pages)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    sample = rows.filter(F.col("html").contains("<article")).orderBy(F.xxhash64("id", "url"), "id").limit(labelled_pages)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(*k, n) for k, n in count_tags(batch["html"]).items()], columns=["tag", "inside", "n"])

    counted = sample.select("html").mapInPandas(count, "tag string, inside boolean, n long").groupBy("tag", "inside").agg(F.sum("n").alias("n")).collect()
    costs = tag_costs({(x.tag, x.inside): x.n for x in counted})

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["text"] = [main_text(page, costs) for page in batch.pop("html")]
            batch["n_chars"] = batch["text"].map(len).astype("int64")
            yield batch

    out = rows.mapInPandas(extract, f"id {pages.schema[id_col].dataType.simpleString()}, url string, text string, n_chars long")
    return out.withColumnRenamed("id", id_col).withColumnRenamed("url", url_col)
