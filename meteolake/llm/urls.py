"""URL filter: site rules by host and path, then pattern rules; a rule is only
tried on URLs that hold its rarest word."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class SiteRule(NamedTuple):
    """Holds for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)

#: Words of a host name, or of a path where the pattern starts with "/", that
#: mark junk sites; "*" stands for any characters but "/", "?" and "#".
BLOCK_PATTERNS = (
    "cheap-pills", "pills-*", "online-pharmacy", "casino", "casino-*", "free-bets", "sports-betting", "poker-*", "adult", "adult-*", "porn", "xxx",
    "spam", "spam-farm", "link-farm", "ads", "ads-track", "ad-track", "payday-loans", "replica-watches", "/ads/", "/adserver/", "/doorway/",
)


def pattern_regex(pattern: str) -> str:
    """Regular expression of a pattern over a lower-case URL."""
    body = "[^/?#]*".join(re.escape(part) for part in pattern.strip("/").split("*"))
    lead = "://[^/?#]*/([^?#]*[^a-z0-9?#])?" if pattern.startswith("/") else "://([^/?#]*[^a-z0-9/?#])?"
    return f"{lead}{body}([^a-z0-9]|$)"


def pattern_words(pattern: str) -> list[str]:
    """Words every matching URL has: those that no "*" touches."""
    return [m[0] for m in re.finditer(r"[a-z0-9]+", pattern) if pattern[m.start() - 1 : m.start()] != "*" and pattern[m.end() : m.end() + 1] != "*"]


def host_of(url: Column) -> Column:
    """Lower-case host: between the first "://" and the next "/", "?" or "#";
    empty for a null or a URL without "://"."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """From the host's end up to "?" or "#"; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_words(rule: SiteRule) -> list[str]:
    """Words of every URL that the rule fits: those of its host, and those of its path that end there."""
    return re.findall("[a-z0-9]+", rule.host) + re.findall("[a-z0-9]+(?=[^a-z0-9])", rule.path.lower())


def fetch_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows of ``urls`` (column ``link``, a lower-case URL) beside the ``rules``
    (columns ``name`` and ``words``) that may fit them.

    Each rule is filed under the one of its words that the fewest URLs have,
    and a URL's words fetch the rules filed under them.  Rules without a whole
    word are tried on every URL.
    """
    # the empty word stands for rules without words
    words = urls.withColumn("word", F.explode(F.array_union(F.split("link", "[^a-z0-9]+"), F.array(F.lit("")))))
    filed = rules.withColumn("word", F.explode(F.when(F.size("words") > 0, F.col("words")).otherwise(F.array(F.lit(""))))).drop("words")
    counts = words.join(filed.select("word").distinct(), "word").groupBy("word").count()
    rarest = Window.partitionBy("name").orderBy(F.coalesce("count", F.lit(0)), "word")
    index = filed.join(counts, "word", "left").withColumn("nth", F.row_number().over(rarest)).filter("nth = 1").drop("nth", "count")
    return words.join(index, "word").drop("word")


def match_sites(urls: DataFrame, rules: tuple[SiteRule, ...]) -> DataFrame:
    """(host, path, rule, verdict) of each distinct ``host`` and ``path`` that a
    site rule fits; the longest rule counts."""
    rows = [(r.host + r.path, r.verdict, r.host, r.path, site_words(r)) for r in rules]
    table = urls.sparkSession.createDataFrame(rows, "name string, verdict string, rule_host string, rule_path string, words array<string>")
    fits = F.expr("(host = rule_host OR endswith(host, concat('.', rule_host))) AND startswith(path, rule_path)")
    longest = F.max(F.struct(F.length("name").alias("length"), "name", "verdict")).alias("site")
    places = urls.select("host", "path").distinct().withColumn("link", F.lower(F.concat("host", "path")))
    return fetch_rules(places, table).filter(fits).groupBy("host", "path").agg(longest).select("host", "path", F.col("site.name").alias("rule"), "site.verdict")


def match_patterns(urls: DataFrame, patterns: tuple[str, ...]) -> DataFrame:
    """Distinct lower-case URLs (column ``link``) that match a pattern, with the
    first such ``pattern`` in alphabetical order."""
    rules = urls.sparkSession.createDataFrame([(p, pattern_regex(p), pattern_words(p)) for p in patterns], "name string, regex string, words array<string>")
    return fetch_rules(urls, rules).filter(F.expr("link RLIKE regex")).groupBy("link").agg(F.min("name").alias("pattern"))


def filter_urls(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
    site_rules: tuple[SiteRule, ...] = SITE_RULES, patterns: tuple[str, ...] = BLOCK_PATTERNS,
) -> DataFrame:
    """Judge every row's URL: ``host``, ``path``, the site ``rule`` that holds
    (like ``net/``), the ``verdict`` allow or block, and the ``pattern`` that matched.

    A site rule decides where one fits; else a matching pattern blocks and
    anything left is allowed, as are null URLs and those without "://".
    Repeated rows each give their row; other columns are not read.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).select(
        "id", F.lower("url").alias("link"), host.alias("host"), path.alias("path")
    )
    matched = match_patterns(rows.select("link").filter("link IS NOT NULL").distinct(), patterns)
    return rows.join(match_sites(rows, site_rules), ["host", "path"], "left").join(matched, "link", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule",
        F.coalesce("verdict", F.when(F.col("pattern").isNotNull(), "block"), F.lit("allow")).alias("verdict"), "pattern",
    )
