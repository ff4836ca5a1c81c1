"""Corpus operators on small invented rows, against brute force, exact round
trips or held-out rows.  Texts, addresses and numbers are made up for the tests."""

import itertools
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meteolake.llm import html_content, languages, licenses, line_quality, pieces, urls
from meteolake.llm.decontamination import FLIPS, by_block, find_leaks, fingerprints, with_shingles
from meteolake.llm.disclosure import find_personal_data, identifiers, remove_personal_data
from meteolake.llm.graph import connected_components
from meteolake.llm.near_duplicates import BANDS, near_duplicates, rows_per_band
from meteolake.llm.sharding import assign_shards, schedule

ODD = [None, "", " \n\t ", "one", "a b c d", "é" * 3, "\x00 #", "word " * 30_000]


def prose(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioutrnsl", k=rng.randint(2, 9))) for _ in range(n))


def documents(spark, texts, lang="en"):
    """Documents with an extra column whose name an operator may use itself."""
    return spark.createDataFrame([(i, t, lang, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string, id string")


def test_near_duplicates_match_brute_force(spark):
    rng, texts = random.Random(1), [*ODD, "one"]
    for seed in range(25):
        words = prose(seed).split()
        texts += [" ".join(words), " ".join(words).upper()]
        for changes in (1, 2, 3, 4):
            copy = list(words)
            for at in rng.sample(range(len(copy)), changes):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if x == high else x for x in root]
    got = {r.doc_id: r for r in near_duplicates(documents(spark, texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == root
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates(documents(spark, ["x"]).limit(0)).count() == 0


def test_corpus_keeps_one_of_copies_that_share_four_fifths(spark):
    texts = []
    for seed in range(20):
        words = prose(seed, 200).split()
        texts += [" ".join(words), " ".join(words[:-18] + prose(seed + 100, 18).split())]  # 178 of 214 shingles: 0.83
        texts.append(" ".join(words[:-60] + prose(seed + 200, 60).split()))  # 0.53
    kept = corpus_pipeline.drop_copies(spark, documents(spark, texts), "")
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(60) if i % 3 != 1]
    assert all((1 - (p / 100) ** rows_per_band(p)) ** BANDS <= 2e-4 for p in range(20, 101))


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert connected_components(edges).select("root").distinct().count() == 1


def test_leaks_are_found_in_place(spark):
    items = [prose(900 + i, 30) for i in range(6)]
    texts = [*ODD, prose(1) + " " + items[0].upper() + "! " + prose(2), prose(3), items[3], " ".join(items[4].split()[:12]), prose(5) + "\n" + items[5]]
    bench = spark.createDataFrame([*enumerate(items), (7, None), (8, ""), (9, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in find_leaks(documents(spark, texts), bench).collect()}
    assert set(got) == {(8, 0), (10, 3), (12, 5)}
    assert got[8, 0].first_shingle == 120 and got[8, 0].similarity == 1.0


def test_leaks_in_repeated_rows(spark):
    items = [prose(900 + i, 30) for i in range(2)]
    held = [f"{prose(i)} {item} {prose(i + 10)}" for i, item in enumerate(items)]
    half = " ".join(items[1].split()[:15])
    rows = [(1, held[0]), (1, held[0]), (2, held[0]), (2, held[1]), (2, prose(5)), (3, half), (3, half)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert sorted((r.doc_id, r.item_id, r.similarity) for r in found) == [(1, 0, 1.0), (2, 0, 1.0), (2, 1, 1.0)]


def test_near_copies_of_items_are_found_among_few_candidates(spark):
    rng, items, texts = random.Random(5), [prose(2000 + i, 60) for i in range(150)], []
    for i, item in enumerate(items):
        words = item.split()
        words[rng.choice([2, 57])] = "changed"  # 53 of 59 shingles or so: 0.83 and up
        texts.append(f"{prose(i, 40)} {' '.join(words)} {prose(i + 500, 40)}")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents(spark, texts), bench).collect()}
    assert found <= {(i, i) for i in range(150)} and len(found) >= 0.95 * 150
    shingles = with_shingles(bench).select("item_id", F.explode("shingles").alias("shingle")).withColumn("weight", F.lit(1))
    prints = fingerprints(shingles, ["item_id"])
    met = by_block(prints, [0]).alias("a").join(by_block(prints, FLIPS).alias("b"), F.expr("a.block = b.block AND a.value = b.value"))
    assert met.select("a.item_id", "b.item_id").distinct().count() < 0.1 * 150 * 150


def test_identifiers_match_their_patterns():
    text = "write a.b@mail.example.com or x@y, 10.0.0.300 10.1.2.3.4.5.6.7 +1 (017) 555-7713 card 4539 1488 0343 6467 and @none.org"
    kinds = [(k, text[a:b]) for a, k, b in identifiers(text)]
    assert kinds == [(0, "a.b@mail.example.com"), (1, "10.1.2.3"), (1, "4.5.6.7"), (3, "+1 (017) 555-7713"), (2, "4539 1488 0343 6467")]
    assert identifiers("a" * 100_000 + "1" * 100_000) == []


def test_terms_that_reveal_an_address_are_masked(spark):
    texts = [f"{prose(i, 9)} zanzibar mail jo@example.com {prose(50 + i, 9)}" for i in range(5)] + [prose(100 + i) for i in range(60)] + ODD
    docs = documents(spark, texts)
    spans = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    assert all("term:" in spans[i] for i in range(5)) and not any(spans[i] for i in range(5, len(texts)))
    clean = {r.doc_id: r.text for r in remove_personal_data(docs).collect()}
    assert "[EMAIL]" in clean[0] and "zanzibar" not in clean[0]
    assert [clean[i] for i in range(5, len(texts))] == texts[5:]


def test_a_name_beside_an_address_used_once_is_masked(spark):
    common = "please write with any question about this matter".split()
    texts = [f"{' '.join(common)} {prose(i, 20)}" for i in range(200)]
    texts += ["Zanzibar wrote this. " + prose(300, 20) + " please write with any question zanzibar jo@example.com about this matter"]
    clean = {r.doc_id: r.text for r in remove_personal_data(documents(spark, texts)).collect()}
    assert clean[200].startswith("[TERM] wrote this. ") and clean[200].endswith(" please write with any question [TERM] [EMAIL] about this matter")
    assert [clean[i] for i in range(200)] == texts[:200]


def test_licence_expressions():
    assert licenses.evaluate_expression("(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND Apache-2.0 */") == ({"mit", "gpl", "apache", }, True)
    assert licenses.evaluate_expression("MIT AND GPL-3.0") == ({"mit", "gpl"}, False)
    assert licenses.evaluate_expression("MIT OR") == ({"mit"}, True)
    assert licenses.evaluate_expression(")") is None


def test_words_after_a_licence_name_none():
    assert licenses.evaluate_expression("MIT and see the file") == ({"mit"}, True)
    assert licenses.evaluate_expression("mit or apache-2.0 with no warranty") == ({"mit", "apache"}, True)
    assert licenses.evaluate_expression("MIT AND LicenseRef-Own") == ({"mit", "licenseref-own"}, False)


def test_many_notices_take_no_more_time_each():
    automaton = licenses.build_automaton(licenses.NOTICE_PHRASES, licenses.BASE_PHRASES)
    start = time.process_time()
    row = licenses.scan_text("Released under the MIT license. CC BY-NC! " * 100_000, automaton)
    assert row[:6] == (800_000, 100_000, 3, 799_995, "mit", "cc-by-nc,mit")
    assert time.process_time() - start < 20


def test_outermost_places_match_brute_force():
    rng = random.Random(3)
    places = list({(a, a + rng.randint(1, 30)) for a in rng.choices(range(300), k=120)})
    inside = lambda x: any(y != x and y[0] <= x[0] and x[1] <= y[1] for y in places)
    assert licenses.outermost(places) == sorted(x for x in places if not inside(x))


def test_licence_places(spark):
    texts = [*ODD, "The MIT-License, mit license.", "SPDX-License-Identifier: BSD-3-Clause"]
    rows = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert (rows[8].n_base, rows[8].first_word, rows[8].last_word, rows[8].base_labels) == (2, 1, 3, "mit")
    assert rows[9].labels == "bsd" and rows[9].permissive and rows[0].n_words == 0


def test_shards_are_even_whole_and_gapless(spark):
    texts = [prose(i % 300, 5 + i % 40) for i in range(900)] + ODD[:6]
    rows = assign_shards(documents(spark, texts), 6).toPandas()
    loads = rows.groupby("shard")["size"].sum()
    assert loads.max() - loads.min() <= rows["size"].max() * 3
    assert rows.groupby("text_crc32")["shard"].nunique().max() == 1
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])
    assert schedule([("a", 5), ("b", 4), ("c", 3), ("d", 2)], 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def test_urls(spark):
    links = [None, "", "no scheme", "HTTP://A.Example.NET/en/x?q", "http://net", "http://net/", "https://casino-x.example.com/en/", "https://casinox.example.com/", "http://b.example.com/ads/1#x"]
    pages = spark.createDataFrame(list(enumerate(links)), "page_id long, url string")
    rows = {r.page_id: r for r in urls.filter_urls(pages).collect()}
    assert [rows[i].verdict for i in range(9)] == ["allow", "allow", "allow", "allow", "allow", "block", "block", "allow", "block"]
    assert (rows[3].host, rows[3].path, rows[3].rule) == ("a.example.net", "/en/x", "example.net/en/")


def test_site_rules_match_brute_force(spark):
    rng = random.Random(11)
    hosts = ["net", "example.net", "a.example.net", "xexample.net", "example.com", "b.example.com", "org", "c.org", "corg", "é.org", ""]
    links = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/a", "/EN/a", "/de/", "/de", "/fr/x?/en/", "/fr#", "/english", "/x/fr/")]
    rules = (*urls.SITE_RULES, urls.SiteRule("block", "example.net", "/eng"), urls.SiteRule("allow", "é", "/"), urls.SiteRule("block", "é.org", "/"))
    pages = spark.createDataFrame([(i, rng.choice(links)) for i in range(400)], "page_id long, url string")
    rows = urls.filter_urls(pages, site_rules=rules, patterns=("*",)).collect()
    assert len(rows) == 400
    for r in rows:
        fits = [x for x in rules if f".{r.host}".endswith(f".{x.host}") and r.path.startswith(x.path)]
        best = max(fits, key=lambda x: len(x.host + x.path), default=None)
        assert (r.rule, r.verdict) == ((best.host + best.path, best.verdict) if best else (None, "block")), r


def test_page_text():
    page = """<html><head><title>t</title></head><body><header>Site</header><nav><a href=x>Menu</a></nav><article><h1>Head</h1>
    <p>One <b>b</b>old &amp; <a href='y'>link</a><p>Two<script>var x = "</p>"</script></p><div class="ad">Buy</div><p>End <a>here</a></p></article>
    <div id="comments"><p>First!</p></div><footer>Foot</footer></body></html>"""
    assert html_content.main_text(page, {}) == "Head One bold & link Two End here"
    assert [html_content.main_text(x, {}) for x in (None, "", "<p>", "a < b")] == ["", "", "", "a < b"]
    scores = [random.Random(i).uniform(-1, 1) for i in range(40)]
    best = max(sum(scores[a:b]) for a in range(40) for b in range(a + 1, 41))
    start, end = html_content.best_run(scores)
    assert sum(scores[start:end]) == pytest.approx(best)


def test_harmless_attributes_hide_nothing():
    page = """<body><article><h1 id="search-results">Head</h1><div style="overflow:hidden" data-id="ad"><p>See <a href="/hidden-gems">gems</a></p></div>
    <section id="discussion"><p>Talk</p></section><p title='class="ad"'>End</p><div id="comments">First!</div><p hidden>No</p><p aria-hidden=true>No</p></article>
    <section id="related"><p>Other</p></section></body>"""
    assert html_content.main_text(page, {}) == "Head See gems Talk End"


def test_names_of_article_parts_hide_nothing():
    page = """<body><div class="page-header">Site</div><article class="post"><div class="entry-header"><h1 class="post-header header">Head</h1></div>
    <p class="notice-period">Two weeks at a <span class="share-price">low</span> price</p><div class="share-price">9</div>
    <div class="share-buttons">Like</div><div class="x related-posts">More</div><p class="ad">Buy</p><ul class="comment-list"><li>First!</ul><p>End</p></article></body>"""
    assert html_content.main_text(page, {}) == "Head Two weeks at a low price 9 End"


def test_deep_nesting_takes_no_more_time():
    page = "<article>" + "<div><li>a " * 60_000 + "<p>b" * 60_000 + "</ul></b>" * 60_000 + "</article>"
    start = time.process_time()
    assert html_content.main_text(page, {}).split() == ["a"] * 60_000 + ["b"] * 60_000
    assert time.process_time() - start < 20


def test_adverts_neither_teach_costs_nor_split_an_article():
    advert = '<div class="ad"><p>Buy</p></div>'
    labelled = [f"<html><body>{advert * 3}<article><h1>Head</h1><p>{prose(i)}</p></article>{advert}</body></html>" for i in range(30)]
    costs = html_content.tag_costs(html_content.count_tags(labelled))
    page = f"<html><body><article><h1>Ten words</h1><div><p>{prose(40)}</p></div>{advert}<p>The end</p>one{advert}two</article></body></html>"
    assert html_content.main_text(page, costs) == f"Ten words {prose(40)} The end one two"


def test_line_labels():
    good = [line_quality.measure("\n".join([prose(i, 12), prose(i + 500, 9)])).features for i in range(30)]
    bad = [line_quality.measure("\n".join(["BUY!! NOW!! $$$ ***"] * 3)).features for _ in range(30)]
    model = line_quality.fit_chain(good + bad, np.array([1] * 30 + [0] * 30))
    assert line_quality.judge(prose(77), model)[6] and not line_quality.judge("BUY!! $$$ ###\n" * 60, model)[6]
    lines = np.concatenate([good[0], bad[0], good[1]])
    weigh = lambda y: sum(f @ model.content for f, k in zip(lines, y) if k) + sum(model.change[a, b] for a, b in zip(y, y[1:]))
    best = max(itertools.product((0, 1), repeat=len(lines)), key=weigh)
    assert weigh(line_quality.decode(lines, model)) == pytest.approx(weigh(best))
    assert [line_quality.judge(x, model)[:5] for x in (None, "a b\na b\n\n")] == [(0, 0, 0, 0, 0), (4, 4, 0, 1, 0)]


def test_a_footer_is_boilerplate_and_its_article_stays():
    good = [line_quality.measure("\n".join([prose(i, 12), prose(i + 500, 9), prose(i + 900, 14)])).features for i in range(40)]
    bad = [line_quality.measure("\n".join(["BUY!! NOW!! $$$ ***", "CLICK ### 100%"] * 2)).features for _ in range(10)]
    model = line_quality.fit_chain(good + bad, np.array([1] * 40 + [0] * 10))
    text = "\n".join([*(prose(700 + i, 15) for i in range(5)), "BUY!! NOW!! $$$ ***", "CLICK ### 100%"])
    assert line_quality.decode(line_quality.measure(text).features, model).tolist() == [1] * 5 + [0] * 2
    assert line_quality.judge(text, model)[6]


def test_quality_of_rows(spark):
    junk = "BUY!! NOW!! $$$ ***\n"
    texts = [*ODD, *("\n".join(prose(50 * i + k, 15) for k in range(5)) for i in range(30)), *("".join(f"{junk[:-1]} {k * i}\n" for k in range(20)) for i in range(30))]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([*((i, int(i < 38)) for i in range(8, 68)), (9, None)], "doc_id long, quality int")
    model = line_quality.train_line_model(docs, labels)
    rows = {r.doc_id: r for r in line_quality.judge_quality(docs, model).collect()}
    assert [i for i in range(68) if rows[i].kept] == list(range(8, 38))
    kept = line_quality.keep_good(docs, model)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == list(range(8, 38))
    assert line_quality.judge_quality(docs.limit(0), line_quality.train_line_model(docs.limit(0), labels)).count() == 0


def test_languages_on_held_out_rows(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = languages.train_languages(docs)
    found = languages.identify_languages(docs, model).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out AND lang IS NOT NULL")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert [languages.predict(x, model) for x in (None, "", "12 #", "½ ² Ⅷ ① _")] == [("und", 0.0)] * 4


@pytest.fixture(scope="module")
def model():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def total(codec, ids, text):
    """Score of an encoding of ``text``; characters encoded as bytes cost ``unknown`` each."""
    whole = {i: (score, len(piece)) for piece, (score, i) in codec.score.items()}
    found = [whole[i] for i in ids.tolist() if i in whole]
    return sum(score for score, _ in found) + (len(text) - sum(n for _, n in found)) * codec.unknown


def test_tokens_round_trip(spark, model):
    texts = [*ODD, " lead  two", "▁ <0x0A> \r\n 漢字 🙂", "x" * 45_000, prose(4, 9000)]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in pieces.decode_tokens(pieces.encode_texts(docs, model), model).collect()}
    assert [rows[i].text for i in range(len(texts))] == texts
    codec = pieces._pieces(model)
    for i in (7, 10, 11):  # giant texts score as if encoded in one go
        whole = codec.encode_all([f" {texts[i]}"])[0]
        assert total(codec, np.array(rows[i].tokens), f" {texts[i]}") == pytest.approx(total(codec, whole, f" {texts[i]}"))


def test_best_pieces_match_brute_force(model):
    codec = pieces._pieces(model)
    for word in (" these", "ationé", "  a"):
        cuts = [[0, *c, len(word)] for n in range(len(word)) for c in itertools.combinations(range(1, len(word)), n)]
        value = lambda cut: sum(codec.score.get(word[a:b], (codec.unknown if b - a == 1 else -1e9,))[0] for a, b in zip(cut, cut[1:]))
        assert total(codec, np.frombuffer(codec.best(word), np.int32), word) == pytest.approx(max(map(value, cuts)))
    assert re.sub(r"\s", "", codec.decode(codec.encode_all(["a b"])[0])) == "ab"


def test_pieces_of_many_texts_match_those_of_each(model):
    codec = pieces._pieces(model)
    texts = [*{*prose(6, 400).split(), "\n", "é🙂", "    a", "漢字", "\ud800", "x" * 70, "a"}]
    assert codec.best_each(texts) == {x: codec.best(x) for x in texts}
    assert codec.best_each([]) == {}


def test_merge_ranks_are_read_as_probabilities(model):
    codec = pieces._pieces(model)
    assert sum(np.exp(score) for score, _ in codec.score.values()) == pytest.approx(1, abs=0.2)
    assert [codec.bytes_of[i] for i in codec.encode_all([" these words"])[0]] == [b" these", b" words"]
