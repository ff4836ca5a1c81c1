"""Token files, source comparison and vector clusters on small invented rows,
against the tokenizer itself and plain Python versions."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from meteolake.llm import token_files
from meteolake.llm.clustering import cluster_vectors
from meteolake.llm.divergence import compare_sources, count_words

ODD = [None, "", " \n\t ", "one", "a  b   c\n\n  d ", "é 漢字 🙂 x\u0085y", "\x00 \x1c\x1cb \x1d\n\x1e a", "it's  don't\r\n\tx", "<|endoftext|> a<|endoftext|>", "x" * 5000]


@pytest.fixture(scope="module")
def model():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("bits", [1, 7, 13, 16, 17, 32])
def test_packed_ids_come_back(bits):
    for n in (0, 1, 8, 1001):
        ids = np.random.default_rng(n).integers(0, 1 << bits, n).astype(np.uint32)
        data = token_files.pack(ids, bits)
        assert len(data) == -(-n * bits // 8)
        assert (token_files.unpack(data, n, bits) == ids).all()


def test_words_encoded_once_give_the_ids_of_whole_texts(model, monkeypatch):
    monkeypatch.setattr(token_files, "SLICE_CHARS", 50)
    monkeypatch.setattr(token_files, "CACHE_CHARS", 3000)
    plain, codec, rng = Tokenizer.from_str(model), token_files.Codec(model), random.Random(1)
    plain.encode_special_tokens = True
    bits = [" ", "  ", "\n", "\t", "\r\n", "\x1c", " ", " ", "a", "Word", "12", "'s", "!?", "é", "漢", "🙂", "\x00", "_", "​", "́"]
    texts = [x or "" for x in ODD] + ["".join(rng.choices(bits, k=rng.randint(1, 150))) for _ in range(1500)]
    monkeypatch.setattr(token_files, "UNITS_HELD", 40)
    got = [[]]
    for ids, ends in codec.encode(texts):
        got[-1] += ids.tolist()
        if ends:
            got.append([])
    assert got.pop() == [] and len(got) == len(texts)
    for text, ids in zip(texts, got, strict=True):
        assert ids == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_token_files_hold_documents_in_order(spark, model, monkeypatch):
    texts = [*ODD, *ODD, *(f"text {i} " * (i * 40) for i in range(60))]
    rows = [(None if i == 4 else (i * 7) % 50, x, "p") for i, x in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string").repartition(5)
    files = token_files.write_tokens(docs, model)
    plain = Tokenizer.from_str(model)
    plain.encode_special_tokens = True
    got = sorted(token_files.read_tokens(files).collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in got]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    wanted = Counter((i, *plain.encode(x or "", add_special_tokens=False).ids, 0) for i, x, _ in rows)
    assert Counter((r.doc_id, *r.tokens) for r in got) == wanted
    sums = {r.start: (r.n_tokens, r.ids_crc32) for r in token_files.check_tokens(files).collect()}
    assert sums == {r.start: (len(r.tokens), zlib.crc32(np.array(r.tokens, "<u4").tobytes())) for r in got}
    assert token_files.read_tokens(token_files.write_tokens(docs.limit(0), model)).count() == 0


def test_any_range_of_a_token_file_can_be_read(tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 10)
    ids = np.arange(500, dtype=np.uint32)
    out = token_files.TokenWriter(f"{tmp_path}/new/a.tokens", 9)
    for part in np.split(ids, [3, 20, 21, 350]):
        out.add(part)
    out.end_document()
    out.close(token_files.pa.chunked_array([["only"]]))
    file = token_files.TokenFile(f"{tmp_path}/new/a.tokens")
    for start, end in ((0, 500), (19, 22), (7, 7), (499, 500), (2, 351)):
        assert np.concatenate([ids[:0], *file.ids(start, end)]).tolist() == list(range(start, end))
    assert list(file.documents()) == [("only", 0, 500)]


def compared(rows, min_docs):
    """The comparison in plain Python: a set of (lang, source, part, item, value, rank)."""
    count, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in [[x or "" for x in row] for row in rows]:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        count[lang, source].update(words)
        holders[lang].update(set(words))
    result = set()
    for lang, source in count:
        kept = [t for t, n in holders[lang].items() if n >= min_docs]
        groups = {s: c for (x, s), c in count.items() if x == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[t] for t in kept) + 5 * len(kept)) for t in kept}
        own, whole = share(groups[source]), share(sum(groups.values(), Counter()))
        pairs = [(-sum(abs(own[t] - q) for t, q in share(c).items()), s.encode(), s) for s, c in groups.items() if s != source]
        terms = [(whole[t] - own[t], t.encode(), t) for t in kept if groups[source][t] and own[t] > whole[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
            result |= {(lang, source, part, item, -value, i + 1) for i, (value, _, item) in enumerate(items)}
    return result


def test_sources_compare_as_in_plain_python(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß漢", k=rng.randint(1, 3))) for _ in range(200)]
    rows = [(None, None, None), ("", "", "a"), ("xx", "alone", "the"), ("en", "empty", None), ("en", "", "A-b;É\x00é")] + [("en", "s1", "ab AB")] * 5
    for i in range(300):
        rows.append((rng.choice(["en", "de"]), f"s{rng.randint(1, 4)}", rng.choice(" ,\n").join(rng.choices(vocabulary[i % 7 * 10 :], k=40)).title()))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int").repartition(4)
    wanted = compared(rows, 5)
    assert {tuple(r) for r in compare_sources(docs, min_docs=5).collect()} == wanted
    monkeypatch.setattr("meteolake.llm.divergence.CELLS", 50)
    assert {tuple(r) for r in compare_sources(docs, min_docs=5).collect()} == wanted
    assert compare_sources(docs.limit(0)).count() == 0


def test_long_texts_are_counted_in_slices(monkeypatch):
    monkeypatch.setattr("meteolake.llm.divergence.SLICE_BYTES", 7)
    assert count_words(("Ab cd" * 99 + "-é" * 20).encode()) == Counter({b"ab": 1, b"cdab": 98, b"cd": 1, "é".encode(): 20})


def clustered(rows, k, rounds):
    """Clusters in plain Python: (id, cluster, distance, inertia of it and of all, digest)."""
    kept = [(i, [int(np.floor(1024 * float(x))) for x in v]) for i, v in rows if v and len(v) == 4 and all(x is not None and np.isfinite(x) for x in v)]
    centers = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    for turn in range(rounds + 1):
        nearest = [min((far(v, c), j) for j, c in enumerate(centers)) for _, v in kept]
        for j in range(len(centers) if turn < rounds else 0):
            own = [v for (_, v), (_, at) in zip(kept, nearest, strict=True) if at == j]
            centers[j] = [sum(x) // len(own) for x in zip(*own, strict=True)] if own else centers[j]
    inertia = Counter()
    for d, j in nearest:
        inertia[j] += d
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    return Counter((i, j, d, inertia[j], sum(inertia.values()), digests[j]) for (i, _), (d, j) in zip(kept, nearest, strict=True))


@pytest.mark.parametrize("rounds", [0, 1, 3, 40])
def test_clusters_match_plain_python(spark, rounds):
    rng = np.random.default_rng(2)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(i % 3, 0.4, 4)]) for i in range(200)] + [(300 + i, [0.5] * 4) for i in range(30)]
    rows += [(900, None), (901, []), (902, [1.0] * 3), (903, [1.0, None, 1.0, 1.0]), (904, [1.0, float("nan"), 0.0, 0.0]), (905, [float("inf")] * 4)]
    vectors = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<float>, cluster int").repartition(3)
    got = cluster_vectors(vectors, k=5, rounds=rounds, width=4).collect()
    assert Counter(map(tuple, got)) == clustered(rows, 5, rounds)


def test_few_vectors_have_few_clusters(spark):
    rows = [(None, [0.1, 0.2]), (1, [3.0, 4.0]), (1, [3.0, 4.0]), (2, [1e30, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = cluster_vectors(vectors, width=2).collect()
    assert sorted(str(r.vec_id) for r in got) == ["1", "1", "None"] and all(r.inertia == 0 for r in got)
    assert cluster_vectors(vectors.limit(0)).count() == 0
