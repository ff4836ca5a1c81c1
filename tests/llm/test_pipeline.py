"""All steps of the corpus pipeline on made-up documents."""

import os
import random

import pytest

import corpus_pipeline


def prose(seed: int, n: int = 15) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioutrnsl", k=rng.randint(2, 9))) for _ in range(n))


def article(seed: int) -> str:
    return "\n".join(prose(1000 * seed + k) for k in range(8))


def test_every_step_takes_effect_and_clean_documents_stay(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    item = prose(77, 40)
    junk = ["\n".join(f"BUY!! NOW!! $$$ {k * i} ***" for k in range(20)) for i in range(20)]
    good = [article(i) for i in range(1, 31)]
    copy, leak = good[0].rsplit(" ", 2)[0], f"{article(40)}\n{item}\n{article(41)}"
    personal = f"{article(50)}\nwrite to jo@example.com"
    texts = [*good, *junk, copy, leak, personal, None, ""]
    rows = [(i, t, "en", None if i % 7 == 0 else "web", None if t is None else len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 30)) for i in range(50)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, item), (1, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = {r.doc_id: r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(out) == {*range(30), 52}
    assert [out[i] for i in range(30)] == good
    assert "jo@example.com" not in out[52] and out[52].startswith(prose(50_000)[:20])


def test_pipeline_of_an_empty_table(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    for name, schema in (("documents", "doc_id long, text string, lang string, source string, n_chars long"), ("labels", "doc_id long, quality int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
