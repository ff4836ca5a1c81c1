"""From raw documents to tokens: the steps a training corpus goes through.

Each step takes (spark, docs, folder of tables) and returns the documents that
go on; the last one returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.decontamination import find_leaks
from meteolake.llm.disclosure import remove_personal_data
from meteolake.llm.line_quality import keep_good, train_line_model
from meteolake.llm.near_duplicates import near_duplicates
from meteolake.llm.pieces import decode_tokens, encode_texts
from meteolake.llm.queries import table, tokenizer_model
from meteolake.llm.storage import written


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good(docs, train_line_model(docs, table(spark, data_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, which share at least 80%
    of their shingles."""
    return docs.join(near_duplicates(docs, percent=80).filter("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return docs.join(find_leaks(docs, table(spark, data_dir, "benchmark")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Generalise personal data in the texts; every document stays."""
    return remove_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokens of every document, and the text that they decode to."""
    model = tokenizer_model()
    return decode_tokens(encode_texts(docs, model), model)


STAGES = [
    ("quality rules", drop_poor),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_leaks),
    ("personal data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all steps to the documents table; each step's result is written
    before the next one reads it."""
    docs = table(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = written(step(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
