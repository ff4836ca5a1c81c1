"""One function for each corpus job: (spark, folder of Parquet tables) ->
DataFrame, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.clustering import cluster_vectors
from meteolake.llm.decontamination import find_leaks
from meteolake.llm.disclosure import find_personal_data
from meteolake.llm.divergence import compare_sources
from meteolake.llm.html_content import extract_content
from meteolake.llm.languages import identify_languages, train_languages
from meteolake.llm.licenses import scan_licenses
from meteolake.llm.line_quality import judge_quality, train_line_model
from meteolake.llm.near_duplicates import near_duplicates
from meteolake.llm.pieces import decode_tokens, encode_texts, read_model
from meteolake.llm.sharding import assign_shards
from meteolake.llm.token_files import check_tokens, write_tokens
from meteolake.llm.urls import filter_urls

SHARDS = 24


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and expressions in every document."""
    return scan_licenses(table(spark, data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and place in it; shards are near equal in bytes."""
    return assign_shards(table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return filter_urls(table(spark, data_dir, "pages"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_content(table(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies, and whether it stands for the group."""
    return near_duplicates(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    docs = table(spark, data_dir, "documents")
    return judge_quality(docs, train_line_model(docs, table(spark, data_dir, "labels")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document."""
    docs = table(spark, data_dir, "documents")
    return identify_languages(docs, train_languages(docs))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(table(spark, data_dir, "documents"))


def tokenizer_model() -> bytes:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, and a checksum of the text they decode to."""
    model = tokenizer_model()
    decoded = decode_tokens(encode_texts(table(spark, data_dir, "documents"), model), model)
    return decoded.select("doc_id", F.coalesce(F.array_size("tokens"), F.lit(0)).cast("long").alias("n_tokens"), "tokens", F.crc32(F.col("text").cast("binary")).alias("decoded_crc32"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's tokens to packed files; its place in them and
    the checksum of the ids read back."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return check_tokens(write_tokens(table(spark, data_dir, "documents"), file.read()))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and each source's typical words."""
    return compare_sources(table(spark, data_dir, "documents"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster, and its distance from the centroid."""
    return cluster_vectors(table(spark, data_dir, "embeddings"))
