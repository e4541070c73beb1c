"""Jobs that apply each operator to the whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import (
    bpe,
    html_template,
    kneser_ney,
    line_crf,
    mixing,
    private_data,
    secret_scan,
    simhash,
    token_codes,
    vector_topk,
    warc,
    whitening,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in the corpus's token files."""
    return token_codes.encode_to_files(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors by inner product for every fiftieth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return vector_topk.top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0), "vec_id", "embedding")


def byte_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-pair tokens and of their decoded text."""
    return bpe.round_trip_digests(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document; a document is its source's repository."""
    return secret_scan.span_report(_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under a model of nine tenths of them."""
    return kneser_ney.score_corpus(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into the training mix."""
    return mixing.mixed_sizes(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_template.extract_articles(_table(spark, data_dir, "pages"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line counts of every document, and whether it is kept."""
    return line_crf.quality_verdicts(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """What WARC archives of all web pages hold for each of them."""
    return warc.archive_and_read(_table(spark, data_dir, "pages"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen leading whitened components of every vector."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return private_data.private_spans(_table(spark, data_dir, "documents"))
