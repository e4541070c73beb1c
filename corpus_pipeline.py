"""From raw documents to training tokens, in five stages.

Documents of poor quality go, one of each group of near copies stays,
credentials are masked, sources are mixed to their target weights, and what is
left is encoded.  Every stage is written to the shared folder before the next
one reads it, so a failure repeats one stage only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import bpe, line_crf, mixing, secret_scan, simhash
from carelens.llm.jobs import tokenizer_file
from carelens.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = line_crf.fit_line_model(line_crf.training_lines(docs, labels))
    judged = line_crf.score_documents(docs.select("text", F.struct("*").alias("document")), model)
    return judged.filter("kept").select("document.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that of the smallest id,
    nulls last.  Rows are told apart by a number of their own, so of repeated
    rows one stays, and documents without an id aren't lost."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered-documents")
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"))
    ids = rows.select("row", F.col("document.doc_id").alias("id"))
    best = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row"))
    first = groups.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row").groupBy("component_id").agg(best.alias("best"))
    return rows.join(first.select("best.row"), "row", "left_semi").select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts."""
    return secret_scan.redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts into token ids."""
    return bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.json")).select("doc_id", "source", "token_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_copy),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
