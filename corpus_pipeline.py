"""Prepares a text corpus for training: from the documents table to packed token sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. `run` writes
every stage's rows to the shared checkpoint folder before the next one starts.
All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.line_dedup import drop_repeated_lines
from ratelake.llm.mixing import mix_sources, with_domain
from ratelake.llm.near_duplicates import drop_near_duplicates
from ratelake.llm.packing import pack
from ratelake.llm.quality_model import keep_good_quality
from ratelake.session import staging_path

LANGUAGE_WEIGHTS = {"en": 5, "de": 2, "fr": 2, "es": 1}


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return keep_good_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages that an earlier document or place already has; n_chars follows the text."""
    left = drop_repeated_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast(left.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes languages and sources to their target weights, with every document at least once.

    What is short of its weight is repeated in further seeded passes, at most four in all.
    """
    mixed = mix_sources(with_domain(docs), budget_share=None, weights={"lang": LANGUAGE_WEIGHTS})
    return mixed.select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 2048 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", quality),
    ("lines", lines),
    ("near_duplicates", near_duplicates),
    ("mixture", mixture),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = staging_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
