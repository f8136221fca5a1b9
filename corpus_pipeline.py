"""Prepares a text corpus for training: each stage works on what the one before it kept.

    run(spark, "/data/corpus")    # a folder with documents.parquet and benchmark.parquet

All stages but the last take and return the columns of `documents`; the last turns texts into token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from beatwise.llm import bpe, decontaminate, near_duplicates, quality, secrets
from beatwise.operators.lineage import cut_lineage


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents outside the usual range of their language and source."""
    return quality.keep_good(docs)


def keep_first_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths or more of its five-word shingles."""
    return near_duplicates.keep_first(docs, threshold=0.8, size=5)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    return secrets.redact_secrets(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text by its token ids, little-endian unsigned 32-bit integers in `ids`."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).drop("text")


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_first_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret scan", redact_secrets),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in `data_dir`, each written as Parquet before the next one starts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return docs
