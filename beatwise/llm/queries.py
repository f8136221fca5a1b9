"""Each corpus operator applied to a whole stored table, with its result as plain columns."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.llm import (
    archives, bpe, decontaminate, language_model, lexical_search, licenses, near_duplicates, quality,
    repeated_passages, secrets, toxicity, urls,
)
from beatwise.operators.lineage import checkpoint_dir, cut_lineage
from beatwise.plans.ingest import shared_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _labels(spans: str, kinds: tuple[str, ...] | None = None):
    """Spans as kind:start:end, comma-joined; only of some kinds if given."""
    s = F.col(spans)
    if kinds:
        s = F.filter(s, lambda x: x["kind"].isin(*kinds))
    return F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _count(spans: str, kind: str):
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of assigned secrets, access keys and hex strings, and where every secret stands."""
    base = ("assign", "access", "hex")
    found = secrets.find_secrets(documents(spark, data_dir))
    return found.select(
        "doc_id",
        *(_count("spans", k).alias(f"n_{k}") for k in base),
        F.sha2(_labels("spans", base), 256).alias("base_sha256"),
        _labels("spans").alias("spans"))


def license_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document where license phrases stand, and which licenses its text covers enough of."""
    found = licenses.find_licenses(documents(spark, data_dir))
    base = F.array_distinct(F.transform("places", lambda p: p["label"]))
    more = F.transform(F.filter("spans", lambda s: s["cover"] >= licenses.LEAST_COVER), lambda s: s["label"])
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["start"])).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, more)), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["cover"])), F.lit(0.0)).alias("score"))


def token_ids(spark: SparkSession, data_dir: str, rank_path: str | None = None) -> DataFrame:
    """Per document the number and digest of its BPE token ids, and the digest of the text decoded from them."""
    rank_path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = documents(spark, data_dir).select("doc_id", "text")
    decoded = bpe.decode(bpe.encode(docs, rank_path).drop("text"), rank_path)
    return decoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its quality counts, whether it fails the base rules, and whether it is kept."""
    measured = cut_lineage(quality.measure(documents(spark, data_dir)).select("doc_id", "lang", "source", "measured"))
    judged = quality.judge(measured, quality.usual_ranges(measured))
    m = F.col("measured")
    return judged.select(
        "doc_id", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
        m["line"]["again"].alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"),
        quality.base_failed().alias("base_failed"), "kept")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many of its words are benchmark text, from how many items, and whether that is too much."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontaminate.judge(documents(spark, data_dir), benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page its host, path, the rule that fits, and whether it is allowed."""
    return urls.judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet")).select(
        "page_id", "host", "path", "rule", "verdict")


def archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back: its payload's size and digest, and the kind of record."""
    folder = f"{checkpoint_dir(spark) or shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    records = archives.assign_records(spark.read.parquet(f"{data_dir}/pages.parquet"))
    index = archives.write_archives(records, folder)
    return archives.read_archives(index, folder).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(index.schema["key"].dataType).alias("refers_to"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its number of shingles, its group of near-duplicates, and whether it is the one to keep."""
    found = near_duplicates.near_duplicates(documents(spark, data_dir))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its log10 probability under word counts and under the language model, and what both learned from."""
    return language_model.score_texts(documents(spark, data_dir))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its words, those removed because an earlier document holds the passage, and what is kept."""
    found = repeated_passages.remove_repeated(documents(spark, data_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each benchmark item the fifty documents that share most of its words, best first."""
    return lexical_search.rank_documents(
        documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"), top=50)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how toxic it reads, by a model that a quarter of the documents is held out of."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.learn_toxicity(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
