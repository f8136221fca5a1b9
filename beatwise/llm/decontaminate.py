"""Benchmark decontamination with a broadcast hash set of normalized test n-grams.

Benchmark texts are cut into windows of 13 words. Each place of a document is looked up by the hash of its next
words; a hit counts only if the whole window stands there word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatwise.operators.lineage import cut_lineage

WINDOW, HEAD = 13, 3
#: Windows that may be broadcast (a few hundred megabytes at most); beyond, they are joined by a shuffle.
MOST_BROADCAST = 1_000_000
#: A document is contaminated when one word in so many, or more, is benchmark text.
ONE_IN = 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalized_words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z lower-cased; none for a null text."""
    text = F.coalesce(text, F.lit(""))
    # lower() also changes other letters, so it serves for pure ASCII only.
    low = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.filter(F.split(low, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def _heads(words: Column, size: int) -> Column:
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(0), F.size(words) - size),
        lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size)))))


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Each distinct window once, with the items that hold it; an item of fewer words is one window."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), normalized_words(F.col(text)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (WINDOW - 1), F.lit(1)))
    windows = items.where(F.size("words") > 0).select("item", F.explode(
        F.transform(starts, lambda i: F.slice("words", i, WINDOW))).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item").alias("items")).withColumn(
        "head_size", F.least(F.size("window"), F.lit(HEAD)))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents that hold benchmark text: `key`, `text_hash`, `spans` of hit words and the `items` they come from.

    Rows with equal key and text share one result row. Null texts and items without words hold nothing.
    """
    windows = benchmark_windows(benchmark)
    sizes = {r["head_size"]: r["count"] for r in windows.groupBy("head_size").count().collect()}
    if sum(sizes.values()) <= MOST_BROADCAST:
        windows = F.broadcast(windows)
    own = docs.select(F.col(key).alias(key), F.xxhash64(F.col(text)).alias("text_hash"),
                      normalized_words(F.col(text)).alias("words"))
    hits = []
    for size in sorted(sizes) or [HEAD]:
        heads = own.select("*", F.posexplode(_heads(F.col("words"), size)).alias("at", "head"))
        known = windows.where(F.col("head_size") == size)
        known = known.withColumn("head", _heads(F.slice("window", 1, size), size)[0])
        hits.append(heads.join(known, "head").where(
            F.slice("words", F.col("at") + 1, F.size("window")) == F.col("window")).select(
            key, "text_hash", F.struct("at", (F.col("at") + F.size("window")).alias("end")).alias("span"), "items"))
    return reduce(DataFrame.unionAll, hits).groupBy(key, "text_hash").agg(
        F.sort_array(F.collect_set("span")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))


def covered(spans: Column) -> Column:
    """Words in any of the spans, which are sorted by their start."""
    start = F.struct(F.lit(0).cast("long").alias("sum"), F.lit(0).alias("end"))
    return F.aggregate(spans, start, lambda a, s: F.struct(
        (a["sum"] + F.greatest(s["end"] - F.greatest(s["at"], a["end"]), F.lit(0))).alias("sum"),
        F.greatest(s["end"], a["end"]).alias("end")), lambda a: a["sum"])


def judge(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `docs`: key, n_words, n_hit, items (sorted ids of benchmark items found) and contaminated."""
    found = find_benchmark_text(docs, benchmark, key, text).withColumnRenamed(key, "_key").withColumnRenamed("text_hash", "_hash")
    all_ = docs.select(F.col(key).alias(key), F.xxhash64(F.col(text)).alias("text_hash"),
                       F.size(normalized_words(F.col(text))).cast("long").alias("n_words"))
    joined = all_.join(found, (F.col("text_hash") == F.col("_hash")) & F.col(key).eqNullSafe(F.col("_key")), "left")
    hit = F.coalesce(covered(F.col("spans")), F.lit(0).cast("long"))
    return joined.select(
        key, "n_words", hit.alias("n_hit"),
        F.sort_array(F.coalesce("items", F.array().cast("array<string>"))).alias("items"),
        ((hit > 0) & (hit * ONE_IN >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of `docs` that are not contaminated, unchanged; columns other than key and text are not looked at."""
    own = docs.select(F.struct("*").alias("row"), F.col(key).alias("_id"), F.col(text).alias("_text"))
    # Few documents hold benchmark text. Once they are stored, Spark sees by their size that texts needn't be shuffled.
    found = cut_lineage(find_benchmark_text(own, benchmark, "_id", "_text").select(
        F.col("_id").alias("_key"), F.col("text_hash").alias("_hash"), covered(F.col("spans")).alias("_hit")))
    joined = own.withColumn("_text_hash", F.xxhash64("_text")).join(
        found, (F.col("_text_hash") == F.col("_hash")) & F.col("_id").eqNullSafe(F.col("_key")), "left")
    clean = F.col("_hit").isNull() | (F.col("_hit") * ONE_IN < F.size(normalized_words(F.col("_text"))))
    return joined.where(clean).select("row.*")
