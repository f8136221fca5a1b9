"""Word statistics and keyword search over the free-text context of crimes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.plans.feeds import chosen_street_rows
from beatwise.sources import tables

# A word is a maximal run of Unicode letters or decimal digits; everything else splits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def words(text: Column | str) -> Column:
    """Lower-cased words of a text, in order (NULL text gives NULL)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(t, F.lit(WORD_PATTERN), 0), lambda w: F.lower(w))


def _contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    chosen = chosen_street_rows(tables.street_reports(spark, data_dir), extra=("context",))
    return chosen.where(F.col("context").isNotNull())


def context_word_counts(contexts: DataFrame) -> DataFrame:
    """word, occurrences (all appearances) and crimes (crimes whose context has the word)."""
    # Sorted, a word's repeats follow it, so each row tells by itself which of its words are new.
    in_order = contexts.select(F.sort_array(words("context")).alias("words"))
    marked = in_order.select(F.explode(F.transform("words", lambda w, i: F.struct(
        w.alias("word"), F.when(w.eqNullSafe(F.get("words", i - 1)), 0).otherwise(1).alias("new")))).alias("w"))
    return marked.groupBy(F.col("w.word").alias("word")).agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum("w.new").alias("crimes"))


def context_word_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return context_word_counts(_contexts(spark, data_dir))


def context_keyword_search(contexts: DataFrame, word: str) -> DataFrame:
    """Crimes whose context contains ``word`` as a whole word, in any case."""
    if not isinstance(word, str) or not word:
        raise ValueError("word must be a non-empty string")
    return contexts.where(F.array_contains(words("context"), F.lower(F.lit(word)))).select(
        "crime_id", "districtName", "context")


def context_keyword_search_job(spark: SparkSession, data_dir: str, word: str = "footage") -> DataFrame:
    return context_keyword_search(_contexts(spark, data_dir), word)
