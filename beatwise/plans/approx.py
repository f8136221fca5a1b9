"""Approximate answers from mergeable sketches, and estimates from a random sample.

The sketches (HyperLogLog++ for distinct counts, the Greenwald-Khanna style
summary behind ``percentile_approx``) are built per partition and merged, so
their memory stays fixed however large a group grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwise.functions.parsing import days_between, district_from_file, folder_month_text, month_end_instant
from beatwise.plans import ingest
from beatwise.sources import tables


def approx_distinct_crimes_per_district_job(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct crime ids per district of the raw street feed (relative std. error ``rsd``)."""
    street = tables.street_reports(spark, data_dir).where(F.col("crime_id").isNotNull())
    return street.groupBy(district_from_file("source_file").alias("districtName")).agg(
        F.approx_count_distinct("crime_id", rsd).cast("double").alias("approx_crimes"))


def heavy_hitter_locations(street: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent location texts with their counts.

    Counts are exact (a map-side-combined group-by), which meets any
    heavy-hitter error bound; every text above 1/k of the rows is among them.
    """
    counts = street.where(F.col("location").isNotNull()).groupBy("location").agg(
        F.count(F.lit(1)).alias("approx_rows"))
    return counts.orderBy(F.desc("approx_rows"), F.asc("location")).limit(k)


def approx_heavy_hitter_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitter_locations(tables.street_reports(spark, data_dir), 20)


def approx_delivery_delay_quantiles_job(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per district: rows and approximate median and 99th percentile of days from month end to arrival."""
    street = tables.street_reports(spark, data_dir)
    folder = folder_month_text("source_file")
    delays = street.where(folder.isNotNull()).select(
        district_from_file("source_file").alias("districtName"),
        days_between(month_end_instant(folder), F.col("received_at")).alias("delay_days"))
    q = F.percentile_approx("delay_days", [0.5, 0.99], accuracy)
    return delays.groupBy("districtName").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "districtName", "rows", F.col("q")[0].alias("p50_days"), F.col("q")[1].alias("p99_days"))


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a seeded hash of ``key``.

    The draw depends only on the key and the seed, so a recomputed partition
    (after a lost executor, say) keeps exactly the same rows.
    """
    u = F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") / F.lit(2.0 ** 63)
    return df.where(u < F.lit(fraction))


def sampled_crime_mix(merged: DataFrame, fraction: float = 0.1, seed: int = 20240101) -> DataFrame:
    """Estimated crime-type shares from a Bernoulli sample: crimeType, est_share, sampled."""
    sample = bernoulli_sample(merged, "crimeId", fraction, seed)
    counts = sample.groupBy("crimeType").agg(F.count(F.lit(1)).alias("n"))
    # The window spans the per-type counts of the sample: one row per crime type.
    sampled = F.sum("n").over(Window.partitionBy())
    return counts.select(
        "crimeType", (F.col("n") / sampled).alias("est_share"), sampled.cast("bigint").alias("sampled"))


def sampled_crime_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampled_crime_mix(ingest.feeds_merged(spark, data_dir))
