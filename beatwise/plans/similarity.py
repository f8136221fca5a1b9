"""Crime-type mixes of districts compared as vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.operators.lineage import cut_lineage
from beatwise.operators.ranking import count_by
from beatwise.plans import ingest

# Stand-in key for the NULL crime type, so NULL types match each other in joins.
_NULL_TYPE = "\u0000null"
# A component every district has, with value 0, so every pair of districts meets in the join.
_SHARED_ZERO = "\u0000all"


def type_vectors(merged: DataFrame) -> DataFrame:
    """(districtName, component, n): sparse crime-type count vectors, NULL type a component."""
    counts = count_by(merged, ["districtName", "crimeType"])
    return counts.select(
        "districtName", F.coalesce("crimeType", F.lit(_NULL_TYPE)).alias("component"), "n")


def cosine_pairs(vectors: DataFrame) -> DataFrame:
    """Cosine similarity of every pair of distinct districts (district_a < district_b).

    Dot products come from an equi-join on the component; a zero component
    shared by all districts makes pairs with nothing in common appear with
    cosine 0. The inputs are per-district counts, bounded by districts x types.
    """
    vectors = vectors.withColumn("n", F.col("n").cast("double"))  # products of large counts do not fit a long
    norms = vectors.groupBy("districtName").agg(F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("norm"))
    zero = vectors.select("districtName").distinct().select(
        "districtName", F.lit(_SHARED_ZERO).alias("component"), F.lit(0.0).alias("n"))
    v = vectors.unionByName(zero)
    a = v.select(F.col("districtName").alias("district_a"), "component", F.col("n").alias("na"))
    b = v.select(F.col("districtName").alias("district_b"), "component", F.col("n").alias("nb"))
    dots = a.join(b, "component").where(F.col("district_a") < F.col("district_b")).groupBy(
        "district_a", "district_b").agg(F.sum(F.col("na") * F.col("nb")).alias("dot"))
    na = norms.select(F.col("districtName").alias("district_a"), F.col("norm").alias("norm_a"))
    nb = norms.select(F.col("districtName").alias("district_b"), F.col("norm").alias("norm_b"))
    return dots.join(na, "district_a").join(nb, "district_b").select(
        "district_a", "district_b",
        (F.col("dot") / (F.col("norm_a") * F.col("norm_b"))).alias("cosine"))


def district_mix_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    # The vectors (districts x types) are written once; the pairs read them four times.
    return cosine_pairs(cut_lineage(type_vectors(ingest.feeds_merged(spark, data_dir))))
