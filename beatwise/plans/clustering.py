"""Clustering jobs: k-means hot spots of one district, and districts grouped by crime mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.operators.lineage import cut_lineage
from beatwise.plans import ingest
from beatwise.plans.feeds import chosen_street_rows
from beatwise.sources import tables

EXAMPLE_DISTRICT = "kestmoor metropolitan"


def _nearest(centres: list[tuple[float, float]]):
    """Index of the nearest centre by Euclidean distance in degrees; ties go to the lower index."""
    d = [
        F.pow(F.col("lat") - F.lit(a), 2) + F.pow(F.col("lon") - F.lit(b), 2) for a, b in centres
    ]
    arr = F.array(*d)
    return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")


def lloyd_kmeans(points: DataFrame, start: list[tuple[float, float]], max_rounds: int = 100) -> DataFrame:
    """k-means from fixed start centres: (cluster, center_lat, center_lon, crimes).

    ``points`` has columns lat and lon. Each round assigns every point to its
    nearest centre and moves each centre to the mean of its points (a centre
    without points stays); it stops when no assignment changes, or after
    ``max_rounds`` rounds. A round is one aggregation over the points whose
    result has k rows; the points are kept in memory or on disk for the rounds, and
    the changed assignments are counted in the same pass by assigning with
    the previous centres too.
    """
    spark = points.sparkSession
    pts = cut_lineage(points.select("lat", "lon")).persist()
    k = len(start)
    centres, previous = list(start), None
    counts = [0] * k
    try:
        for round_no in range(1, max_rounds + 1):
            cols = [_nearest(centres).alias("c")]
            if previous is not None:
                cols.append(_nearest(previous).alias("p"))
            assigned = pts.select("lat", "lon", *cols)
            changed = (F.col("c") != F.col("p")).cast("bigint") if previous is not None else F.lit(1)
            rows = assigned.groupBy("c").agg(
                F.avg("lat").alias("lat"), F.avg("lon").alias("lon"),
                F.count(F.lit(1)).alias("n"), F.sum(changed).alias("changed"),
            ).collect()
            by_cluster = {r["c"]: r for r in rows}
            moved = sum(r["changed"] for r in rows)
            previous = centres
            centres = [
                (by_cluster[i]["lat"], by_cluster[i]["lon"]) if i in by_cluster else centres[i] for i in range(k)
            ]
            counts = [by_cluster[i]["n"] if i in by_cluster else 0 for i in range(k)]
            if round_no > 1 and moved == 0:
                break
    finally:
        pts.unpersist()
    return spark.createDataFrame(
        [(i, float(a), float(b), int(n)) for i, ((a, b), n) in enumerate(zip(centres, counts))],
        "cluster int, center_lat double, center_lon double, crimes bigint",
    )


def hot_spot_kmeans(chosen: DataFrame, areas: DataFrame, district: str, k: int = 8,
                    max_rounds: int = 100) -> DataFrame:
    """k-means of a district's crime locations, started at its k first area centroids (by code)."""
    slug = district.replace(" ", "-")
    start_rows = (areas.where(F.col("district_slug") == F.lit(slug)).orderBy("lsoa_code")
                  .select("centroid_lat", "centroid_lon").limit(k).collect())
    if len(start_rows) < k:
        raise ValueError(f"district {district!r} has fewer than {k} areas")
    points = chosen.where(
        (F.col("districtName") == F.lit(district))
        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    return lloyd_kmeans(points, [(float(a), float(b)) for a, b in start_rows], max_rounds)


def hot_spot_kmeans_job(spark: SparkSession, data_dir: str, district: str = EXAMPLE_DISTRICT) -> DataFrame:
    return hot_spot_kmeans(
        chosen_street_rows(tables.street_reports(spark, data_dir)), tables.lsoa_areas(spark, data_dir), district)


def district_mix_clusters(merged: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Districts grouped by their crime-type shares with Spark ML k-means: districtName, cluster, shares."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    # One row per (district, type): computed once, then read by the pivot, the fit and the labels.
    counts = cut_lineage(merged.groupBy("districtName", F.coalesce("crimeType", F.lit("(none)")).alias("t")).agg(
        F.count(F.lit(1)).alias("n")))
    wide = counts.groupBy("districtName").pivot("t").agg(F.first("n")).na.fill(0)
    types = [c for c in wide.columns if c != "districtName"]
    total = sum((F.col(f"`{t}`") for t in types), F.lit(0))
    shares = wide.select("districtName", *[(F.col(f"`{t}`") / total).alias(f"s{i}") for i, t in enumerate(types)])
    features = VectorAssembler(inputCols=[f"s{i}" for i in range(len(types))], outputCol="features").transform(shares)
    n = features.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, initMode="random", featuresCol="features",
                   predictionCol="cluster").fit(features)
    return model.transform(features).select("districtName", F.col("cluster").cast("int").alias("cluster"))


def district_mix_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_mix_clusters(ingest.feeds_merged(spark, data_dir))
