"""Spatial jobs: distances to area centroids, nearest areas, radius search, district extents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.functions.geo import EARTH_RADIUS_KM, haversine_km
from beatwise.operators.nearest import nearest_site
from beatwise.plans.feeds import chosen_street_rows
from beatwise.sources import tables

# The district whose first area centroid is the radius search's default centre.
EXAMPLE_DISTRICT_SLUG = "kestmoor-metropolitan"


def _located(chosen: DataFrame) -> DataFrame:
    return chosen.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def coordinates_outside_area(chosen: DataFrame, areas: DataFrame, max_km: float = 5.0) -> DataFrame:
    """Crimes lying more than ``max_km`` from the centroid of the area they are filed under."""
    filed = _located(chosen).join(
        areas.select("lsoa_code", "centroid_lat", "centroid_lon"), "lsoa_code")
    dist = haversine_km(F.col("latitude"), F.col("longitude"), F.col("centroid_lat"), F.col("centroid_lon"))
    return filed.select("crime_id", "lsoa_code", dist.alias("distance_km")).where(
        F.col("distance_km") > F.lit(max_km))


def coordinates_outside_area_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coordinates_outside_area(
        chosen_street_rows(tables.street_reports(spark, data_dir)), tables.lsoa_areas(spark, data_dir))


def nearest_area_assignment(chosen: DataFrame, areas: DataFrame) -> DataFrame:
    """Each located crime's nearest area centroid, its distance, and whether it is the filed area."""
    pts = _located(chosen).where(F.col("latitude").between(-90.0, 90.0)).withColumnRenamed(
        "lsoa_code", "filed")
    nearest = nearest_site(pts, areas, "crime_id", "lsoa_code", carry=["filed"])
    return nearest.select(
        "crime_id",
        F.col("nearest_site").alias("nearest_lsoa_code"),
        "distance_km",
        F.coalesce(F.col("nearest_site") == F.col("filed"), F.lit(False)).alias("matches"),
    )


def nearest_area_assignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_area_assignment(
        chosen_street_rows(tables.street_reports(spark, data_dir)), tables.lsoa_areas(spark, data_dir))


def crimes_within(chosen: DataFrame, lat: float, lon: float, radius_km: float) -> DataFrame:
    """Located crimes at most ``radius_km`` from (lat, lon), with their distance.

    A latitude band (exact: any point farther in latitude is farther in
    distance) is applied before the distance itself.
    """
    band = radius_km / EARTH_RADIUS_KM * 180.0 / 3.141592653589793
    near = _located(chosen).where(F.col("latitude").between(lat - band, lat + band))
    dist = haversine_km(F.col("latitude"), F.col("longitude"), F.lit(lat), F.lit(lon))
    return near.select("crime_id", "districtName", dist.alias("distance_km")).where(
        F.col("distance_km") <= F.lit(radius_km))


def first_area_centroid(areas: DataFrame, district_slug: str) -> tuple[float, float]:
    """Centroid of the district's area with the smallest code (a one-row lookup)."""
    row = (areas.where(F.col("district_slug") == F.lit(district_slug))
           .orderBy("lsoa_code").select("centroid_lat", "centroid_lon").first())
    if row is None:
        raise ValueError(f"no areas for district {district_slug!r}")
    return float(row[0]), float(row[1])


def crimes_within_radius_job(spark: SparkSession, data_dir: str, district_slug: str = EXAMPLE_DISTRICT_SLUG,
                             radius_km: float = 2.0) -> DataFrame:
    """Crimes within ``radius_km`` of the first area centroid of ``district_slug``."""
    lat, lon = first_area_centroid(tables.lsoa_areas(spark, data_dir), district_slug)
    return crimes_within(chosen_street_rows(tables.street_reports(spark, data_dir)), lat, lon, radius_km)
