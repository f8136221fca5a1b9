"""Reports for all districts at once, roll-ups and per-area rankings.

All of them aggregate first (map-side combined) and rank or window only over
the aggregated counts, whose size is bounded by the number of distinct
groups, not by the number of crimes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwise.functions.labels import coordinate_label, item_share_label, percent_label
from beatwise.operators.ranking import count_by, top_n_per_group, with_group_share
from beatwise.plans import ingest
from beatwise.plans.feeds import chosen_street_rows
from beatwise.plans.reports import grid_counts
from beatwise.sources import tables


def crime_mix(merged: DataFrame) -> DataFrame:
    """Per (districtName, crimeType): n and its share of the district's crimes as 'x.y%'."""
    return crime_mix_of(count_by(merged, ["districtName", "crimeType"]))


def crime_mix_of(counts: DataFrame) -> DataFrame:
    """``crime_mix`` from counts ``n`` per (districtName, crimeType)."""
    shared = with_group_share(counts, ["districtName"])
    return shared.select("districtName", "crimeType", "n", percent_label("share").alias("cn"))


def crime_mix_all_districts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime-type shares for every district in one pass."""
    return crime_mix(ingest.feeds_merged(spark, data_dir))


def top_locations(merged: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` busiest 0.1-degree cells of every district, long form with place numbers."""
    return top_locations_of(grid_counts(merged.where(F.col("latitude").isNotNull()), ["districtName"]), top)


def top_locations_of(counts: DataFrame, top: int = 3) -> DataFrame:
    """``top_locations`` from counts ``n`` per (districtName, cell_lat, cell_lon) of located crimes."""
    cells = with_group_share(counts, ["districtName"])
    ranked = top_n_per_group(
        cells, ["districtName"],
        [F.desc("n"), F.asc_nulls_last("cell_lat"), F.asc_nulls_last("cell_lon")], top,
    )
    return ranked.select(
        "districtName", F.col("place").cast("int").alias("place"),
        coordinate_label("cell_lat").alias("latitude"),
        coordinate_label("cell_lon").alias("longitude"),
        percent_label("share").alias("cn"),
    )


def top_locations_all_districts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest cells of every district."""
    return top_locations(ingest.feeds_merged(spark, data_dir), 3)


def top_outcomes(merged: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` commonest outcomes of each (district, crime type), long form."""
    typed = merged.where(F.col("crimeType").isNotNull())
    return top_outcomes_of(count_by(typed, ["districtName", "crimeType", "lastOutcome"]), top)


def top_outcomes_of(counts: DataFrame, top: int = 3) -> DataFrame:
    """``top_outcomes`` from counts ``n`` per (districtName, crimeType, lastOutcome) with a type."""
    shared = with_group_share(counts, ["districtName", "crimeType"])
    ranked = top_n_per_group(
        shared, ["districtName", "crimeType"], [F.desc("n"), F.asc_nulls_last("lastOutcome")], top)
    return ranked.select(
        "districtName", "crimeType", F.col("place").cast("int").alias("place"), "lastOutcome", "n",
        item_share_label("lastOutcome", "share").alias("cell"),
    )


def top_outcomes_all_districts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three commonest outcomes of each crime type in every district."""
    return top_outcomes(ingest.feeds_merged(spark, data_dir), 3)


def grid_cell_counts_all_districts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crimes per (district, 0.1-degree cell) over located crimes."""
    merged = ingest.feeds_merged(spark, data_dir).where(F.col("latitude").isNotNull())
    return grid_counts(merged, ["districtName"]).withColumnRenamed("n", "crimes")


def region_district_rollup(merged: DataFrame, forces: DataFrame) -> DataFrame:
    """Crime counts at three levels: 'all', per 'region', per region and 'district'.

    Crimes are counted per district first; only those few rows meet the force
    list (matched on the slug with '-' made ' ') and the roll-up.
    """
    per_district = count_by(merged, ["districtName"], "crimes")
    regions = forces.select(
        F.regexp_replace("district_slug", "-", " ").alias("districtName"), "region"
    ).dropDuplicates(["districtName"])
    tagged = per_district.join(regions, "districtName", "left")
    rolled = tagged.rollup("region", "districtName").agg(
        F.sum("crimes").cast("bigint").alias("crimes"), F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 3, "all").when(F.col("gid") == 1, "region").otherwise("district")
    return rolled.select(level.alias("level"), "region", "districtName", "crimes")


def region_district_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged crime counts for all, per region and per region and district."""
    return region_district_rollup(
        ingest.feeds_merged(spark, data_dir), tables.police_forces(spark, data_dir))


def district_type_outcome_cube(merged: DataFrame) -> DataFrame:
    """Counts for all 8 groupings of (districtName, crimeType, lastOutcome).

    ``level`` is Spark's grouping id: 4 when districtName is rolled up, plus 2
    for crimeType, plus 1 for lastOutcome. Crimes are counted once; only the
    counts are copied for the 8 groupings.
    """
    keys = ["districtName", "crimeType", "lastOutcome"]
    cubed = count_by(merged, keys).cube(*keys).agg(
        F.grouping_id().cast("int").alias("level"), F.sum("n").cast("bigint").alias("crimes"))
    return cubed.select("level", "districtName", "crimeType", "lastOutcome", "crimes")


def district_type_outcome_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_type_outcome_cube(ingest.feeds_merged(spark, data_dir))


def lsoa_crime_counts(chosen: DataFrame, areas: DataFrame) -> DataFrame:
    """Crimes per listed area (0 if none), plus unlisted codes with NULL name and district."""
    counts = count_by(chosen.where(F.col("lsoa_code").isNotNull()), ["lsoa_code"], "crimes")
    joined = areas.select("lsoa_code", "lsoa_name", "district_slug").join(counts, "lsoa_code", "full")
    return joined.select(
        "lsoa_code", "lsoa_name", "district_slug",
        F.coalesce("crimes", F.lit(0)).cast("bigint").alias("crimes"),
    )


def lsoa_crime_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lsoa_crime_counts(
        chosen_street_rows(tables.street_reports(spark, data_dir)), tables.lsoa_areas(spark, data_dir))


def top_lsoa_per_crime_type_job(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` areas with most crimes of each crime type (exact type text)."""
    chosen = chosen_street_rows(tables.street_reports(spark, data_dir))
    counts = count_by(
        chosen.where(F.col("crime_type").isNotNull() & F.col("lsoa_code").isNotNull()),
        ["crime_type", "lsoa_code"], "crimes")
    ranked = top_n_per_group(counts, ["crime_type"], [F.desc("crimes"), F.asc("lsoa_code")], top)
    return ranked.select("crime_type", F.col("place").cast("int").alias("place"), "lsoa_code", "crimes")


def top_streets_per_district_job(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` most frequent location texts in every district (exact text)."""
    chosen = chosen_street_rows(tables.street_reports(spark, data_dir))
    counts = count_by(chosen.where(F.col("location").isNotNull()), ["districtName", "location"], "crimes")
    ranked = top_n_per_group(counts, ["districtName"], [F.desc("crimes"), F.asc("location")], top)
    return ranked.select("districtName", F.col("place").cast("int").alias("place"), "location", "crimes")


def district_bounding_boxes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latitude and longitude extent of each district's located crimes."""
    chosen = chosen_street_rows(tables.street_reports(spark, data_dir))
    located = chosen.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.groupBy("districtName").agg(
        F.count(F.lit(1)).alias("crimes"),
        F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon"),
    )


def crime_concentration(chosen: DataFrame, areas: DataFrame) -> DataFrame:
    """Per district: its areas, its crimes, and the fewest areas that hold half of them.

    A crime belongs to the district of the listed area it is filed under. The
    fewest areas are the busiest ones: those before which the running total
    hasn't reached half. ``area_share`` is their share of all areas.
    """
    counts = count_by(chosen.where(F.col("lsoa_code").isNotNull()), ["lsoa_code"], "crimes")
    per_area = areas.select("lsoa_code", "district_slug").join(counts, "lsoa_code", "left").na.fill(0, ["crimes"])
    district = Window.partitionBy("district_slug")
    busiest = district.orderBy(F.desc("crimes"), "lsoa_code").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("crimes").over(busiest), F.lit(0))
    marked = per_area.withColumn("needed", before * 2 < F.sum("crimes").over(district))
    return marked.groupBy("district_slug").agg(
        F.count(F.lit(1)).alias("areas"), F.sum("crimes").alias("crimes"), F.count_if("needed").alias("areas_half"),
    ).withColumn("area_share", F.col("areas_half") / F.col("areas"))


def crime_concentration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How few of its areas hold half of each district's crimes."""
    return crime_concentration(
        chosen_street_rows(tables.street_reports(spark, data_dir)), tables.lsoa_areas(spark, data_dir))
