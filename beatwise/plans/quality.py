"""Data-quality jobs over the feeds: parsing deliveries, rule checks and inventories.

Every job is a single Spark plan over the stored tables. Where a job only
needs per-id facts from both feeds (orphan outcomes), it tags and unions the
two feeds and aggregates once by crime_id instead of joining them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.functions.parsing import (
    ANY_FEED_FILE_PATTERN, base_name, days_between, district_from_file, folder_month_text,
    month_end_instant, parse_coordinate, parse_month,
)
from beatwise.plans import ingest
from beatwise.plans.feeds import merged_crimes_flagged
from beatwise.sources import csv_lines, tables

# ---------------------------------------------------------------- deliveries


def parse_street_csv_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted street lines of the delivered CSV text as typed street rows."""
    return csv_lines.parse_street_lines(tables.feed_lines(spark, data_dir))


def parse_outcome_csv_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted outcome lines of the delivered CSV text as typed outcome rows."""
    return csv_lines.parse_outcome_lines(tables.feed_lines(spark, data_dir))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the written rows."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def quarantine_malformed_lines_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the data lines that cannot be parsed, with their reason, to a quarantine table."""
    bad = csv_lines.malformed_lines(tables.feed_lines(spark, data_dir))
    return write_table(bad, target or ingest.job_target(spark, "quarantine_lines"))


# ---------------------------------------------------------------- row rules

STREET_COLUMNS = [
    "crime_id", "month", "reported_by", "falls_within", "longitude", "latitude", "location",
    "lsoa_code", "lsoa_name", "crime_type", "last_outcome", "context", "source_file", "received_at",
]


def street_rule_violations(street_reports: DataFrame) -> DataFrame:
    """Every street row once per rule it breaks, with the rule's name in ``rule``.

    missing_id, bad_month, month_not_file_month, bad_longitude, bad_latitude,
    half_located (exactly one coordinate text missing) and bad_file_name.
    """
    month = parse_month("month")
    lon, lat = parse_coordinate("longitude"), parse_coordinate("latitude")
    raw_lon, raw_lat = F.col("longitude"), F.col("latitude")
    rules = [
        ("missing_id", F.col("crime_id").isNull()),
        ("bad_month", month.isNull()),
        ("month_not_file_month",
         F.date_format(month, "yyyy-MM") != F.substring_index("source_file", "/", 1)),
        ("bad_longitude", raw_lon.isNotNull() & ~F.coalesce(lon.between(-180.0, 180.0), F.lit(False))),
        ("bad_latitude", raw_lat.isNotNull() & ~F.coalesce(lat.between(-90.0, 90.0), F.lit(False))),
        ("half_located", raw_lon.isNull() != raw_lat.isNull()),
        ("bad_file_name", district_from_file("source_file") == ""),
    ]
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull()
    )
    return street_reports.select(*STREET_COLUMNS, F.explode(broken).alias("rule"))


def validate_street_rows_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the street rows that break feed rules (one row per broken rule) to a table."""
    flagged = street_rule_violations(tables.street_reports(spark, data_dir))
    return write_table(flagged, target or ingest.job_target(spark, "flagged_street_rows"))


# ---------------------------------------------------------------- files


def _both_feeds_files(spark: SparkSession, data_dir: str) -> DataFrame:
    street = tables.street_reports(spark, data_dir).select(
        "source_file", "crime_id", "received_at", F.lit("street").alias("feed"))
    outcome = tables.outcome_reports(spark, data_dir).select(
        "source_file", "crime_id", "received_at", F.lit("outcomes").alias("feed"))
    return street.unionByName(outcome)


def feed_file_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file of both feeds: rows, rows without id, distinct ids, first and last arrival."""
    inv = _both_feeds_files(spark, data_dir).groupBy("source_file", "feed").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("crime_id").isNull()).alias("rows_without_id"),
        F.count_distinct("crime_id").alias("distinct_ids"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    district = F.when(F.col("feed") == "street", district_from_file("source_file", "street")).otherwise(
        district_from_file("source_file", "outcomes"))
    return inv.select(
        "source_file", "feed", district.alias("districtName"), "rows", "rows_without_id",
        "distinct_ids", "first_received", "last_received",
    )


def derive_district_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct street source file with the district name derived from it."""
    files = tables.street_reports(spark, data_dir).select("source_file").distinct()
    return files.select("source_file", district_from_file("source_file").alias("districtName"))


def file_name_problems_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source files whose names break the layout: no_match, folder_month_mismatch, unknown_district."""
    files = _both_feeds_files(spark, data_dir).select("source_file").distinct()
    name = base_name("source_file")
    matched = name.rlike(ANY_FEED_FILE_PATTERN)
    named = files.select(
        "source_file",
        matched.alias("matched"),
        F.regexp_extract(name, ANY_FEED_FILE_PATTERN, 1).alias("file_month"),
        F.regexp_extract(name, ANY_FEED_FILE_PATTERN, 2).alias("slug"),
        F.substring_index("source_file", "/", 1).alias("folder"),
    )
    slugs = tables.police_forces(spark, data_dir).select(
        F.col("district_slug").alias("slug"), F.lit(True).alias("known"))
    checked = named.join(slugs, "slug", "left")
    problems = F.filter(
        F.array(
            F.when(~F.col("matched"), F.lit("no_match")),
            F.when(F.col("matched") & (F.col("file_month") != F.col("folder")),
                   F.lit("folder_month_mismatch")),
            F.when(F.col("matched") & F.col("known").isNull(), F.lit("unknown_district")),
        ),
        lambda p: p.isNotNull(),
    )
    return checked.select("source_file", F.explode(problems).alias("problem"))


def late_arrivals_report_job(spark: SparkSession, data_dir: str, max_days: int = 60) -> DataFrame:
    """Deliveries (source_file, received_at) that arrived over ``max_days`` after their month ended."""
    rows = _both_feeds_files(spark, data_dir)
    month_end = month_end_instant(folder_month_text("source_file"))
    deliveries = (
        rows.where(folder_month_text("source_file").isNotNull())
        .groupBy("source_file", "received_at")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("days", days_between(month_end, F.col("received_at")))
    )
    return deliveries.where(F.col("days") > F.lit(float(max_days))).select(
        "source_file", "received_at", "rows", F.floor("days").cast("int").alias("days_late"))


def lsoa_name_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(lsoa_code, seen_name) pairs of the feeds that disagree with the area list or are missing from it."""
    seen = (
        tables.street_reports(spark, data_dir).select("lsoa_code", "lsoa_name")
        .unionByName(tables.outcome_reports(spark, data_dir).select("lsoa_code", "lsoa_name"))
        .where(F.col("lsoa_code").isNotNull())
        .groupBy("lsoa_code", F.col("lsoa_name").alias("seen_name"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    areas = tables.lsoa_areas(spark, data_dir).select(
        "lsoa_code", F.col("lsoa_name").alias("reference_name"), F.lit(True).alias("listed"))
    joined = seen.join(areas, "lsoa_code", "left")
    return joined.where(
        F.col("listed").isNull() | ~F.col("seen_name").eqNullSafe(F.col("reference_name"))
    ).select("lsoa_code", "seen_name", "reference_name", "rows")


# ---------------------------------------------------------------- ids


def _tagged_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    street = tables.street_reports(spark, data_dir).select(
        "crime_id", F.lit(1).alias("is_street"), F.lit(None).cast("date").alias("outcome_month"),
        F.lit(0).alias("is_outcome"))
    outcome = tables.outcome_reports(spark, data_dir).select(
        "crime_id", F.lit(0).alias("is_street"), parse_month("month").alias("outcome_month"),
        F.lit(1).alias("is_outcome"))
    return street.unionByName(outcome).where(F.col("crime_id").isNotNull())


def orphan_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome ids with no street row, their outcome row count and latest parsed month."""
    per_id = _tagged_ids(spark, data_dir).groupBy("crime_id").agg(
        F.max("is_street").alias("has_street"),
        F.sum("is_outcome").cast("bigint").alias("outcome_rows"),
        F.max("outcome_month").alias("latest_month"),
    )
    return per_id.where((F.col("has_street") == 0) & (F.col("outcome_rows") > 0)).select(
        "crime_id", "outcome_rows", "latest_month")


def crimes_without_outcome_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged crimes that no outcome row names, counted per district and crime type."""
    merged = merged_crimes_flagged(
        tables.street_reports(spark, data_dir), tables.outcome_reports(spark, data_dir))
    return (
        merged.where(~F.col("hasOutcome"))
        .groupBy("districtName", "crimeType")
        .agg(F.count(F.lit(1)).alias("crimes"))
    )


def repeated_crime_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_crime_ids(tables.street_reports(spark, data_dir))


def repeated_crime_ids(street_reports: DataFrame) -> DataFrame:
    """Crime ids on two or more street rows: rows, distinct months and districts, exact repeats.

    A digest stands for each row's full content, so only it, the id, the month
    and the district are shuffled; exact repeats collapse on the map side.
    """
    street = street_reports.where(F.col("crime_id").isNotNull())
    # JSON text of a timestamp stops at milliseconds, so arrival times go in as microseconds.
    exact = street.withColumn("received_at", F.unix_micros("received_at"))
    content = F.unhex(F.sha2(F.to_json(F.struct(*STREET_COLUMNS)), 256))
    distinct_rows = exact.select(
        "crime_id", content.alias("content"), parse_month("month").alias("month"),
        district_from_file("source_file").alias("district"),
    ).groupBy("crime_id", "content", "month", "district").agg(F.count(F.lit(1)).alias("copies"))
    per_id = distinct_rows.groupBy("crime_id").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count_distinct("month").alias("months"),
        F.count_distinct("district").alias("districts"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("exact_repeats"),
    )
    return per_id.where(F.col("rows") >= 2)


def cross_force_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street rows sent by a force other than the one whose area holds them, per force pair."""
    street = tables.street_reports(spark, data_dir)
    return (
        street.where(F.col("reported_by") != F.col("falls_within"))
        .groupBy("reported_by", "falls_within")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
