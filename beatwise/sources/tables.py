"""Readers for the project's stored tables.

Each reader takes the folder that holds the tables and applies the fixed
schema, so a scan never infers types and column pruning reaches Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatwise import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def street_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The street feed: one row per CSV data line, all text, with source_file and received_at."""
    return _read(spark, data_dir, "street_reports", schemas.STREET_REPORTS)


def outcome_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome feed: one row per CSV data line, all text, with source_file and received_at."""
    return _read(spark, data_dir, "outcome_reports", schemas.OUTCOME_REPORTS)


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text of newly delivered CSV files, one row per physical line."""
    return _read(spark, data_dir, "feed_lines", schemas.FEED_LINES)


def police_forces(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per district: slug, force name and region (a small, fixed-size table)."""
    return _read(spark, data_dir, "police_forces", schemas.POLICE_FORCES)


def lsoa_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per statistical area with its district and centroid."""
    return _read(spark, data_dir, "lsoa_areas", schemas.LSOA_AREAS)


def outcome_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of each listed outcome text: charged, no suspect, closed or open (a small table)."""
    return _read(spark, data_dir, "outcome_groups", schemas.OUTCOME_GROUPS)
