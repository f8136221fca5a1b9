"""Jobs that keep one row per crime id from each feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatwise.plans.feeds import chosen_outcome_rows, chosen_street_rows
from beatwise.sources import tables


def dedup_street_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen street row of every crime id (latest month, fixed order for ties)."""
    return chosen_street_rows(tables.street_reports(spark, data_dir))


def dedup_outcomes_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning outcome row of every crime id (latest month, then greatest text)."""
    return chosen_outcome_rows(tables.outcome_reports(spark, data_dir)).select(
        "crime_id", "month", "outcome_type"
    )
