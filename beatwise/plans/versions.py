"""Every state the merged table has had of each crime, with the time it held.

A feed row counts from the moment it was received. The winning street and
outcome rows of a crime are maxima over its rows (see ``operators.latest``), so
its state at each moment is a running maximum over arrival time. Moments that
leave the merged columns as they were belong to the version before them.

Rows are first combined per crime and arrival time, before and after the
shuffle, so a crime that is sent again and again brings at most one row per
delivery to the window that runs over its history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwise.operators.latest import feed_entries, state_to_table
from beatwise.plans.feeds import typed_outcomes, typed_street
from beatwise.schemas import MERGED_COLUMNS
from beatwise.sources import tables


def crime_versions(street_reports: DataFrame, outcome_reports: DataFrame) -> DataFrame:
    """One row per crime and version: crimeId, valid_from, valid_to, then the other merged columns.

    A version holds after ``valid_from`` up to and including ``valid_to``, which
    is NULL for the state that still holds. A crime begins with its first street
    row; outcome rows received before it count from then on.
    """
    entries = feed_entries(
        typed_street(street_reports), typed_outcomes(outcome_reports), carry=["received_at"])
    moments = entries.groupBy("crime_id", "received_at").agg(F.max("s").alias("s"), F.max("o").alias("o"))
    history = Window.partitionBy("crime_id").orderBy("received_at")
    so_far = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = moments.select(
        "crime_id", "received_at", F.max("s").over(so_far).alias("s"), F.max("o").over(so_far).alias("o"))

    values = [c for c in MERGED_COLUMNS if c != "crimeId"]
    states = state_to_table(running, carry=["received_at"]).select(
        "crimeId", F.col("received_at").alias("valid_from"), F.struct(*values).alias("state"))
    history = Window.partitionBy("crimeId").orderBy("valid_from")
    begins = states.withColumn("before", F.lag("state").over(history)).where(
        ~F.col("state").eqNullSafe(F.col("before")))
    return begins.select(
        "crimeId", "valid_from", F.lead("valid_from").over(history).alias("valid_to"), "state.*")


def crimes_at(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The merged table as it stood just before ``moment``, read from its versions."""
    t = F.lit(moment).cast("timestamp")
    held = (F.col("valid_from") < t) & (F.col("valid_to").isNull() | (F.col("valid_to") >= t))
    return versions.where(held).select(*MERGED_COLUMNS)


def crime_version_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of all crimes in the stored feeds."""
    return crime_versions(tables.street_reports(spark, data_dir), tables.outcome_reports(spark, data_dir))
