"""The counts that all four reports are made of, and how an update changes them.

A crime counts once under its district, type, last outcome and 0.1-degree cell.
Each report is a sum over some of these columns, so reports never need the
crimes again once they are counted, and an update changes the counts only by the
crimes that it changed: minus one for what a crime was, plus one for what it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.functions.labels import round1
from beatwise.operators.latest import PENDING_DISTRICT
from beatwise.operators.ranking import count_by

COUNTED = ["districtName", "crimeType", "lastOutcome", "cell_lat", "cell_lon"]


def report_counts(merged: DataFrame) -> DataFrame:
    """Crimes per district, type, last outcome and cell (a cell without latitude holds the unlocated ones)."""
    cells = [round1("latitude").alias("cell_lat"), round1("longitude").alias("cell_lon")]
    return count_by(merged, [*COUNTED[:3], *cells])


def sum_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Counts over fewer columns; those that come to nothing are left out."""
    return counts.groupBy(*keys).agg(F.sum("n").alias("n")).where(F.col("n") != 0)


def count_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """How much each count grows or shrinks when crimes go from their rows in ``before`` to those in ``after``."""
    crimes = F.col("districtName") != PENDING_DISTRICT
    lost = report_counts(before.where(crimes)).withColumn("n", -F.col("n"))
    return sum_counts(lost.unionByName(report_counts(after.where(crimes))), COUNTED)
