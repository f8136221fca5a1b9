"""What became of the delivered files: the fate of every feed row, and files that never came.

Both jobs answer per file, so crimes and rows are only ever counted: the merge
picks its winning rows as it always does, and all that is joined to them are
counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwise.functions.parsing import base_name
from beatwise.operators.latest import OUTCOME_ORDER, latest_per_key
from beatwise.plans.feeds import chosen_street_rows, typed_outcomes
from beatwise.sources import tables

FATES = ["merged", "superseded", "orphaned", "without_id"]


def _per_file(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("source_file").agg(F.sum("n").alias(name))


def ingest_reconciliation(street_reports: DataFrame, outcome_reports: DataFrame) -> DataFrame:
    """Per feed and file: its rows, and how many of them met each fate in the merge.

    ``without_id``: the row names no crime. ``orphaned``: an outcome of a crime
    that no street row reports. ``merged``: the one street row and the one
    outcome row that the merge takes for a crime. ``superseded``: all others,
    exact repeats of a merged row included. The four add up to ``rows``.
    """
    one = F.lit(1).alias("n")
    reported = chosen_street_rows(street_reports).select("crime_id", "source_file")
    winners = latest_per_key(typed_outcomes(outcome_reports), "crime_id", [*OUTCOME_ORDER, "source_file"])
    # Repeats of an id in a file shrink to one row before they are looked up.
    named = outcome_reports.where(F.col("crime_id").isNotNull()).groupBy("crime_id", "source_file").agg(
        F.count(F.lit(1)).alias("n"))
    parts = [
        ("street", street_reports, _per_file(reported.select("source_file", one), "merged"), None),
        ("outcomes", outcome_reports,
         _per_file(winners.join(reported, "crime_id", "left_semi").select("source_file", one), "merged"),
         _per_file(named.join(reported, "crime_id", "left_anti"), "orphaned")),
    ]
    result = None
    for feed, rows, merged, orphaned in parts:
        files = rows.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("crime_id").isNull()).alias("without_id"))
        files = files.join(merged, "source_file", "left")
        files = files.join(orphaned, "source_file", "left") if orphaned else files.withColumn("orphaned", F.lit(0))
        files = files.na.fill(0, ["merged", "orphaned"]).withColumn(
            "superseded", F.col("rows") - F.col("merged") - F.col("orphaned") - F.col("without_id"))
        files = files.select(F.lit(feed).alias("feed"), "source_file", *(
            F.col(c).cast("bigint").alias(c) for c in ["rows", *FATES]))
        result = files if result is None else result.unionByName(files)
    return result


def ingest_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_reconciliation(tables.street_reports(spark, data_dir), tables.outcome_reports(spark, data_dir))


def feed_coverage_gaps(
    street_reports: DataFrame, outcome_reports: DataFrame, forces: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """Unbroken runs of months for which a district's file never arrived.

    Every district of ``forces`` owes a street and an outcomes file for each
    month from ``first`` to ``last``. A file has arrived when some row comes from
    exactly its name, in any folder. One row per feed, district and run:
    first_month, last_month (first days) and months.
    """
    arrived = None
    for feed, rows in [("street", street_reports), ("outcomes", outcome_reports)]:
        # Rows shrink to their files before the names are taken apart.
        names = rows.select("source_file").distinct().select(F.lit(feed).alias("feed"), base_name("source_file").alias("name"))
        arrived = names if arrived is None else arrived.unionByName(names)
    months = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    owed = (
        forces.select("district_slug").distinct()
        .select(F.explode(F.array(F.lit("street"), F.lit("outcomes"))).alias("feed"), "district_slug")
        .withColumn("month", F.explode(months))
        .withColumn("name", F.concat_ws("-", F.date_format("month", "yyyy-MM"), "district_slug", F.concat("feed", F.lit(".csv"))))
    )
    missing = owed.join(arrived, ["feed", "name"], "left_anti")
    # Neighbouring months keep the same distance from their place in the list.
    place = F.row_number().over(Window.partitionBy("feed", "district_slug").orderBy("month"))
    runs = missing.withColumn("run", F.year("month") * 12 + F.month("month") - place)
    return runs.groupBy("feed", "district_slug", "run").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("months"),
    ).drop("run")


def feed_coverage_gaps_job(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2019, 1, 1),
                           last: dt.date = dt.date(2023, 12, 1)) -> DataFrame:
    return feed_coverage_gaps(
        tables.street_reports(spark, data_dir), tables.outcome_reports(spark, data_dir),
        tables.police_forces(spark, data_dir), first, last)
