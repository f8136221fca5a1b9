"""How districts resolve their crimes: outcome shares per year, time to resolution, and cases left open.

Both read the merge state (each crime's winning street row and outcome row),
so a crime's month and its last outcome come out of the same single
aggregation as the merged table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwise.operators.ranking import count_by
from beatwise.plans.feeds import chosen_street_rows, merged_crimes, typed_outcomes, typed_street
from beatwise.sources import tables

def crimes_with_month(street_reports: DataFrame, outcome_reports: DataFrame) -> DataFrame:
    """Merged crimes plus ``month``, the month of their winning street row."""
    merged = merged_crimes(street_reports, outcome_reports, keep_state=True)
    return merged.where(F.col("_street").isNotNull()).select("crimeId", "districtName", "crimeType", "lastOutcome",
                         F.col("_street.month").alias("month"))


def district_outcome_rates(crimes: DataFrame) -> DataFrame:
    """Per district and year: crimes per last outcome (NULL a group) and its share of the district-year.

    share is a fraction; the shares of a district-year sum to 1. Crimes
    without a month are left out.
    """
    dated = crimes.where(F.col("month").isNotNull())
    counts = dated.groupBy("districtName", F.year("month").alias("year"), "lastOutcome").agg(
        F.count(F.lit(1)).alias("crimes"))
    total = F.sum("crimes").over(Window.partitionBy("districtName", "year"))
    return counts.select("districtName", F.col("year").cast("int").alias("year"), "lastOutcome", "crimes",
                         (F.col("crimes") / total).alias("share"))


def district_outcome_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_outcome_rates(
        crimes_with_month(tables.street_reports(spark, data_dir), tables.outcome_reports(spark, data_dir)))


def outcome_group_rates(crimes: DataFrame, groups: DataFrame) -> DataFrame:
    """Per district, year and outcome group: its crimes and their share of that district and year.

    Crimes without a month have a NULL year, those whose last outcome is NULL
    or not listed a NULL group, so no crime is left out.
    """
    # Crimes are counted per outcome text first; only the counts meet the list.
    texts = count_by(crimes, ["districtName", F.year("month").alias("year"), "lastOutcome"], "crimes")
    grouped = texts.join(groups, texts["lastOutcome"] == groups["outcome_type"], "left").groupBy(
        "districtName", "year", "outcome_group").agg(F.sum("crimes").alias("crimes"))
    total = F.sum("crimes").over(Window.partitionBy("districtName", "year"))
    return grouped.withColumn("share", F.col("crimes") / total)


def outcome_group_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcome_group_rates(
        crimes_with_month(tables.street_reports(spark, data_dir), tables.outcome_reports(spark, data_dir)),
        tables.outcome_groups(spark, data_dir))


def stale_investigations(crimes: DataFrame, groups: DataFrame, months_open: int = 12) -> DataFrame:
    """Per district: open cases, and those open ``months_open`` or more months before the newest crime month.

    Columns: districtName, open_cases, stale_cases, newest_month. The newest
    month is that of the newest dated crime in the table. A case is open while
    its last outcome is in the group 'open'. Only districts with open cases appear.
    """
    month = F.trunc("month", "month").alias("month")
    texts = count_by(crimes.where(F.col("month").isNotNull()), ["districtName", month, "lastOutcome"], "crimes")
    unsolved = groups.where(F.col("outcome_group") == "open").select(
        F.col("outcome_type").alias("lastOutcome"), F.lit(1).alias("is_open"))
    per_month = texts.join(unsolved, "lastOutcome", "left").groupBy("districtName", "month").agg(
        F.coalesce(F.sum(F.col("crimes") * F.col("is_open")), F.lit(0)).alias("open_n"))
    # The window spans one row per district and month, never single crimes.
    newest = F.max("month").over(Window.partitionBy())
    aged = per_month.select("districtName", "open_n", "month", newest.alias("newest_month"))
    age = (F.year("newest_month") * 12 + F.month("newest_month")) - (F.year("month") * 12 + F.month("month"))
    per_district = aged.groupBy("districtName").agg(
        F.sum("open_n").cast("bigint").alias("open_cases"),
        F.sum(F.when(age >= months_open, F.col("open_n")).otherwise(0)).cast("bigint").alias("stale_cases"),
        F.max("newest_month").alias("newest_month"),
    )
    return per_district.where(F.col("open_cases") > 0)


def stale_investigations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stale_investigations(
        crimes_with_month(tables.street_reports(spark, data_dir), tables.outcome_reports(spark, data_dir)),
        tables.outcome_groups(spark, data_dir))


def _months(day: str) -> Column:
    return F.year(day) * 12 + F.month(day)


def time_to_resolution(street_reports: DataFrame, outcome_reports: DataFrame, groups: DataFrame) -> DataFrame:
    """Per crime type and time in months: crimes resolved at that time, and the share resolved by then.

    A crime runs from its earliest street month to its earliest outcome in a
    group other than 'open'. One that has none is followed up to the newest
    outcome month and then leaves the crimes at risk without counting as
    resolved, so the share (the Kaplan-Meier estimate) isn't biased by recent
    crimes. Crimes without a month are left out.
    """
    outcomes = typed_outcomes(outcome_reports)
    listed = groups.where(F.col("outcome_group") != "open").select("outcome_type")
    resolved = (
        outcomes.where(F.col("crime_id").isNotNull() & F.col("month").isNotNull())
        .join(listed, "outcome_type", "left_semi")
        .groupBy("crime_id").agg(F.min("month").alias("resolved"))
    )
    starts = typed_street(street_reports).where(F.col("crime_id").isNotNull() & F.col("month").isNotNull()).groupBy(
        "crime_id").agg(F.min("month").alias("started"))
    chosen = chosen_street_rows(street_reports).select("crime_id", "crime_type")
    spans = count_by(
        chosen.join(starts, "crime_id").join(resolved, "crime_id", "left"),
        ["crime_type", _months("started").alias("started"), _months("resolved").alias("resolved")], "crimes")
    newest = outcomes.agg(F.max(_months("month"))).scalar()
    time = F.greatest(F.coalesce(F.col("resolved"), newest) - F.col("started"), F.lit(0))
    # One row per type and time from here on.
    times = spans.groupBy("crime_type", time.alias("months")).agg(
        F.sum("crimes").alias("leaving"),
        F.sum(F.when(F.col("resolved").isNotNull(), F.col("crimes")).otherwise(0)).alias("resolved"))
    by_type = Window.partitionBy("crime_type")
    at_risk = F.sum("leaving").over(by_type.orderBy(F.desc("months")))
    survived = F.collect_list(F.struct("at_risk", "resolved")).over(by_type.orderBy("months"))
    unresolved = F.aggregate(
        survived, F.lit(1.0), lambda share, row: share * (1 - row["resolved"] / row["at_risk"]))
    steps = times.withColumn("at_risk", at_risk).where((F.col("resolved") > 0) & F.col("months").isNotNull())
    return steps.select("crime_type", "months", "at_risk", "resolved", (1 - unresolved).alias("resolved_share"))


def time_to_resolution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_to_resolution(
        tables.street_reports(spark, data_dir), tables.outcome_reports(spark, data_dir),
        tables.outcome_groups(spark, data_dir))
