"""Monthly and yearly crime series per district, built from chosen street rows.

A crime's month is the first day of its parsed month. Series that need every
month, zeros included, use a grid of each district with the months of a
fixed period, generated per district with ``explode(sequence(...))`` (no
cross join) and filled from that district's month counts. Windows run per district over
that grid, so each window partition holds one row per month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwise.functions.parsing import month_start
from beatwise.plans.feeds import chosen_street_rows
from beatwise.sources import tables

# The period the series cover: 60 months, 2019-01 to 2023-12.
FIRST_MONTH = dt.date(2019, 1, 1)
LAST_MONTH = dt.date(2023, 12, 1)


def crimes_by_month(street_reports: DataFrame) -> DataFrame:
    """Chosen street rows with ``month`` truncated to the first day of its month."""
    chosen = chosen_street_rows(street_reports)
    return chosen.withColumn("month", month_start("month"))


def monthly_grid(crimes: DataFrame, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> DataFrame:
    """(districtName, month, crimes) for every district with a dated crime and every month of the period."""
    dated = crimes.where(F.col("month").isNotNull())
    counts = dated.groupBy("districtName", "month").agg(F.count(F.lit(1)).alias("crimes"))
    months = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    # Each district's months with crimes become one map (one entry per distinct
    # month), so the crimes are read once and the grid needs no join.
    per_district = counts.groupBy("districtName").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "crimes"))).alias("by_month"))
    return per_district.select("districtName", "by_month", F.explode(months).alias("month")).select(
        "districtName", "month",
        F.coalesce(F.try_element_at("by_month", F.col("month")), F.lit(0)).cast("bigint").alias("crimes"))


def _by_month():
    return Window.partitionBy("districtName").orderBy("month")


def monthly_counts_by_district_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crimes per (district, month, crime type); NULL month and NULL type are groups."""
    crimes = crimes_by_month(tables.street_reports(spark, data_dir))
    return crimes.groupBy("districtName", "month", "crime_type").agg(
        F.count(F.lit(1)).alias("crimes"))


def rolling_three_month_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each district's monthly count and its total over that month and the two before."""
    grid = monthly_grid(crimes_by_month(tables.street_reports(spark, data_dir)))
    w = _by_month().rowsBetween(-2, 0)
    return grid.select("districtName", "month", "crimes",
                       F.sum("crimes").over(w).cast("bigint").alias("crimes_3m"))


def _change(curr: str, prev: str):
    return F.when(F.col(prev).isNotNull() & (F.col(prev) != 0),
                  (F.col(curr) - F.col(prev)).cast("double") / F.col(prev).cast("double") * 100.0)


def month_over_month_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each district's monthly count against the previous month, with the change in percent."""
    grid = monthly_grid(crimes_by_month(tables.street_reports(spark, data_dir)))
    with_prev = grid.withColumn("prev_crimes", F.lag("crimes").over(_by_month()))
    return with_prev.select("districtName", "month", "crimes", "prev_crimes",
                            _change("crimes", "prev_crimes").alias("change_pct"))


def year_over_year_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each district's yearly count for 2019-2023 against the year before."""
    grid = monthly_grid(crimes_by_month(tables.street_reports(spark, data_dir)))
    yearly = grid.groupBy("districtName", F.year("month").alias("year")).agg(
        F.sum("crimes").cast("bigint").alias("crimes"))
    with_prev = yearly.withColumn(
        "prev_crimes", F.lag("crimes").over(Window.partitionBy("districtName").orderBy("year")))
    return with_prev.select("districtName", F.col("year").cast("int").alias("year"), "crimes",
                            "prev_crimes", _change("crimes", "prev_crimes").alias("change_pct"))


def crime_type_share_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """National share (a fraction) of each crime type per month."""
    crimes = crimes_by_month(tables.street_reports(spark, data_dir)).where(F.col("month").isNotNull())
    counts = crimes.groupBy("month", "crime_type").agg(F.count(F.lit(1)).alias("crimes"))
    total = F.sum("crimes").over(Window.partitionBy("month"))
    return counts.select("month", "crime_type", "crimes",
                         (F.col("crimes").cast("double") / total.cast("double")).alias("share"))


def monthly_spike_detection_job(spark: SparkSession, data_dir: str, sigmas: float = 3.0) -> DataFrame:
    """District months (2020-01 on) whose count exceeds the trailing 12-month mean by ``sigmas`` deviations."""
    grid = monthly_grid(crimes_by_month(tables.street_reports(spark, data_dir)))
    w = _by_month().rowsBetween(-12, -1)
    stats = grid.select(
        "districtName", "month", "crimes",
        F.mean("crimes").over(w).alias("trailing_mean"),
        F.stddev_samp("crimes").over(w).alias("trailing_stddev"),
        F.count(F.lit(1)).over(w).alias("history"),
    )
    spikes = stats.where(
        (F.col("month") >= F.lit(dt.date(2020, 1, 1)))
        & (F.col("history") == 12)
        & (F.col("crimes") > F.col("trailing_mean") + F.lit(sigmas) * F.col("trailing_stddev"))
    )
    return spikes.select("districtName", "month", "crimes", "trailing_mean", "trailing_stddev")


def nearest_ranks(values: DataFrame, group: list[str], value: str, weight: str,
                  percentiles: dict[str, float], extra: tuple = ()) -> DataFrame:
    """Nearest-rank percentiles per group from (group, value, weight) rows, in one pass.

    For each name -> p, the smallest value whose cumulative weight reaches
    ``p`` of the group's total. Works on value counts, so a group's size never
    matters. ``extra`` aggregate columns are computed in the same aggregation.
    """
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(weight).over(Window.partitionBy(*group))
    cum = values.select(*group, value, weight, F.sum(weight).over(w).alias("_cum"), total.alias("_total"))
    ranks = [
        F.min(F.when(F.col("_cum") >= F.ceil(F.lit(p) * F.col("_total")), F.col(value))).alias(name)
        for name, p in percentiles.items()
    ]
    return cum.groupBy(*group).agg(*ranks, *extra)


def monthly_count_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-rank median and 90th percentile of each district's 60 monthly counts."""
    grid = monthly_grid(crimes_by_month(tables.street_reports(spark, data_dir)))
    values = grid.groupBy("districtName", "crimes").agg(F.count(F.lit(1)).alias("months"))
    return nearest_ranks(values, ["districtName"], "crimes", "months", {"p50": 0.5, "p90": 0.9})
