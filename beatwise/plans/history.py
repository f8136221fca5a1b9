"""Outcome histories of crimes, transitions between outcomes, and delays to a first outcome.

Outcome histories gather both feeds' facts about a crime id with one
aggregation over their tagged union, keyed by crime_id. Delays join the
chosen street rows with each id's earliest outcome month; both sides come
out partitioned by crime_id, so the join adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.functions.parsing import month_start, parse_month
from beatwise.operators.lineage import cut_lineage
from beatwise.plans.feeds import chosen_street_rows
from beatwise.plans.timeseries import nearest_ranks
from beatwise.sources import tables

_ENTRY = "struct<month_null: boolean, month: date, type_null: boolean, outcome_type: string>"


def outcome_histories(street_reports: DataFrame, outcome_reports: DataFrame) -> DataFrame:
    """crime_id, history: the distinct (month, outcome_type) pairs of each street crime's outcomes.

    Ordered by month then outcome_type, ascending, NULLs last in both. Crimes
    without a street row, and outcome rows without an id, are left out.
    """
    street = street_reports.select(
        "crime_id", F.lit(1).alias("is_street"), F.lit(None).cast(_ENTRY).alias("entry"))
    month = parse_month("month")
    outcome = outcome_reports.select(
        "crime_id", F.lit(0).alias("is_street"),
        F.struct(month.isNull().alias("month_null"), month.alias("month"),
                 F.col("outcome_type").isNull().alias("type_null"), "outcome_type").alias("entry"))
    per_id = (
        street.unionByName(outcome)
        .where(F.col("crime_id").isNotNull())
        .groupBy("crime_id")
        .agg(F.max("is_street").alias("has_street"), F.collect_set("entry").alias("entries"))
    )
    ordered = F.transform(
        F.sort_array("entries"),
        lambda e: F.struct(e["month"].alias("month"), e["outcome_type"].alias("outcome_type")),
    )
    return per_id.where((F.col("has_street") == 1) & (F.size("entries") > 0)).select(
        "crime_id", ordered.alias("history"))


def outcome_history_per_crime_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcome_histories(tables.street_reports(spark, data_dir), tables.outcome_reports(spark, data_dir))


def outcome_transitions(histories: DataFrame) -> DataFrame:
    """(from_outcome, to_outcome, transitions) over consecutive entries of every history."""
    pairs = F.transform(
        F.sequence(F.lit(1), F.size("history") - 1),
        lambda i: F.struct(
            F.col("history")[i - 1]["outcome_type"].alias("from_outcome"),
            F.col("history")[i]["outcome_type"].alias("to_outcome"),
        ),
    )
    steps = histories.where(F.size("history") >= 2).select(F.explode(pairs).alias("t"))
    return steps.groupBy("t.from_outcome", "t.to_outcome").agg(F.count(F.lit(1)).alias("transitions"))


def outcome_transition_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcome_transitions(outcome_history_per_crime_job(spark, data_dir))


def first_outcome_delays(street_reports: DataFrame, outcome_reports: DataFrame) -> DataFrame:
    """(crime_id, crime_type, delay): months from a chosen street row's month to its earliest outcome month.

    Only crimes with a dated chosen row and at least one dated outcome row.
    The chosen rows and the earliest outcome months both come out
    partitioned by crime_id, so their join adds no shuffle.
    """
    chosen = chosen_street_rows(street_reports).where(F.col("month").isNotNull()).select(
        "crime_id", "crime_type", "month")
    first = parse_month("month")
    earliest = outcome_reports.where(F.col("crime_id").isNotNull() & first.isNotNull()).groupBy("crime_id").agg(
        F.min(first).alias("first_outcome"))
    crime_month = month_start("month")
    out_month = month_start("first_outcome")
    delay = (F.year(out_month) - F.year(crime_month)) * 12 + F.month(out_month) - F.month(crime_month)
    return chosen.join(earliest, "crime_id").select("crime_id", "crime_type", delay.cast("int").alias("delay"))


def months_to_first_outcome(delays: DataFrame) -> DataFrame:
    """Per crime type: crimes, min, nearest-rank median, max and mean delay.

    The median comes from (type, delay) counts, so no task ever sorts all
    crimes of a type.
    """
    values = delays.groupBy("crime_type", "delay").agg(F.count(F.lit(1)).alias("k"))
    stats = nearest_ranks(values, ["crime_type"], "delay", "k", {"median_delay": 0.5}, (
        F.sum("k").cast("bigint").alias("crimes"),
        F.min("delay").alias("min_delay"),
        F.max("delay").alias("max_delay"),
        (F.sum(F.col("delay") * F.col("k")) / F.sum("k")).alias("mean_delay"),
    ))
    return stats.select(
        "crime_type", "crimes", F.col("min_delay").cast("int").alias("min_delay"),
        F.col("median_delay").cast("int").alias("median_delay"),
        F.col("max_delay").cast("int").alias("max_delay"), "mean_delay",
    )


def months_to_first_outcome_job(spark: SparkSession, data_dir: str) -> DataFrame:
    delays = first_outcome_delays(tables.street_reports(spark, data_dir), tables.outcome_reports(spark, data_dir))
    return months_to_first_outcome(delays)


def approx_median_months_to_outcome_job(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per crime type: exact crime count and an approximate median delay (a mergeable sketch)."""
    delays = first_outcome_delays(tables.street_reports(spark, data_dir), tables.outcome_reports(spark, data_dir))
    return delays.groupBy("crime_type").agg(
        F.count(F.lit(1)).alias("crimes"),
        F.percentile_approx("delay", 0.5, accuracy).cast("int").alias("median_delay"),
    )


def probable_duplicate_pairs(chosen: DataFrame, slices: int = 16) -> DataFrame:
    """Pairs (crime_id_a < crime_id_b) whose chosen rows agree on district, month, type, area and point.

    Rows that agree with no other are dropped first. The rest are joined with
    themselves on those six columns, each group dealt over ``slices`` tasks,
    since a group of k reports has k(k-1)/2 pairs.
    """
    keys = ["districtName", "month", "crime_type", "lsoa_code", "latitude", "longitude"]
    cand = cut_lineage(chosen.where(
        F.col("month").isNotNull() & F.col("lsoa_code").isNotNull() & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull() & F.col("crime_type").isNotNull()
    ).select("crime_id", *keys))
    shared = cand.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    grouped = cand.join(shared, keys, "left_semi")
    own_slice = F.pmod(F.xxhash64("crime_id"), F.lit(slices)).cast("int")
    a = grouped.select(F.col("crime_id").alias("crime_id_a"), *keys, own_slice.alias("slice"))
    b = grouped.select(F.col("crime_id").alias("crime_id_b"), *keys,
                       F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    return a.join(b, [*keys, "slice"]).where(F.col("crime_id_a") < F.col("crime_id_b")).select("crime_id_a", "crime_id_b")


def probable_duplicate_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return probable_duplicate_pairs(chosen_street_rows(tables.street_reports(spark, data_dir)))
