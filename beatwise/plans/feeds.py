"""Typed views of the two feeds, and the merged crime table built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from beatwise.functions.parsing import district_from_file, parse_coordinate, parse_month
from beatwise.operators.latest import latest_per_key, merge_feeds


def typed_street(street_reports: DataFrame) -> DataFrame:
    """Street rows with month a date, coordinates doubles and districtName from the file name."""
    return street_reports.select(
        "crime_id",
        parse_month("month").alias("month"),
        district_from_file("source_file").alias("districtName"),
        parse_coordinate("latitude").alias("latitude"),
        parse_coordinate("longitude").alias("longitude"),
        "crime_type", "last_outcome", "lsoa_code", "lsoa_name", "location", "context",
        "reported_by", "falls_within", "source_file", "received_at",
    )


def typed_outcomes(outcome_reports: DataFrame) -> DataFrame:
    """Outcome rows with month a date (other columns as delivered)."""
    return outcome_reports.select(
        "crime_id",
        parse_month("month").alias("month"),
        "outcome_type",
        parse_coordinate("latitude").alias("latitude"),
        parse_coordinate("longitude").alias("longitude"),
        "lsoa_code", "lsoa_name", "location", "source_file", "received_at",
    )


def merged_crimes(street_reports: DataFrame, outcome_reports: DataFrame, keep_state: bool = False) -> DataFrame:
    """One row per crime id of the street feed, with the winning outcome (see ``merge_feeds``).

    ``keep_state`` adds the winning rows (``_street``, ``_outcome``) that the
    stored table keeps for incremental updates.
    """
    return merge_feeds(typed_street(street_reports), typed_outcomes(outcome_reports), keep_state=keep_state)


def merged_crimes_flagged(street_reports: DataFrame, outcome_reports: DataFrame) -> DataFrame:
    """The merged table plus ``hasOutcome``: whether any outcome row names the crime."""
    return merge_feeds(typed_street(street_reports), typed_outcomes(outcome_reports), True)


# Precedence of a crime's chosen street row: the merge's order, then the
# remaining output columns so that rows tying on all of them are identical.
CHOSEN_ORDER = [
    "month", "districtName", "crime_type", "last_outcome", "latitude", "longitude",
    "lsoa_code", "location", "source_file",
]


def chosen_street_rows(street_reports: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One street row per non-NULL crime_id: the latest by month, with a fixed order for ties.

    Columns: crime_id, month, districtName, latitude, longitude, crime_type,
    last_outcome, lsoa_code, location, source_file, plus ``extra`` columns
    (which only ride along and break no ties among the listed ones).
    """
    picked = latest_per_key(typed_street(street_reports), "crime_id", CHOSEN_ORDER, extra)
    return picked.select(
        "crime_id", "month", "districtName", "latitude", "longitude", "crime_type",
        "last_outcome", "lsoa_code", "location", "source_file", *extra,
    )


def chosen_outcome_rows(outcome_reports: DataFrame) -> DataFrame:
    """One outcome row per non-NULL crime_id: latest month, then greatest outcome text."""
    return latest_per_key(typed_outcomes(outcome_reports), "crime_id", ["month", "outcome_type"])
