"""The four district reports over the merged crime table.

Every report takes the merged table as a DataFrame plus its parameters, binds
the parameters as Column literals (never pasted into SQL text) and returns a
lazy DataFrame of strings, as printed. Shares are computed before any top-N
cut, so the rows shown need not add up to 100%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.functions.labels import coordinate_label, item_share_label, percent_label, round1
from beatwise.operators.ranking import (
    check_top, count_by, spread_places, top_k, top_n_per_group, with_group_share,
)


def _in_district(merged: DataFrame, district: str) -> DataFrame:
    if not isinstance(district, str):
        raise ValueError(f"district must be a string, got {district!r}")
    return merged.where(F.col("districtName") == F.lit(district))


def crimes_in_district(merged: DataFrame, district: str, top: int = 0) -> DataFrame:
    """Share of each crime type among one district's crimes: crimeType, cn ('41.7%').

    A NULL crime type is a row of its own. Sorted by count descending, then
    crimeType ascending, NULLs last. ``top`` is accepted for a uniform report
    signature, checked, and otherwise ignored.
    """
    check_top(top)
    counts = count_by(_in_district(merged, district), ["crimeType"])
    # The window total runs over one district's per-type counts: a few dozen rows.
    shared = with_group_share(counts, [])
    return shared.orderBy(F.desc("n"), F.asc_nulls_last("crimeType")).select(
        "crimeType", percent_label("share").alias("cn")
    )


def grid_counts(located: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Crimes per 0.1-degree cell (coordinates rounded half away from zero; NULL longitude kept)."""
    return count_by(
        located,
        [*(group or []), round1("latitude").alias("cell_lat"), round1("longitude").alias("cell_lon")],
    )


def top_crimes_loc_in_district(merged: DataFrame, district: str, top: int) -> DataFrame:
    """The ``top`` busiest 0.1-degree cells of a district: latitude, longitude, cn.

    Uses the district's crimes with a latitude; the share is of those crimes.
    Ties go to the lower cell latitude, then longitude, NULLs last.
    Coordinates print padded, e.g. '52.200000'.
    """
    top = check_top(top)
    located = _in_district(merged, district).where(F.col("latitude").isNotNull())
    cells = with_group_share(grid_counts(located), [])
    best = top_k(
        cells,
        [F.desc("n"), F.asc_nulls_last("cell_lat"), F.asc_nulls_last("cell_lon")],
        top,
    )
    return best.select(
        coordinate_label("cell_lat").alias("latitude"),
        coordinate_label("cell_lon").alias("longitude"),
        percent_label("share").alias("cn"),
    )


def ranked_items(counts: DataFrame, group: str, item: str, top: int) -> DataFrame:
    """Per group: places 1..top of items by count desc, item asc NULLs last, with share labels."""
    shared = with_group_share(counts, [group])
    ranked = top_n_per_group(shared, [group], [F.desc("n"), F.asc_nulls_last(item)], top)
    return ranked.withColumn("cell", item_share_label(item, "share"))


def top_crimes_for_each_district(merged: DataFrame, top: int) -> DataFrame:
    """The ``top`` commonest crime types of every district: districtName, place_1 .. place_top.

    A cell reads 'Public order (14.7%)', the share of the district's crimes.
    A NULL crime type counts and takes a place but shows as a NULL cell.
    """
    return top_crimes_of(count_by(merged, ["districtName", "crimeType"]), top)


def top_crimes_of(counts: DataFrame, top: int) -> DataFrame:
    """``top_crimes_for_each_district`` from counts ``n`` per (districtName, crimeType)."""
    top = check_top(top)
    return spread_places(ranked_items(counts, "districtName", "crimeType", top), "districtName", "cell", top)


def top_outcomes_for_crimes_in_district(merged: DataFrame, district: str, top: int) -> DataFrame:
    """The ``top`` commonest outcomes of each crime type in one district: crimeType, place_1 ...

    A NULL outcome counts and takes a place but shows as a NULL cell; a NULL
    crime type has no row.
    """
    top = check_top(top)
    typed = _in_district(merged, district).where(F.col("crimeType").isNotNull())
    counts = count_by(typed, ["crimeType", "lastOutcome"])
    return spread_places(ranked_items(counts, "crimeType", "lastOutcome", top), "crimeType", "cell", top)


REPORTS = {
    "crimes_in_district": crimes_in_district,
    "top_crimes_loc_in_district": top_crimes_loc_in_district,
    "top_crimes_for_each_district": top_crimes_for_each_district,
    "top_outcomes_for_crimes_in_district": top_outcomes_for_crimes_in_district,
}


def run_report(merged: DataFrame, name: str, district: str = "", top: int = 0) -> DataFrame:
    """Run a report by name with the uniform (district, top) request; unknown names raise."""
    if name not in REPORTS:
        raise ValueError(f"unknown report {name!r}; known: {sorted(REPORTS)}")
    if name == "top_crimes_for_each_district":
        return top_crimes_for_each_district(merged, top)
    if name == "crimes_in_district":
        return crimes_in_district(merged, district, top)
    return REPORTS[name](merged, district, top)


# The district the documentation's examples use.
EXAMPLE_DISTRICT = "kestmoor metropolitan"


def _merged(spark, data_dir: str, table: str | None) -> DataFrame:
    from beatwise.plans import ingest

    return ingest.load_table(spark, table) if table else ingest.feeds_merged(spark, data_dir)


def crimes_in_district_job(spark, data_dir: str, district: str = EXAMPLE_DISTRICT, top: int = 3,
                           table: str | None = None) -> DataFrame:
    """crimes_in_district over the merged table at ``table`` (or merged from the feeds)."""
    return crimes_in_district(_merged(spark, data_dir, table), district, top)


def top_crimes_loc_in_district_job(spark, data_dir: str, district: str = EXAMPLE_DISTRICT,
                                   top: int = 3, table: str | None = None) -> DataFrame:
    """top_crimes_loc_in_district over the merged table."""
    return top_crimes_loc_in_district(_merged(spark, data_dir, table), district, top)


def top_crimes_for_each_district_job(spark, data_dir: str, top: int = 3,
                                     table: str | None = None) -> DataFrame:
    """top_crimes_for_each_district over the merged table."""
    return top_crimes_for_each_district(_merged(spark, data_dir, table), top)


def top_outcomes_for_crimes_in_district_job(spark, data_dir: str, district: str = EXAMPLE_DISTRICT,
                                            top: int = 3, table: str | None = None) -> DataFrame:
    """top_outcomes_for_crimes_in_district over the merged table."""
    return top_outcomes_for_crimes_in_district(_merged(spark, data_dir, table), district, top)
