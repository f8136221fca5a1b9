"""Invariants that tie the reports together, on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from beatwise.plans import analytics, ingest, reports

DISTRICT = "kestmoor metropolitan"


@pytest.fixture(scope="module")
def merged(spark, sf001):
    from beatwise.operators.lineage import cut_lineage

    return cut_lineage(ingest.feeds_merged(spark, sf001))


def test_top_n_is_a_prefix_of_top_n_plus_one(merged):
    for n in (1, 3, 7):
        a = reports.top_crimes_loc_in_district(merged, DISTRICT, n).collect()
        b = reports.top_crimes_loc_in_district(merged, DISTRICT, n + 1).collect()
        assert a == b[:n]


def test_all_district_mix_equals_the_district_report(merged):
    one = [tuple(r) for r in reports.crimes_in_district(merged, DISTRICT).collect()]
    mix = analytics.crime_mix(merged).where(F.col("districtName") == DISTRICT)
    assert sorted(one, key=str) == sorted(((r["crimeType"], r["cn"]) for r in mix.collect()), key=str)


def test_place_cells_agree_with_shares(merged):
    wide = {r["districtName"]: r for r in reports.top_crimes_for_each_district(merged, 3).collect()}
    shares = {}
    for r in analytics.crime_mix(merged).collect():
        shares.setdefault(r["districtName"], []).append((r["n"], r["crimeType"], r["cn"]))
    for district, items in shares.items():
        items.sort(key=lambda x: (-x[0], x[1] is None, x[1] or ""))
        for k, (_, t, cn) in enumerate(items[:3], start=1):
            cell = wide[district][f"place_{k}"]
            assert cell == (None if t is None else f"{t} ({cn[:-1]}%)")


def test_located_cell_counts_sum_to_located_crimes(merged):
    cells = analytics.grid_counts(merged.where(F.col("latitude").isNotNull()), ["districtName"])
    got = {r[0]: r[1] for r in cells.groupBy("districtName").agg(F.sum("n")).collect()}
    want = {r[0]: r[1] for r in merged.where(F.col("latitude").isNotNull()).groupBy("districtName").count().collect()}
    assert got == want


def test_rollup_levels_each_sum_to_the_total(spark, sf001, merged):
    from beatwise.sources import tables

    rows = analytics.region_district_rollup(merged, tables.police_forces(spark, sf001)).collect()
    total = merged.count()
    for level in ("all", "region", "district"):
        assert sum(r["crimes"] for r in rows if r["level"] == level) == total
