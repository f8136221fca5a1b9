"""Edge cases of the merge, the reports and the table store, on small hand-built rows."""

import pytest
from pyspark.sql import functions as F
from rows import outcomes, street

from beatwise.plans import feeds, ingest, reports, sql
from beatwise.sources import table_store


def merged(spark, s, o=None):
    return feeds.merged_crimes(street(spark, s), outcomes(spark, o or []))


def by_id(df):
    return {r["crimeId"]: r.asDict() for r in df.collect()}


def test_null_ids_drop_and_outcome_without_street_adds_nothing(spark):
    m = by_id(merged(spark, [{"crime_id": None}, {"crime_id": "A"}], [{"crime_id": "Z"}, {"crime_id": None}]))
    assert set(m) == {"A"}
    assert m["A"]["lastOutcome"] == "Under investigation"


def test_latest_month_wins_across_districts(spark):
    m = by_id(merged(spark, [
        {"crime_id": "A", "month": "2021-05", "source_file": "2021-05/2021-05-north-vale-street.csv"},
        {"crime_id": "A", "month": "2021-06", "source_file": "2021-06/2021-06-east-shire-street.csv",
         "crime_type": "Robbery"},
    ]))
    assert m["A"]["districtName"] == "east shire" and m["A"]["crimeType"] == "Robbery"


@pytest.mark.parametrize("order", [("A", "B"), ("B", "A")])
def test_same_month_outcomes_greatest_text_wins(spark, order):
    o = [{"crime_id": "C1", "outcome_type": t} for t in order]
    assert by_id(merged(spark, [{"crime_id": "C1"}], o))["C1"]["lastOutcome"] == "B"


def test_matched_null_outcome_overrides_street_value(spark):
    m = by_id(merged(spark, [{"crime_id": "A"}], [{"crime_id": "A", "outcome_type": None}]))
    assert m["A"]["lastOutcome"] is None


def test_bad_numbers_become_null_and_row_is_kept(spark):
    m = by_id(merged(spark, [{"crime_id": "A", "longitude": "oops", "latitude": " 52.25 "},
                             {"crime_id": "B", "longitude": "1e400", "latitude": "NaN"},
                             {"crime_id": "C", "longitude": "−0.1", "latitude": "52,48"}]))
    assert m["A"]["longitude"] is None and m["A"]["latitude"] == 52.25
    assert m["B"]["longitude"] is None and m["B"]["latitude"] is None
    assert m["C"]["longitude"] is None and m["C"]["latitude"] is None


def test_dated_duplicate_beats_unparseable_month(spark):
    m = by_id(merged(spark, [{"crime_id": "A", "month": "May 2021", "crime_type": "Zeta"},
                             {"crime_id": "A", "month": "2021-13", "crime_type": "Zulu"},
                             {"crime_id": "A", "month": "2020-01-15", "crime_type": "Alpha"}]))
    assert m["A"]["crimeType"] == "Alpha"


def test_district_from_file_name_ignores_folders(spark):
    m = by_id(merged(spark, [
        {"crime_id": "A", "source_file": "2020-01-02/2021-05-high-street-street.csv"},
        {"crime_id": "B", "source_file": "2021-05/misc-street.csv"},
        {"crime_id": "C", "source_file": "2021-05/2021-05-Port-And-Marsh-street.csv"},
    ]))
    assert (m["A"]["districtName"], m["B"]["districtName"], m["C"]["districtName"]) == (
        "high street", "", "Port And Marsh")


def test_merge_ignores_input_order_and_partitioning(spark, sf001):
    from beatwise.sources import tables

    s, o = tables.street_reports(spark, sf001), tables.outcome_reports(spark, sf001)
    a = feeds.merged_crimes(s, o)
    b = feeds.merged_crimes(s.repartition(13, F.rand(1)), o.repartition(3, F.rand(2)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _shares_table(spark, counts):
    s = []
    i = 0
    for t, n in counts.items():
        for _ in range(n):
            s.append({"crime_id": f"K{i}", "crime_type": t})
            i += 1
    return merged(spark, s)


def test_share_rounding_divides_first(spark):
    m = _shares_table(spark, {"A": 23, "B": 57})
    rows = {r["crimeType"]: r["cn"] for r in reports.crimes_in_district(m, "north vale").collect()}
    assert rows == {"A": "28.7%", "B": "71.3%"}
    one = _shares_table(spark, {"Only": 1})
    assert reports.crimes_in_district(one, "north vale").collect()[0]["cn"] == "100.0%"


def test_shares_sort_numerically_with_null_type_last_among_ties(spark):
    m = _shares_table(spark, {"B": 5, "A": 5, None: 5, "C": 12})
    got = [r["crimeType"] for r in reports.crimes_in_district(m, "north vale").collect()]
    assert got == ["C", "A", "B", None]


def test_unknown_or_quoted_district_and_bad_top(spark):
    m = _shares_table(spark, {"A": 2})
    assert reports.crimes_in_district(m, "x' OR '1'='1").count() == 0
    assert reports.top_crimes_loc_in_district(m, "nowhere", 3).count() == 0
    assert reports.top_crimes_loc_in_district(m, "north vale", 0).count() == 0
    for bad in (-1, "", 1.5, True):
        with pytest.raises(ValueError):
            reports.top_crimes_for_each_district(m, bad)
    with pytest.raises(ValueError):
        reports.run_report(m, "no_such_report")


def test_top_cells_labels_round_and_pad(spark):
    m = merged(spark, [
        {"crime_id": "A", "longitude": "-0.04", "latitude": "52.25"},
        {"crime_id": "B", "longitude": "-0.25", "latitude": "52.25"},
        {"crime_id": "C", "longitude": None, "latitude": "52.25"},
        {"crime_id": "D", "longitude": "-0.04", "latitude": None},
    ])
    got = {(r["latitude"], r["longitude"]): r["cn"]
           for r in reports.top_crimes_loc_in_district(m, "north vale", 10).collect()}
    assert got == {("52.300000", "0.000000"): "33.3%", ("52.300000", "-0.300000"): "33.3%",
                   ("52.300000", None): "33.3%"}


def test_place_columns_follow_top_and_null_items_take_places(spark):
    s = [{"crime_id": f"N{i}", "crime_type": None} for i in range(5)]
    s += [{"crime_id": f"T{i}", "crime_type": f"type{i:02d}"} for i in range(10)]
    m = merged(spark, s)
    wide = reports.top_crimes_for_each_district(m, 12)
    assert wide.columns == ["districtName"] + [f"place_{k}" for k in range(1, 13)]
    row = wide.collect()[0]
    assert row["place_1"] is None
    assert row["place_2"] == "type00 (6.7%)"
    assert row["place_12"] is None


def test_top_outcomes_skip_null_type_and_break_ties_by_text(spark):
    s = [{"crime_id": f"A{i}", "crime_type": "Burglary"} for i in range(4)] + [{"crime_id": "Z", "crime_type": None}]
    o = [{"crime_id": "A0", "outcome_type": "b"}, {"crime_id": "A1", "outcome_type": "a"},
         {"crime_id": "A2", "outcome_type": None}, {"crime_id": "A3", "outcome_type": None}]
    rows = reports.top_outcomes_for_crimes_in_district(merged(spark, s, o), "north vale", 2).collect()
    assert len(rows) == 1
    assert (rows[0]["place_1"], rows[0]["place_2"]) == (None, "a (25.0%)")


def test_write_once_skip_fail_rebuild_and_empty_district(spark, scratch_dir):
    m = merged(spark, [{"crime_id": "A", "source_file": "2021-05/misc-street.csv"}, {"crime_id": "B"}])
    stored = feeds.merged_crimes(street(spark, [{"crime_id": "A", "source_file": "2021-05/misc-street.csv"},
                                                {"crime_id": "B"}]), outcomes(spark, []), keep_state=True)
    target = f"{scratch_dir}/table"
    assert ingest.ingest(stored, target, "once") is True
    assert ingest.ingest(stored, target, "once") is False
    back = by_id(ingest.load_table(spark, target))
    assert back == by_id(m)
    assert back["A"]["districtName"] == ""
    # A target folder with data but no completed build is refused, and resumed on request.
    broken = f"{scratch_dir}/broken"
    stored.write.parquet(f"{broken}/build=partial")
    with pytest.raises(table_store.IncompleteTableError):
        ingest.ingest(stored, broken, "once")
    assert ingest.ingest(stored, broken, "resume") is True
    assert by_id(ingest.load_table(spark, broken)) == by_id(m)
    smaller = feeds.merged_crimes(street(spark, [{"crime_id": "C"}]), outcomes(spark, []), keep_state=True)
    assert ingest.ingest(smaller, target, "rebuild") is True
    assert set(by_id(ingest.load_table(spark, target))) == {"C"}


def test_reading_the_stored_table_prunes_districts(spark, scratch_dir):
    stored = feeds.merged_crimes(street(spark, [
        {"crime_id": "A"}, {"crime_id": "B", "source_file": "2021-05/2021-05-east-shire-street.csv"}]),
        outcomes(spark, []), keep_state=True)
    target = f"{scratch_dir}/t"
    ingest.ingest(stored, target)
    plan = reports.crimes_in_district(ingest.load_table(spark, target), "east shire")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [" in plan and "east shire" in plan


def test_sql_surface(spark, scratch_dir):
    stored = feeds.merged_crimes(street(spark, [{"crime_id": "A"}, {"crime_id": "B"}]), outcomes(spark, []),
                                 keep_state=True)
    target = f"{scratch_dir}/t"
    ingest.ingest(stored, target)
    ingest.register_view(spark, target)
    assert sql.run_sql(spark, sql.DISTRICT_COUNTS_SQL).collect()[0]["crime_count"] == 2
    with pytest.raises(ValueError):
        sql.run_sql(spark, "  ")
    got = sql.run_sql(spark, sql.TOP_CELLS_SQL, {"table": "data", "district": "north vale", "top": 1}).collect()
    assert got[0]["cn"] == "100.0%"
    assert sql.run_sql(spark, sql.TOP_CELLS_SQL,
                       {"table": "data", "district": "x' OR '1'='1", "top": 5}).count() == 0


def test_hot_id_is_cut_before_the_shuffle(spark):
    # Made-up feed where one id holds a third of the rows.
    hot = [{"crime_id": "HOT", "month": f"20{10 + i % 12:02d}-{1 + i % 12:02d}", "crime_type": f"t{i % 7}"}
           for i in range(300)]
    rest = [{"crime_id": f"C{i}"} for i in range(600)]
    df = feeds.merged_crimes(street(spark, hot + rest).repartition(6), outcomes(spark, []))
    got = by_id(df)
    assert len(got) == 601
    assert got["HOT"]["crimeType"] == "t6"  # month 2021-12 holds types t0..t6; the greatest wins
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
