"""Versions of crimes: any past state can be read from them, and equal neighbours are one."""

import datetime as dt
from collections import Counter

import pytest
from compare import rows_of_spark
from rows import outcomes, street

from beatwise.plans import upserts, versions
from beatwise.sources import tables


def _day(n):
    return dt.datetime(2021, 1, n, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_any_past_state_equals_a_merge_of_what_had_arrived(spark, request, which):
    data_dir = request.getfixturevalue(which)
    s, o = tables.street_reports(spark, data_dir), tables.outcome_reports(spark, data_dir)
    history = versions.crime_versions(s, o).cache()
    # Also at the very moment of an arrival, which then doesn't count yet.
    arrival = s.selectExpr("percentile_approx(received_at, 0.4)").first()[0].astimezone(dt.timezone.utc)
    for moment in [dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc), arrival,
                   dt.datetime(2022, 7, 15, 12, tzinfo=dt.timezone.utc), dt.datetime(2031, 1, 1, tzinfo=dt.timezone.utc)]:
        assert Counter(rows_of_spark(versions.crimes_at(history, moment))) == Counter(
            rows_of_spark(upserts.merged_as_of(s, o, moment)))


def test_versions_of_one_crime(spark):
    # Made-up rows: an outcome comes first, a repeat changes nothing, and a value that returns is a new version.
    s = street(spark, [
        {"crime_id": "A", "received_at": _day(3)},
        {"crime_id": "A", "received_at": _day(4)},
        {"crime_id": "A", "month": "2021-06", "crime_type": "Robbery", "received_at": _day(6)},
        {"crime_id": "A", "month": "2021-07", "received_at": _day(8)},
        {"crime_id": None, "received_at": _day(1)}])
    o = outcomes(spark, [
        {"crime_id": "A", "outcome_type": "Closed", "received_at": _day(1)},
        {"crime_id": "A", "outcome_type": None, "month": "2021-09", "received_at": _day(8)},
        {"crime_id": "never reported", "received_at": _day(2)}])
    got = versions.crime_versions(s, o).orderBy("valid_from").selectExpr(
        "crimeId", "date_format(valid_from, 'd')", "date_format(valid_to, 'd')", "crimeType", "lastOutcome")
    assert rows_of_spark(got) == [
        ("A", "3", "6", "Burglary", "Closed"), ("A", "6", "8", "Robbery", "Closed"), ("A", "8", None, "Burglary", None)]
