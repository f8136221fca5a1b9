"""Small hand-built feed rows for unit tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from beatwise import schemas

_T0 = dt.datetime(2021, 7, 1, tzinfo=dt.timezone.utc)


def street(spark, rows: list[dict]):
    """street_reports-shaped rows; unspecified columns get plain defaults."""
    base = {
        "crime_id": None, "month": "2021-05", "reported_by": "Test Police", "falls_within": "Test Police",
        "longitude": "-1.5", "latitude": "52.5", "location": "On or near Test Road", "lsoa_code": "X01000001",
        "lsoa_name": "Test 001A", "crime_type": "Burglary", "last_outcome": "Under investigation",
        "context": None, "source_file": "2021-05/2021-05-north-vale-street.csv", "received_at": _T0,
    }
    data = [tuple({**base, **r}[f.name] for f in schemas.STREET_REPORTS.fields) for r in rows]
    return spark.createDataFrame(data, schemas.STREET_REPORTS)


def outcomes(spark, rows: list[dict]):
    """outcome_reports-shaped rows; unspecified columns get plain defaults."""
    base = {
        "crime_id": None, "month": "2021-06", "reported_by": "Test Police", "falls_within": "Test Police",
        "longitude": "-1.5", "latitude": "52.5", "location": "On or near Test Road", "lsoa_code": "X01000001",
        "lsoa_name": "Test 001A", "outcome_type": "Closed", "source_file": "2021-06/2021-06-north-vale-outcomes.csv",
        "received_at": _T0,
    }
    data = [tuple({**base, **r}[f.name] for f in schemas.OUTCOME_REPORTS.fields) for r in rows]
    return spark.createDataFrame(data, schemas.OUTCOME_REPORTS)


def lines(spark, rows: list[tuple[str, int, str]]):
    """feed_lines-shaped rows from (file_name, line_no, line)."""
    return spark.createDataFrame([(f, n, t, _T0) for f, n, t in rows], schemas.FEED_LINES)
