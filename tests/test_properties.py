"""Property tests: parsing rules against plain-Python statements of them, and CSV round trips."""

import csv
import datetime as dt
import io
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from beatwise.functions.parsing import parse_coordinate, parse_month
from beatwise.sources import csv_lines
from rows import lines

_DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def coordinate(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not _DECIMAL.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def month(text):
    if text is None:
        return None
    try:
        if re.fullmatch(r"\d{4}-\d{2}", text):
            return dt.date(int(text[:4]), int(text[5:7]), 1)
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
            return dt.date(int(text[:4]), int(text[5:7]), int(text[8:]))
    except ValueError:
        return None
    return None


SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
number_text = st.text(alphabet="0123456789.-+eE ,x", max_size=12)
month_text = st.one_of(
    st.text(alphabet="0123456789-", max_size=11),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}" + (f"-{d:02d}" if d else ""),
              st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32)),
)


@SLOW
@given(st.lists(st.one_of(st.none(), number_text), min_size=1, max_size=60))
def test_coordinates_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_coordinate("t")).collect()]
    assert got == [coordinate(v) for v in values]


@SLOW
@given(st.lists(st.one_of(st.none(), month_text), min_size=1, max_size=60))
def test_months_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_month("t")).collect()]
    assert got == [month(v) for v in values]


field = st.one_of(st.just(""), st.text(alphabet='ab ,"\'x1;-', min_size=1, max_size=8))


@SLOW
@given(st.lists(st.lists(field, min_size=10, max_size=10), min_size=1, max_size=30))
def test_outcome_lines_round_trip(spark, records):
    name = "up/2024-01/2024-01-north-vale-outcomes.csv"
    rows = [(name, 1, "header")]
    for i, rec in enumerate(records, start=2):
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(rec)
        rows.append((name, i, buf.getvalue()))
    parsed = csv_lines.parse_outcome_lines(lines(spark, rows)).orderBy("line_no").select(
        "crime_id", F.col("reported_by"), "falls_within", "location", "lsoa_code", "lsoa_name", "outcome_type")
    got = [tuple(r) for r in parsed.collect()]
    keep = [0, 2, 3, 6, 7, 8, 9]
    want = [tuple(rec[k] if rec[k] != "" else None for k in keep) for rec in records]
    assert got == want
    assert csv_lines.malformed_lines(lines(spark, rows)).count() == 0
