"""Hot cells: the normal tail, scores against a plain version, and false alarms on random points."""

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from beatwise.functions.normal import normal_tail
from beatwise.plans import ingest
from beatwise.plans.hot_cells import significant_hot_cells


def _plain(points, false_share=0.05):
    """(row, column) of each cell in tenths of a degree -> crimes, z, significant."""
    counts = Counter(points)
    n, values = len(counts), list(counts.values())
    mean, spread = statistics.fmean(values), statistics.pstdev(values)
    scores = {}
    for r, c in counts:
        near = [counts[r + i, c + j] for i in (-1, 0, 1) for j in (-1, 0, 1) if (r + i, c + j) in counts]
        k = len(near)
        scores[r, c] = None if k == n or min(values) == max(values) else (
            (sum(near) - k * mean) / (spread * math.sqrt((n * k - k * k) / (n - 1))))
    tails = sorted(0.5 * math.erfc(z / math.sqrt(2)) for z in scores.values() if z is not None)
    limit = max((p for i, p in enumerate(tails, 1) if p <= false_share * i / len(tails)), default=-1)
    return {cell: (counts[cell], z, z is not None and 0.5 * math.erfc(z / math.sqrt(2)) <= limit)
            for cell, z in scores.items()}


def _found(df):
    return {(round(r["cell_lat"] * 10), round(r["cell_lon"] * 10)): (r["crimes"], r["z"], r["significant"])
            for r in df.collect()}


def _assert_same(got, expected):
    assert got.keys() == expected.keys()
    for cell, (crimes, z, significant) in expected.items():
        assert got[cell][0] == crimes and got[cell][2] == significant
        assert got[cell][1] == (None if z is None else pytest.approx(z, rel=1e-9, abs=1e-9))


def test_normal_tail(spark):
    points = [-8.0, -3.5, -1.0, 0.0, 0.3, 1.0, 2.5, 2.9999, 3.0, 4.0, 7.0, 20.0, 37.0]
    rows = spark.createDataFrame([(z,) for z in [*points, None]], "z double").select("z", normal_tail(F.col("z"))).collect()
    for z, tail in rows:
        assert tail is None if z is None else tail == pytest.approx(0.5 * math.erfc(z / math.sqrt(2)), rel=1e-11)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_scores_equal_a_plain_version(spark, request, which):
    merged = ingest.feeds_merged(spark, request.getfixturevalue(which)).cache()
    cells = merged.where("latitude between -90 and 90 and longitude between -180 and 180").select(
        F.round(F.round("latitude", 1) * 10).cast("int"), F.round(F.round("longitude", 1) * 10).cast("int")).collect()
    expected = _plain([tuple(r) for r in cells])
    assert any(significant for _, _, significant in expected.values())
    _assert_same(_found(significant_hot_cells(merged)), expected)


def _at(spark, points):
    return spark.createDataFrame([(r / 10, c / 10) for r, c in points], "latitude double, longitude double")


def test_random_points_raise_few_alarms_and_a_cluster_is_found(spark):
    dice = random.Random(7)
    even = [(dice.randrange(500, 530), dice.randrange(0, 30)) for _ in range(9000)]
    alarms = sum(s for _, _, s in _found(significant_hot_cells(_at(spark, even))).values())
    assert alarms <= 0.05 * 900
    cluster = [(510, 10)] * 60 + [(511, 11)] * 60
    found = _found(significant_hot_cells(_at(spark, even + cluster)))
    assert found[510, 10][2] and found[511, 11][2]


def test_no_score_where_there_is_nothing_to_compare(spark):
    lone = _found(significant_hot_cells(_at(spark, [(510, 10)] * 5)))
    assert lone == {(510, 10): (5, None, False)}
    alike = _found(significant_hot_cells(_at(spark, [(510, 10), (520, 20), (530, 30)])))
    assert all(z is None and not s for _, z, s in alike.values())
    assert significant_hot_cells(_at(spark, [])).count() == 0
