"""Approximate, sampled and learned jobs checked against exact answers and simple baselines."""

import math

import pytest
from compare import duck
from pyspark.sql import functions as F

from beatwise.plans import approx, history, learning
from beatwise.plans.reference_sql import reference_sql
from beatwise.plans.timeseries import crimes_by_month, monthly_grid
from beatwise.sources import tables


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_estimates_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    exact = dict(duck(d).execute(
        "SELECT replace(regexp_extract(regexp_extract(source_file, '[^/]*$'), "
        "'^\\d{4}-\\d{2}-(.+)-street\\.csv$', 1), '-', ' '), count(DISTINCT crime_id) "
        "FROM street_reports WHERE crime_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in approx.approx_distinct_crimes_per_district_job(spark, d).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def _rank_ok(values, v, target, slack):
    values = sorted(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return lo - slack <= target <= hi + slack


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_median_delay_rank_bound(spark, request, which):
    d = request.getfixturevalue(which)
    delays = history.first_outcome_delays(tables.street_reports(spark, d), tables.outcome_reports(spark, d))
    by_type = {}
    for r in delays.collect():
        by_type.setdefault(r["crime_type"], []).append(r["delay"])
    for r in history.approx_median_months_to_outcome_job(spark, d).collect():
        vals = by_type[r["crime_type"]]
        assert r["crimes"] == len(vals)
        assert _rank_ok(vals, r["median_delay"], math.ceil(len(vals) / 2), max(1, 0.01 * len(vals)))


def test_delivery_delay_quantiles_rank_bound(spark, sf001):
    con = duck(sf001)
    rows = con.execute(
        "SELECT replace(regexp_extract(regexp_extract(source_file, '[^/]*$'), "
        "'^\\d{4}-\\d{2}-(.+)-street\\.csv$', 1), '-', ' ') AS d, "
        "(epoch_us(received_at) - epoch_us(CAST(CAST(substr(source_file, 1, 7) || '-01' AS DATE) "
        "+ INTERVAL 1 MONTH AS TIMESTAMPTZ))) / 86400000000.0 AS delay "
        "FROM street_reports WHERE regexp_matches(source_file, '^\\d{4}-\\d{2}/')").fetchall()
    by_d = {}
    for k, v in rows:
        by_d.setdefault(k, []).append(v)
    for r in approx.approx_delivery_delay_quantiles_job(spark, sf001).collect():
        vals = by_d[r["districtName"]]
        assert r["rows"] == len(vals)
        slack = max(1, 0.01 * len(vals))
        assert _rank_ok(vals, r["p50_days"], math.ceil(0.5 * len(vals)), slack)
        assert _rank_ok(vals, r["p99_days"], math.ceil(0.99 * len(vals)), slack)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_heavy_hitters_cover_every_big_location(spark, request, which):
    d = request.getfixturevalue(which)
    con = duck(d)
    exact = dict(con.execute("SELECT location, count(*) FROM street_reports WHERE location IS NOT NULL "
                             "GROUP BY 1").fetchall())
    n = sum(exact.values())
    got = {r["location"]: r["approx_rows"] for r in approx.approx_heavy_hitter_locations_job(spark, d).collect()}
    assert len(got) <= 20
    for loc, c in exact.items():
        if c > n / 20:
            assert loc in got
    for loc, c in got.items():
        assert exact[loc] <= c <= exact[loc] + n / 1000


def test_sampled_mix_within_bound(spark, sf001):
    exact_rows = duck(sf001).execute(
        f"SELECT crimeType, count(*) FROM ({reference_sql('merged_crimes')}) m GROUP BY 1").fetchall()
    total = sum(c for _, c in exact_rows)
    exact = {t: c / total for t, c in exact_rows}
    rows = approx.sampled_crime_mix_job(spark, sf001).collect()
    sampled = rows[0]["sampled"]
    assert all(r["sampled"] == sampled for r in rows)
    bound = 5 * math.sqrt(0.25 / sampled)
    got = {r["crimeType"]: r["est_share"] for r in rows}
    for t, share in exact.items():
        assert abs(got.get(t, 0.0) - share) <= bound
    assert 0.07 * total < sampled < 0.13 * total


def test_bernoulli_sample_is_stable_across_partitionings(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("k"))
    a = approx.bernoulli_sample(df, "k", 0.1, 3)
    b = approx.bernoulli_sample(df.repartition(7), "k", 0.1, 3)
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())


def test_classifier_beats_type_mode(spark, sf001):
    ex = learning.outcome_examples(tables.street_reports(spark, sf001), tables.outcome_reports(spark, sf001))
    pred = learning.outcome_category_classifier(ex)
    hold = ex.where(F.col("crimeId").startswith("f"))
    assert pred.count() == hold.count()
    acc = pred.join(hold, "crimeId").agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    train = ex.where(~F.col("crimeId").startswith("f"))
    labels = {r[0] for r in train.select("label").distinct().collect()}
    assert {r[0] for r in pred.select("predicted").distinct().collect()} <= labels
    base = learning._with_fallback(learning._predict(train, hold, ["crime_type"], 1), train)
    base_acc = base.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    assert acc >= base_acc


def test_forecast_beats_seasonal_naive(spark, sf001):
    grid = monthly_grid(crimes_by_month(tables.street_reports(spark, sf001)))
    fc = learning.monthly_count_forecast(grid, 2023)
    actual = grid.where(F.year("month") == 2023)
    assert fc.count() == actual.count()
    assert fc.where(F.col("forecast") < 0).count() == 0
    err = fc.join(actual, ["districtName", "month"]).agg(F.sum(F.abs(F.col("forecast") - F.col("crimes")))).first()[0]
    naive = grid.where(F.year("month") == 2022).select(
        "districtName", F.add_months("month", 12).alias("month"), F.col("crimes").alias("last")
    ).join(actual, ["districtName", "month"]).agg(F.sum(F.abs(F.col("last") - F.col("crimes")))).first()[0]
    assert err <= naive
