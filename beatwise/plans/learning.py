"""Prediction jobs: a crime's last outcome, and next year's monthly counts per district.

Both models are tables of counts built with Spark aggregations, so training
scales with the data like any group-by. Each job picks among a few candidate
models by accuracy on held-out training data, then refits the winner on all
training data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.operators.lineage import cut_lineage
from beatwise.plans.feeds import chosen_outcome_rows, chosen_street_rows
from beatwise.plans.timeseries import crimes_by_month, monthly_grid
from beatwise.sources import tables

# ------------------------------------------------------------ outcome classifier

# Feature sets tried, most specific first; each backs off to the crime type alone.
CANDIDATE_FEATURES = [
    ["crime_type", "districtName", "month_index"],
    ["crime_type", "month_index"],
    ["crime_type", "districtName", "calendar_month"],
    ["crime_type", "districtName"],
    ["crime_type", "lsoa_code"],
    ["crime_type", "year"],
    ["crime_type"],
]


def outcome_examples(street_reports: DataFrame, outcome_reports: DataFrame) -> DataFrame:
    """Merged crimes with a lastOutcome, with features of their chosen street row.

    The chosen street row's order starts with the merge's order, so its
    leading fields are the merge winner's; with the winning outcome row it
    gives the label as in the merge. Both sides come out partitioned by
    crime_id, so their join adds no shuffle.
    """
    chosen = chosen_street_rows(street_reports)
    outcome = chosen_outcome_rows(outcome_reports).select("crime_id", F.col("outcome_type").alias("o_type"),
                                                          F.lit(True).alias("has_o"))
    joined = chosen.join(outcome, "crime_id", "left")
    label = F.when(F.col("has_o"), F.col("o_type")).otherwise(F.col("last_outcome"))
    month = F.col("month")
    return joined.select(
        F.col("crime_id").alias("crimeId"), label.alias("label"), "crime_type", "districtName", "lsoa_code",
        F.month(month).alias("calendar_month"), F.year(month).alias("year"),
        (F.year(month) * 12 + F.month(month)).alias("month_index"),
    ).where(F.col("label").isNotNull())


def _modes(train: DataFrame, features: list[str], name: str) -> DataFrame:
    """Most frequent label per feature combination (ties to the alphabetically first), with its support."""
    counts = train.groupBy(*features, "label").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy(*features).agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("label"))).alias("b"),
        F.sum("n").alias("support"))
    return best.select(*features, F.col("b.label").alias(name), F.col("support").alias(f"{name}_n"))


def _predict(train: DataFrame, test: DataFrame, features: list[str], min_support: int) -> DataFrame:
    """Predictions from the mode of ``features``, backing off to crime type, then to the overall mode."""
    by_type = _modes(train, ["crime_type"], "p_type").drop("p_type_n")
    out = test.join(by_type, test["crime_type"].eqNullSafe(by_type["crime_type"]), "left").drop(
        by_type["crime_type"])
    if features != ["crime_type"]:
        fine = _modes(train, features, "p_fine")
        cond = reduce(lambda a, b: a & b, [out[f].eqNullSafe(fine[f]) for f in features])
        out = out.join(fine, cond, "left")
        for f in features:
            out = out.drop(fine[f])
        chosen = F.when(F.col("p_fine_n") >= F.lit(min_support), F.col("p_fine")).otherwise(F.col("p_type"))
    else:
        chosen = F.col("p_type")
    return out.withColumn("predicted", chosen)


def _with_fallback(pred: DataFrame, train: DataFrame) -> DataFrame:
    """Fill predictions that have no model row with the overall most frequent training label."""
    top = train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.desc("n"), F.asc("label")).select("label").first()
    return pred.withColumn("predicted", F.coalesce("predicted", F.lit(top[0] if top else None)))


MIN_SUPPORTS = (1, 10)


def _key(features: list[str]):
    """One text key for a combination of feature values (NULL kept apart from every value)."""
    return F.concat_ws("\u0001", *[F.coalesce(F.col(f).cast("string"), F.lit("\u0000")) for f in features])


def _keyed(df: DataFrame) -> DataFrame:
    """Each example once per candidate feature set: (crimeId, label, type_key, cand, key)."""
    keys = F.array(*[F.struct(F.lit(i).alias("cand"), _key(f).alias("key"))
                     for i, f in enumerate(CANDIDATE_FEATURES)])
    return df.select("crimeId", "label", _key(["crime_type"]).alias("type_key"), F.explode(keys).alias("k")).select(
        "crimeId", "label", "type_key", "k.cand", "k.key")


def _candidate_scores(fit: DataFrame, val: DataFrame) -> list[tuple]:
    """Validation accuracy of every candidate model, from one aggregation over all candidates at once.

    Returns (accuracy, -number of features, features, min_support) tuples.
    """
    counts = _keyed(fit).groupBy("cand", "key", "label").agg(F.count(F.lit(1)).alias("n"))
    modes = counts.groupBy("cand", "key").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("label"))).alias("b"), F.sum("n").alias("support")
    ).select("cand", "key", F.col("b.label").alias("p_fine"), "support")
    type_cand = CANDIDATE_FEATURES.index(["crime_type"])
    by_type = modes.where(F.col("cand") == type_cand).select(
        F.col("key").alias("type_key"), F.col("p_fine").alias("p_type"))
    scored = _keyed(val).join(modes, ["cand", "key"], "left").join(by_type, "type_key", "left")
    hits = [
        F.avg(F.coalesce((F.when(F.col("support") >= ms, F.col("p_fine")).otherwise(F.col("p_type"))
                          == F.col("label")).cast("double"), F.lit(0.0))).alias(f"acc{ms}")
        for ms in MIN_SUPPORTS
    ]
    rows = scored.groupBy("cand").agg(*hits).collect()
    out = []
    for r in rows:
        features = CANDIDATE_FEATURES[r["cand"]]
        for ms in MIN_SUPPORTS:
            out.append((r[f"acc{ms}"] or 0.0, -len(features), features, ms))
    return out


def outcome_category_classifier(examples: DataFrame, holdout_prefix: str = "f") -> DataFrame:
    """Predicted last outcome for every held-out crime (crimeId starting with ``holdout_prefix``)."""
    examples = cut_lineage(examples)
    is_holdout = F.col("crimeId").startswith(holdout_prefix)
    train = examples.where(~is_holdout)
    holdout = examples.where(is_holdout)
    # Model selection on a validation slice of the training data (ids starting with 'e').
    fit = train.where(~F.col("crimeId").startswith("e"))
    val = train.where(F.col("crimeId").startswith("e"))
    scores = _candidate_scores(fit, val)
    scores.sort(key=lambda s: (s[0], s[1]), reverse=True)
    _, _, features, min_support = scores[0]
    pred = _predict(train, holdout, features, min_support)
    return _with_fallback(pred, train).select("crimeId", "predicted")


def outcome_category_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    examples = outcome_examples(tables.street_reports(spark, data_dir), tables.outcome_reports(spark, data_dir))
    return outcome_category_classifier(examples)


# ------------------------------------------------------------ monthly forecast


def _seasonal_candidates(history: DataFrame, target_year: int) -> DataFrame:
    """Candidate forecasts for every district and month of ``target_year`` from earlier years.

    naive: the same month a year before; mean: the mean of that month over
    the years available; level: the mean scaled by last year's total over the
    mean yearly total; blend: the average of naive and level.
    """
    h = history.where(F.year("month") < target_year).withColumn("m", F.month("month")).withColumn(
        "y", F.year("month"))
    last = h.where(F.col("y") == target_year - 1)
    per_month = h.groupBy("districtName", "m").agg(F.avg("crimes").alias("mean"))
    yearly = h.groupBy("districtName", "y").agg(F.sum("crimes").alias("total"))
    level = yearly.groupBy("districtName").agg(
        (F.sum(F.when(F.col("y") == target_year - 1, F.col("total"))) / F.avg("total")).alias("ratio"))
    c = (
        last.select("districtName", "m", F.col("crimes").cast("double").alias("naive"))
        .join(per_month, ["districtName", "m"])
        .join(level, "districtName")
    )
    lev = F.col("mean") * F.coalesce(F.col("ratio"), F.lit(1.0))
    return c.select(
        "districtName", F.make_date(F.lit(target_year), F.col("m"), F.lit(1)).alias("month"),
        "naive", F.col("mean"), lev.alias("level"), ((F.col("naive") + lev) / 2).alias("blend"))


CANDIDATE_FORECASTS = ["naive", "mean", "level", "blend"]


def monthly_count_forecast(grid: DataFrame, target_year: int = 2023) -> DataFrame:
    """Non-negative forecasts of each district's monthly counts in ``target_year``.

    Trains only on earlier years. The method is the candidate with the least
    total absolute error when forecasting the year before from the years
    before that; it is then refitted with all training years.
    """
    train = grid.where(F.year("month") < target_year)
    backtest = _seasonal_candidates(train, target_year - 1).join(
        train.select("districtName", "month", "crimes"), ["districtName", "month"])
    errors = backtest.agg(*[F.sum(F.abs(F.col(c) - F.col("crimes"))).alias(c) for c in CANDIDATE_FORECASTS]).first()
    best = min(CANDIDATE_FORECASTS, key=lambda c: (errors[c] if errors[c] is not None else float("inf")))
    fc = _seasonal_candidates(train, target_year)
    return fc.select("districtName", "month", F.greatest(F.col(best), F.lit(0.0)).alias("forecast"))


def monthly_count_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    # The grid (districts x 60 months) is written once; backtest and forecast both read it.
    grid = cut_lineage(monthly_grid(crimes_by_month(tables.street_reports(spark, data_dir))))
    return monthly_count_forecast(grid, 2023)

