"""Map cells where crime clusters more than chance explains (Getis-Ord Gi*).

Crimes are counted per 0.1-degree cell first. What follows sees one row per cell,
so its size is bounded by the map, not by the number of crimes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwise.functions.normal import normal_tail
from beatwise.plans import ingest
from beatwise.plans.reports import grid_counts


def neighbourhoods(cells: DataFrame) -> DataFrame:
    """Cells (cell_lat, cell_lon, n) with the number and the crimes of the occupied cells around them, themselves included.

    Every cell sends its count to the nine cells around it, so one grouping does
    what a join with all neighbours would.
    """
    row, column = (F.round(F.col(c) * 10).cast("int") for c in ("cell_lat", "cell_lon"))
    steps = F.array(*[F.struct(F.lit(i).alias("up"), F.lit(j).alias("right")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    sent = cells.select("*", row.alias("row"), column.alias("column"), F.explode(steps).alias("step"))
    own = (F.col("step.up") == 0) & (F.col("step.right") == 0)
    return sent.groupBy(
        (F.col("row") + F.col("step.up")).alias("row"), (F.col("column") + F.col("step.right")).alias("column"),
    ).agg(
        *(F.max(F.when(own, F.col(c))).alias(c) for c in ("cell_lat", "cell_lon", "n")),
        F.count(F.lit(1)).alias("near_cells"), F.sum("n").alias("near_crimes"),
    ).where(F.col("n").isNotNull()).drop("row", "column")


def significant_hot_cells(merged: DataFrame, false_share: float = 0.05) -> DataFrame:
    """Per occupied cell: crimes, the score ``z`` of its neighbourhood, and whether it is ``significant``.

    Testing thousands of cells finds some by chance alone. The
    Benjamini-Hochberg procedure keeps the expected share of such cells among
    the significant ones below ``false_share``. ``z`` is NULL where the
    neighbourhood is the whole study area or all cells hold equally many crimes.
    """
    on_map = F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0)
    cells = neighbourhoods(grid_counts(merged.where(on_map)))
    everywhere = Window.partitionBy()
    n, k = F.count(F.lit(1)).over(everywhere), F.col("near_cells")
    mean, spread = F.avg("n").over(everywhere), F.stddev_pop("n").over(everywhere)
    uneven = F.min("n").over(everywhere) < F.max("n").over(everywhere)
    score = (F.col("near_crimes") - k * mean) / (spread * F.sqrt((n * k - k * k) / (n - 1)))
    scored = cells.withColumn("z", F.when(uneven & (k < n), score)).withColumn("p", normal_tail(F.col("z")))
    # The limit is the largest p that lies below its rank's share of `false_share`.
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("p")))
    limit = F.when(F.col("p") <= false_share * F.col("rank") / F.count("p").over(everywhere), F.col("p"))
    limited = scored.withColumn("rank", rank).withColumn("limit", F.max(limit).over(everywhere))
    return limited.select(
        "cell_lat", "cell_lon", F.col("n").alias("crimes"), "z",
        F.coalesce(F.col("p") <= F.col("limit"), F.lit(False)).alias("significant"))


def significant_hot_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return significant_hot_cells(ingest.feeds_merged(spark, data_dir))
