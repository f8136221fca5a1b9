"""Graph jobs: hot-spot regions of touching grid cells, and districts linked by shared crime ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.functions.geo import grid_cell
from beatwise.functions.parsing import district_from_file
from beatwise.operators.components import connected_components
from beatwise.operators.lineage import cut_lineage
from beatwise.plans.feeds import chosen_street_rows
from beatwise.sources import tables


def hot_cells(chosen: DataFrame, cells_per_degree: int = 100, min_crimes: int = 5) -> DataFrame:
    """(cell_y, cell_x, crimes) of grid cells holding at least ``min_crimes`` located crimes."""
    located = chosen.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    counts = located.groupBy(
        grid_cell(F.col("latitude"), cells_per_degree).alias("cell_y"),
        grid_cell(F.col("longitude"), cells_per_degree).alias("cell_x"),
    ).agg(F.count(F.lit(1)).alias("crimes"))
    return counts.where(F.col("crimes") >= F.lit(min_crimes))


def hot_spot_regions(cells: DataFrame) -> DataFrame:
    """Hot cells with the least (cell_y, cell_x) of their region of touching (8-neighbour) cells."""
    cell_id = F.struct(F.col("cell_y").alias("y"), F.col("cell_x").alias("x"))
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    nbrs = (
        cells.select("cell_y", "cell_x", F.explode(offsets).alias("dy"))
        .select("*", F.explode(offsets).alias("dx"))
        .where((F.col("dy") != 0) | (F.col("dx") != 0))
        .select(cell_id.alias("src"),
                (F.col("cell_y") + F.col("dy")).alias("cell_y"), (F.col("cell_x") + F.col("dx")).alias("cell_x"))
    )
    edges = nbrs.join(cells.select("cell_y", "cell_x"), ["cell_y", "cell_x"]).select(
        "src", cell_id.alias("dst"))
    comps = connected_components(cells.select(cell_id.alias("id")), edges)
    return cells.select(cell_id.alias("id"), "cell_y", "cell_x", "crimes").join(comps, "id").select(
        "cell_y", "cell_x", "crimes",
        F.col("component.y").alias("region_y"), F.col("component.x").alias("region_x"))


def grid_hot_spot_regions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    # Written once: the edges, the vertices and the final join all start from the cells.
    return hot_spot_regions(cut_lineage(hot_cells(chosen_street_rows(tables.street_reports(spark, data_dir)))))


def district_links(street_reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(vertices, edges): districts, and one edge from each crime's least district to each other one.

    A crime seen in k districts gives k-1 edges (a star), never all pairs;
    the set of districts per crime is bounded by the number of districts.
    """
    rows = street_reports.where(F.col("crime_id").isNotNull()).select(
        "crime_id", district_from_file("source_file").alias("districtName"))
    vertices = rows.select(F.col("districtName").alias("id")).distinct()
    per_crime = rows.groupBy("crime_id").agg(F.collect_set("districtName").alias("ds")).where(
        F.size("ds") > 1)
    edges = per_crime.select(F.array_min("ds").alias("src"), F.explode("ds").alias("dst")).where(
        F.col("src") != F.col("dst")).distinct()
    return vertices, edges


def district_linkage_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    vertices, edges = district_links(tables.street_reports(spark, data_dir))
    comps = connected_components(vertices, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(
        F.col("id").alias("districtName"), "component", "size")
