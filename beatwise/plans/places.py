"""Store the merged crimes by place, so that a search around a point reads a small part of them.

Crimes are laid out along a Hilbert curve and cut into parts of about equal size.
The table lies partitioned by part, with a small table of the parts' extents beside
it; a search opens only the parts that its circle can touch.

Only counts per map cell are ever put in order. A cell with many crimes (feeds
place crimes on shared points) is cut further by a hash of the crime id, so a
crowded place spreads over several parts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwise.functions.curve import LEVELS, hilbert_position, map_cell
from beatwise.functions.geo import EARTH_RADIUS_KM, haversine_km
from beatwise.operators.lineage import cut_lineage
from beatwise.plans import ingest

#: Pieces that a crowded cell is cut into, for each part of the table.
PIECES_PER_PART = 4
#: Curve positions are summed in stretches of this many levels, then within each stretch.
_STRETCH_LEVELS = 8


def with_part(crimes: DataFrame, parts: int) -> DataFrame:
    """``crimes`` plus ``part``, 0 to parts - 1: neighbours share one, and none holds twice its fair share.

    Crimes without a position come last. ``crimes`` is read several times, so pass a stored table.
    """
    if parts < 1:
        raise ValueError(f"parts must be at least 1, got {parts}")
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    cells = crimes.select(
        "*",
        F.when(located, map_cell(F.col("longitude"), -180.0, 180.0)).otherwise(-1).alias("_x"),
        F.when(located, map_cell(F.col("latitude"), -90.0, 90.0)).otherwise(-1).alias("_y"))
    total = crimes.agg(F.count(F.lit(1))).scalar()
    pieces = PIECES_PER_PART * parts
    # At most `pieces` cells can be this full.
    crowded = cells.groupBy("_x", "_y").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") * pieces > total).select("_x", "_y", F.lit(pieces).alias("_cut"))
    cut = cells.join(crowded, ["_x", "_y"], "left").withColumn(
        "_piece", F.pmod(F.xxhash64("crimeId"), F.coalesce("_cut", F.lit(1)))).drop("_cut")

    at = F.when(F.col("_x") < 0, F.lit(1 << (2 * LEVELS))).otherwise(hilbert_position(F.col("_x"), F.col("_y")))
    counts = cut.groupBy("_x", "_y", "_piece").agg(F.count(F.lit(1)).alias("n")).withColumn("at", at)
    counts = counts.withColumn("stretch", F.shiftright("at", 2 * (LEVELS - _STRETCH_LEVELS)))
    before = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = counts.groupBy("stretch").agg(F.sum("n").alias("n")).select(
        "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy()).alias("total"))
    within = Window.partitionBy("stretch").orderBy("at", "_piece").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("n").over(within), F.lit(0))
    placed = counts.join(stretches, "stretch").select(
        "_x", "_y", "_piece", F.floor(start * parts / F.col("total")).cast("int").alias("part"))
    return cut.join(placed, ["_x", "_y", "_piece"]).select(*crimes.columns, "part")


def store_by_place(merged: DataFrame, root: str, parts: int) -> None:
    """Write ``merged`` (a stored table) to the new folder ``root`` in parts, and their extents beside them."""
    with_part(merged, parts).hint("rebalance", "part").write.partitionBy("part").parquet(f"{root}/crimes")
    crimes = read_by_place(merged.sparkSession, root)
    located = crimes.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    located.groupBy("part").agg(
        F.min("latitude").alias("south"), F.max("latitude").alias("north"),
        F.min("longitude").alias("west"), F.max("longitude").alias("east"),
    ).coalesce(1).write.parquet(f"{root}/extents")


def read_by_place(spark: SparkSession, root: str) -> DataFrame:
    """All crimes of a table stored by place, with their part."""
    return spark.read.parquet(f"{root}/crimes")


def parts_near(extents: DataFrame, latitude: float, longitude: float, radius_km: float) -> DataFrame:
    """The parts whose extent a circle can touch, also across a pole or the 180-degree meridian."""
    radius = math.degrees(radius_km / EARTH_RADIUS_KM) * (1 + 1e-9)
    near = (F.col("north") >= latitude - radius) & (F.col("south") <= latitude + radius)
    if abs(latitude) + radius < 90.0:
        reach = math.degrees(math.asin(min(1.0, math.sin(math.radians(radius)) / math.cos(math.radians(latitude)))))
        reach = reach * (1 + 1e-9) + 1e-9
        beside = F.lit(False)
        for turn in (-360.0, 0.0, 360.0):
            beside |= (F.col("east") >= longitude + turn - reach) & (F.col("west") <= longitude + turn + reach)
        near &= beside
    return extents.where(near).select("part")


def search_near(spark: SparkSession, root: str, latitude: float, longitude: float, radius_km: float) -> DataFrame:
    """Crimes at most ``radius_km`` from a point, with ``distance_km``, from the parts that the circle touches."""
    extents = spark.read.parquet(f"{root}/extents")
    parts = [r[0] for r in parts_near(extents, latitude, longitude, radius_km).collect()]
    distance = haversine_km(F.col("latitude"), F.col("longitude"), F.lit(latitude), F.lit(longitude))
    return read_by_place(spark, root).where(F.col("part").isin(parts)).withColumn(
        "distance_km", distance).where(F.col("distance_km") <= radius_km).drop("part")


def crimes_stored_by_place_job(spark: SparkSession, data_dir: str, parts: int = 64, root: str | None = None) -> DataFrame:
    """Write the merged crimes by place and read them back with their part."""
    root = root or ingest.job_target(spark, "crimes_by_place")
    store_by_place(cut_lineage(ingest.feeds_merged(spark, data_dir)), root, parts)
    return read_by_place(spark, root)
