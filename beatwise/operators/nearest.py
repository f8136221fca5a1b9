"""Exact nearest site for every point, by great-circle distance, without a cross join.

Sites (a dimension table such as area centroids) are bucketed on a lat/lon
grid and copied into the 3x3 block of cells around their own, so each point
meets only the sites of its block through an equi-join on the cell key. A
point's answer is final when its best distance is below a lower bound on the
distance to anything outside the block; the other points try again on a
coarser grid. The last grid has cells of 180 degrees, so every block holds
every site; only spots farther from all sites than a 60-degree grid can settle
get there. Points at the same coordinates are searched for once. The result equals
comparing every point with every site, ties going to the smaller site id.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatwise.functions.geo import EARTH_RADIUS_KM, haversine_km
from beatwise.operators.lineage import cut_lineage

# Grid cell sizes in degrees, finest first; a final 180-degree grid is always added.
DEFAULT_LEVELS = (0.05, 0.5, 5.0, 20.0, 60.0)
_WHOLE_GLOBE = 180.0


def _cell(value: Column, size: float) -> Column:
    return F.floor(value / F.lit(size)).cast("bigint")


def _wrapped_lon(lon: Column) -> Column:
    """Longitude folded into [-180, 180) so every point lies on the same grid sheet."""
    return F.pmod(lon + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)


def _block_bound_km(lat: Column, wlon: Column, size: float) -> Column:
    """Lower bound on the distance from a point to anything outside its 3x3 block of cells."""
    cy = F.floor(lat / F.lit(size))
    cx = F.floor(wlon / F.lit(size))
    dlat = F.least(lat - (cy - 1) * size, (cy + 2) * size - lat)
    # A block ends at the 180-degree meridian: what lies just beyond has cells of its own.
    dlon = F.least(wlon - (cx - 1) * size, (cx + 2) * size - wlon, wlon + 180.0, F.lit(180.0) - wlon)
    by_lat = F.radians(dlat) * F.lit(EARTH_RADIUS_KM)
    # Distance to the meridian dlon away is asin(cos(lat) * sin(dlon)) for dlon <= 90 degrees.
    by_lon = F.when(
        dlon < F.lit(90.0),
        F.asin(F.cos(F.radians(lat)) * F.sin(F.radians(dlon))) * F.lit(EARTH_RADIUS_KM),
    ).otherwise(F.lit(0.0))
    return F.least(by_lat, by_lon)


def _sites_by_block(sites: DataFrame, size: float) -> DataFrame:
    """Each site once for every cell of the 3x3 block around its own cell."""
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    return (
        sites.select("_sid", "_slat", "_slon",
                     _cell(F.col("_slat"), size).alias("_cy0"), _cell(F.col("_swlon"), size).alias("_cx0"))
        .select("*", F.explode(offsets).alias("_dy"))
        .select("*", F.explode(offsets).alias("_dx"))
        .select("_sid", "_slat", "_slon",
                (F.col("_cy0") + F.col("_dy")).alias("_cy"), (F.col("_cx0") + F.col("_dx")).alias("_cx"))
    )


def nearest_site(
    points: DataFrame,
    sites: DataFrame,
    point_id: str,
    site_id: str,
    point_coords: Sequence[str] = ("latitude", "longitude"),
    site_coords: Sequence[str] = ("centroid_lat", "centroid_lon"),
    levels: Sequence[float] = DEFAULT_LEVELS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """(point_id, *carry, nearest_site, distance_km) for every point with coordinates, exactly.

    Point latitudes must lie within -90..90; ``point_id`` must be unique.
    ``carry`` columns of the points ride along unchanged. Sites with NULL
    coordinates are ignored.
    """
    plat, plon = point_coords
    slat, slon = site_coords
    pts = cut_lineage(points.where(F.col(plat).isNotNull() & F.col(plon).isNotNull()).select(
        F.col(point_id).alias("_pid"), F.col(plat).alias("_plat"), F.col(plon).alias("_plon"), *carry))
    keys = ["_plat", "_plon", "_pwlon"]
    sts = sites.where(F.col(slat).isNotNull() & F.col(slon).isNotNull()).select(
        F.col(site_id).alias("_sid"), F.col(slat).alias("_slat"), F.col(slon).alias("_slon"),
        _wrapped_lon(F.col(slon)).alias("_swlon"))

    found: list[DataFrame] = []
    remaining = pts.select("_plat", "_plon").distinct().withColumn("_pwlon", _wrapped_lon(F.col("_plon")))
    for i, size in enumerate([*levels, _WHOLE_GLOBE]):
        if i > 0 and not remaining.take(1):
            break
        keyed = remaining.select(
            "*", _cell(F.col("_plat"), size).alias("_cy"), _cell(F.col("_pwlon"), size).alias("_cx"))
        cand = keyed.join(_sites_by_block(sts, size), ["_cy", "_cx"], "left").select(
            *keys, "_sid",
            haversine_km(F.col("_plat"), F.col("_plon"), F.col("_slat"), F.col("_slon")).alias("_d"))
        best = cand.groupBy(*keys).agg(
            F.min(F.when(F.col("_sid").isNotNull(), F.struct("_d", "_sid"))).alias("_b"))
        if size == _WHOLE_GLOBE:
            settled = F.lit(True)
        else:
            settled = F.coalesce(F.col("_b._d") < _block_bound_km(F.col("_plat"), F.col("_pwlon"), size),
                                 F.lit(False))
        # Materialize each level once: the settled points and the rest both come from it.
        flagged = cut_lineage(best.withColumn("_ok", settled))
        found.append(flagged.where("_ok").select(
            "_plat", "_plon", F.col("_b._sid").alias("_sid"), F.col("_b._d").alias("_d")))
        remaining = flagged.where(~F.col("_ok")).select(*keys)
    result = pts.join(reduce(DataFrame.unionByName, found), ["_plat", "_plon"])
    return result.select(
        F.col("_pid").alias(point_id), *carry, F.col("_sid").alias("nearest_site"),
        F.col("_d").alias("distance_km"))
