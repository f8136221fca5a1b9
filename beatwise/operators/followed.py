"""Which points have another one close by in the next period: a semi-join by distance, kind and time.

Cells of two sizes keep the work near the number of points. Fine cells are so
small that two points in one are always within the radius: a point whose fine
cell is occupied in the next period is settled without measuring anything, which
is the usual case in dense places. The others meet the next period's points in
coarse cells wide enough that a circle touches few of them. A coarse cell with
many points is dealt over slices, so no task gets a crowded place whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatwise.functions.geo import EARTH_RADIUS_KM, haversine_km

#: Radii from here on would make cells that the fine-cell rule doesn't hold for.
MAX_RADIUS_KM = 1000.0
#: Points of a coarse cell that one task compares at a time.
SLICE_POINTS = 1000
#: Widens search ranges a little, so that rounding never hides a cell.
_SLACK = 1 + 1e-9


def _columns(band: Column, height: float, widest: bool) -> Column:
    """Cells around the globe in a latitude band, at most (``widest``) or at least ``height`` degrees of arc wide."""
    # A band never crosses the equator, so one of its edges is the nearest to it.
    south, north = F.abs(band * height), F.abs((band + 1) * height)
    around = 360.0 / height
    if widest:
        count = F.ceil(F.cos(F.radians(F.least(south, north))) * around)
    else:
        count = F.floor(F.cos(F.radians(F.least(F.greatest(south, north), F.lit(90.0)))) * around)
    return F.greatest(count, F.lit(1)).cast("long")


def _column(longitude: Column, columns: Column) -> Column:
    return F.least(F.floor(F.pmod(longitude, F.lit(360.0)) / 360.0 * columns), columns - 1)


def _reached_columns(latitude: Column, longitude: Column, columns: Column, radius: float) -> Column:
    """The cells of a band that a circle of ``radius`` degrees around a point can touch."""
    ratio = F.lit(math.sin(math.radians(radius))) / F.cos(F.radians(latitude))
    reach = F.when(F.abs(latitude) + radius * _SLACK < 90.0, F.degrees(F.asin(F.least(ratio, F.lit(1.0))))).otherwise(180.0)
    east = F.pmod(longitude, F.lit(360.0))
    first = F.floor((east - reach * _SLACK - 1e-9) / 360.0 * columns)
    last = F.floor((east + reach * _SLACK + 1e-9) / 360.0 * columns)
    around = F.sequence(F.lit(0).cast("long"), columns - 1)
    return F.when(last - first + 1 >= columns, around).otherwise(
        F.transform(F.sequence(first, last), lambda c: F.pmod(c, columns)))


def followed(points: DataFrame, kind: str, period: str, radius_km: float) -> DataFrame:
    """``points`` plus ``followed``: whether the next period has a point of the same kind within the radius.

    ``points`` holds each (kind, period, latitude, longitude) once, none of
    them NULL, latitudes within -90..90, and is read several times, so pass a
    stored table. Distances are great-circle; circles across the poles and the
    180-degree meridian count like any other.
    """
    if not 0 < radius_km <= MAX_RADIUS_KM:
        raise ValueError(f"radius must be above 0 and at most {MAX_RADIUS_KM} km, got {radius_km}")
    radius = math.degrees(radius_km / EARTH_RADIUS_KM)
    # Sides of 0.6 radii have a diagonal of 0.85: below 1 also on a sphere.
    fine = 0.6 * radius
    lat, lon = F.col("latitude"), F.col("longitude")
    band = F.floor(lat / fine)
    cell = Window.partitionBy(kind, "_band", "_column").orderBy(period)
    settled = (
        points.withColumn("_band", band)
        .withColumn("_column", _column(lon, _columns(F.col("_band"), fine, widest=True)))
        .withColumn("followed", F.count(F.lit(1)).over(cell.rangeBetween(1, 1)) > 0)
        .drop("_band", "_column")
    )

    coarse = 4 * radius
    place = [kind, period, "_band", "_column"]
    there = ["_kind", "_period", "_there_band", "_there_column"]
    later = (
        points.select(F.col(kind).alias("_kind"), (F.col(period) - 1).alias("_period"), lat.alias("_lat"), lon.alias("_lon"))
        .withColumn("_there_band", F.floor(F.col("_lat") / coarse))
        .withColumn("_there_column", _column(F.col("_lon"), _columns(F.col("_there_band"), coarse, widest=False)))
    )
    crowded = later.groupBy(*there).agg(F.ceil(F.count(F.lit(1)) / SLICE_POINTS).alias("_slices")).where("_slices > 1")
    dealt = F.coalesce("_slices", F.lit(1).cast("long"))
    later = later.join(crowded, there, "left").withColumn(
        "_there_slice", F.pmod(F.xxhash64("_lat", "_lon"), dealt)).drop("_slices")

    bands = F.sequence(F.floor((lat - radius * _SLACK) / coarse), F.floor((lat + radius * _SLACK) / coarse))
    columns = _columns(F.col("_band"), coarse, widest=False)
    searching = (
        settled.where(~F.col("followed"))
        .withColumn("_band", F.explode(bands))
        .withColumn("_column", F.explode(_reached_columns(lat, lon, columns, radius)))
        .join(crowded.toDF(*place, "_slices"), place, "left")
        .withColumn("_slice", F.explode(F.sequence(F.lit(0).cast("long"), dealt - 1)))
    )
    match = haversine_km(lat, lon, F.col("_lat"), F.col("_lon")) <= F.lit(radius_km)
    for here, other in zip([*place, "_slice"], [*there, "_there_slice"]):
        match = match & (F.col(here) == F.col(other))
    keys = [kind, period, "latitude", "longitude"]
    found = searching.join(later, match, "left_semi").select(*keys).distinct().withColumn("_found", F.lit(True))
    return settled.join(found, keys, "left").withColumn(
        "followed", F.col("followed") | F.coalesce("_found", F.lit(False))).drop("_found")
