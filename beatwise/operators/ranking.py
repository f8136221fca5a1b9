"""Counting, shares, per-group ranking and wide place columns.

These operators run on aggregated counts, never on raw rows, so the windows
below see one row per (group, item) after a map-side-combined ``groupBy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatwise.functions.labels import percent_share


def check_top(top) -> int:
    """A report's N: a non-negative int (bool and other types are rejected)."""
    if isinstance(top, bool) or not isinstance(top, int):
        raise ValueError(f"top must be a non-negative integer, got {top!r}")
    if top < 0:
        raise ValueError(f"top must be a non-negative integer, got {top}")
    return top


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "n") -> DataFrame:
    """Rows per key combination; a NULL key is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def with_group_share(
    counts: DataFrame, group: Sequence[str], n: str = "n", share: str = "share"
) -> DataFrame:
    """Add each row's percent share of its group's total (one decimal, dividing first).

    With an empty ``group`` the total is over all rows; only use that on a
    count table whose size is bounded by the number of distinct items.
    """
    total = F.sum(n).over(Window.partitionBy(*group))
    return counts.withColumn(share, percent_share(F.col(n), total))


def with_place(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], place: str = "place"
) -> DataFrame:
    """Number the rows of each group 1, 2, ... by ``order``; ties get distinct places."""
    return df.withColumn(place, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], top: int, place: str = "place"
) -> DataFrame:
    """Places 1..top of each group (a ``row_number`` filter that Spark turns into a group limit)."""
    return with_place(df, group, order, place).where(F.col(place) <= F.lit(top))


def spread_places(
    ranked: DataFrame, group: str, cell: str, top: int, place: str = "place"
) -> DataFrame:
    """One row per group with columns place_1 .. place_top holding the cell of each place.

    The columns are fixed by ``top`` alone, in numeric order; a place that no
    item reaches is NULL. This is a pivot with known values, written as one
    conditional aggregate per place, so no job is spent discovering them.
    """
    cells = [
        F.max(F.when(F.col(place) == k, F.col(cell))).alias(f"place_{k}")
        for k in range(1, top + 1)
    ]
    return ranked.groupBy(group).agg(*cells) if cells else ranked.select(group).where(F.lit(False))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows by ``order`` (planned as a single TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)
