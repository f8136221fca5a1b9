"""Positions on a Hilbert curve, so that ranges of one number are compact areas of a map."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Halvings of each axis: 65,536 cells around the globe and as many from pole to pole.
LEVELS = 16


def map_cell(value: Column, low: float, high: float) -> Column:
    """The curve's row or column that holds ``value``; values outside ``low``..``high`` get the outermost."""
    cells = 1 << LEVELS
    at = F.floor((value - low) / (high - low) * cells)
    return F.greatest(F.lit(0), F.least(F.lit(cells - 1), at)).cast("long")


def hilbert_position(x: Column, y: Column) -> Column:
    """How far along the curve the cell in column ``x`` and row ``y`` lies.

    Each level looks up in which quarter the cell lies, then turns the map so
    that the quarter looks like the whole.
    """
    def step(state: Column, level: Column) -> Column:
        side = F.call_function("shiftleft", F.lit(1).cast("long"), level)
        right = F.when(state["x"] >= side, 1).otherwise(0)
        upper = F.when(state["y"] >= side, 1).otherwise(0)
        column, row = state["x"] - right * side, state["y"] - upper * side
        flipped = (upper == 0) & (right == 1)
        column, row = (F.when(flipped, side - 1 - v).otherwise(v) for v in (column, row))
        turned = upper == 0
        quarter = right * 3 - upper * (2 * right - 1)
        return F.struct(
            F.when(turned, row).otherwise(column).cast("long").alias("x"),
            F.when(turned, column).otherwise(row).cast("long").alias("y"),
            (state["at"] + side * side * quarter).cast("long").alias("at"))

    start = F.struct(x.cast("long").alias("x"), y.cast("long").alias("y"), F.lit(0).cast("long").alias("at"))
    return F.aggregate(F.sequence(F.lit(LEVELS - 1), F.lit(0)), start, step)["at"]
