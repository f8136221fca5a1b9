"""Shares and the text labels that the reports print."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round1(value: Column | str) -> Column:
    """Round to one decimal, halves away from zero; -0.0 becomes 0.0."""
    return F.round(_col(value), 1) + F.lit(0.0)


def percent_share(n: Column | str, total: Column | str) -> Column:
    """n / total * 100 in double arithmetic (dividing first), rounded to one decimal."""
    return round1(_col(n).cast("double") / _col(total).cast("double") * F.lit(100.0))


def decimal_text(value: Column | str) -> Column:
    """Shortest decimal text with at least one decimal: 28.7, 100.0, 0.0."""
    # A double from 1e7 up would print with an exponent.
    return F.coalesce(_col(value).cast("double").try_cast("decimal(30,1)").cast("string"), _col(value).cast("string"))


def percent_label(share: Column | str) -> Column:
    """'41.7%' for a share of 41.7."""
    return F.concat(decimal_text(share), F.lit("%"))


def item_share_label(item: Column | str, share: Column | str) -> Column:
    """'Public order (14.7%)'; NULL when the item is NULL."""
    return F.concat(_col(item), F.lit(" ("), decimal_text(share), F.lit("%)"))


def coordinate_label(value: Column | str) -> Column:
    """A rounded coordinate padded with five zeros: 52.2 -> '52.200000'; NULL stays NULL."""
    return F.concat(decimal_text(value), F.lit("00000"))
