"""Tail of the standard normal distribution, from built-in functions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: From here on the continued fraction converges quickly; nearer to 0 the power series does.
_FAR = 3.0
_TERMS = 80


def normal_tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds ``z``, to about 14 digits, also far out; NULL stays NULL."""
    x = F.abs(z)
    density = F.exp(-x * x / 2) / math.sqrt(2 * math.pi)
    # The area from 0 to x is density * (x + x^3/3 + x^5/(3*5) + ...).
    terms = F.aggregate(
        F.sequence(F.lit(1), F.lit(_TERMS)), F.struct(x.alias("term"), x.alias("sum")),
        lambda s, k: F.struct(
            (s["term"] * x * x / (2 * k + 1)).alias("term"), (s["sum"] + s["term"] * x * x / (2 * k + 1)).alias("sum")))
    # Beyond x it is density / (x + 1/(x + 2/(x + 3/(x + ...)))), worked out from the inside.
    fraction = F.aggregate(F.sequence(F.lit(_TERMS), F.lit(1)), x, lambda inner, k: x + k / inner)
    upper = F.when(x < _FAR, 0.5 - density * terms["sum"]).otherwise(density / fraction)
    return F.when(z < 0, 1 - upper).otherwise(upper)
