"""Pick one row per key by a fixed precedence, and merge the two feeds.

A full merge keeps the first row per key with ``row_number() == 1`` over a
window partitioned by the key. Spark plans that as a partial group limit
before the shuffle, so a key holding a large share of the rows reaches the
shuffle as one row per input partition, and both feeds come out partitioned
by crime_id, so joining them needs no further shuffle.

Incremental merges use ``max(struct(...))`` instead: struct ordering compares
field by field with NULL smallest, so the maximum is the same "first by every
field descending, NULLs last" row, and because ``max`` is associative a
stored winner merged with new rows equals the winner over all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """One row per non-NULL ``key``: the first when ordered by ``order`` descending, NULLs last.

    ``carry`` columns ride along; they also break any tie left by ``order``,
    so the result never depends on input order.
    """
    cols = [*order, *[c for c in carry if c not in order]]
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in cols])
    first = df.where(F.col(key).isNotNull()).withColumn("_rank", F.row_number().over(w))
    return first.where(F.col("_rank") == 1).select(key, *cols)


# Precedence of street rows for one crime id, and of outcome rows.
STREET_ORDER = ["month", "districtName", "crime_type", "last_outcome", "latitude", "longitude"]
OUTCOME_ORDER = ["month", "outcome_type"]


def _null_struct(fields: Sequence[tuple[str, str]]) -> Column:
    ddl = ", ".join(f"{n}: {t}" for n, t in fields)
    return F.lit(None).cast(f"struct<{ddl}>")


_STREET_FIELDS = [
    ("month", "date"), ("districtName", "string"), ("crime_type", "string"),
    ("last_outcome", "string"), ("latitude", "double"), ("longitude", "double"),
]
_OUTCOME_FIELDS = [("month", "date"), ("outcome_type", "string")]


STREET_STATE = "struct<" + ", ".join(f"{n}: {t}" for n, t in _STREET_FIELDS) + ">"
OUTCOME_STATE = "struct<" + ", ".join(f"{n}: {t}" for n, t in _OUTCOME_FIELDS) + ">"


def feed_entries(
    street: DataFrame | None, outcomes: DataFrame | None, carry: Sequence[str] = ()
) -> DataFrame:
    """Both feeds as (crime_id, s, o) rows: a street row fills ``s``, an outcome row ``o``.

    ``carry`` columns of the feeds are kept as they are.
    """
    parts = []
    if street is not None:
        parts.append(street.select(
            "crime_id",
            F.struct(*[F.col(n) for n, _ in _STREET_FIELDS]).alias("s"),
            _null_struct(_OUTCOME_FIELDS).alias("o"),
            *carry,
        ))
    if outcomes is not None:
        parts.append(outcomes.select(
            "crime_id",
            _null_struct(_STREET_FIELDS).alias("s"),
            F.struct(*[F.col(n) for n, _ in _OUTCOME_FIELDS]).alias("o"),
            *carry,
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("crime_id").isNotNull())


def merge_state(entries: DataFrame) -> DataFrame:
    """(crime_id, s, o): the winning street row and outcome row of every crime id.

    ``max`` is associative, so merging an earlier state with new entries
    gives the same state as merging all entries at once; this is what makes
    incremental and streamed updates exact.
    """
    return entries.groupBy("crime_id").agg(F.max("s").alias("s"), F.max("o").alias("o"))


def stored_entries(stored: DataFrame) -> DataFrame:
    """The merge entries (crime_id, s, o) behind rows of a stored table."""
    return stored.select(
        F.col("crimeId").alias("crime_id"), F.col("_street").alias("s"), F.col("_outcome").alias("o"))


# District value under which a stored table keeps outcome state of ids that
# have no street row yet. No real district name contains '/', because names
# come from the last part of a file path.
PENDING_DISTRICT = "/pending"


def merged_values(street: Column, outcome: Column) -> list[Column]:
    """A crime's merged columns but its id, from its winning street row and outcome row."""
    return [
        street["districtName"].alias("districtName"),
        street["latitude"].alias("latitude"),
        street["longitude"].alias("longitude"),
        street["crime_type"].alias("crimeType"),
        F.when(outcome.isNotNull(), outcome["outcome_type"]).otherwise(street["last_outcome"]).alias("lastOutcome"),
    ]


def state_to_table(
    state: DataFrame, with_outcome_flag: bool = False, keep_state: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """The merged table's six columns from a merge state.

    Ids without a street row drop out, unless ``keep_state``: then they are
    kept with districtName PENDING_DISTRICT, so a street row arriving later
    still meets the outcome rows that came before it. ``carry`` columns of the
    state are kept as they are.
    """
    flag = [F.col("o").isNotNull().alias("hasOutcome")] if with_outcome_flag else []
    kept = [F.col("s").alias("_street"), F.col("o").alias("_outcome")] if keep_state else []
    rows = state if keep_state else state.where(F.col("s").isNotNull())
    district, *values = merged_values(F.col("s"), F.col("o"))
    return rows.select(
        F.col("crime_id").alias("crimeId"),
        F.when(F.col("s").isNull(), F.lit(PENDING_DISTRICT)).otherwise(district).alias("districtName"),
        *values,
        *flag,
        *kept,
        *carry,
    )


def merge_feeds(street: DataFrame, outcomes: DataFrame, with_outcome_flag: bool = False,
                keep_state: bool = False) -> DataFrame:
    """The merged crime table from typed street and outcome rows.

    ``street`` needs crime_id, month, districtName, crime_type, last_outcome,
    latitude, longitude; ``outcomes`` needs crime_id, month, outcome_type.
    One row per distinct non-NULL street crime_id. Its street values come from
    the street row that ranks first by STREET_ORDER; ``lastOutcome`` is the
    outcome_type of the outcome row that ranks first by OUTCOME_ORDER, even a
    NULL one, or the street last_outcome when no outcome row names the id.
    Outcome ids without a street row add nothing.

    Each feed is shuffled once by crime_id and reduced to its first row per
    id; the two results share that partitioning, so their join adds no
    shuffle. ``with_outcome_flag`` adds ``hasOutcome``,
    true when some outcome row names the crime; ``keep_state`` adds the
    winning rows as ``_street`` and ``_outcome`` for later incremental merges.
    """
    s = latest_per_key(street, "crime_id", [n for n, _ in _STREET_FIELDS]).select(
        "crime_id", F.struct(*[F.col(n) for n, _ in _STREET_FIELDS]).alias("s"))
    o = latest_per_key(outcomes, "crime_id", [n for n, _ in _OUTCOME_FIELDS]).select(
        "crime_id", F.struct(*[F.col(n) for n, _ in _OUTCOME_FIELDS]).alias("o"))
    # Kept state also needs outcome-only ids (they wait for a street row).
    state = s.join(o, "crime_id", "full" if keep_state else "left")
    return state_to_table(state, with_outcome_flag, keep_state)
