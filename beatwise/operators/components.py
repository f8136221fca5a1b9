"""Connected components of an undirected graph held as DataFrames.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). Large-star links every neighbour
larger than a vertex to the smallest vertex of its neighbourhood; small-star
links a vertex and its smaller neighbours to the smallest of them. Both keep
connectivity and shrink the graph towards one star per component, centred on
its smallest vertex, in a number of rounds that grows with the logarithm of
the graph size rather than its diameter. Each step is a group-by and a join
on the current edge list, which is written out (lineage cut) every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.operators.lineage import cut_lineage


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _pairs(df: DataFrame) -> DataFrame:
    """Unordered pairs (a < b) from (x, y) rows, self-pairs and repeats dropped."""
    return df.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).where(
        F.col("a") != F.col("b")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    s = _both_ways(e)
    low = s.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return _pairs(s.where(F.col("v") > F.col("u")).join(low, "u").select(
        F.col("v").alias("x"), F.col("m").alias("y")))


def _small_star(e: DataFrame) -> DataFrame:
    smaller = _both_ways(e).where(F.col("v") < F.col("u"))
    low = smaller.groupBy("u").agg(F.min("v").alias("m"))
    moved = smaller.join(low, "u").select(F.col("v").alias("x"), F.col("m").alias("y"))
    return _pairs(moved.unionByName(low.select(F.col("u").alias("x"), F.col("m").alias("y"))))


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(id, component): ``component`` is the smallest ``id`` connected to ``id``.

    ``vertices`` has a column ``id`` (any orderable type, unique); ``edges``
    has ``src`` and ``dst`` of that type. Edges are taken both ways; edges to
    unknown vertices are ignored.
    """
    ids = vertices.select("id")
    known = edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi").join(
        ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
    e = cut_lineage(_pairs(known.select(F.col("src").alias("x"), F.col("dst").alias("y"))))
    size = e.count()
    for _ in range(max_rounds):
        nxt = cut_lineage(_small_star(_large_star(e)))
        # A fixed point: the round changed no edge. Edges are distinct, so equal counts and no new edge suffice.
        before, size = size, nxt.count()
        if size == before and not nxt.join(e, ["a", "b"], "left_anti").take(1):
            break
        e = nxt
    else:
        raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
    # Every component is now a star around its smallest vertex.
    centre = _both_ways(e).groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("component"))
    return ids.join(centre.withColumnRenamed("u", "id"), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"))
