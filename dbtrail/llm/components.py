"""Connected components of a graph that no single machine has to hold.

Each round rewrites the edges so that every node points at the smallest node
it has heard of: first the larger neighbours of a node, then the smaller ones
(the alternating large-star and small-star steps of Kiveris et al., 2014).
The number of edges never grows, and a few rounds leave one star per
component.  Minima are partial aggregates and the joins can be split, so a
node with a third of all edges does not end in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbtrail.llm.common import stored


def _smallest(edges: DataFrame) -> DataFrame:
    """Per ``u`` the smallest of its neighbours ``v`` and itself, beside each edge."""
    low = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(low, "u")


def _round(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = _smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    near = _smallest(large)
    small = near.filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return small.unionByName(near.select("u", F.col("m").alias("v"))).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) of every node that an edge joins to another one.

    ``component`` is the smallest node of the component.  Edges may repeat and
    point either way; edges with a NULL end or from a node to itself are
    ignored.
    """
    edges = stored(
        edges.select(F.greatest(a, b).cast("long").alias("u"), F.least(a, b).cast("long").alias("v"))
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
        .distinct(),
        "edges",
    )
    before = _state(edges)
    while before[0]:
        edges = stored(_round(edges), "edges")
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
