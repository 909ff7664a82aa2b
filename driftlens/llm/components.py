"""Connected components of a graph that is far larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftlens.sources.scratch import materialize


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``edges(a, b)``; the component is its smallest node.

    Distributed union-find: every node points to its smallest neighbour, pointers are
    followed to their roots, and the edges are rewritten between roots until none is
    left.  Each table is written to the shared folder, so a lost executor repeats one
    step only, and a node with very many neighbours is one key that the joins can split.
    Null ends and loops are ignored; repeated edges count once.
    """
    pair = lambda x, y: [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]
    live = materialize(edges.where("a <> b").select(*pair("a", "b")).distinct())
    labels = None
    while labels is None or not live.isEmpty():
        roots = _roots(live)
        if labels is None:
            labels = roots
        else:
            labels = materialize(
                labels.join(roots.toDF("component", "root"), "component", "left")
                .select("node", F.coalesce("root", "component").alias("component")))
        live = materialize(
            live.join(roots.toDF("a", "x"), "a").join(roots.toDF("b", "y"), "b")
            .where("x <> y").select(*pair("x", "y")).distinct())
    return labels


def _roots(live: DataFrame) -> DataFrame:
    """Each node's root when every node points to its smallest neighbour or itself."""
    ends = live.union(live.select("b", "a"))
    roots = materialize(ends.groupBy(F.col("a").alias("node"))
                        .agg(F.min(F.least("a", "b")).alias("component")))
    while True:
        onward = materialize(roots.join(roots.toDF("component", "next"), "component")
                             .select("node", "component", "next"))
        roots = onward.select("node", F.col("next").alias("component"))
        if onward.where("component <> next").isEmpty():
            return roots
