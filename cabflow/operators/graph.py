"""Connected components of an undirected graph held as an edge DataFrame.

Alternating star steps: a large-star step hangs every node's larger neighbours
under its smallest neighbour, a small-star step does the same with the smaller
ones. Both keep the components as they are, and repeating them turns each
component into one star around its smallest id. Paths shorten by a factor every
round, so even a long chain settles in a few rounds, and the loop runs until a
round changes nothing. Each step is an aggregate joined back to the edges: a
node with very many neighbours is combined before the shuffle, and its join key
can be split by adaptive execution. Every round's edges are written to the
shared folder, so lineage never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cabflow.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours now point to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("_m")).select("src", F.least("src", "_m").alias("_m"))
    return (both.where(F.col("dst") > F.col("src")).join(least, on="src")
            .select(F.col("dst").alias("src"), F.col("_m").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours now point to the smallest of them; edges run from larger to smaller."""
    least = edges.groupBy("src").agg(F.min("dst").alias("_m"))
    moved = (edges.join(least, on="src").where(F.col("dst") != F.col("_m"))
             .select(F.col("dst").alias("src"), F.col("_m").alias("dst")))
    return moved.unionByName(least.select("src", F.col("_m").alias("dst"))).distinct()


def _stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges as a stored copy, and their number and checksum, equal for equal edge sets."""
    seen = Observation()
    copy = materialize(edges.observe(seen, F.count(F.lit(1)).alias("n"),
                                     F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")).alias("sum")), "graph_edges")
    return copy, (seen.get["n"], seen.get["sum"])


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges(src, dst)`` (undirected) to ``(node, component)``; component = smallest node id.

    Edges with a NULL end are ignored; a node whose only edge leads to itself is its own component.
    """
    edges = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    edges = materialize(edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                        .distinct(), "graph_edges")
    loops = edges.where(F.col("src") == F.col("dst"))
    stars, before, after = edges.where(F.col("src") != F.col("dst")), None, ()
    while before != after:
        hung = materialize(_large_star(stars), "graph_edges")
        before = after
        stars, after = _stored(_small_star(hung))
    centres = stars.select("dst").unionByName(loops.select("dst").join(stars, loops["dst"] == stars["src"], "left_anti"))
    return (stars.select(F.col("src").alias("node"), F.col("dst").alias("component"))
            .unionByName(centres.distinct().select(F.col("dst").alias("node"), F.col("dst").alias("component"))))


def bipartite_groups(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Components of a two-kind graph given as ``(left, right)`` pairs.

    Returns one row per node: ``kind`` ('left' or 'right'), ``id``,
    ``component`` and, per component, the smallest id of each kind and the
    number of nodes of each kind.
    """
    edges = (pairs.where(F.col(left).isNotNull() & F.col(right).isNotNull())
             .select(F.concat(F.lit("L:"), F.col(left)).alias("src"),
                     F.concat(F.lit("R:"), F.col(right)).alias("dst")).distinct())
    comp = connected_components(edges)
    nodes = comp.select(F.when(F.col("node").startswith("L:"), "left").otherwise("right").alias("kind"),
                        F.expr("substring(node, 3)").alias("id"), "component")
    stats = nodes.groupBy("component").agg(
        F.min(F.when(F.col("kind") == "left", F.col("id"))).alias("min_left"),
        F.min(F.when(F.col("kind") == "right", F.col("id"))).alias("min_right"),
        F.count(F.when(F.col("kind") == "left", 1)).alias("n_left"),
        F.count(F.when(F.col("kind") == "right", 1)).alias("n_right"))
    return nodes.join(stats, on="component")
