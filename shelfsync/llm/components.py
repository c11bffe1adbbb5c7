"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.llm.joins import spread_join
from shelfsync.session import materialize


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: (node, root), root being its smallest node.

    ``links`` has the 64-bit columns a and b, in any order and with repeats. A large-star step
    links each node's larger neighbours to its smallest one, a small-star step the smaller ones
    and itself; in a number of steps that grows with the logarithm of the longest path, only
    stars around the smallest nodes are left. A step reads and writes at most two rows a link.
    A node without links has no row.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("m"))
                        .where("v != m").distinct())
    seen = None
    while (state := _state(edges)) != seen:
        seen = state
        both = edges.select(F.col("v").alias("u"), F.col("m").alias("v")).union(edges.select(F.col("m"), F.col("v")))
        edges = _star(both, "v > u")
        edges = _star(edges.select(F.col("v").alias("u"), F.col("m").alias("v")), "true")
    return edges.select(F.col("v").alias("node"), F.col("m").alias("root"))


def _star(around: DataFrame, moved: str) -> DataFrame:
    """Link neighbours v of u for which ``moved`` holds to the smallest of u and its neighbours.

    u itself is linked to it too, which a large-star step does from the smallest node's side.
    """
    smallest = materialize(around.groupBy("u").agg(F.least("u", F.min("v")).alias("m"), F.count("*").alias("links")))
    linked = spread_join(around.where(moved), smallest, ["u"], "links", ["v"]).select("v", "m")
    own = smallest.select(F.col("u").alias("v"), "m")
    return materialize(linked.union(own).where("v != m").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("v", "m"))).first())
