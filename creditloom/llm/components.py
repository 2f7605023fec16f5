"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .workspace import stored


def _to_minimum(edges: DataFrame) -> DataFrame:
    """Tie every neighbour above a node to the smallest node next to it."""
    both = edges.union(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    least = both.groupBy("hi").agg(F.min("lo").alias("m"))
    return both.join(least, "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.least("m", "hi").alias("lo"))


def _to_parent(edges: DataFrame) -> DataFrame:
    """Tie every node and its other neighbours below it to its smallest one."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    return (edges.join(least, "hi").select(F.when(F.col("lo") > F.col("m"), F.col("lo")).otherwise(F.col("hi")).alias("hi"), F.col("m").alias("lo"))
            .union(least.select("hi", F.col("m").alias("lo"))).distinct())


def _done(edges: DataFrame) -> bool:
    """Whether every node is a root or has one parent, which is a root."""
    ends = edges.select(F.col("hi").alias("node"), F.lit(2).alias("n")).union(edges.select("lo", F.lit(0)))
    ends = ends.groupBy("node").agg(F.sum("n").alias("n"), F.min("n").alias("least"))
    return ends.where("n > 2 or (n = 2 and least = 0)").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected edges (a, b), root being
    the smallest node that it reaches. Nulls and loops are left out.

    Alternates two kinds of star contraction until all edges lead to roots. Each
    step moves a number of rows in proportion to the edges, whatever the sizes
    of the components, and writes its edges to the shared folder.
    """
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                 .distinct(), "edges")
    while not _done(now):
        now = stored(_to_parent(_to_minimum(now)), "edges")
    return with_roots(now.select(F.col("hi").alias("a"), F.col("lo").alias("b")))


def with_roots(stars: DataFrame) -> DataFrame:
    """(node, root) of edges (a, b) that all lead to a root, roots included."""
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(stars.select("b", "b").distinct())
