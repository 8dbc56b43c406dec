"""Connected components of a link table, by alternating star contractions (Kiveris and others, 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.session import cut_lineage


def _to_smallest(links: DataFrame) -> DataFrame:
    """Every `b` linked to the smallest node around its `a`, `a` itself included."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least"))
    smallest = smallest.select("a", F.least("a", "least").alias("least"))
    return links.join(smallest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component` (its smallest reachable node) for every node of `links` (`a`, `b`) that isn't its own component.

    Every round hangs each node's neighbours on the smallest node around it, first
    the larger neighbours, then the smaller ones.  The links stay as many or become
    fewer, and a long chain shortens by a constant factor.  Joins are plain
    inner joins on the node, which Spark can split where one node has very many
    links.
    """
    links = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _to_smallest(large).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = cut_lineage(small.where("a != b").distinct())
        # Done when all links lead from a node to the centre of its star.
        if not links.join(links.select(F.col("a").alias("b")), "b", "left_semi").limit(1).count():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
