"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.workspace import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    `links` has long columns `a` and `b`, undirected, in any order and repeated at will. Returns
    (`node`, `component`) for every node of a link between two different nodes; other nodes are
    their own component and do not appear.

    Alternating star contraction: each node hands its larger neighbours, then its smaller ones, to
    its smallest neighbour until nothing moves. A step only groups by node and joins back, so no
    component is ever gathered in one task, and long chains fold in logarithmically many steps.
    """
    shared_dir(links.sparkSession)
    edges = (
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct().checkpoint()
    )
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = larger.distinct()
        nearest = large.groupBy("a").agg(F.min("b").alias("m"))
        smaller = large.join(nearest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = smaller.union(nearest).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
