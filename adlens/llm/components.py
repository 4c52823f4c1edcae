"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import cut_lineage


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, root`` for every node of ``links``; the root is the component's smallest node.

    Alternates two steps until nothing changes: every node links its larger neighbours to
    its smallest neighbour, then its smaller neighbours and itself.  Components
    turn into stars in a number of steps that grows with the logarithm of their size.  All
    minima are partial aggregates, so a node with very many links is no hot spot.  Each
    round is checkpointed in the shared folder.
    """
    edges = cut_lineage(_downward(links.select(F.col(a).alias("u"), F.col(b).alias("v"))))
    before = None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = edges.union(edges.select(F.col("v"), F.col("u")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = _downward(both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(_downward(small))
    roots = edges.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("root"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)


def _downward(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node, without loops."""
    return edges.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
