"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regilake.operators.totals import with_group_totals
from regilake.sources.storage import written


def _checksum(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of an edge between two different nodes.

    A component is named by its smallest node.  Each round hangs the larger
    neighbours of every node, and then the smaller ones, on the smallest of
    them, until each component is a star around its smallest node.  The number
    of rounds grows with the logarithm of a component's diameter.  Every round
    is written to the shared checkpoint folder, and nodes with very many
    neighbours are spread over several tasks.
    """
    pairs = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    stars = written(pairs.filter(F.col(a) != F.col(b)).distinct(), "components")
    seen = _checksum(stars)
    while seen[0]:
        sides = stars.select(F.col("high").alias("node"), F.col("low").alias("near")).union(
            stars.select("low", "high")
        )
        least = {"least": ("min", F.col("near"))}
        hung = with_group_totals(sides, ["node"], least, spread_by="near").filter("near > node").select(
            F.col("near").alias("node"), F.least("node", "least").alias("near")
        ).distinct()
        # A node's smaller neighbours meet at the smallest; the node itself joins them there.
        met = with_group_totals(hung, ["node"], least, spread_by="near")
        ends = F.explode(F.array("node", "near")).alias("high")
        stars = written(
            met.select(ends, F.col("least").alias("low")).filter("high != low").distinct(), "components"
        )
        before, seen = seen, _checksum(stars)
        if seen == before:
            break
    centres = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(centres)
