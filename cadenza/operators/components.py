"""Connected components of a graph given as a table of edges.

Every round moves edges towards the smallest node around them, first from each
node's larger neighbours, then from its smaller ones (the two star operations of
Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).  At the
end each component is a star around its smallest node.  Rounds grow with the
logarithm of the longest path and end only when no edge moves.

The joins are sort-merge joins: a broadcast table per round would stay in the
driver's memory until the whole job ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import cut_lineage


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of an edge; ``component`` is the
    smallest node that a path reaches.  Loops and repeated edges do no harm."""
    ends = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    alone = ends.where("high = low").select(F.col("low").alias("node"))
    links = cut_lineage(ends.where("high != low").distinct())
    before, now = None, _state(links)
    while now != before:
        around = links.union(links.select("low", "high")).groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        moved = (links.join(around.hint("merge"), F.col("low") == F.col("node"))
                 .select("high", F.least("low", "least").alias("low")).distinct())
        smallest = moved.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        both = moved.join(smallest.hint("merge"), F.col("high") == F.col("node"))
        links = cut_lineage(both.select(F.explode(F.array(F.struct("high", F.col("least").alias("low")),
                                                          F.struct(F.col("low").alias("high"), F.col("least").alias("low"))))
                                        .alias("e")).select("e.high", "e.low").where("high != low").distinct())
        before, now = now, _state(links)
    stars = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    centres = links.select("low", "low").union(alone.select("node", "node")).distinct()
    return stars.union(centres.join(stars.select("node"), centres[0] == F.col("node"), "left_anti"))


def _state(links: DataFrame) -> tuple:
    """What changes whenever the set of edges does: its size and a digest."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
