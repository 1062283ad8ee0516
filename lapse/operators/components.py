"""Connected components of an undirected graph, as alternating star contractions.

Each round relinks every node's larger neighbours, then its smaller ones, to
the least node among them. Long chains shrink geometrically, so the number of
rounds grows with the logarithm of their length. A node with very many links
never gathers them in one task: its least neighbour is a partial aggregate,
and the join that spreads it is one adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour greater than a node to the least node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b").where("a < b")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("m"))
    moved = edges.join(least, "b").select(F.col("m").alias("a"), F.col("a").alias("b")).where("a < b")
    return moved.unionByName(least.select(F.col("m").alias("a"), "b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, label): the least node of each connected component of the links (a, b).

    Links may repeat, stand in either order, or join a node to itself; a node
    that has only a link to itself, or a null end, is left out.
    """
    links = edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links, last = links.distinct().checkpoint(), None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == last or not seen[0]:
            return links.select(F.col("b").alias("node"), F.col("a").alias("label")).unionByName(
                links.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct()
            )
        last, links = seen, _small_star(_large_star(links)).checkpoint()
