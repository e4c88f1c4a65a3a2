"""Connected components of a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.session import checkpointed

#: Links that a task starts a round with; few links need few tasks and leave few files.
LINKS_PER_TASK = 500_000


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest of its neighbourhood."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them; ``a > b`` in every edge."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return (edges.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b"))).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node (columns ``a``, ``b``) to the smallest node of its component.

    Returns ``node`` and ``root``; the smallest node itself is included. The
    links are rewritten until each component is a star around its smallest
    node, which takes few rounds whatever the components' shape.
    """
    edges = checkpointed(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    before, now = None, edges.agg(*state).first()
    while now != before:
        edges = edges.coalesce(1 + now[0] // LINKS_PER_TASK)
        edges = checkpointed(_small_star(_large_star(edges)))
        before, now = now, edges.agg(*state).first()
    return edges.toDF("node", "root").union(edges.select("b", "b").distinct())
