"""Connected components of a link table by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitrends.llm.batches import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node but the roots; the root is a component's smallest node.

    ``links`` has two columns of one type, in any direction.  Each round hooks
    the larger neighbours of every node to its smallest neighbour, then the
    smaller ones; the number of rounds grows with the logarithm of the longest
    chain.  Minima are pre-aggregated before each shuffle, so a node with many
    links doesn't gather them in one task.
    """
    a, b = links.columns
    edges = stored(_oriented(links.select(F.col(a).alias("node"), F.col(b).alias("root"))))
    while not _are_stars(edges):
        both = edges.union(edges.select(F.col("root"), F.col("node")))
        edges = _oriented(_hooked(both).where("root > node")
                          .select(F.col("root").alias("node"), F.col("least").alias("root")))
        hooked = _hooked(edges)
        edges = stored(_oriented(
            hooked.select("node", F.col("least").alias("root"))
            .union(hooked.select(F.col("root"), F.col("least")))))
    return edges


def _oriented(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")) \
        .where("node > root").distinct()


def _hooked(edges: DataFrame) -> DataFrame:
    """Each edge with the smallest of its first node and that node's neighbours."""
    least = edges.groupBy("node").agg(F.min("root").alias("least")) \
        .select("node", F.least("node", "least").alias("least"))
    return edges.join(least, "node")


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one root and no root hangs below another."""
    roots = edges.select(F.col("root").alias("node")).distinct()
    chained = edges.join(roots, "node", "left_semi").limit(1)
    forked = edges.groupBy("node").count().where("count > 1").select("node").limit(1)
    return chained.select("node").union(forked).isEmpty()
