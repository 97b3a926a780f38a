"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.llm.storage import discard, store


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return (
        both.where("b > a").join(least, "a")
        .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``links`` (columns ``a``, ``b``).

    The component is the smallest node reachable.  Large-star and small-star
    steps alternate until the edges stop changing, which leaves one star per
    component.  A node's neighbours are never gathered: each step is a
    pre-aggregated minimum joined back to the edges, so a star around a very
    common node can be split.  Self-links and repeated links are allowed;
    links with a NULL end are ignored.
    """
    spark = links.sparkSession
    edges = store(links.where("a <> b").select("a", "b").distinct(), "edges")
    before = None
    while True:
        after = edges.rows.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if after == before or after[0] == 0:
            break
        before = after
        step = store(_small_star(_large_star(edges.rows)), "edges")
        discard(spark, edges)
        edges = step
    roots = edges.rows.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.rows.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
