"""Connected components of a graph stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtables.operators.ordering import split_key
from webtables.session import table_path, write_table


def _with_least(rows: DataFrame, least: DataFrame) -> DataFrame:
    """`rows` (src, dst) led to the least node of their `src`, as edges of that node; hubs are split over tasks."""
    key = split_key(F.col("src")).alias("key")
    return rows.select("dst", key).join(least.select("low", key), "key").select(F.col("dst").alias("src"), F.col("low").alias("dst"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
    return _with_least(both.where("dst > src"), least)


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    least = down.groupBy("src").agg(F.min("dst").alias("low"))
    return _with_least(down, least).unionByName(least.select("src", F.col("low").alias("dst")))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge, leading to a node that has none itself."""
    ends = edges.selectExpr("src AS node", "1 AS leaves").union(edges.selectExpr("dst", "0"))
    nodes = ends.groupBy("node").agg(F.sum("leaves").alias("leaves"), F.min("leaves").alias("least"))
    return nodes.where("leaves > 1 OR (leaves = 1 AND least = 0)").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """Label every node of `edges` (src, dst: numbers or texts) with the smallest node it can reach.

    Returns (node, root) for nodes other than the roots. Each round replaces
    neighbours by nearer ones with joins and minima, never with lists of
    neighbours, and is stored before the next. The number of rounds grows with
    the logarithm of the longest path. Self-links, nulls and repeated edges are
    allowed; an empty table gives an empty table.
    """
    path = lambda: table_path(edges.sparkSession, "component_edges")
    while True:
        nearer = _small_star(_large_star(edges.where("src <> dst"))).where("src <> dst").distinct()
        edges = write_table(nearer, path())
        if _are_stars(edges):
            return edges.select(F.col("src").alias("node"), F.col("dst").alias("root"))
