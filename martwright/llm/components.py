"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.workspace import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as rows ``(node, component)``.

    ``links`` has two columns of node ids; direction, repeats and links of a
    node to itself don't matter. Nodes without links to others are not returned.

    Each pass hangs every node's neighbours onto the smallest of them, first
    the larger neighbours, then the smaller ones, until each component is a
    star around its smallest node. The number of passes grows with the
    logarithm of the size of the components. Minima are aggregated before the
    shuffle and stored before they meet the links again, so that Spark can
    split the links of a node that has very many. Every pass is a stored table.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    edges, before = stored(edges, "links"), None
    while (now := _checksum(edges)) != before:
        before = now
        edges = stored(_hang_smaller(stored(_hang_larger(edges), "links")), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).head())


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = stored(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "least-neighbours")
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    least = stored(edges.groupBy("u").agg(F.min("v").alias("m")), "least-neighbours")
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
