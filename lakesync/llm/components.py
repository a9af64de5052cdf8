"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.sources import fs


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: columns ``node`` and ``root``.

    ``edges`` has two columns of node ids. Alternates two rewiring steps that
    keep the components: link each larger neighbour to the smallest one, then
    link each node's smaller neighbours to the smallest of them. The number of
    steps grows with the logarithm of the longest path. Minima are combined
    before the shuffle and joined back, so a node with very many links is never
    gathered into one task. Nodes without edges, and the smallest node of a
    component, have no row.
    """
    fs.work_root(edges.sparkSession)
    a, b = edges.columns
    links = _downward(edges.select(F.col(a).alias("u"), F.col(b).alias("v")))
    links = links.checkpoint()
    before = _digest(links)
    while before[0]:
        links = _small_star(_large_star(links)).checkpoint()
        now = _digest(links)
        if now == before:
            break
        before = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _downward(links: DataFrame) -> DataFrame:
    return links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return _downward(both.where("v > u").join(low, "u").select("v", "m").toDF("u", "v"))


def _small_star(links: DataFrame) -> DataFrame:
    low = links.groupBy("u").agg(F.min("v").alias("m"))
    return _downward(links.join(low, "u").select("v", "m").toDF("u", "v").union(low.toDF("u", "v")))


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first())
