"""Connected components of a graph of links, by alternating star operations on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswave.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); the component is its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, on its smallest
    neighbour, until nothing changes. Links stay spread over the cluster; each round is written
    to the shared work folder, and only a count and a checksum come to the driver.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    edges, state = materialize(edges, "links"), None
    while True:
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = found
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("top"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("top").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("top"))
        smaller = larger.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("top").alias("b")), F.struct(F.col("b").alias("a"), F.col("top").alias("b")))).alias("e"))
        edges = materialize(smaller.select("e.*").filter("a <> b").distinct(), "links")
