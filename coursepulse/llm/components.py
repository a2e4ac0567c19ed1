"""Connected components of links between documents, without a driver-side union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.session import checkpoint_root


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(id, component) of every id in a link; the component is the smallest id reachable.

    Alternates two steps until nothing changes: every vertex hands its larger
    neighbours, then its smaller ones, to the smallest vertex it knows. Each pass
    is a few joins and minima, so a vertex with very many links spreads over tasks.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("v")).agg(F.min("b").alias("m")).withColumn("m", F.least("v", "m"))
        large = both.where("b > a").join(least, F.col("a") == F.col("v")).select(
            F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy(F.col("a").alias("v")).agg(F.min("b").alias("m"))
        small = large.join(least, F.col("a") == F.col("v"))
        edges = small.select("a", F.col("m").alias("b")).union(
            small.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
