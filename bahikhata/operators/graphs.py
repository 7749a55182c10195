"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node, component`` (its smallest node) for every node of ``edges`` (``a, b``).

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node around it. Each
    step is one aggregation and one join, and the number of rounds grows with
    the logarithm of the longest path.
    """
    links = stored(spark, edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        # ``links`` point from a larger node to a smaller one.
        both = links.union(links.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("low", "node"))
        large = both.filter("other > node").join(least, "node").select(F.col("other").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b")
        links = stored(spark, small.union(low).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
