"""Connected components of a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.session import checkpoint_root


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root) of every linked node but the roots; a root is its component's smallest node.

    ``links`` has two integer columns.  Each round points all neighbours of a
    node at the smallest of them, first the larger ones, then the smaller ones;
    the rounds needed grow with the logarithm of the nodes.  A node's minimum is
    aggregated and joined back, so no task holds all neighbours of one node.
    Rounds are checkpointed, so a lost executor repeats one round at most.
    """
    checkpoint_root(spark)
    a, b = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u > v").distinct().checkpoint()
    seen = None
    while True:
        both = links.union(links.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = small.union(low).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.toDF("node", "root")
        seen = now
