"""Connected components of links between long ids, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hardfit.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """(node, root): each node of the links (a, b) with the smallest node it is connected to.

    Every round ties each node's larger neighbours to its smallest one, then its smaller
    neighbours; the number of rounds grows with the logarithm of the longest path. Nodes without
    links are not returned.
    """
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    links = cut_lineage(links.filter("a != b").select(high, low).distinct())
    while True:
        both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least("high", F.min("low")).alias("root"))
        large = both.filter("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("root").alias("low"))
        large = cut_lineage(large.filter("high != low").distinct())
        least = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(least, "high")
        tied = small.filter("low != root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        new = cut_lineage(tied.union(least.select("high", F.col("root").alias("low"))).distinct())
        if _all_stars(new):
            root = new.select(F.col("high").alias("node"), F.col("low").alias("root"))
            return root.union(new.select(F.col("low").alias("node"), F.col("low").alias("root"))).distinct()
        links = new


def _all_stars(links: DataFrame) -> bool:
    """Whether every ``high`` of distinct links has one ``low``, which is no ``high`` itself."""
    highs = links.select(F.col("high").alias("node"), F.lit(1).alias("ups"), F.lit(0).alias("root"))
    lows = links.select(F.col("low").alias("node"), F.lit(0).alias("ups"), F.lit(1).alias("root"))
    ends = highs.union(lows).groupBy("node").agg(F.sum("ups").alias("ups"), F.max("root").alias("root"))
    return ends.filter("ups + root > 1").agg(F.count("*")).first()[0] == 0
