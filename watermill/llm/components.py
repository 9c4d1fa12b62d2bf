"""Connected components of links between many items, as Spark joins over the links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watermill.settings import materialize


def components(links: DataFrame, source: str = "a", target: str = "b") -> DataFrame:
    """``item`` and ``root``, the smallest item that it reaches, for every item that has a link.

    Links are undirected; repeated ones and links of an item to itself are harmless.  Each round
    ties all larger neighbours of an item to its smallest one, then all smaller neighbours
    likewise, until only stars are left: the number of rounds grows with the logarithm of the
    longest path.  Items with many links are only ever reduced by partial sums and joins that
    Spark can split, and every round is written to the checkpoint folder.
    """
    low, high = F.least(source, target).alias("low"), F.greatest(source, target).alias("high")
    stars = materialize(links.select(low, high).where("low < high").distinct())
    items = stars.select(F.col("low").alias("item")).union(stars.select("high")).distinct()
    before, now = None, state(stars)
    while now != before:
        both = stars.union(stars.select("high", "low")).toDF("item", "near")
        smallest = both.groupBy("item").agg(F.least(F.min("near"), "item").alias("low"))
        larger = both.where("near > item").join(smallest, "item").select("low", F.col("near").alias("high"))
        up = larger.distinct().select(F.col("high").alias("item"), F.col("low").alias("near"))
        smallest = up.groupBy("item").agg(F.min("near").alias("low"))
        smaller = up.join(smallest, "item").select("low", F.col("near").alias("high")).where("low < high")
        stars = materialize(smaller.union(smallest.select("low", F.col("item").alias("high"))).distinct())
        before, now = now, state(stars)
    roots = stars.select(F.col("high").alias("item"), F.col("low").alias("root"))
    return items.join(roots, "item", "left").select("item", F.coalesce("root", "item").alias("root"))


def state(links: DataFrame) -> tuple:
    """A checksum of the links that tells whether a round changed any."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first())
