"""Connected components of links between 64-bit keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``(key, root)`` for every key in ``links(a, b)``: root is the least key reachable.

    Each round links all neighbours of a key, and the key itself, to the least of them,
    and then does the same towards smaller neighbours only. Both steps keep the
    components and shorten paths, so that chains of any length end as stars after a
    number of rounds that grows with the logarithm of the chain. Rounds are written as
    checkpoints: lineage stays short and lost executors cost no finished round.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    digest = None
    while True:
        both = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        both = both.select("e.a", "e.b")
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low.select(F.col("a").alias("_a"), "low"), F.col("a") == F.col("_a"))
        large = large.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least.select(F.col("a").alias("_a"), "low"), F.col("a") == F.col("_a"))
        small = small.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        following = small.select("e.a", "e.b").where("a != b").distinct().checkpoint()
        before, after = digest, following.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        edges, digest = following, after
        if before == after:
            return edges.select(F.col("a").alias("key"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("key"), F.col("b").alias("root")).distinct()
            )
