"""Fixed-size summaries: count-min sketches, Misra-Gries heavy hitters, distinct counts
and score quantiles.

Each summary is built with distributed aggregations; only the summary itself, whose size
is set by its parameters and not by the data, is ever combined in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Count-min sketch shape: 5 rows of 16384 counters. Each estimate exceeds the exact count
# by at most e/16384 (about 0.017%) of the total with probability 1 - e^-5 per row set.
CMS_WIDTH = 1 << 14
CMS_DEPTH = 5

# Misra-Gries capacity: estimates fall short of exact counts by at most total/(k+1).
HEAVY_HITTER_CAPACITY = 1000


def _cells(key: str, width: int, depth: int):
    return F.explode(
        F.array(*[F.struct(F.lit(i).alias("row"), F.pmod(F.xxhash64(F.lit(i), F.col(key)), F.lit(width)).alias("cell")) for i in range(depth)])
    )


def count_min_sketch(items: DataFrame, key: str, width: int = CMS_WIDTH, depth: int = CMS_DEPTH) -> DataFrame:
    """Counters ``(row, cell, count)`` of a count-min sketch of ``key`` over ``items``.

    One partial aggregation per task, then at most ``width * depth`` rows are shuffled.
    """
    return items.select(_cells(key, width, depth).alias("c")).groupBy("c.row", "c.cell").agg(
        F.count(F.lit(1)).alias("count")
    )


def count_min_estimates(sketch: DataFrame, keys: DataFrame, key: str, width: int = CMS_WIDTH, depth: int = CMS_DEPTH) -> DataFrame:
    """Estimate for each key: the smallest of its ``depth`` counters; never below the exact count.

    The sketch has at most ``width * depth`` rows whatever the data size, so it is
    broadcast to the keys.
    """
    probes = keys.select(key, _cells(key, width, depth).alias("c")).select(key, "c.row", "c.cell")
    return (
        probes.join(F.broadcast(sketch), ["row", "cell"])
        .groupBy(key)
        .agg(F.min("count").alias("count_estimate"))
    )


def misra_gries_prune(counts: DataFrame, capacity: int = HEAVY_HITTER_CAPACITY) -> DataFrame:
    """Reduce ``(tag, count)`` to at most ``capacity`` entries, Misra-Gries style.

    The ``capacity + 1``-th largest count is subtracted from every entry and entries at
    or below it are dropped. Summaries merged by adding counts and pruning again stay
    within total/(capacity + 1) of the exact counts.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("tag").asc()).limit(capacity + 1)
    found = top.agg(F.count(F.lit(1)).alias("n"), F.min("count").alias("least")).first()
    cut = found["least"] if found["n"] > capacity else 0
    return counts.where(F.col("count") > cut).select("tag", (F.col("count") - cut).alias("count"))


def merge_heavy_hitters(summary: DataFrame, batch_counts: DataFrame, capacity: int = HEAVY_HITTER_CAPACITY) -> DataFrame:
    """Add a batch's exact counts to a summary and prune back to ``capacity``."""
    both = summary.unionByName(misra_gries_prune(batch_counts, capacity))
    return misra_gries_prune(both.groupBy("tag").agg(F.sum("count").cast("bigint").alias("count")), capacity)


def distinct_estimates(rows: DataFrame, group: str, item: str, lg_registers: int = 14) -> DataFrame:
    """Distinct ``item`` per ``group``, estimated by one HyperLogLog sketch per group.

    Each task folds its rows into a sketch per group before the shuffle. A sketch starts as
    a list of hashes, which keeps small groups almost exact, and turns into
    ``2 ** lg_registers`` registers as it fills; 5% is then over five standard deviations.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(item, lg_registers))
    return rows.groupBy(group).agg(sketch.alias("estimate"))


def weighted_quantiles(hist: DataFrame, group: str, value: str, weight: str, probs: dict[str, float]) -> DataFrame:
    """Per ``group``: the smallest ``value`` whose cumulative weight reaches each fraction.

    ``hist`` holds one row per (group, value) with its weight, so a window per group
    spans the distinct values of that group, never its raw rows.
    """
    order = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = hist.withColumn("_cum", F.sum(weight).over(order)).withColumn(
        "_total", F.sum(weight).over(Window.partitionBy(group))
    )
    picks = [F.min(F.when(F.col("_cum") >= F.col("_total") * p, F.col(value))).alias(name) for name, p in probs.items()]
    return h.groupBy(group).agg(F.max("_total").cast("bigint").alias("answers"), *picks)


__all__ = [
    "count_min_estimates",
    "count_min_sketch",
    "distinct_estimates",
    "merge_heavy_hitters",
    "misra_gries_prune",
    "weighted_quantiles",
]
