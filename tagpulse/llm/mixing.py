"""Mixing sources to target weights by subset-sum budget fitting.

Each source gets a budget in words. It takes whole passes over the source first; the rest
of the budget is fitted over the exact histogram of document lengths. Long lengths are
dealt out in proportion and a bounded knapsack fits what then remains to the word. Only
counts per length are planned; documents are then picked by seeded order within a length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.session import checkpoint_root

#: Words of each source's budget that are left to the exact knapsack.
KNAPSACK_WORDS = 4096
#: Buckets by seeded hash within one length, so that no length has to be ordered as a whole.
BUCKETS = 1024


def word_count(text: Column) -> Column:
    """Words that end at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def knapsack(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many items of each size to take so that their sum comes nearest to ``budget``.

    Bounded subset sum over bit sets: bit ``s`` of a row says that sum ``s`` can be reached
    with the sizes so far. Counts are split into powers of two. Sums above twice the budget
    are farther from it than taking nothing. Of two sums as near, the smaller one is taken.
    """
    most = 2 * budget
    bundles, reachable, mask = [], [1], (1 << (most + 1)) - 1
    for i, (size, count) in enumerate(zip(sizes.tolist(), counts.tolist(), strict=True)):
        left, bundle = min(count, most // size if size else 0), 1
        while left > 0:
            n = min(bundle, left)
            bundles.append((i, n, n * size))
            reachable.append(reachable[-1] | (reachable[-1] << (n * size)) & mask)
            left, bundle = left - n, bundle * 2
    taken, total = np.zeros(len(sizes), dtype=np.int64), (reachable[-1] & (1 << (budget + 1)) - 1).bit_length() - 1
    above = reachable[-1] >> budget
    above = (above & -above).bit_length() - 1
    if 0 < above < budget - total:
        total = budget + above
    for at in range(len(bundles) - 1, -1, -1):
        if not reachable[at] >> total & 1:
            i, n, words = bundles[at]
            taken[i] += n
            total -= words
    return taken


def fit_lengths(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Documents to take of each length so that their words come nearest to ``budget``."""
    order = np.argsort(-sizes, kind="stable")
    words = sizes * counts
    total = int(words.sum())
    taken = np.zeros(len(sizes), dtype=np.int64)
    if total <= 0 or budget <= 0:
        return taken
    spread = max(0, budget - KNAPSACK_WORDS)
    # Longest first, each length in proportion; what one length misses goes to the next.
    due, used = 0, 0
    for i in order:
        if sizes[i] == 0:
            continue
        due += int(words[i])
        share = due * spread // total
        taken[i] = min(int(counts[i]), max(0, (share - used) // int(sizes[i])))
        used += int(taken[i]) * int(sizes[i])
    return taken + knapsack(sizes, counts - taken, budget - used)


def water_fill(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Adds ``target``: ``share`` of all words dealt by ``weight``, at most ``most`` passes each.

    ``sources`` has one row per source with ``words`` and ``weight``. What a source cannot
    take is dealt again by weight among the others until none is above its limit. Each
    round needs one small aggregate.
    """
    limit = F.col("words") * most
    level = -1.0
    while True:
        full = F.col("weight") * level >= limit
        row = sources.agg(
            F.sum(F.col("words") * share).alias("all"),
            F.sum(F.when(full, limit).otherwise(0.0)).alias("full"),
            F.sum(F.when(~full, F.col("weight")).otherwise(0.0)).alias("open"),
        ).first()
        if not row["open"]:
            return sources.withColumn("target", limit.cast("double"))
        following = max(0.0, (row["all"] - row["full"]) / row["open"])
        if following <= level:
            return sources.withColumn("target", F.least(limit, F.col("weight") * level).cast("double"))
        level = following


def ranked_sources(sources: DataFrame) -> DataFrame:
    """Adds ``place``, counted from 0 by code point with null last, without one global sort."""
    ordered = sources.repartitionByRange(F.col("source").asc_nulls_last()).withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes = sorted(ordered.groupBy("_part").count().collect())
    before = np.cumsum([0, *[n for _, n in sizes]]).tolist()
    offsets = ordered.sparkSession.createDataFrame(
        [(p, b) for (p, _), b in zip(sizes, before, strict=False)], "_part int, _before long"
    )
    by_part = Window.partitionBy("_part").orderBy(F.col("source").asc_nulls_last())
    place = F.col("_before") + F.row_number().over(by_part) - 1
    return ordered.join(offsets, "_part").withColumn("place", place).drop("_part", "_before")


def _plan(buckets: DataFrame, budgets: DataFrame) -> DataFrame:
    """Documents to take of every ``(source, size)`` beyond whole passes."""

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("size")
        sizes, counts = frame["size"].to_numpy(np.int64), frame["n"].to_numpy(np.int64)
        frame["quota"] = fit_lengths(sizes, counts, int(frame["rest"].iloc[0]))
        return frame[["source", "size", "quota"]]

    lengths = buckets.groupBy("source", "size").agg(F.sum("n").alias("n"))
    lengths = lengths.join(budgets.select(F.col("source").alias("_s"), "rest"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    return lengths.groupBy("source").applyInPandas(fit, "source string, size long, quota long")


def mix(docs: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[float, ...] = (5, 2, 1), seed: int = 0) -> DataFrame:
    """``(doc_id, source, size, source_size, target, taken)`` for every row of ``docs``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored. ``size``
    is the number of words and ``taken`` the words that the mix uses, repeats counted: a
    whole multiple of ``size``, at most ``most`` rounded up. Sources in order of code point
    (null last, as a source of its own) weigh ``weights`` in turn. Equal input gives an
    equal mix. Documents without words take nothing. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select(
        F.col("doc_id"), F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size")
    ).withColumn("_order", F.xxhash64(F.lit(seed), F.col("doc_id")))
    sized = sized.withColumn("_bucket", F.pmod("_order", F.lit(BUCKETS)).cast("int")).checkpoint()
    buckets = sized.groupBy("source", "size", "_bucket").agg(F.count("*").alias("n")).checkpoint()
    sources = ranked_sources(buckets.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words")))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    budgets = water_fill(sources.withColumn("weight", weight).checkpoint(), share, most)
    passes = F.when(F.col("words") > 0, F.floor(F.col("target") / F.col("words"))).otherwise(0).cast("long")
    budgets = budgets.withColumn("passes", passes)
    budgets = budgets.withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("words")).cast("long"))
    budgets = budgets.select("source", "words", "target", "passes", "rest").checkpoint()
    quotas = _plan(buckets, budgets)
    # Buckets are taken in order; the quota ends inside at most one of them.
    earlier = Window.partitionBy("source", "size").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counted = buckets.withColumn("_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    quotas = quotas.select(F.col("source").alias("_s"), F.col("size").alias("_z"), "quota")
    counted = counted.join(quotas, F.col("source").eqNullSafe(F.col("_s")) & (F.col("size") == F.col("_z"))).select(
        "source", "size", "_bucket", F.greatest(F.lit(0), F.col("quota") - F.col("_before")).alias("_open")
    )
    budgets = budgets.select(F.col("source").alias("_s"), "words", "target", "passes")
    counted = counted.join(budgets, F.col("source").eqNullSafe(F.col("_s"))).select(
        F.col("source").alias("_s"), F.col("size").alias("_z"), F.col("_bucket").alias("_b"), "_open", "words", "target", "passes"
    )
    place = F.row_number().over(Window.partitionBy("source", "size", "_bucket").orderBy("_order", "doc_id"))
    chosen = sized.withColumn("_place", place).join(
        counted, F.col("source").eqNullSafe(F.col("_s")) & (F.col("size") == F.col("_z")) & (F.col("_bucket") == F.col("_b"))
    )
    copies = F.col("passes") + F.when(F.col("_place") <= F.col("_open"), 1).otherwise(0)
    return chosen.select(
        "doc_id", "source", "size", F.col("words").alias("source_size"), "target", (copies * F.col("size")).cast("long").alias("taken")
    )
