"""Per-user answer statistics and the top-tags ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP_K = 3


def answer_tag_rows(valid_answers: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per answer, matching lookup row and tag token: ``owner_id``, ``score``, ``tag``.

    Orphans and answers to tagless questions give nothing; repeats multiply.
    The join runs on the narrow rows and tags are exploded after it.
    """
    joined = valid_answers.join(lookup, valid_answers["parent_id"] == lookup["id"])
    return joined.select("owner_id", "score", F.explode("tags").alias("tag"))


def user_tag_stats(valid_answers: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per ``(owner_id, tag)``: ``total_score`` (sum of scores) and ``count`` (rows).

    Equal to aggregating :func:`answer_tag_rows`, but answers are first combined per
    ``(parent_id, owner_id)``. A question drawing a large share of all answers then
    reaches the join as one row per answering user instead of one per answer.
    """
    per_parent = valid_answers.groupBy("parent_id", "owner_id").agg(
        F.sum("score").alias("_score"), F.count(F.lit(1)).alias("_n")
    )
    joined = per_parent.join(lookup, per_parent["parent_id"] == lookup["id"])
    return (
        joined.select("owner_id", "_score", "_n", F.explode("tags").alias("tag"))
        .groupBy("owner_id", "tag")
        .agg(
            F.sum("_score").cast("bigint").alias("total_score"),
            F.sum("_n").cast("bigint").alias("count"),
        )
    )


def mean_score(total: str = "total_score", count: str = "count"):
    """True division of a total by a count."""
    return F.col(total).cast("double") / F.col(count)


def rank_user_tags(stats: DataFrame) -> DataFrame:
    """Adds ``mean`` and ``tag_rank``: 1 for a user's best mean, ties by tag ascending."""
    order = Window.partitionBy("owner_id").orderBy(F.col("mean").desc(), F.col("tag").asc())
    return stats.withColumn("mean", mean_score()).withColumn(
        "tag_rank", F.row_number().over(order).cast("bigint")
    )


def top_user_tags(stats: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each user's ``k`` best tags by mean: ``owner_id, tag_rank, tag, total_score, count``.

    The rank filter is planned as a group limit on both sides of the shuffle, so each
    map task forwards at most ``k`` rows per user.
    """
    return (
        rank_user_tags(stats)
        .where(F.col("tag_rank") <= k)
        .select("owner_id", "tag_rank", "tag", "total_score", "count")
    )


def nest_user_tags(flat: DataFrame) -> DataFrame:
    """One row per user with ``tags`` as an array of ``(tag, total_score, count)`` in rank order."""
    entry = F.struct("tag_rank", "tag", "total_score", "count")
    nested = flat.groupBy("owner_id").agg(F.array_sort(F.collect_list(entry)).alias("_ranked"))
    return nested.select(
        "owner_id",
        F.transform(
            "_ranked",
            lambda e: F.struct(
                e["tag"].alias("tag"), e["total_score"].alias("total_score"), e["count"].alias("count")
            ),
        ).alias("tags"),
    )


def flatten_user_tags(nested: DataFrame) -> DataFrame:
    """Inverse of :func:`nest_user_tags`: one row per array element with its 1-based rank."""
    return nested.select("owner_id", F.posexplode("tags").alias("_pos", "_t")).select(
        "owner_id",
        (F.col("_pos") + 1).cast("bigint").alias("tag_rank"),
        F.col("_t.tag").alias("tag"),
        F.col("_t.total_score").alias("total_score"),
        F.col("_t.count").alias("count"),
    )


def tag_experts(stats: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per tag, the ``k`` users with the best mean: ``tag, expert_rank, owner_id, total_score, count``."""
    order = Window.partitionBy("tag").orderBy(mean_score().desc(), F.col("owner_id").asc())
    return (
        stats.withColumn("expert_rank", F.row_number().over(order).cast("bigint"))
        .where(F.col("expert_rank") <= k)
        .select("tag", "expert_rank", "owner_id", "total_score", "count")
    )


def tag_answer_scores(stats: DataFrame) -> DataFrame:
    """Per tag: ``answers`` (joined rows), ``total_score`` and ``mean_score``."""
    return (
        stats.groupBy("tag")
        .agg(F.sum("count").cast("bigint").alias("answers"), F.sum("total_score").cast("bigint").alias("total_score"))
        .withColumn("mean_score", mean_score("total_score", "answers"))
    )


def user_answer_summary(valid_answers: DataFrame, stats: DataFrame) -> DataFrame:
    """Per answering user: ``answers``, ``total_score`` and ``distinct_tags`` reached."""
    totals = valid_answers.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("answers"), F.sum("score").cast("bigint").alias("total_score")
    )
    reach = stats.groupBy("owner_id").agg(F.count(F.lit(1)).alias("distinct_tags"))
    return totals.join(reach, "owner_id", "left").select(
        "owner_id",
        "answers",
        "total_score",
        F.coalesce("distinct_tags", F.lit(0)).cast("bigint").alias("distinct_tags"),
    )


def joined_tag_stats(answers: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys``, owner and tag: the joined answer rows summed (``total_score``, ``count``)."""
    per_parent = answers.groupBy(*keys, "parent_id", "owner_id").agg(
        F.sum("score").alias("_score"), F.count(F.lit(1)).alias("_n")
    )
    joined = per_parent.join(lookup, per_parent["parent_id"] == lookup["id"])
    return (
        joined.select(*keys, "owner_id", "_score", "_n", F.explode("tags").alias("tag"))
        .groupBy(*keys, "owner_id", "tag")
        .agg(F.sum("_score").cast("bigint").alias("total_score"), F.sum("_n").cast("bigint").alias("count"))
    )


def top_tags_per_period(answers: DataFrame, lookup: DataFrame, period: str) -> DataFrame:
    """Each user's :data:`TOP_K` tags by mean score within each value of column ``period``."""
    order = Window.partitionBy(period, "owner_id").orderBy(mean_score().desc(), F.col("tag").asc())
    return (
        joined_tag_stats(answers, lookup, period)
        .withColumn("tag_rank", F.row_number().over(order).cast("bigint"))
        .where(F.col("tag_rank") <= TOP_K)
        .select(period, "owner_id", "tag_rank", "tag", "total_score", "count")
    )
