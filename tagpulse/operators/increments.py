"""Adding deltas to the stored views without inserting keys.

The stored views only ever grow in place between refreshes: a delta adds to tags and
array elements that are already stored, and anything else waits for the next refresh.
Because a view's keys are fixed between refreshes, deltas commute; the sum of several
deltas can be applied in one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_tag_count_deltas(deltas: DataFrame) -> DataFrame:
    """Combine any number of ``(tag, count)`` deltas into one."""
    return deltas.groupBy("tag").agg(F.sum("count").cast("bigint").alias("count"))


def apply_tag_count_delta(view: DataFrame, delta: DataFrame) -> DataFrame:
    """``count`` plus the delta for stored tags; delta tags absent from ``view`` are dropped."""
    d = sum_tag_count_deltas(delta).withColumnRenamed("count", "_delta")
    return view.join(d, "tag", "left").select(
        "tag", (F.col("count") + F.coalesce("_delta", F.lit(0))).cast("bigint").alias("count")
    )


def sum_user_top_tag_deltas(deltas: DataFrame) -> DataFrame:
    """Combine flat ``(owner_id, tag, total_score, count)`` deltas per owner and tag."""
    return deltas.groupBy("owner_id", "tag").agg(
        F.sum("total_score").cast("bigint").alias("total_score"),
        F.sum("count").cast("bigint").alias("count"),
    )


def apply_user_top_tag_delta(view: DataFrame, flat_delta: DataFrame) -> DataFrame:
    """Add a delta inside stored elements only, keeping stored order.

    ``flat_delta`` has ``owner_id, tag, total_score, count`` (several deltas may be
    stacked; they are summed). Each stored user gets a small map of its delta tags and
    ``transform`` updates the matching elements, so no element is added, removed or
    re-sorted and the array is never taken apart.
    """
    per_owner = (
        sum_user_top_tag_deltas(flat_delta)
        .groupBy("owner_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("tag", F.struct("total_score", "count")))
            ).alias("_delta")
        )
    )
    joined = view.join(per_owner, "owner_id", "left")

    def bump(e):
        d = F.try_element_at(F.col("_delta"), e["tag"])
        return F.struct(
            e["tag"].alias("tag"),
            (e["total_score"] + F.coalesce(d["total_score"], F.lit(0))).cast("bigint").alias("total_score"),
            (e["count"] + F.coalesce(d["count"], F.lit(0))).cast("bigint").alias("count"),
        )

    return joined.select(
        "owner_id",
        F.when(F.col("_delta").isNull(), F.col("tags"))
        .otherwise(F.transform("tags", bump))
        .alias("tags"),
    )
