"""Activity sessions: runs of a user's events with no silence longer than a gap.

A session is a maximal run in which each event is at most ``gap`` after the previous
one. The usual plan sorts all of a user's events in one window partition, which puts a
user with a large share of all events into one task. Here every window is bounded:

1. events are bucketed by (user, time bucket); the previous event inside a bucket comes
   from a window over that bucket only;
2. for the first event of a bucket, the previous event is the last event of the user's
   nearest earlier bucket, found with a window over per-bucket summaries (one row per
   active bucket, so bounded by the time span, not the data volume);
3. session starts are carried forward the same two-level way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(
    events: DataFrame,
    key: str = "owner_id",
    ts: str = "ts",
    gap_seconds: int = 30 * 60,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """One row per session: ``key``, ``session_start``, ``session_end``, ``answers``."""
    width = bucket_seconds * 1_000_000
    e = events.select(key, ts).withColumn("_b", F.floor(F.unix_micros(ts) / width))
    in_bucket = Window.partitionBy(key, "_b").orderBy(ts)
    e = e.withColumn("_prev_in", F.lag(ts).over(in_bucket))

    buckets = e.groupBy(key, "_b").agg(F.max(ts).alias("_last"))
    by_bucket = Window.partitionBy(key).orderBy("_b")
    buckets = buckets.withColumn("_last_before", F.lag("_last").over(by_bucket))
    e = e.join(buckets.select(key, "_b", "_last_before"), [key, "_b"])

    prev = F.coalesce("_prev_in", "_last_before")
    starts_here = prev.isNull() | (F.unix_micros(ts) - F.unix_micros(prev) > gap_seconds * 1_000_000)
    e = e.withColumn("_start", F.when(starts_here, F.col(ts)))

    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    e = e.withColumn("_start_in", F.max("_start").over(running))
    last_start = e.groupBy(key, "_b").agg(F.max("_start").alias("_bucket_start"))
    carried = last_start.withColumn(
        "_start_before",
        F.max("_bucket_start").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)),
    )
    e = e.join(carried.select(key, "_b", "_start_before"), [key, "_b"])
    e = e.withColumn("session_start", F.coalesce("_start_in", "_start_before"))
    return e.groupBy(key, "session_start").agg(
        F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("answers")
    )
