"""Streaming jobs over the post log, and summaries of the master dataset.

Each public function takes ``(spark, data_dir)``, reads the data folder's ``post_log``
as a stream from its first record, runs the job until everything available is
processed, and returns the job's current result. Checkpoints and outputs live in a new
folder under the session's shared checkpoint folder, one per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.operators import posts, sessions, sketches, tags
from tagpulse.plans import views
from tagpulse.session import work_dir
from tagpulse.sources import tables
from tagpulse.sources.batches import BatchTable
from tagpulse.sources.master import MasterArchive
from tagpulse.sources.snapshots import ViewStore
from tagpulse.sources.stream import data_dir_log_stream, parquet_stream
from tagpulse.streaming import alerts, consumers, cycle, exact, live, routing
from tagpulse.streaming.runner import latest_per_key, read_batches, run_to_end, start

LOG_RECORD_SCHEMA = "partition INT, offset BIGINT, ts TIMESTAMP, value STRING"


def _paths(spark: SparkSession, job: str) -> tuple[str, str, str]:
    root = work_dir(spark, job)
    return root, f"{root}/out", f"{root}/checkpoint"


# Consumers -------------------------------------------------------------------------------


def replay_post_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One consumer's copy of the whole log: every record exactly once."""
    _, out, ckpt = _paths(spark, "replay_post_log")
    run_to_end(consumers.replay(data_dir_log_stream(spark, data_dir), out, ckpt))
    return consumers.read_file_sink(spark, out, LOG_RECORD_SCHEMA)


def stream_malformed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records that are not posts, diverted to their own table."""
    _, out, ckpt = _paths(spark, "stream_malformed_quarantine")
    run_to_end(consumers.quarantine(data_dir_log_stream(spark, data_dir), out, ckpt))
    return consumers.read_file_sink(spark, out, "partition INT, offset BIGINT, value STRING")


def archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the stream appended to a master dataset: every record's value, unparsed."""
    root, _, ckpt = _paths(spark, "archive_stream")
    master = MasterArchive(spark, f"{root}/master")
    run_to_end(consumers.archive(data_dir_log_stream(spark, data_dir), master, ckpt))
    return master.read().select("value")


def stream_static_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed answers joined per micro-batch to the stored question lookup."""
    _, out, ckpt = _paths(spark, "stream_static_join")
    lookup_path = tables.table_path(data_dir, "question_lookup")
    run_to_end(
        consumers.static_join_rows(
            data_dir_log_stream(spark, data_dir), lookup_path, tables.QUESTION_LOOKUP_SCHEMA, out, ckpt
        )
    )
    return read_batches(spark, out, "owner_id BIGINT, score BIGINT, tag STRING").drop("batch_id")


# Stateful aggregations -------------------------------------------------------------------


def stream_dedup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per post id: the earliest by ts, then partition, then offset."""
    _, out, ckpt = _paths(spark, "stream_dedup_posts")
    agg = consumers.earliest_post_per_id(data_dir_log_stream(spark, data_dir))
    run_to_end(consumers.running_aggregate(agg, out, ckpt))
    schema = "id BIGINT, _first STRUCT<ts: TIMESTAMP, partition: INT, offset: BIGINT>"
    current = read_batches(spark, out, schema).groupBy("id").agg(F.min("_first").alias("_first"))
    kept = current.select("id", "_first.partition", "_first.offset", "_first.ts")
    lines = tables.post_log(spark, data_dir).select("partition", "offset", "value")
    return kept.join(lines, ["partition", "offset"]).select("id", "partition", "offset", "ts", "value")


def windowed_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag uses per 10-minute window of record time; late records still count."""
    _, out, ckpt = _paths(spark, "windowed_tag_counts")
    agg = consumers.windowed_tag_counts(data_dir_log_stream(spark, data_dir), 600)
    run_to_end(consumers.running_aggregate(agg, out, ckpt))
    updates = read_batches(spark, out, "window_start TIMESTAMP, tag STRING, count BIGINT")
    return latest_per_key(updates, ["window_start", "tag"])


def stream_hot_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most used tags in each hour of the stream."""
    _, out, ckpt = _paths(spark, "stream_hot_tags")
    agg = consumers.windowed_tag_counts(data_dir_log_stream(spark, data_dir), 3600)
    run_to_end(consumers.running_aggregate(agg, out, ckpt))
    counts = latest_per_key(read_batches(spark, out, "window_start TIMESTAMP, tag STRING, count BIGINT"), ["window_start", "tag"])
    order = Window.partitionBy("window_start").orderBy(F.col("count").desc(), F.col("tag").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order).cast("bigint"))
        .where(F.col("rank") <= 5)
        .select("window_start", "rank", "tag", "count")
    )


def stream_user_answer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-user answer count and total score."""
    _, out, ckpt = _paths(spark, "stream_user_answer_counts")
    agg = consumers.user_answer_counts(data_dir_log_stream(spark, data_dir))
    run_to_end(consumers.running_aggregate(agg, out, ckpt))
    return latest_per_key(read_batches(spark, out, "owner_id BIGINT, answers BIGINT, total_score BIGINT"), ["owner_id"])


def answerer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's streamed answers grouped into sessions split by 30 minutes of silence."""
    _, out, ckpt = _paths(spark, "answerer_sessions")
    run_to_end(consumers.answer_events(data_dir_log_stream(spark, data_dir), out, ckpt))
    events = consumers.read_file_sink(spark, out, "owner_id BIGINT, ts TIMESTAMP")
    return sessions.sessionize(events, "owner_id", "ts", gap_seconds=30 * 60)


def approx_heavy_hitter_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags with at least 1% of the stream's tag uses, from a bounded Misra-Gries summary.

    Per micro-batch the exact batch counts are merged into a summary of at most
    1000 tags, stored per batch so a re-run batch recomputes from its predecessor.
    """
    _, out, ckpt = _paths(spark, "approx_heavy_hitter_tags")
    summaries = BatchTable(spark, out, "tag STRING, count BIGINT")
    is_total = F.col("tag").isNull()

    def summary(batch_id: int) -> tuple[DataFrame, int]:
        """The summary after a batch and its total of tag uses, kept as the row without a tag."""
        rows = summaries.read(above=batch_id - 1, up_to=batch_id).drop("batch_id")
        return rows.where(~is_total), rows.where(is_total).agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        counts = live.batch_tag_count_delta(batch).persist()
        prior, total = summary(batch_id - 1)
        total += counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
        merged = sketches.merge_heavy_hitters(prior, counts).unionByName(spark.createDataFrame([(None, total)], "tag STRING, count BIGINT"))
        summaries.replace(merged.withColumn("batch_id", F.lit(batch_id).cast("bigint")), [batch_id])
        counts.unpersist()

    run_to_end(start(data_dir_log_stream(spark, data_dir), on_batch, ckpt))
    last = summaries.last()
    counts, total = summary(-1 if last is None else last)
    return counts.where(F.col("count") >= F.lit(total) * 0.0075).select("tag", F.col("count").alias("count_estimate"))


# Live views ------------------------------------------------------------------------------


def _live_store(spark: SparkSession, data_dir: str, job: str, views: tuple[str, ...]) -> tuple[ViewStore, str]:
    root = work_dir(spark, job)
    store = ViewStore(spark, f"{root}/store")
    live.publish_stores(spark, store, data_dir, views)
    return store, f"{root}/checkpoint"


def live_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored tag counts kept current from the whole stream, stored tags only."""
    store, ckpt = _live_store(spark, data_dir, "live_tag_counts", (live.TAG_COUNTS,))
    live.run_live_views(spark, data_dir_log_stream(spark, data_dir), store, ckpt, (live.TAG_COUNTS,))
    return live.live_counts_frame(store)


def live_user_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored top tags kept current from streamed answers, inside stored elements only."""
    store, ckpt = _live_store(spark, data_dir, "live_user_top_tags", (live.USER_TOP_TAGS, live.QUESTIONS))
    live.run_live_views(spark, data_dir_log_stream(spark, data_dir), store, ckpt, (live.USER_TOP_TAGS,))
    return live.live_user_top_tags_view(store)


def route_new_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three users for every question on the stream, by their stored top tags."""
    root, out, ckpt = _paths(spark, "route_new_questions")
    store = ViewStore(spark, f"{root}/store")
    live.publish_stores(spark, store, data_dir, (live.USER_TOP_TAGS,))
    run_to_end(routing.start_routing(data_dir_log_stream(spark, data_dir), store, out, ckpt))
    return routing.routed(spark, out)


def scheduled_refresh_cycle(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Per refresh period of the stream, what the live views could not count in it."""
    root, out, ckpt = _paths(spark, "scheduled_refresh_cycle")
    master, store = MasterArchive(spark, f"{root}/master"), ViewStore(spark, f"{root}/store")
    master.append(tables.post_lines(spark, data_dir).select("value"))
    run_to_end(cycle.start_refresh_cycle(data_dir_log_stream(spark, data_dir), master, store, out, ckpt, hours))
    return cycle.cycle_report(BatchTable(spark, out, cycle.REPORT_SCHEMA))


def exact_live_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both views over the master dataset and the stream together, with nothing left for a refresh."""
    root, out, ckpt = _paths(spark, "exact_live_views")
    history = parquet_stream(spark, tables.table_path(data_dir, "post_lines"), tables.POST_LINES_SCHEMA)
    lines = history.select("value").unionByName(data_dir_log_stream(spark, data_dir).select("value"))
    run_to_end(exact.start_parsing(lines, out, f"{ckpt}/lines"))
    store = ViewStore(spark, f"{root}/store")
    run_to_end(exact.start_exact_views(parquet_stream(spark, out, exact.NARROW_POST_SCHEMA), store, f"{ckpt}/views"))
    return exact.exact_views(store)


def overdue_question_alerts(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Streamed questions that had no answer ``hours`` after they were asked."""
    root, _, ckpt = _paths(spark, "overdue_question_alerts")
    store = ViewStore(spark, f"{root}/store")
    run_to_end(alerts.start_alerts(data_dir_log_stream(spark, data_dir), store, ckpt, hours))
    return alerts.overdue_questions(store)


# Summaries of the master dataset ---------------------------------------------------------


def approx_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time tag counts estimated from a count-min sketch; never below the exact count."""
    rows = tags.question_tag_rows(views.parse_once(spark, data_dir)).select("tag")
    sketch = sketches.count_min_sketch(rows, "tag")
    estimates = sketches.count_min_estimates(sketch, rows.select("tag").distinct(), "tag")
    return estimates.select("tag", F.col("count_estimate").cast("bigint"))


def _joined_answer_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    p = views.parse_once(spark, data_dir)
    return posts.valid_answers(p), posts.question_lookup(p)


def approx_distinct_answerers_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct answering users per tag, by HyperLogLog++ sketches."""
    answers, lookup = _joined_answer_rows(spark, data_dir)
    owners = answers.select("parent_id", "owner_id").distinct()
    rows = owners.join(lookup, owners["parent_id"] == lookup["id"]).select("owner_id", F.explode("tags").alias("tag"))
    return sketches.distinct_estimates(rows, "tag", "owner_id").select(
        "tag", F.col("estimate").cast("bigint").alias("answerers_estimate")
    )


def approx_tag_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of joined answer scores per tag, from score histograms."""
    answers, lookup = _joined_answer_rows(spark, data_dir)
    per_score = answers.groupBy("parent_id", "score").agg(F.count(F.lit(1)).alias("_n"))
    hist = (
        per_score.join(lookup, per_score["parent_id"] == lookup["id"])
        .select("score", "_n", F.explode("tags").alias("tag"))
        .groupBy("tag", "score")
        .agg(F.sum("_n").alias("weight"))
    )
    return sketches.weighted_quantiles(hist, "tag", "score", "weight", {"p50": 0.5, "p90": 0.9}).select(
        "tag", "answers", "p50", "p90"
    )


__all__ = [
    "answerer_sessions",
    "approx_distinct_answerers_by_tag",
    "approx_heavy_hitter_tags",
    "approx_tag_counts",
    "approx_tag_score_quantiles",
    "archive_stream",
    "exact_live_views",
    "live_tag_counts",
    "live_user_top_tags",
    "overdue_question_alerts",
    "replay_post_log",
    "route_new_questions",
    "scheduled_refresh_cycle",
    "stream_dedup_posts",
    "stream_hot_tags",
    "stream_malformed_quarantine",
    "stream_static_join",
    "stream_user_answer_counts",
    "windowed_tag_counts",
]
