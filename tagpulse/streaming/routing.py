"""Suggest users for questions while they arrive on the post stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import posts, routing
from tagpulse.operators.posts import parse_lines
from tagpulse.sources import tables
from tagpulse.sources.batches import BatchTable
from tagpulse.sources.snapshots import ViewStore
from tagpulse.streaming.live import USER_TOP_TAGS
from tagpulse.streaming.runner import start

_SUGGESTION = "rank: BIGINT, owner_id: BIGINT, tag: STRING, mean_score: DOUBLE"
ROUTED_SCHEMA = f"id BIGINT, record STRUCT<ts: TIMESTAMP, partition: INT, offset: BIGINT>, suggestions ARRAY<STRUCT<{_SUGGESTION}>>"


def first_records(log_stream: DataFrame) -> DataFrame:
    """Streaming state: per post id the earliest record's type, tags and owner.

    Retries and later versions of a post change nothing; the first record by time, then
    partition and offset, counts, in whatever order records arrive.
    """
    p = parse_lines(log_stream, keep=("partition", "offset", "ts")).where("is_post and id is not null")
    return p.groupBy("id").agg(F.min(F.struct("ts", "partition", "offset", "post_type", "owner_id", "tags")).alias("first"))


def start_routing(log_stream: DataFrame, store: ViewStore, out: str, checkpoint: str, once: bool = True):
    """Start the job: each micro-batch writes the suggestions for its questions to ``out``.

    The store's top tags are looked at again when they were published anew, so a refresh
    counts from the next micro-batch on. A retried question keeps its suggestions; one whose
    earliest record arrives late is routed again by that record.
    """
    spark, known = log_stream.sparkSession, {}

    def best_users() -> DataFrame:
        version = store.log.version()
        view = (store.log.state(version).get(f"view/{USER_TOP_TAGS}") or {}).get("folder")
        if view not in known:
            for old in known.values():
                old.unpersist()
            known.clear()
            known[view] = routing.best_users_by_tag(store.read(USER_TOP_TAGS, tables.USER_TOP_TAGS_SCHEMA, version)).persist()
        return known[view]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("id", "first.*").persist()
        questions = batch.where(F.col("post_type") == posts.QUESTION).select("id", F.col("owner_id").alias("asker"), "tags")
        found = routing.suggest_users(questions, best_users())
        found = found.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("rank", "owner_id", "tag", "mean_score"))).alias("suggestions"))
        # A post without suggestions is written too: it may take back those of an earlier record.
        record = F.struct("ts", "partition", "offset").alias("record")
        rows = batch.select("id", record).join(found, "id", "left").withColumn("batch_id", F.lit(batch_id).cast("long"))
        BatchTable(spark, out, ROUTED_SCHEMA).replace(rows, [batch_id])
        batch.unpersist()

    return start(first_records(log_stream), on_batch, checkpoint, once=once, output_mode="update")


def routed(spark: SparkSession, out: str) -> DataFrame:
    """The current suggestions: ``id, rank, owner_id, tag, mean_score``."""
    routes = BatchTable(spark, out, ROUTED_SCHEMA).read()
    kept = routes.groupBy("id").agg(F.min_by("suggestions", F.struct("record", "batch_id")).alias("suggestions"))
    return kept.select("id", F.inline("suggestions"))
