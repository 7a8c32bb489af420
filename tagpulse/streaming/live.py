"""Live views: keep the serving tables current from the post stream between refreshes.

Each micro-batch writes only its own increments, keyed by batch id, next to the published
views (see :mod:`tagpulse.sources.snapshots`). Spark keeps no aggregation state; a
live view is the published one plus the sum of the increments above its cut-off. A
re-run batch replaces its own increments, so after a stop and restart each record counts
exactly once, and a refresh replaces the views whole.

Micro-batch semantics follow the serving tables: tag counts add only to stored tags;
top tags are ranked within each micro-batch, and only the stored elements of stored
users gain their share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import increments, posts, tags, users
from tagpulse.operators.posts import parse_lines
from tagpulse.sources import tables
from tagpulse.sources.master import MasterArchive
from tagpulse.sources.snapshots import ViewStore
from tagpulse.streaming.runner import run_to_end, start, stream_id

TAG_COUNTS = "tag_counts"
USER_TOP_TAGS = "user_top_tags"
QUESTIONS = "questions"
USER_TOP_TAGS_DELTA_SCHEMA = "owner_id BIGINT, tag_rank BIGINT, tag STRING, total_score BIGINT, count BIGINT"


def batch_posts(batch: DataFrame) -> DataFrame:
    """Posts of one micro-batch of log records; records that are not posts are skipped."""
    return parse_lines(batch, keep=("partition", "offset", "ts")).where("is_post")


def batch_tag_count_delta(batch: DataFrame) -> DataFrame:
    """Tag uses on the question records of one micro-batch."""
    return tag_count_delta(batch_posts(batch))


def tag_count_delta(parsed: DataFrame) -> DataFrame:
    return tags.count_tags(tags.question_tag_rows(parsed.select(*posts.POST_COLUMNS)))


def user_top_tags_delta(parsed: DataFrame, lookup: DataFrame, period: int | None = None) -> DataFrame:
    """Each user's top three tags within one micro-batch of posts, answers joined to ``lookup``.

    With ``period`` they are the top three of every ``period`` seconds of record time, so that the
    result does not depend on how Spark cuts the stream into micro-batches.
    """
    if period:
        answers = parsed.where(posts.is_valid_answer()).withColumn("_period", tags.time_bucket(F.col("ts"), period))
        return users.top_tags_per_period(answers, lookup, "_period").drop("_period")
    return users.top_user_tags(users.user_tag_stats(posts.valid_answers(parsed), lookup))


def live_tag_counts_view(store: ViewStore) -> DataFrame:
    """Stored tag counts plus every increment above the view's cut-off."""
    version = store.log.version()
    base = store.read(TAG_COUNTS, tables.TAG_COUNT_SCHEMA, version)
    return increments.apply_tag_count_delta(base, store.deltas(TAG_COUNTS, tables.TAG_COUNT_SCHEMA, version).drop("batch_id"))


def live_user_top_tags_view(store: ViewStore) -> DataFrame:
    """Stored top tags with every increment above the view's cut-off added in place."""
    version = store.log.version()
    base = store.read(USER_TOP_TAGS, tables.USER_TOP_TAGS_SCHEMA, version)
    return increments.apply_user_top_tag_delta(base, store.deltas(USER_TOP_TAGS, USER_TOP_TAGS_DELTA_SCHEMA, version).drop("batch_id"))


def _take_over(store: ViewStore, checkpoint: str) -> None:
    """Note which checkpoint keeps the store current; another would count the log again."""
    checkpoint = checkpoint.rstrip("/")
    store.log.commit(lambda now: None if "live" in now else {"live": checkpoint})
    holder = store.log.state()["live"]
    if holder != checkpoint:
        raise ValueError(f"{store.root} is kept current by the stream with checkpoint {holder}")


def apply_increments(
    store: ViewStore,
    parsed: DataFrame,
    number: int,
    views: tuple[str, ...] = (TAG_COUNTS, USER_TOP_TAGS),
    lookup: DataFrame | None = None,
    period: int | None = None,
) -> None:
    """Store the increments that the posts of batch ``number`` make to ``views``, in one step."""
    deltas = {}
    if TAG_COUNTS in views:
        deltas[TAG_COUNTS] = tag_count_delta(parsed)
    if USER_TOP_TAGS in views:
        lookup = store.read(QUESTIONS, tables.QUESTION_LOOKUP_SCHEMA) if lookup is None else lookup
        deltas[USER_TOP_TAGS] = user_top_tags_delta(parsed, lookup, period)
    store.write_batch(number, {name: rows.withColumn("batch_id", F.lit(number).cast("bigint")) for name, rows in deltas.items()})


def start_live_views(
    log_stream: DataFrame,
    store: ViewStore,
    checkpoint: str,
    lookup_path: str | None = None,
    once: bool = True,
    archive: MasterArchive | None = None,
    views: tuple[str, ...] = (TAG_COUNTS, USER_TOP_TAGS),
    period: int | None = None,
):
    """Start the live job: per micro-batch, write the tag-count and top-tags increments.

    The question lookup is read afresh for every micro-batch (from ``lookup_path``, or
    as last published in the store), so a refresh is seen by the next batch. Questions that
    arrive on the stream are not looked up; their answers count after the next refresh.

    ``views`` names the views to maintain (both by default). ``period`` is that of
    :func:`user_top_tags_delta`.

    With ``archive``, the batch's raw lines are first appended to the master dataset, and its
    increments get the id of that archive batch. A refresh that covers the archive up to batch
    ``n`` has ``n`` as its cut-off, which retires exactly the increments it folded in. Without
    one, ids start above the cut-offs of all views in the store.
    """
    spark = log_stream.sparkSession
    _take_over(store, checkpoint)

    def lookup() -> DataFrame:
        if lookup_path:
            return spark.read.schema(tables.QUESTION_LOOKUP_SCHEMA).parquet(lookup_path)
        return store.read(QUESTIONS, tables.QUESTION_LOOKUP_SCHEMA)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        stream = stream_id(spark, checkpoint)
        store.log.commit(lambda now: None if "live_id" in now else {"live_id": stream})
        if store.log.state()["live_id"] != stream:
            raise ValueError(f"{checkpoint} was started anew, and its log would count again")
        if archive is None:
            number = store.claim_batch(stream, batch_id)
        else:
            covered = store.cutoff()
            number = archive.append(batch.select("value"), stream, batch_id, least=0 if covered is None else covered + 1)
        parsed = batch_posts(batch).select(*posts.POST_COLUMNS, "ts").persist()
        apply_increments(store, parsed, number, views, lookup(), period)
        parsed.unpersist()

    return start(log_stream, on_batch, checkpoint, once=once)


def publish_stores(
    spark: SparkSession, store: ViewStore, data_dir: str, views: tuple[str, ...] = (TAG_COUNTS, USER_TOP_TAGS, QUESTIONS)
) -> int:
    """Publish a data folder's stored views as the store's snapshot (cut-off unknown)."""
    readers = {
        TAG_COUNTS: tables.tag_count_store,
        USER_TOP_TAGS: tables.user_top_tag_store,
        QUESTIONS: tables.question_lookup,
    }
    return store.publish({name: readers[name](spark, data_dir) for name in views}, None)


def run_live_views(
    spark: SparkSession,
    log_stream: DataFrame,
    store: ViewStore,
    checkpoint: str,
    views: tuple[str, ...] = (TAG_COUNTS, USER_TOP_TAGS),
) -> None:
    """Process everything the log holds now, then stop."""
    run_to_end(start_live_views(log_stream, store, checkpoint, views=views))


def live_counts_frame(store: ViewStore) -> DataFrame:
    return live_tag_counts_view(store).select("tag", F.col("count").cast("bigint"))
