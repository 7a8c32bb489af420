"""Batch jobs that rebuild the serving views, and the steps they are built from.

Each public function here takes ``(spark, data_dir)``: ``data_dir`` is a folder holding
the tables named in :mod:`tagpulse.sources.tables`. Jobs that publish write to a view
store under the session's shared checkpoint folder and return what they published.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import increments, posts, tags, users
from tagpulse.plans.common import last_batch, master_lines, master_posts, parsed_master, spread
from tagpulse.session import checkpoint_root, work_dir
from tagpulse.sources import tables
from tagpulse.sources.master import MasterArchive
from tagpulse.sources.snapshots import ViewStore

# Load batches at or below this id were folded into the stored views by their last refresh.
STORE_CUTOFF = 300
# So many parsed parts of an archive are kept before they are merged.
PARSED_PARTS = 16

TAG_COUNTS = "tag_counts"
USER_TOP_TAGS = "user_top_tags"
QUESTIONS = "questions"


# Shared steps ----------------------------------------------------------------------------


def narrow_posts(parsed_posts: DataFrame) -> DataFrame:
    """Only what the three views read: questions and answers, six columns plus batch."""
    return parsed_posts.where(F.col("post_type").isin(posts.QUESTION, posts.ANSWER)).select(
        *posts.POST_COLUMNS, "batch_id"
    )


def parse_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the master dataset once and keep the narrow result as a reliable checkpoint.

    Several views read the same parse; the checkpoint cuts the lineage so a lost
    executor costs a re-read of checkpoint files, not a re-parse of the raw lines.
    """
    checkpoint_root(spark)
    return narrow_posts(master_posts(spark, data_dir)).checkpoint(eager=True)


def tag_counts_view(p: DataFrame) -> DataFrame:
    return tags.count_tags(tags.question_tag_rows(p))


def user_top_tags_view(p: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    lookup = posts.question_lookup(p) if lookup is None else lookup
    stats = users.user_tag_stats(posts.valid_answers(p), lookup)
    return users.nest_user_tags(users.top_user_tags(stats))


def all_views(p: DataFrame) -> dict[str, DataFrame]:
    """The three serving tables from one parsed master dataset."""
    lookup = posts.question_lookup(p)
    return {
        TAG_COUNTS: tag_counts_view(p),
        USER_TOP_TAGS: user_top_tags_view(p, lookup),
        QUESTIONS: lookup,
    }


def new_store(spark: SparkSession, job: str, path: str | None = None) -> ViewStore:
    """The lasting store at ``path``, which batch and live jobs share, or a new one for this run."""
    return ViewStore(spark, path or work_dir(spark, job))


def up_to(p: DataFrame, cutoff: int | None) -> DataFrame:
    """Rows of the batches up to ``cutoff``; all rows when it is unknown."""
    return p if cutoff is None else p.where(F.col("batch_id") <= cutoff)


# Jobs ------------------------------------------------------------------------------------


def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed posts of the master dataset; non-post lines are skipped, never fatal."""
    return posts.parse_posts(master_lines(spark, data_dir))


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: master lines that are not posts, written to their own table."""
    quarantine = posts.malformed_lines(master_lines(spark, data_dir))
    path = work_dir(spark, "malformed_lines")
    quarantine.write.parquet(path)
    return spark.read.schema(tables.POST_LINES_SCHEMA).parquet(path)


def rejected_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: well-formed questions and answers missing a field they need."""
    rejected = posts.rejected_posts(parsed_master(spark, data_dir, keep_value=True))
    path = work_dir(spark, "rejected_posts")
    rejected.write.parquet(path)
    return spark.read.schema("value STRING, batch_id BIGINT, post_type STRING, reason STRING").parquet(path)


def build_question_lookup(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Publish the question lookup as a complete snapshot and return it."""
    store, cutoff = new_store(spark, "build_question_lookup", store_path), last_batch(spark, data_dir)
    lookup = posts.question_lookup(up_to(narrow_posts(master_posts(spark, data_dir)), cutoff))
    store.publish({QUESTIONS: lookup}, cutoff)
    return store.read(QUESTIONS, tables.QUESTION_LOOKUP_SCHEMA)


def valid_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers the top-tags job counts: ``parent_id, score, owner_id``."""
    return posts.valid_answers(master_posts(spark, data_dir))


def question_tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tag use on a question line: ``id, pos, tag``."""
    return tags.question_tag_rows(master_posts(spark, data_dir)).select("id", F.col("pos").cast("int"), "tag")


def answer_tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owned answers with each tag of their question: ``owner_id, score, tag``."""
    p = parse_once(spark, data_dir)
    return users.answer_tag_rows(posts.valid_answers(p), posts.question_lookup(p))


def user_tag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and tag: summed answer score and row count."""
    p = parse_once(spark, data_dir)
    return users.user_tag_stats(posts.valid_answers(p), posts.question_lookup(p))


def ranked_user_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag of every user with its mean and rank, before the top-three cut."""
    return users.rank_user_tags(user_tag_stats(spark, data_dir)).select(
        "owner_id", "tag", "total_score", "count", "mean", "tag_rank"
    )


def top_user_tags_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-tags view flattened to one row per user and rank."""
    return users.top_user_tags(user_tag_stats(spark, data_dir))


def batch_tag_counts(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """All-time tag counts over the whole master dataset, published as the tag-count view."""
    store, cutoff = new_store(spark, "batch_tag_counts", store_path), last_batch(spark, data_dir)
    p = up_to(narrow_posts(master_posts(spark, data_dir)), cutoff)
    store.publish({TAG_COUNTS: tag_counts_view(p)}, cutoff)
    return store.read(TAG_COUNTS, tables.TAG_COUNT_SCHEMA)


def batch_user_top_tags(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Each user's three best tags by mean answer score; also publishes the question lookup.

    The master dataset is parsed once; both published tables read that parse.
    """
    store, cutoff = new_store(spark, "batch_user_top_tags", store_path), last_batch(spark, data_dir)
    p = up_to(parse_once(spark, data_dir), cutoff)
    lookup = posts.question_lookup(p)
    store.publish({USER_TOP_TAGS: user_top_tags_view(p, lookup), QUESTIONS: lookup}, cutoff)
    return store.read(USER_TOP_TAGS, tables.USER_TOP_TAGS_SCHEMA)


def refresh(spark: SparkSession, data_dir: str, store: ViewStore) -> int:
    """Rebuild all three views from one parse and publish them as one snapshot.

    The cut-off is fixed first, as the largest batch id present, and only lines up to it
    are read; deltas above it stay applicable after the refresh.
    """
    cutoff = last_batch(spark, data_dir)
    return store.publish(all_views(up_to(parse_once(spark, data_dir), cutoff)), cutoff)


def refresh_archive(
    spark: SparkSession, master: MasterArchive, store: ViewStore, parsed: dict[frozenset[str], DataFrame] | None = None
) -> int:
    """Rebuild all three views from a master archive up to its latest complete batch.

    The cut-off is fixed first and only batches up to it are read, so batches archived
    while the refresh runs stay above the cut-off and their deltas keep applying.

    A job that refreshes again and again passes the same ``parsed`` each time. It keeps the posts
    by the archive folders that they come from, so that only lines in new folders are parsed.
    """
    version = master.log.version()
    cutoff, folders = master.last(version), master.folders(version)
    checkpoint_root(spark)
    parsed = {} if parsed is None else parsed
    for known in [k for k in parsed if not k <= folders]:
        del parsed[known]
    fresh = folders.difference(*parsed)
    if fresh or not parsed:
        lines = master.read_folders(fresh, version)
        parsed[frozenset(fresh)] = narrow_posts(posts.parse_posts(spread(lines))).checkpoint(eager=True)
    p = reduce(DataFrame.unionByName, parsed.values())
    if len(parsed) > PARSED_PARTS:
        p = p.coalesce(max(spark.sparkContext.defaultParallelism, p.rdd.getNumPartitions() // len(parsed))).checkpoint(eager=True)
        parsed.clear()
        parsed[frozenset(folders)] = p
    return store.publish(all_views(p), cutoff)


def refresh_views(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Run a refresh and report each published table: ``view, rows, cutoff_batch_id``."""
    store = new_store(spark, "refresh_views", store_path)
    version = refresh(spark, data_dir, store)
    cutoff = store.cutoff(TAG_COUNTS, version)
    schemas = {
        TAG_COUNTS: tables.TAG_COUNT_SCHEMA,
        USER_TOP_TAGS: tables.USER_TOP_TAGS_SCHEMA,
        QUESTIONS: tables.QUESTION_LOOKUP_SCHEMA,
    }
    reports = [
        store.read(name, schema, version)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("view"), "rows", F.lit(cutoff).cast("bigint").alias("cutoff_batch_id"))
        for name, schema in schemas.items()
    ]
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def tag_count_delta(p: DataFrame, above: int) -> DataFrame:
    """Tag counts of the lines with ``batch_id`` above ``above``."""
    return tag_counts_view(p.where(F.col("batch_id") > above))


def user_top_tags_delta(p: DataFrame, lookup: DataFrame, above: int) -> DataFrame:
    """Flat top-three deltas of the answers with ``batch_id`` above ``above``."""
    recent = posts.valid_answers(p.where(F.col("batch_id") > above))
    return users.top_user_tags(users.user_tag_stats(recent, lookup))


def increment_tag_counts(
    spark: SparkSession, data_dir: str, cutoff: int = STORE_CUTOFF, store_path: str | None = None
) -> DataFrame:
    """Bring the stored tag counts up to date with the load batches above ``cutoff``.

    The store at ``store_path`` starts from the folder's stored counts and notes which batches
    it has applied, so a later run on it only reads batches that have come since.
    """
    store = new_store(spark, "increment_tag_counts", store_path)
    if store.cutoff(TAG_COUNTS) is None:
        store.publish({TAG_COUNTS: tables.tag_count_store(spark, data_dir)}, cutoff)
    applied, newest = store.increments(TAG_COUNTS).last(), last_batch(spark, data_dir)
    start = max(store.cutoff(TAG_COUNTS), -1 if applied is None else applied)
    if newest is not None and newest > start:
        recent = F.col("batch_id").between(start + 1, newest)
        p = posts.parse_posts(master_lines(spark, data_dir).where(recent))
        store.write_deltas(TAG_COUNTS, tags.count_tags(tags.question_tag_rows(p), "batch_id"), [newest])
    counts, recorded = store.read(TAG_COUNTS, tables.TAG_COUNT_SCHEMA), store.deltas(TAG_COUNTS, tables.TAG_COUNT_SCHEMA)
    return increments.apply_tag_count_delta(counts, recorded)


def increment_user_top_tags(spark: SparkSession, data_dir: str, cutoff: int = STORE_CUTOFF) -> DataFrame:
    """Add the top-three delta of the load batches above ``cutoff`` to the stored view."""
    p = narrow_posts(master_posts(spark, data_dir))
    delta = user_top_tags_delta(p, tables.question_lookup(spark, data_dir), cutoff)
    return increments.apply_user_top_tag_delta(tables.user_top_tag_store(spark, data_dir), delta)
