"""Reports over the master dataset, the message log and the stored views.

Each public function takes ``(spark, data_dir)`` like :mod:`tagpulse.plans.views`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.text import post_time
from tagpulse.functions.text import parse_long_sql, words_sql
from tagpulse.operators import graph, posts, quality, related, routing, similarity, tags, trends, users
from tagpulse.plans import views
from tagpulse.plans.common import (
    last_batch,
    log_posts,
    log_records,
    master_lines,
    master_posts,
    parsed_master,
    read_master,
)
from tagpulse.session import checkpoint_root
from tagpulse.sources import tables

# Width of one live micro-batch, in seconds.
MICRO_BATCH_SECONDS = 2


# Master dataset --------------------------------------------------------------------------


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master lines stored more than once: ``value, copies, batches``."""
    return quality.duplicate_lines(master_lines(spark, data_dir))


def conflicting_post_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids stored with more than one distinct line."""
    return quality.conflicting_post_versions(master_posts(spark, data_dir, keep_value=True))


def current_posts(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """The newest version of every post id, kept as a table that load batches are merged into.

    A later run on the store at ``store_path`` parses only the batches that have come since.
    """
    store, newest = views.new_store(spark, "current_posts", store_path), last_batch(spark, data_dir)
    merged_up_to, name = store.cutoff("current_posts"), "current_posts"
    if newest is not None and (merged_up_to is None or newest > merged_up_to):
        lines = master_lines(spark, data_dir).where(F.col("batch_id") <= newest)
        lines = lines if merged_up_to is None else lines.where(F.col("batch_id") > merged_up_to)
        fresh = posts.parse_lines(lines, ["LastActivityDate"], keep_value=True).where("is_post")
        store.publish({name: quality.merge_current_posts(store.read(name, quality.MERGED_POST_SCHEMA), fresh)}, newest)
    return store.read(name, quality.MERGED_POST_SCHEMA).select(*quality.CURRENT_POST_COLUMNS)


def post_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per raw post-type value."""
    return quality.post_type_counts(master_posts(spark, data_dir))


def owner_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers per kind of owner value."""
    return quality.owner_kind_counts(master_posts(spark, data_dir))


def archive_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load batch: lines, posts, questions, answers and malformed lines."""
    return quality.archive_batch_summary(parsed_master(spark, data_dir))


def tag_count_deltas_by_batch(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Tag counts per load batch, written as one table of increments partitioned by batch.

    The counts of every batch in the input replace those that the store at ``store_path`` has
    of it, also where the batch no longer uses any tag.
    """
    p = views.narrow_posts(master_posts(spark, data_dir))
    deltas = tags.count_tags(tags.question_tag_rows(p), "batch_id")
    store = views.new_store(spark, "tag_count_deltas_by_batch", store_path)
    batches = [r[0] for r in read_master(spark, data_dir).select("batch_id").distinct().collect()]
    store.write_deltas(views.TAG_COUNTS, deltas, batches)
    return store.deltas(views.TAG_COUNTS, tables.TAG_COUNT_SCHEMA).select("batch_id", "tag", "count")


def orphan_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers whose parent is no question, per parent id."""
    return quality.orphan_answers(views.narrow_posts(master_posts(spark, data_dir)))


def question_answer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question id: number of answers and their total score."""
    return quality.question_answer_counts(views.narrow_posts(master_posts(spark, data_dir)))


def unanswered_questions_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: question rows without any answer."""
    p = views.parse_once(spark, data_dir)
    return quality.unanswered_questions_by_tag(posts.question_lookup(p), p)


def tag_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags that differ only in letter case, with their counts."""
    return tags.tag_case_variants(views.tag_counts_view(views.narrow_posts(master_posts(spark, data_dir))))


def top_tags_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most used question tags."""
    return tags.top_tags(views.tag_counts_view(views.narrow_posts(master_posts(spark, data_dir))), 20)


def tag_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question lines carrying both tags of each pair."""
    return tags.tag_pair_counts(views.narrow_posts(master_posts(spark, data_dir)))


def tag_synonym_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag pairs that share at least 5 questions and 90% of the rarer tag's questions."""
    p = views.parse_once(spark, data_dir)
    return tags.synonym_candidates(tags.tag_pair_counts(p), tags.tag_question_counts(p))


def tag_components(spark: SparkSession, data_dir: str, min_support: int = 2) -> DataFrame:
    """Tags grouped into clusters joined by pairs sharing at least ``min_support`` questions."""
    p = views.parse_once(spark, data_dir)
    vertices = views.tag_counts_view(p).select("tag")
    edges = tags.tag_pair_counts(p).where(F.col("questions") >= min_support)
    return graph.connected_components(vertices, edges)


def tag_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag centrality in the co-occurrence graph, edges weighted by shared questions."""
    p = views.parse_once(spark, data_dir)
    vertices = views.tag_counts_view(p).select("tag")
    edges = tags.tag_pair_counts(p).withColumnRenamed("questions", "weight")
    return graph.pagerank(vertices, edges)


def tag_set_rules(spark: SparkSession, data_dir: str, min_questions: int = 5) -> DataFrame:
    """For every set of tags often used together, the three tags that most often complete it."""
    current = _current_with(spark, data_dir, [])
    return tags.tag_set_rules(current.where(F.col("post_type") == posts.QUESTION), min_questions)


def answerer_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users ranked by whom they help: answers to those on whom others rely count for more."""
    checkpoint_root(spark)
    parsed = master_posts(spark, data_dir, ["LastActivityDate"], keep_value=True)
    current = quality.current_attributes(parsed, ["parent_id", "owner_id"]).where("owner_id <> -1").checkpoint()
    asked = current.where(F.col("post_type") == posts.QUESTION).select(F.col("id").alias("parent_id"), F.col("owner_id").alias("asker"))
    answered = current.where(F.col("post_type") == posts.ANSWER).groupBy("parent_id", F.col("owner_id").alias("answerer")).agg(F.count("*").alias("n"))
    links = answered.join(asked, "parent_id").where("asker <> answerer").groupBy("asker", "answerer").agg(F.sum("n").alias("weight"))
    return graph.authority(links)


def current_question_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id``, ``words``: distinct lower-cased words of each current question's body."""
    parsed = master_posts(spark, data_dir, ["LastActivityDate", "Body"], keep_value=True)
    current = quality.current_attributes(parsed, ["Body"]).where(F.col("post_type") == posts.QUESTION)
    return current.select(
        "id", F.expr(f"array_distinct(transform({words_sql('Body')}, w -> lower(w)))").alias("words")
    )


def near_duplicate_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of current questions whose bodies share most of their words (exact Jaccard)."""
    return similarity.near_duplicates(current_question_words(spark, data_dir))


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each answering user's three most alike users by tag profile (exact cosine)."""
    stats = views.user_tag_stats(spark, data_dir)
    return similarity.similar_users(stats.select("owner_id", "tag", "count"))


def _current_with(spark: SparkSession, data_dir: str, attributes: list[str]) -> DataFrame:
    parsed = master_posts(spark, data_dir, ["LastActivityDate", *attributes], keep_value=True)
    return quality.current_attributes(parsed, ["parent_id", "tags", *attributes])


def accepted_answer_rate_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: current questions, how many have an accepted answer, and the share.

    An accepted answer counts when ``AcceptedAnswerId`` names a current answer post
    whose parent is that question.
    """
    current = _current_with(spark, data_dir, ["AcceptedAnswerId"])
    q = current.where((F.col("post_type") == posts.QUESTION) & (F.size("tags") > 0)).select(
        "id", "tags", F.expr(parse_long_sql("AcceptedAnswerId")).alias("accepted_id")
    )
    a = current.where(F.col("post_type") == posts.ANSWER).select(
        F.col("id").alias("accepted_id"), F.col("parent_id").alias("id"), F.lit(True).alias("_ok")
    )
    marked = q.join(a, ["id", "accepted_id"], "left")
    return (
        marked.select(F.explode(F.array_distinct("tags")).alias("tag"), F.coalesce("_ok", F.lit(False)).alias("_ok"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("questions"), F.count(F.when(F.col("_ok"), 1)).alias("accepted"))
        .withColumn("accepted_rate", F.col("accepted") / F.col("questions"))
    )


def answer_latency_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: answered current questions and the median seconds to their first answer.

    The median is approximate (relative rank error at most 1/10000) so that a hot tag's
    latencies are summarised in bounded memory instead of gathered in one place.
    """
    current = _current_with(spark, data_dir, ["CreationDate"]).withColumn(
        "created", post_time("CreationDate")
    )
    first = (
        current.where((F.col("post_type") == posts.ANSWER) & F.col("created").isNotNull())
        .groupBy(F.col("parent_id").alias("id"))
        .agg(F.min("created").alias("first_answer"))
    )
    q = current.where((F.col("post_type") == posts.QUESTION) & F.col("created").isNotNull() & (F.size("tags") > 0))
    latency = q.join(first, "id").select(
        "tags", (F.unix_micros("first_answer") - F.unix_micros("created")).alias("_us")
    )
    return (
        latency.select(F.explode(F.array_distinct("tags")).alias("tag"), "_us")
        .groupBy("tag")
        .agg(
            F.count(F.lit(1)).alias("answered_questions"),
            (F.percentile_approx("_us", 0.5, 10000) / 1_000_000).alias("median_first_answer_seconds"),
        )
    )


def _dated_tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    p = master_posts(spark, data_dir, ["CreationDate"])
    rows = tags.question_tag_rows(p.select(*posts.POST_COLUMNS, "CreationDate"))
    return rows.select("tag", post_time("CreationDate").alias("created"))


def _dated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts with a valid creation time ``created``."""
    current = _current_with(spark, data_dir, ["CreationDate"]).withColumn("created", post_time("CreationDate"))
    return current.where(F.col("created").isNotNull())


def question_wait_curves(spark: SparkSession, data_dir: str, days: tuple[int, ...] = (1, 7, 30, 90, 365)) -> DataFrame:
    """Per tag, the share of questions that still wait for a first answer after some days."""
    checkpoint_root(spark)
    current = _dated_posts(spark, data_dir).select("id", "post_type", "parent_id", "tags", F.unix_micros("created").alias("at")).checkpoint()
    latest = current.agg(F.max("at")).first()[0]
    answers = current.where(F.col("post_type") == posts.ANSWER).groupBy(F.col("parent_id").alias("id")).agg(F.min("at").alias("answer"))
    asked = current.where((F.col("post_type") == posts.QUESTION) & (F.size("tags") > 0)).join(answers, "id", "left")
    waited = F.greatest(F.coalesce("answer", F.lit(latest)) - F.col("at"), F.lit(0))
    return trends.wait_curves(asked.select("tags", waited.alias("waited"), F.col("answer").isNotNull().alias("answered")), days)


def tag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a tag was used about three times as much as usual, or more."""
    checkpoint_root(spark)
    asked = _dated_posts(spark, data_dir).where((F.col("post_type") == posts.QUESTION) & (F.size("tags") > 0))
    return trends.tag_bursts(asked.select(tags.utc_month("created").alias("month"), "tags").checkpoint())


def answers_for_open_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every unanswered question, up to three answered ones with related text."""
    checkpoint_root(spark)
    current = _current_with(spark, data_dir, ["Title", "Body"])
    text = F.lower(F.regexp_replace(F.concat_ws(" ", "Title", "Body"), "<[^>]*>", " "))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    current = current.select("id", "post_type", "parent_id", F.size("tags").alias("tags"), F.when(F.col("post_type") == posts.QUESTION, words).alias("words")).checkpoint()
    answers = current.where(F.col("post_type") == posts.ANSWER).select(F.col("parent_id").alias("id"), F.lit(True).alias("answered")).distinct()
    asked = current.where((F.col("post_type") == posts.QUESTION) & (F.col("tags") > 0)).join(answers, "id", "left")
    return related.related_answered(asked.select("id", F.coalesce("answered", F.lit(False)).alias("answered"), "words"))


def expert_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """A small panel of users who between them have answered in every tag."""
    return routing.cover_tags(views.user_tag_stats(spark, data_dir))


def monthly_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag uses per calendar month of question creation."""
    return tags.monthly_tag_counts(_dated_tag_rows(spark, data_dir))


def tag_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change in each tag's use."""
    return tags.tag_month_growth(tags.monthly_tag_counts(_dated_tag_rows(spark, data_dir)))


def tag_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last question time per tag."""
    return tags.tag_first_seen(_dated_tag_rows(spark, data_dir))


def tag_answer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer volume, total and mean score per tag."""
    return users.tag_answer_scores(views.user_tag_stats(spark, data_dir))


def tag_experts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag, the three users with the best mean answer score."""
    return users.tag_experts(views.user_tag_stats(spark, data_dir))


def user_answer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per answering user: answers, total score and distinct tags reached."""
    p = views.parse_once(spark, data_dir)
    va = posts.valid_answers(p)
    return users.user_answer_summary(va, users.user_tag_stats(va, posts.question_lookup(p)))


def top_answerers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred users with the highest total answer score."""
    summary = user_answer_summary(spark, data_dir)
    ranked = tags.ranked_top(summary, 100, [F.col("total_score").desc(), F.col("owner_id").asc()])
    return ranked.select("rank", "owner_id", "total_score", "answers")


# Stored views against the master dataset ------------------------------------------------


def stale_lookup_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question ids missing from, extra in, or retagged in the stored lookup."""
    rebuilt = posts.question_lookup(views.narrow_posts(master_posts(spark, data_dir)))
    return quality.stale_lookup_questions(rebuilt, tables.question_lookup(spark, data_dir))


def tag_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far stored tag counts are from a full recount."""
    recount = views.tag_counts_view(views.narrow_posts(master_posts(spark, data_dir)))
    return quality.tag_count_drift(tables.tag_count_store(spark, data_dir), recount)


def user_top_tags_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose stored top tags differ from a full recomputation."""
    recomputed = views.user_top_tags_view(views.parse_once(spark, data_dir))
    return quality.user_top_tags_drift(tables.user_top_tag_store(spark, data_dir), recomputed)


# Message log -----------------------------------------------------------------------------


def log_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log partition: record count, offset range, gaps and late records."""
    return quality.log_partition_summary(log_records(spark, data_dir))


def micro_batch_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag counts of each 2-second micro-batch of the log, by record time."""
    p = log_posts(spark, data_dir).withColumn("batch_start", tags.time_bucket(F.col("ts"), MICRO_BATCH_SECONDS))
    rows = tags.question_tag_rows(p.select(*posts.POST_COLUMNS, "batch_start"))
    return tags.count_tags(rows, "batch_start")


def micro_batch_user_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's top three tags within each 2-second micro-batch of the log."""

    p = log_posts(spark, data_dir).withColumn("batch_start", tags.time_bucket(F.col("ts"), MICRO_BATCH_SECONDS))
    va = p.where(posts.is_valid_answer()).select("batch_start", "parent_id", "score", "owner_id")
    return users.top_tags_per_period(va, tables.question_lookup(spark, data_dir), "batch_start")


def _log_valid_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.valid_answers(log_posts(spark, data_dir))


def pending_store_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed tags the store lacks, with their use counts."""
    counts = tags.count_tags(tags.question_tag_rows(log_posts(spark, data_dir).select(*posts.POST_COLUMNS)))
    return counts.join(tables.tag_count_store(spark, data_dir).select("tag"), "tag", "left_anti")


def pending_store_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed answerers the store has no row for: ``owner_id, rows, total_score``."""
    stats = users.user_tag_stats(_log_valid_answers(spark, data_dir), tables.question_lookup(spark, data_dir))
    per_owner = stats.groupBy("owner_id").agg(
        F.sum("count").cast("bigint").alias("rows"), F.sum("total_score").cast("bigint").alias("total_score")
    )
    return per_owner.join(tables.user_top_tag_store(spark, data_dir).select("owner_id"), "owner_id", "left_anti")


def deferred_stream_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed answers whose question arrived on the stream, not in the stored lookup."""
    lp = log_posts(spark, data_dir)
    streamed_questions = quality.question_ids(lp).withColumnRenamed("id", "parent_id")
    stored = tables.question_lookup(spark, data_dir).select(F.col("id").alias("parent_id")).distinct()
    return (
        posts.valid_answers(lp)
        .groupBy("parent_id")
        .agg(F.count(F.lit(1)).alias("answers"))
        .join(stored, "parent_id", "left_anti")
        .join(streamed_questions, "parent_id", "left_semi")
    )
