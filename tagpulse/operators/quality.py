"""Data-quality reports over the master dataset, the log and the stored views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions.text import owner_kind
from tagpulse.operators.posts import ANSWER, QUESTION, answers, questions


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Values stored in two or more rows: ``value``, ``copies``, ``batches``.

    One grouping, combined in each task first, so a line is read once and travels at most
    once per task.
    """
    return (
        lines.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.size(F.collect_set("batch_id")).cast("bigint").alias("batches"),
        )
        .where("copies >= 2")
    )


def conflicting_post_versions(parsed: DataFrame) -> DataFrame:
    """Post ids stored with two or more distinct lines.

    ``parsed`` holds ``id``, ``batch_id`` and ``value`` of post lines. Lines are compared
    by SHA-256 digest, so the shuffles carry 32 bytes per line instead of the line.
    Columns: ``id, versions, lines, first_batch, last_batch``.
    """
    per_version = (
        parsed.where(F.col("id").isNotNull())
        .groupBy("id", F.sha2("value", 256).alias("_digest"))
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.min("batch_id").alias("_first"),
            F.max("batch_id").alias("_last"),
        )
    )
    return (
        per_version.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("_lines").cast("bigint").alias("lines"),
            F.min("_first").alias("first_batch"),
            F.max("_last").alias("last_batch"),
        )
        .where("versions >= 2")
    )


CURRENT_POST_COLUMNS = ("id", "post_type", "parent_id", "score", "owner_id", "tags", "batch_id", "value")


def _newest(columns: list[str]):
    """The newest version of a post, as a struct that holds its line once.

    Structs compare field by field: batch, then LastActivityDate as text (absent lowest),
    then the line. Fields after the line are equal whenever the line is.
    """
    order = ["batch_id", "LastActivityDate", "value"]
    return F.max(F.struct(*order, *[c for c in columns if c not in order]))


def current_posts(parsed: DataFrame) -> DataFrame:
    """The newest version of every post id, with the columns of a parsed post and its line.

    ``parsed`` holds the post columns, ``batch_id``, ``value`` and ``LastActivityDate``.
    Partial aggregation keeps one candidate per id per task before the shuffle.
    """
    return (
        parsed.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(_newest(CURRENT_POST_COLUMNS).alias("_kept"))
        .select(*[F.col(f"_kept.{c}").alias(c) for c in CURRENT_POST_COLUMNS])
    )


def current_attributes(parsed: DataFrame, attributes: list[str]) -> DataFrame:
    """``id``, ``post_type`` and the given attribute columns of each id's newest version."""
    columns = ["post_type", *attributes]
    return (
        parsed.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(_newest(columns).alias("_kept"))
        .select("id", *[F.col(f"_kept.{c}").alias(c) for c in columns])
    )


#: The stored table of current posts: their columns and what the next merge compares.
MERGED_POST_SCHEMA = (
    "id BIGINT, post_type STRING, parent_id BIGINT, score BIGINT, owner_id BIGINT, tags ARRAY<STRING>, "
    "batch_id BIGINT, value STRING, LastActivityDate STRING"
)


def merge_current_posts(current: DataFrame, parsed_batch: DataFrame) -> DataFrame:
    """Upsert one load batch into a current-posts table, keeping the newer version per id.

    Applying the same batch twice leaves the table as it was, and applying batches one at
    a time in batch order gives :func:`current_posts` of all of them. ``current`` needs a
    ``LastActivityDate`` column; it is kept in the result for the next merge.
    """
    cols = [*CURRENT_POST_COLUMNS, "LastActivityDate"]
    both = current.select(*cols).unionByName(parsed_batch.where(F.col("id").isNotNull()).select(*cols))
    return (
        both.groupBy("id")
        .agg(_newest(cols).alias("_kept"))
        .select(*[F.col(f"_kept.{c}").alias(c) for c in cols])
    )


def post_type_counts(posts: DataFrame) -> DataFrame:
    """Posts per raw ``post_type`` value (null for posts without one): ``post_type``, ``posts``."""
    return posts.groupBy("post_type").agg(F.count(F.lit(1)).alias("posts"))


def owner_kind_counts(parsed_posts: DataFrame) -> DataFrame:
    """Answers per owner kind (see :func:`tagpulse.functions.text.owner_kind`)."""
    return (
        answers(parsed_posts)
        .groupBy(owner_kind("owner_raw").alias("owner_kind"))
        .agg(F.count(F.lit(1)).alias("answers"))
    )


def archive_batch_summary(parsed_lines: DataFrame) -> DataFrame:
    """Per load batch: ``lines, posts, questions, answers, malformed``."""
    pt = F.col("post_type")
    post = F.col("is_post")
    return (
        parsed_lines.groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(post, 1)).alias("posts"),
            F.count(F.when(post & (pt == QUESTION), 1)).alias("questions"),
            F.count(F.when(post & (pt == ANSWER), 1)).alias("answers"),
        )
        .withColumn("malformed", F.col("lines") - F.col("posts"))
    )


def log_partition_summary(log: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Per log partition: ``records, min_offset, max_offset, missing_offsets, late_records``.

    A record is late when an earlier offset of its partition has a later ``ts``. The
    running maximum is computed in two levels: within blocks of ``block_size`` offsets,
    and across the per-block maxima. No task holds more than one block of one
    partition, however large a partition grows.
    """
    blocked = log.withColumn("_block", F.floor(F.col("offset") / block_size))
    within = Window.partitionBy("partition", "_block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocked.groupBy("partition", "_block").agg(F.max("ts").alias("_block_max"))
    earlier = Window.partitionBy("partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before_block = blocks.select(
        "partition", "_block", F.max("_block_max").over(earlier).alias("_before_block")
    )
    flagged = (
        blocked.withColumn("_before_in_block", F.max("ts").over(within))
        .join(before_block, ["partition", "_block"])
        .withColumn(
            "_late",
            (F.col("ts") < F.col("_before_in_block")) | (F.col("ts") < F.col("_before_block")),
        )
    )
    return (
        flagged.groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.count(F.when(F.col("_late"), 1)).alias("late_records"),
        )
        .withColumn(
            "missing_offsets",
            F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"),
        )
        .select("partition", "records", "min_offset", "max_offset", "missing_offsets", "late_records")
    )


def question_ids(posts: DataFrame) -> DataFrame:
    """Distinct ids of question posts."""
    return questions(posts).where(F.col("id").isNotNull()).select("id").distinct()


def orphan_answers(posts: DataFrame) -> DataFrame:
    """Answer lines whose parent is no question post, per parent: ``parent_id``, ``answers``."""
    replies = answers(posts).where(F.col("parent_id").isNotNull()).select("parent_id")
    per_parent = replies.groupBy("parent_id").agg(F.count(F.lit(1)).alias("answers"))
    known = question_ids(posts).withColumnRenamed("id", "parent_id")
    return per_parent.join(known, "parent_id", "left_anti")


def question_answer_counts(posts: DataFrame) -> DataFrame:
    """Per question id: ``answers`` (answer lines, any owner) and ``total_score`` (0 when none)."""
    replies = (
        answers(posts)
        .where(F.col("parent_id").isNotNull())
        .groupBy("parent_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("score").alias("_s"))
        .withColumnRenamed("parent_id", "id")
    )
    return question_ids(posts).join(replies, "id", "left").select(
        "id",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("answers"),
        F.coalesce("_s", F.lit(0)).cast("bigint").alias("total_score"),
    )


def unanswered_questions_by_tag(lookup: DataFrame, posts: DataFrame) -> DataFrame:
    """Per tag: question rows (from ``lookup``) that no answer post points at."""
    answered = answers(posts).where(F.col("parent_id").isNotNull()).select(F.col("parent_id").alias("id")).distinct()
    return (
        lookup.join(answered, "id", "left_anti")
        .select(F.explode(F.array_distinct("tags")).alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("questions"))
    )


def stale_lookup_questions(rebuilt: DataFrame, stored: DataFrame) -> DataFrame:
    """Ids whose set of tag arrays differs between a rebuilt and a stored lookup.

    ``status`` is ``missing`` (only rebuilt has the id), ``extra`` (only stored) or
    ``different``.
    """
    def tag_sets(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("id").agg(F.array_sort(F.collect_set("tags")).alias(name))

    both = tag_sets(rebuilt, "_p").join(tag_sets(stored, "_s"), "id", "full_outer")
    status = (
        F.when(F.col("_s").isNull(), F.lit("missing"))
        .when(F.col("_p").isNull(), F.lit("extra"))
        .when(F.col("_p") != F.col("_s"), F.lit("different"))
    )
    return both.select("id", status.alias("status")).where(F.col("status").isNotNull())


def tag_count_drift(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Tags whose stored count differs from a recount: ``tag, stored, recomputed, diff``."""
    both = stored.select("tag", F.col("count").alias("stored")).join(
        recomputed.select("tag", F.col("count").alias("recomputed")), "tag", "full_outer"
    )
    return both.where(~F.col("stored").eqNullSafe(F.col("recomputed"))).select(
        "tag",
        "stored",
        "recomputed",
        (F.coalesce("recomputed", F.lit(0)) - F.coalesce("stored", F.lit(0))).alias("diff"),
    )


def user_top_tags_drift(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Users whose stored ranked tag names differ from a recomputation."""
    def names(df: DataFrame, name: str) -> DataFrame:
        return df.select("owner_id", F.transform("tags", lambda e: e["tag"]).alias(name))

    both = names(stored, "stored_tags").join(names(recomputed, "recomputed_tags"), "owner_id", "full_outer")
    return both.where(~F.col("stored_tags").eqNullSafe(F.col("recomputed_tags")))
