"""Views that are exact from the stream alone, with no refresh in between.

Two streaming queries share the work. The first parses every line once, those of the history
and those of the log, and keeps the narrow posts. The second joins answers to questions as a
stream-stream join: Spark remembers both sides, so a pair counts in the micro-batch that
completes it, whichever of the two came first. The totals each micro-batch adds are one batch
of increments in the view store, for both views at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.operators import posts, tags, users
from tagpulse.operators.posts import parse_lines
from tagpulse.sources.snapshots import ViewStore
from tagpulse.streaming.runner import start

NARROW_POST_SCHEMA = "id BIGINT, post_type STRING, parent_id BIGINT, score BIGINT, owner_id BIGINT, tags ARRAY<STRING>"
#: Totals by user and tag; rows without a user hold the uses of a tag on questions.
TOTALS = "exact_totals"
TOTALS_SCHEMA = "owner_id BIGINT, tag STRING, total_score BIGINT, count BIGINT"


def start_parsing(lines: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Write the questions and answers among streamed ``lines`` (``value``) to ``out``, each line once."""
    parsed = parse_lines(lines, keep=()).where("is_post").where(F.col("post_type").isin(posts.QUESTION, posts.ANSWER))
    writer = parsed.select(*posts.POST_COLUMNS).writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start() if once else writer.start()


def counted_rows(narrow: DataFrame) -> DataFrame:
    """``owner_id, tag, score`` of each answer under each of its question's tags, and of each tag use.

    Tag uses have no owner. ``narrow`` is a stream of posts. Repeated lines count again: another
    copy of a question counts all its answers once more, earlier and later ones.
    """
    questions = posts.question_lookup(narrow).select(F.col("id").alias("question_id"), "tags")
    joined = posts.valid_answers(narrow).join(questions, F.expr("parent_id = question_id"))
    uses = tags.question_tag_rows(narrow).select(F.lit(None).cast("bigint").alias("owner_id"), "tag", F.lit(0).cast("bigint").alias("score"))
    return joined.select("owner_id", F.explode("tags").alias("tag"), "score").unionByName(uses)


def start_exact_views(narrow: DataFrame, store: ViewStore, checkpoint: str, once: bool = True):
    """Keep both views of ``store`` exact from a stream of posts.

    A micro-batch that Spark runs again replaces its own increments, so no record is lost or
    counted twice. The store must not be shared with another stream.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("owner_id", "tag").agg(F.sum("score").alias("total_score"), F.count("*").alias("count"))
        store.write_batch(batch_id, {TOTALS: sums.withColumn("batch_id", F.lit(batch_id).cast("bigint"))})

    return start(counted_rows(narrow), on_batch, checkpoint, once=once)


def exact_totals(store: ViewStore, version: int | None = None) -> DataFrame:
    """The totals after the last complete micro-batch, or as of a version of the store."""
    version = store.log.version() if version is None else version
    rows = store.read(TOTALS, TOTALS_SCHEMA, version).unionByName(store.deltas(TOTALS, TOTALS_SCHEMA, version).drop("batch_id"))
    return rows.groupBy("owner_id", "tag").agg(F.sum("total_score").alias("total_score"), F.sum("count").alias("count"))


def fold_increments(store: ViewStore) -> None:
    """Add up the increments so far, so that readers have fewer of them to sum. No total changes."""
    version = store.log.version()
    last = store.increments(TOTALS).last(version)
    if last is not None:
        store.publish({TOTALS: exact_totals(store, version)}, last)


def exact_views(store: ViewStore) -> DataFrame:
    """Both views: ``view, owner_id, rank, tag, total_score, count``.

    Rows of ``tag_counts`` have owner -1 and neither rank nor score; those of ``user_top_tags``
    are each user's best three tags. Both come from the same version of the store.
    """
    totals, none = exact_totals(store), F.lit(None).cast("bigint")
    counts = totals.where("owner_id is null").select(
        F.lit("tag_counts").alias("view"), F.lit(-1).cast("bigint").alias("owner_id"), none.alias("rank"), "tag", none.alias("total_score"), "count"
    )
    top = users.top_user_tags(totals.where("owner_id is not null"))
    return counts.unionByName(top.select(F.lit("user_top_tags").alias("view"), "owner_id", F.col("tag_rank").alias("rank"), "tag", "total_score", "count"))
