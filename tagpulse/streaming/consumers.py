"""Consumers of the post log: replay, archive, quarantine, dedup and running aggregates.

Every consumer starts at the earliest record and owns its checkpoint, so consumers are
independent and each resumes after its last committed micro-batch. Outputs are
written per micro-batch (see :mod:`tagpulse.streaming.runner`) or through the file sink,
both exactly-once with the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import posts, tags
from tagpulse.operators.posts import parse_lines
from tagpulse.sources.master import MasterArchive
from tagpulse.streaming.runner import batch_writer, run_to_end, start, stream_id


def stream_posts(log_stream: DataFrame) -> DataFrame:
    """Posts of a log stream (stateless per record): post columns, ``owner_raw``, position."""
    return (
        parse_lines(log_stream, keep=("partition", "offset", "ts"))
        .where("is_post")
        .select(*posts.POST_COLUMNS, "owner_raw", "partition", "offset", "ts")
    )


def replay(log_stream: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Deliver every record once to ``out`` (file sink), resuming from ``checkpoint``."""
    writer = (
        log_stream.select("partition", "offset", "ts", "value")
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(availableNow=True).start() if once else writer.start()


def quarantine(log_stream: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Divert records that are not posts to their own table; the stream never stops on them."""
    bad = posts.not_elements(log_stream).select("partition", "offset", "value")
    writer = bad.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start() if once else writer.start()


def archive(log_stream: DataFrame, master: MasterArchive, checkpoint: str, once: bool = True):
    """Append every record's raw line, unparsed, to the master dataset.

    Each micro-batch becomes one archive batch, however many streams append at the same time.
    One that Spark re-runs adds nothing, and readers only see complete batches.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        master.append(batch.select("value"), stream_id(batch.sparkSession, checkpoint), batch_id)

    return start(log_stream, on_batch, checkpoint, once=once)


def static_join_rows(log_stream: DataFrame, lookup_path: str, lookup_schema: str, out: str, checkpoint: str):
    """Per micro-batch: valid answers joined to the lookup, one row per tag token.

    The lookup is read afresh in every micro-batch, so a refreshed lookup is seen at the
    next batch.
    """
    spark = log_stream.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        lookup = spark.read.schema(lookup_schema).parquet(lookup_path)
        answers = posts.valid_answers(parse_lines(batch, keep=()).where("is_post"))
        rows = answers.join(lookup, answers["parent_id"] == lookup["id"]).select(
            "owner_id", "score", F.explode("tags").alias("tag")
        )
        batch_writer(out)(rows, batch_id)

    return start(log_stream, on_batch, checkpoint)


def running_aggregate(aggregated: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Run a streaming aggregation in update mode, storing each batch's updated rows.

    Spark keeps the aggregation state in the checkpoint; after a restart no record is
    counted twice. The current result is each key's row from its latest batch.
    """
    return start(aggregated, batch_writer(out), checkpoint, once=once, output_mode="update")


def earliest_post_per_id(log_stream: DataFrame) -> DataFrame:
    """Streaming dedup state: per post id, the smallest (ts, partition, offset) of its records.

    The state holds log positions only; the lines stay in the log.
    """
    p = parse_lines(log_stream, keep=("partition", "offset", "ts"))
    p = p.where(F.col("is_post") & F.col("id").isNotNull())
    best = F.min(F.struct("ts", "partition", "offset"))
    return p.groupBy("id").agg(best.alias("_first"))


def windowed_tag_counts(log_stream: DataFrame, seconds: int) -> DataFrame:
    """Streaming tag uses on question records per tumbling window of ``seconds`` of ``ts``."""
    rows = tags.question_tag_rows(stream_posts(log_stream).select(*posts.POST_COLUMNS, "ts"))
    return rows.groupBy(tags.time_bucket(F.col("ts"), seconds).alias("window_start"), "tag").agg(
        F.count(F.lit(1)).alias("count")
    )


def user_answer_counts(log_stream: DataFrame) -> DataFrame:
    """Streaming per-user answer count and total score over valid answer records."""
    answers = posts.valid_answers(stream_posts(log_stream))
    return answers.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("answers"), F.sum("score").cast("bigint").alias("total_score")
    )


def answer_events(log_stream: DataFrame, out: str, checkpoint: str):
    """Append ``(owner_id, ts)`` of every valid answer record to ``out`` (file sink)."""
    events = stream_posts(log_stream).where(posts.is_valid_answer()).select("owner_id", "ts")
    return (
        events.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_file_sink(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """Rows committed by a file-sink query (its metadata log lists complete files only)."""
    return spark.read.schema(schema).parquet(out)


__all__ = [
    "answer_events",
    "archive",
    "earliest_post_per_id",
    "quarantine",
    "read_file_sink",
    "replay",
    "run_to_end",
    "running_aggregate",
    "static_join_rows",
    "stream_posts",
    "user_answer_counts",
    "windowed_tag_counts",
]
