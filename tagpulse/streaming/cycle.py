"""Archive, live views and periodic refreshes together on one store.

The job archives every record, adds its increments to the live views and, whenever the log
reaches a new period, first rebuilds all views from the archive. For every period it reports
what the views could not count until the next refresh: uses of tags they do not have, and
answers to questions missing from the lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.operators import posts, tags
from tagpulse.plans import views
from tagpulse.sources import tables
from tagpulse.sources.batches import BatchTable
from tagpulse.sources.master import MasterArchive
from tagpulse.sources.snapshots import ViewStore
from tagpulse.streaming.live import QUESTIONS, TAG_COUNTS, apply_increments, batch_posts
from tagpulse.streaming.runner import start, stream_id

REPORT_SCHEMA = (
    "period_start TIMESTAMP, records BIGINT, tag_uses BIGINT, pending_tag_uses BIGINT, answers BIGINT, deferred_answers BIGINT"
)


def uncounted(records: int, parsed: DataFrame, counts: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row of totals: how much of ``parsed`` the given views cannot count."""
    used = tags.question_tag_rows(parsed).groupBy("tag").agg(F.count("*").alias("n")).join(counts.select("tag", F.lit(1).alias("_known")), "tag", "left")
    used = used.agg(F.sum("n").alias("tag_uses"), F.sum(F.when(F.col("_known").isNull(), F.col("n"))).alias("pending_tag_uses"))
    asked = posts.valid_answers(parsed).groupBy("parent_id").agg(F.count("*").alias("n"))
    asked = asked.join(lookup.select(F.col("id").alias("parent_id"), F.lit(1).alias("_known")).distinct(), "parent_id", "left")
    asked = asked.agg(F.sum("n").alias("answers"), F.sum(F.when(F.col("_known").isNull(), F.col("n"))).alias("deferred_answers"))
    columns = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("tag_uses", "pending_tag_uses", "answers", "deferred_answers")]
    return used.join(asked, F.lit(True)).select(F.lit(records).cast("long").alias("records"), *columns)


def start_refresh_cycle(
    log_stream: DataFrame, master: MasterArchive, store: ViewStore, report: str, checkpoint: str, hours: int = 24, once: bool = True
):
    """Start the job. ``report`` is a folder for one row per micro-batch and period.

    A micro-batch that spans several periods is taken period by period. Every step is
    recorded under the micro-batch and period, so that a restarted job repeats none of them.
    A late record counts in its own period, against the views of that period's refresh.
    """
    spark, table = log_stream.sparkSession, BatchTable(log_stream.sparkSession, report, REPORT_SCHEMA)
    archived: dict[frozenset[str], DataFrame] = {}

    def refresh(period: int) -> int:
        """The store's version after the refresh before ``period``, which runs only once."""
        key = f"refresh/{period}"
        done = {int(k.split("/")[1]): v for k, v in store.log.state().items() if k.startswith("refresh/")}
        if period not in done:
            # A record later than a whole period meets the oldest refresh that there was.
            version = views.refresh_archive(spark, master, store, archived) if period > max(done, default=period - 1) else done[min(done)]
            store.log.commit(lambda now: {key: version})
            return version
        return done[period]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        stream, rows = stream_id(spark, checkpoint), []
        batch = batch.withColumn("_period", F.floor(F.unix_seconds("ts") / (hours * 3600))).persist()
        for period, records in sorted(tuple(r) for r in batch.groupBy("_period").count().collect()):
            version, part = refresh(period), batch.where(F.col("_period") == period)
            number = master.append(part.select("value"), f"{stream}/{period}", batch_id, least=(store.cutoff() or 0) + 1)
            parsed = batch_posts(part).persist()
            apply_increments(store, parsed, number)
            views_then = (store.read(name, schema, version) for name, schema in ((TAG_COUNTS, tables.TAG_COUNT_SCHEMA), (QUESTIONS, tables.QUESTION_LOOKUP_SCHEMA)))
            row = uncounted(records, parsed, *views_then).first()
            rows.append((period * hours * 3600, *row))
            parsed.unpersist()
        found = spark.createDataFrame(rows, REPORT_SCHEMA.replace("TIMESTAMP", "BIGINT")).withColumn("period_start", F.timestamp_seconds("period_start"))
        table.replace(found.withColumn("batch_id", F.lit(batch_id).cast("long")), [batch_id])
        batch.unpersist()

    return start(log_stream, on_batch, checkpoint, once=once)


def cycle_report(table: BatchTable) -> DataFrame:
    """What the views could not count, per period."""
    totals = [F.sum(c).cast("long").alias(c) for c in ("records", "tag_uses", "pending_tag_uses", "answers", "deferred_answers")]
    return table.read().groupBy("period_start").agg(*totals)
