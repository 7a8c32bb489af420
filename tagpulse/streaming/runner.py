"""Running streaming queries and reading what they wrote.

Micro-batch outputs are batches of a :class:`~tagpulse.sources.batches.BatchTable`. A batch
that Spark re-runs after a failure replaces its own output instead of adding to it; with
the checkpoint this gives exactly-once results, and a half-written batch is never seen.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagpulse.sources.batches import BatchTable
from tagpulse.sources.commits import hadoop_fs

# Default micro-batch interval of the live jobs.
LIVE_INTERVAL = "2 seconds"


def start(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    once: bool = True,
    output_mode: str = "append",
    interval: str = LIVE_INTERVAL,
) -> StreamingQuery:
    """Start ``stream`` with ``on_batch`` per micro-batch.

    ``once`` processes everything available and stops (``availableNow``); otherwise the
    query runs on a processing-time trigger of ``interval``.
    """
    writer = stream.writeStream.foreachBatch(on_batch).outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the query with this checkpoint; a new checkpoint gets a new one."""
    fs, path = hadoop_fs(spark, f"{checkpoint.rstrip('/')}/metadata")
    stream = fs.open(path)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))["id"]
    finally:
        stream.close()


def batch_writer(out: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler that stores each batch's rows, replacing those of an earlier try."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        BatchTable(batch.sparkSession, out, "").replace(rows, [batch_id])

    return write


def read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All complete batch outputs under ``out``, with their ``batch_id``."""
    return BatchTable(spark, out, schema).read()


def latest_per_key(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For update-mode outputs: each key's row from the latest batch that emitted it."""
    values = [c for c in updates.columns if c not in (*keys, "batch_id")]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
