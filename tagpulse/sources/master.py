"""The master dataset: every raw post line ever loaded or streamed, by load batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.sources.batches import BatchTable

BULK_BATCH = -1


class MasterArchive(BatchTable):
    """Append-only raw post lines: ``value``, ``batch_id`` (-1 for bulk loads).

    Streams append batches with :meth:`append`; lines that are there are never changed.
    :meth:`compact` merges the many small batches of a stream into few large files.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, "value STRING", name="master")

    def load_dump(self, path: str) -> None:
        """Append a text dump (plain, gzip or bzip2; one line per post) as bulk batch -1.

        Lines are kept exactly as read; the line ending, including a carriage return
        before the newline, is not part of the line.
        """
        self.load(self.spark.read.text(path).select("value", F.lit(BULK_BATCH).cast("bigint").alias("batch_id")))

    def load_batches(self, lines: DataFrame) -> None:
        """Append lines that have a ``batch_id`` already, such as those of another archive."""
        self.load(lines.select("value", "batch_id"))
