"""Streaming sources for the post log.

Every reader yields the same columns: ``partition INT, offset BIGINT, ts TIMESTAMP,
value STRING``. A consumer starts at the earliest record and keeps its position in its
own checkpoint, so two consumers each see the whole log.

* ``parquet``: files of log records (the form the log is archived in), read as new
  files arrive. ``max_files`` caps the files per micro-batch.
* ``kafka``: a Kafka topic, from the earliest offset. This needs the Kafka connector on
  the classpath; it is not part of this package's tests.
* ``text`` and ``socket``: plain line streams (files of lines as they arrive, or a TCP
  text feed). They carry no log positions: ``partition`` is 0, ``offset`` null and
  ``ts`` the arrival time. The socket reader is not part of this package's tests.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.sources.snapshots import is_dir
from tagpulse.sources.tables import POST_LOG_SCHEMA


def parquet_log_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Log records from Parquet files under a folder, or from one file of a folder."""
    return parquet_stream(spark, path, POST_LOG_SCHEMA, max_files)


def parquet_stream(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    """Rows of the Parquet files that are or will be under a folder, or of one file of a folder."""
    reader = spark.readStream.schema(schema)
    if not is_dir(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        reader = reader.option("pathGlobFilter", name)
        path = folder
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def kafka_log_stream(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """Log records from a Kafka topic, starting at the earliest offset."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .options(**options)
        .load()
    )
    return raw.select(
        F.col("partition").cast("int"),
        F.col("offset").cast("bigint"),
        F.col("timestamp").alias("ts"),
        F.col("value").cast("string"),
    )


def data_dir_log_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """The ``post_log`` table of a data folder, read as a stream."""
    return parquet_log_stream(spark, f"{data_dir.rstrip('/')}/post_log.parquet", max_files)


def _lines_as_log(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.lit(0).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.current_timestamp().alias("ts"),
        F.col("value"),
    )


def text_line_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Lines of text files arriving in ``folder`` (plain or compressed), one post per line."""
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _lines_as_log(reader.text(folder))


def socket_line_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP text feed."""
    return _lines_as_log(spark.readStream.format("socket").option("host", host).option("port", port).load())
