"""Loading helpers shared by the job plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators.posts import POST_COLUMNS, parse_lines
from tagpulse.sources import tables
from tagpulse.sources.master import BULK_BATCH, MasterArchive
from tagpulse.sources.snapshots import path_exists


def spread(df: DataFrame) -> DataFrame:
    """Redistribute a scan that yields fewer partitions than the cluster has cores.

    Parsing is CPU-bound, so a single large row group would otherwise run in one task.
    Large inputs already split into many partitions and pass through unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_master(spark: SparkSession, path: str) -> DataFrame:
    """The master dataset (``value``, ``batch_id``) at ``path``.

    ``path`` is a data folder with a ``post_lines`` table, a master archive, or a raw posts
    file (plain, gzip or bzip2; a folder of such files also works), read as batch -1.
    """
    if path_exists(spark, tables.table_path(path, "post_lines")):
        return tables.post_lines(spark, path)
    if _is_archive(spark, path):
        return MasterArchive(spark, path).read()
    return spark.read.text(path).select("value", F.lit(BULK_BATCH).cast("bigint").alias("batch_id"))


def _is_archive(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/_commits")


def last_batch(spark: SparkSession, path: str) -> int | None:
    """The largest batch id of the master dataset at ``path`` (see :func:`read_master`)."""
    if path_exists(spark, tables.table_path(path, "post_lines")):
        return tables.post_lines(spark, path).agg(F.max("batch_id")).first()[0]
    return MasterArchive(spark, path).last() if _is_archive(spark, path) else BULK_BATCH


def master_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The master dataset of :func:`read_master`, over at least as many tasks as cores."""
    return spread(read_master(spark, folder))


def parsed_master(
    spark: SparkSession,
    folder: str,
    attributes: Sequence[str] = (),
    keep_value: bool = False,
    **options,
) -> DataFrame:
    """Every master line parsed, with ``is_post`` (``options`` as in :func:`parse_lines`)."""
    return parse_lines(master_lines(spark, folder), attributes=attributes, keep_value=keep_value, **options)


def master_posts(
    spark: SparkSession,
    folder: str,
    attributes: Sequence[str] = (),
    keep_value: bool = False,
) -> DataFrame:
    """Posts of the master dataset: post columns, ``batch_id``, ``owner_raw`` and extras."""
    return parsed_master(spark, folder, attributes, keep_value).where("is_post").drop("is_post")


def log_records(spark: SparkSession, folder: str) -> DataFrame:
    """The message log as a batch table (``offset, partition, ts, value``)."""
    return spread(tables.post_log(spark, folder))


def parsed_log(spark: SparkSession, folder: str, attributes: Sequence[str] = ()) -> DataFrame:
    """Log records parsed like master lines; keeps ``partition``, ``offset`` and ``ts``."""
    return parse_lines(
        log_records(spark, folder), attributes=attributes, keep=("partition", "offset", "ts")
    )


def log_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts of the log: post columns with ``partition``, ``offset``, ``ts``."""
    return parsed_log(spark, folder).where("is_post").select(*POST_COLUMNS, "owner_raw", "partition", "offset", "ts")
