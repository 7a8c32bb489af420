"""Readers for the stored tables, each with a fixed schema.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``): the master
dataset ``post_lines``, the message-log topic ``post_log`` and the three serving tables
``question_lookup``, ``tag_count_store`` and ``user_top_tag_store``. Schemas are given,
never inferred, so a reader's columns do not depend on the files it finds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POST_LINES_SCHEMA = "value STRING, batch_id BIGINT"
POST_LOG_SCHEMA = "offset BIGINT, partition INT, ts TIMESTAMP, value STRING"
QUESTION_LOOKUP_SCHEMA = "id BIGINT, tags ARRAY<STRING>"
TAG_COUNT_SCHEMA = "tag STRING, count BIGINT"
USER_TOP_TAGS_SCHEMA = (
    "owner_id BIGINT, tags ARRAY<STRUCT<tag: STRING, total_score: BIGINT, count: BIGINT>>"
)

SCHEMAS = {
    "post_lines": POST_LINES_SCHEMA,
    "post_log": POST_LOG_SCHEMA,
    "question_lookup": QUESTION_LOOKUP_SCHEMA,
    "tag_count_store": TAG_COUNT_SCHEMA,
    "user_top_tag_store": USER_TOP_TAGS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def post_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The master dataset: ``value`` (one raw line) and ``batch_id`` (load batch, -1 bulk)."""
    return read_table(spark, folder, "post_lines")


def post_log(spark: SparkSession, folder: str) -> DataFrame:
    """The message log as a table: ``offset``, ``partition``, ``ts``, ``value``."""
    return read_table(spark, folder, "post_log")


def question_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The stored question lookup: ``id``, ``tags``."""
    return read_table(spark, folder, "question_lookup")


def tag_count_store(spark: SparkSession, folder: str) -> DataFrame:
    """The stored tag-count view: ``tag``, ``count``."""
    return read_table(spark, folder, "tag_count_store")


def user_top_tag_store(spark: SparkSession, folder: str) -> DataFrame:
    """The stored top-tags view: ``owner_id``, ``tags`` (up to three, best first)."""
    return read_table(spark, folder, "user_top_tag_store")
