"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. :func:`run` applies
them in order to the folder's ``documents`` and writes every stage's result as Parquet, so
that a lost executor never costs a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import decontamination, mixing, quality, simhash, substrings
from tagpulse.session import work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the folder's labels, rejects.

    Every row is judged by its text alone, so repeated rows and rows without an id are
    treated like any other.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = quality.train(docs.select("doc_id", "text").join(labels, "doc_id"))
    return quality.keep_good(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of every group of near duplicates.

    Of rows that share an id one stays. Rows without an id cannot be told apart and go.
    """
    docs = docs.where("doc_id is not null")
    groups = simhash.near_duplicates(docs, shingle_words=3, radius=2)
    extra = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").dropDuplicates(["doc_id"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut 20-word sequences that occur earlier; documents of which nothing is left go.

    Rows that share an id are one document and do not repeat each other; rows without an id
    stay whole.
    """
    cut = substrings.remove_repeats(docs, window=20).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, whole or in reordered parts.

    If a text leaks, all rows with its id go; rows without an id are not judged and stay.
    """
    leaks = decontamination.leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of the mix, with ``copies``: how often each one is to be read.

    Rows without an id take no part and count towards no source. Rows that share an id are
    read equally often.
    """
    docs = docs.where("doc_id is not null")
    mixed = mixing.mix(docs).where("taken > 0")
    copies = mixed.groupBy("doc_id").agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("copies"))
    return docs.drop("copies").join(copies, "doc_id")


STAGES = [
    ("drop_low_quality", drop_low_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("cut_repeated_passages", cut_repeated_passages),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("mix_sources", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the mixed corpus."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
