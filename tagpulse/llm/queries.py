"""Each corpus operator applied to the tables of a data folder.

Every function takes ``(spark, data_dir)``, reads whole tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import decontamination, fingerprints, language_model, languages, licences, mixing, quality, simhash, substrings, toxicity, warc
from tagpulse.session import work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document: three-word shingles, two bits."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, radius=2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 20-word sequences that occur earlier."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return substrings.remove_repeats(docs, window=20, digest_only=True).select("doc_id", "n_words", "n_removed", "kept_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, 1.5 times their size, takes from every document."""
    mixed = mixing.mix(_table(spark, data_dir, "documents"), share=1.5, most=2.0, weights=(5, 2, 1))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = licences.scan_licences(_table(spark, data_dir, "documents"))
    starts = F.transform("places", lambda p: p["start"])
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), "base_labels", "labels", "score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, whole or in reordered parts."""
    return decontamination.leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written as WARC records, normalised and read back: digests, types and references."""
    folder = work_dir(spark, "warc")
    pages = warc.with_revisits(_table(spark, data_dir, "pages"))
    archives = warc.normalise(warc.write_archives(pages, f"{folder}/whole"), f"{folder}/records")
    return warc.read_pages(archives).drop("html", "url")


def edited_document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its half-replaced text, their likeness, and near copies."""
    documents = _table(spark, data_dir, "documents")
    return fingerprints.with_classes(fingerprints.edited_fingerprints(documents), fingerprints.near_copies(documents))


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def _labelled(documents: DataFrame, labels: DataFrame, label: str, held_out: Column) -> DataFrame:
    known = labels.where(~held_out).select("doc_id", F.col(label).alias("label"))
    return documents.select("doc_id", "text").join(known, "doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out."""
    documents, held_out = _table(spark, data_dir, "documents"), _held_out(3, 1)
    model = quality.train(_labelled(documents, _table(spark, data_dir, "labels"), "quality", held_out))
    scored = quality.score(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out."""
    documents, held_out = _table(spark, data_dir, "documents"), _held_out(4, 2)
    network = toxicity.train(_labelled(documents, _table(spark, data_dir, "labels"), "toxic", held_out))
    scored = toxicity.score(documents, network)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page, from its text, markup, address and host."""
    known = languages.train(_table(spark, data_dir, "documents").select("doc_id", "text", "lang"))
    return languages.identify(_table(spark, data_dir, "pages"), *known)


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents is held out."""
    documents, held_out = _table(spark, data_dir, "documents").select("doc_id", "text"), _held_out(7, 2)
    scored = language_model.score_texts(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
