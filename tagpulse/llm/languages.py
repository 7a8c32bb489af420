"""The language of web pages, by fusing text with what page, address and host say.

Each piece of evidence gives a likelihood for every language, and Bayes' rule multiplies
them: letter triples of the visible text, the language that the markup declares, the country
suffix of the address, and a prior for the host. Host priors are smoothed hierarchically:
a host leans on its registered domain, and a domain on the whole crawl. A page's own text does
not count towards the priors of its host and domain. All counts of pages
come from grouped aggregation, so hosts may have any number of pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm import words as W
from tagpulse.session import checkpoint_root

#: At most this many labelled texts of each language, each of at most this many characters.
TRAINING_TEXTS = 400
TRAINING_CHARACTERS = 20_000
TRIPLES = 1 << 13
#: Pages that the level above counts for when a host or domain is new.
PRIOR_PAGES = 5.0
#: How often declarations are taken to be right.
DECLARED_RIGHT = 0.8
SUFFIX_RIGHT = 0.7
#: Neighbouring triples are not independent; each counts for less than a full observation.
TEXT_WEIGHT = 0.25

#: Address suffixes of countries with one main language.
SUFFIX_LANGUAGES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "uk": "en", "us": "en", "au": "en", "ie": "en"}


def visible_text(html: Column) -> Column:
    """Page text without scripts, styles, comments and tags."""
    hidden = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->"
    return F.regexp_replace(F.regexp_replace(F.coalesce(html, F.lit("")), hidden, " "), r"<[^>]*+>", " ")


def declared_language(html: Column) -> Column:
    """Primary tag of the ``lang`` attribute of the page's root element, or null."""
    found = F.regexp_extract(html, r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]{2,3})\b""", 1)
    return F.when(found != "", F.lower(found))


def host(url: Column) -> Column:
    found = F.regexp_extract(url, r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(found != "", F.lower(found))


def registered_domain(host: Column) -> Column:
    """The last two labels of a host, or three below common second levels such as ``co.uk``."""
    shared = host.rlike(r"\.(ac|co|com|edu|gov|net|org)\.[a-z]{2}$")
    return F.when(shared, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def _triple_counts(rows: DataFrame, carried: list[str], kinds: str, finish) -> DataFrame:
    """``finish(carried columns, triple counts)`` for blocks of texts in the last column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.pieces(batch.column(len(carried)), 1 << 20):
                data = W.LOWER[piece.data].astype(np.int64)
                data[(data < 97) | ((data > 122) & (data < 128))] = 32
                row = np.repeat(np.arange(len(piece)), np.diff(piece.offsets))
                triple = (data[:-2] * 961 + data[1:-1] * 31 + data[2:]) % TRIPLES if len(data) > 2 else data[:0]
                # Runs of blanks and triples across two texts say nothing.
                useful = (row[: len(triple)] == row[2:]) & ((data[:-2] != 32) | (data[1:-1] != 32)) if len(triple) else triple > 0
                for at in range(0, len(piece), 256):
                    end = min(at + 256, len(piece))
                    low, high = np.searchsorted(row[: len(triple)], [at, end])
                    kept = useful[low:high]
                    cells = ((row[low:high] - at) * TRIPLES + triple[low:high])[kept]
                    counts = np.bincount(cells, minlength=(end - at) * TRIPLES).reshape(end - at, TRIPLES)
                    yield finish([batch.column(i).slice(piece.first + at, end - at) for i in range(len(carried))], counts)

    return rows.mapInArrow(run, kinds)


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log-likelihoods of letter triples, from ``labelled(doc_id, text, lang)``.

    Takes at most ``TRAINING_TEXTS`` texts of each language, chosen by a hash of their id. Those
    of over ``TRAINING_CHARACTERS`` characters are taken only where there are too few others.
    """
    place = F.row_number().over(Window.partitionBy("lang").orderBy("long", F.xxhash64("doc_id"), "doc_id"))
    long = (F.length("text") > TRAINING_CHARACTERS).alias("long")
    ids = labelled.where("lang is not null and text is not null").select("doc_id", "lang", long).withColumn("place", place).where(F.col("place") <= TRAINING_TEXTS)
    sample = labelled.join(F.broadcast(ids.select("doc_id", "lang")), ["doc_id", "lang"], "left_semi")

    def pack(carried: list[pa.Array], counts: np.ndarray) -> pa.RecordBatch:
        names = np.array(carried[0].to_pylist())
        present = sorted(set(names.tolist()))
        sums = [counts[names == x].sum(axis=0).astype(np.int64).tobytes() for x in present]
        return pa.RecordBatch.from_arrays([pa.array(present), pa.array(sums, pa.binary())], names=["lang", "counts"])

    sums: dict[str, np.ndarray] = {}
    for row in _triple_counts(sample.select("lang", "text"), ["lang"], "lang string, counts binary", pack).toLocalIterator():
        sums[row["lang"]] = sums.get(row["lang"], np.ones(TRIPLES)) + np.frombuffer(row["counts"], dtype=np.int64)
    if not sums:
        return ["und"], np.zeros((1, TRIPLES))
    totals = np.stack([sums[x] for x in sorted(sums)])
    return sorted(sums), np.log(totals / totals.sum(axis=1, keepdims=True))


def _add(*parts: Column) -> Column:
    """Element-wise sum of arrays of scores."""
    return reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y), parts)


def _smoothed(counts: Column, above: Column) -> Column:
    """Shares of languages by ``counts``, leaning on the shares of the level above."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.zip_with(counts, above, lambda n, p: (n + F.lit(PRIOR_PAGES) * p) / (total + F.lit(PRIOR_PAGES)))


def identify(pages: DataFrame, languages: list[str], triples: np.ndarray) -> DataFrame:
    """``(page_id, language, probability, text_language, declared, suffix, host)`` for every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. Missing
    evidence, such as a null address, an unknown suffix or an empty page, counts for nothing.
    Ties go to the language that comes first by code. Repeated rows give repeated results.
    """
    checkpoint_root(pages.sparkSession)
    shared, size = pages.sparkSession.sparkContext.broadcast(triples.T.astype(np.float32)), len(languages)
    evidence = pages.select(F.col("page_id").cast("long"), declared_language(F.col("html")).alias("declared"), host(F.col("url")).alias("host"), visible_text(F.col("html")).alias("text"))

    def pack(carried: list[pa.Array], counts: np.ndarray) -> pa.RecordBatch:
        scores = (counts.astype(np.float32) @ shared.value).astype(np.float64) * TEXT_WEIGHT
        scores -= scores.max(axis=1, keepdims=True)
        return pa.RecordBatch.from_arrays([*carried, pa.array(list(scores))], names=["page_id", "declared", "host", "by_text"])

    read = _triple_counts(evidence, ["page_id", "declared", "host"], "page_id long, declared string, host string, by_text array<double>", pack)
    known = F.array(*[F.lit(x) for x in languages])

    def told(code: Column, right: float) -> Column:
        wrong = (1 - right) / max(1, size - 1)
        said = F.transform(known, lambda x: F.when(x == code, F.lit(float(np.log(right)))).otherwise(F.lit(float(np.log(wrong)))))
        return F.when(F.array_contains(known, code), said).otherwise(F.array_repeat(F.lit(0.0), size))

    suffix = F.substring_index("host", ".", -1)
    by_suffix = reduce(lambda rest, item: F.when(suffix == item[0], item[1]).otherwise(rest), SUFFIX_LANGUAGES.items(), F.lit(None).cast("string"))
    read = read.withColumn("domain", registered_domain(F.col("host"))).withColumn("suffix", by_suffix)
    read = read.withColumn("alone", _add(F.col("by_text"), told(F.coalesce("declared", F.lit("")), DECLARED_RIGHT), told(F.coalesce("suffix", F.lit("")), SUFFIX_RIGHT)))
    read = read.withColumn("first", F.array_position("alone", F.array_max("alone"))).checkpoint()

    # Counts of languages by host, then by domain, then over all pages.
    tally = [F.sum(F.when(F.col("first") == i + 1, F.col("n")).otherwise(0)).cast("double") for i in range(size)]
    hosts = read.where("host is not null").groupBy("host", "domain", "first").agg(F.count("*").alias("n")).checkpoint()
    overall = hosts.agg(F.array(*tally).alias("counts")).first()["counts"]
    overall = (np.array([x or 0.0 for x in overall]) + 1.0) / (sum(x or 0.0 for x in overall) + size)
    everywhere = F.array(*[F.lit(float(x)) for x in overall])
    domains = hosts.groupBy(F.col("domain").alias("_domain")).agg(F.array(*tally).alias("in_domain"))
    by_host = hosts.groupBy("host", "domain").agg(F.array(*tally).alias("on_host")).join(domains, F.col("domain") == F.col("_domain"))
    priors = by_host.select(F.concat(F.lit("//"), "host").alias("_host"), "on_host", "in_domain")
    # Joined on a new key, both sides are shuffled, which lets Spark split a hot host.
    fused = read.join(priors, F.concat(F.lit("//"), "host") == F.col("_host"), "left")
    for level in ("on_host", "in_domain"):
        others = F.transform(level, lambda n, i: n - (i + 1 == F.col("first")).cast("double"))
        fused = fused.withColumn(level, others)
    fused = fused.withColumn("above", _smoothed(F.col("in_domain"), everywhere))
    fused = fused.withColumn("prior", _smoothed(F.col("on_host"), F.col("above")))
    prior = F.transform(F.coalesce("prior", everywhere), lambda p: F.log(p))
    fused = fused.withColumn("total", _add(F.col("alone"), prior)).withColumn("best", F.array_max("total"))
    mass = F.aggregate("total", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("best")))

    def pick(scores: Column) -> Column:
        return F.element_at(known, F.array_position(scores, F.array_max(scores)).cast("int"))

    text_language = F.when(F.array_min("by_text") < 0, pick(F.col("by_text")))
    return fused.select("page_id", pick(F.col("total")).alias("language"), (1 / mass).alias("probability"), text_language.alias("text_language"), "declared", "suffix", "host")
