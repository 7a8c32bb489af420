"""Near-duplicate documents by SimHash, linked through covering locality-sensitive hashing.

A document's fingerprint sums up the hashes of its word shingles. Documents whose
fingerprints differ in at most ``radius`` bits are linked. Candidate pairs come from
structured bit masks: every bit position gets a nonzero vector of ``radius + 1`` bits, and
mask ``v`` keeps the positions whose vector has an odd inner product with ``v``. For any
``radius`` differing positions some ``v`` is orthogonal to all their vectors, so that mask
ignores them: every pair within the radius agrees in at least one table, without exception.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.links import components
from tagpulse.session import checkpoint_root

BITS = 64
SEED = 42
_BLOCK = 1 << 15


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text; 0 when it has no words.

    Words are lower-cased (A-Z only) and end at ASCII white space. A bit is set when more
    than half of all shingles, repeats included, have it set in their XXH64.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return int.from_bytes(xxhash.xxh64_digest(joined, SEED), "big")
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    count = len(words) - shingle_words + 1
    ones = np.zeros(BITS, dtype=np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, count, _BLOCK):
        upto = min(at + _BLOCK, count)
        spans = zip(starts[at:upto], ends[at + shingle_words - 1 : upto + shingle_words - 1], strict=True)
        hashes = b"".join([digest(joined[a : b - 1], SEED) for a, b in spans])
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8)).reshape(-1, BITS)
        ones += np.add.reduce(bits, axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, simhash)`` of every document; the fingerprint is a signed 64-bit integer.

    A null text counts as empty. Repeated rows give repeated results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter(
                (simhash(t.as_py(), shingle_words) for t in batch.column(1)), dtype=np.uint64, count=batch.num_rows
            )
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=["doc_id", "simhash"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, simhash long")


def covering_masks(radius: int) -> list[int]:
    """The ``2 ** (radius + 1) - 1`` masks that cover every choice of ``radius`` positions."""
    vectors = (1 << (radius + 1)) - 1
    at = [1 + i % vectors for i in range(BITS)]
    return [sum(1 << i for i in range(BITS) if (at[i] & v).bit_count() % 2) for v in range(1, vectors + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def linked_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``radius`` bits of each other.

    ``distinct`` has one row per fingerprint, in column ``simhash``. A fingerprint that
    shares no masked key with another is done. The others are compared without forming the
    pairs of a bucket: each names all values that it can reach by changing up to half of
    the radius, and two that name the same value are near enough. A value is named by few
    fingerprints (65 at a radius of 2), however large the bucket is.
    """
    if radius % 2:
        raise ValueError("the radius must be even")
    keyed = distinct.select(
        "simhash",
        F.explode(F.array(*[F.struct(F.lit(t).alias("table"), F.col("simhash").bitwiseAND(F.lit(_signed(m))).alias("key"))
                            for t, m in enumerate(covering_masks(radius))])).alias("k"),
    ).select("simhash", F.xxhash64("k.table", "k.key").alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.min("simhash").alias("low"), F.max("simhash").alias("high"))
    shared = shared.where("low < high").select(F.bitwise_not("bucket").alias("shared"))
    # Joined on a new key, both sides are shuffled, which lets Spark split a hot bucket.
    near = keyed.join(shared, F.bitwise_not("bucket") == F.col("shared"), "left_semi").select("simhash").distinct()
    flips = F.array(F.lit(0), *[F.lit(_signed(1 << i)) for i in range(BITS)])
    reached = near.withColumn("value", F.col("simhash"))
    for step in range(radius // 2):
        reached = reached.select("simhash", F.explode(flips).alias("flip"), "value")
        reached = reached.select("simhash", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
        reached = reached.distinct() if step else reached
    named = reached.groupBy("value").agg(F.min("simhash").alias("a"), F.collect_set("simhash").alias("all"))
    return named.where(F.size("all") > 1).select("a", F.explode("all").alias("b")).where("a != b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    ``fingerprint`` is 16 lower-case hexadecimal digits. ``component_id`` is the least
    ``doc_id`` among all documents reachable over links of at most ``radius`` differing
    bits. Documents without words have fingerprint zero and are linked like any other.
    Equal fingerprints are handled once, so large groups of copies cost no more than one.
    Null ids keep their row; they never name a component unless all its ids are null.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    firsts = marked.groupBy("simhash").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = components(linked_fingerprints(firsts, radius))
    grouped = firsts.join(roots, firsts.simhash == roots.key, "left").select(
        "simhash", "first", F.coalesce("root", "simhash").alias("root")
    )
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id")).select(F.col("root").alias("_root"), "component_id")
    named = grouped.join(least, F.col("root") == F.col("_root")).select(F.col("simhash").alias("_simhash"), "component_id").checkpoint()
    return marked.join(named, F.col("simhash") == F.col("_simhash")).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )
