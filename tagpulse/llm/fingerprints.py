"""Document fingerprints that keep edit distance, by shared random walks over characters.

A walk reads a text from its start. At every step it writes the character it stands on,
and a random bit, shared by all texts and fixed by step and character, says whether it moves
on. After an insertion or deletion two walks soon fall back into step, so texts at a small
edit distance write mostly equal symbols at equal steps: edit distance becomes Hamming
distance. The fingerprint samples the written symbols at ``SLOTS`` shared random steps.

Sampled symbols form bands. Fingerprints that agree in no band are not near; for the others
all sampled symbols are compared. :func:`near_copies` searches a whole corpus this way, with so
many bands that near fingerprints must agree in one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.links import components
from tagpulse.session import checkpoint_root

SLOTS = 64
BAND_SLOTS = 2
#: Characters that a sampled symbol spans, so that common letters do not match by chance.
SYMBOL = 6
#: Characters embedded together.
BLOCK_CHARS = 1 << 23
FEW_TEXTS = 48
#: Equal samples of near fingerprints, 0.8 of all.
NEAR_SLOTS = -(-SLOTS * 4 // 5)
#: Fingerprints of one band that are compared in one go with as many others.
BLOCK_PRINTS = 4096

_PERIOD = 4096
_CLASSES = 64


def _walk_table() -> np.ndarray:
    """Steps that the walk spends on a character of a class when it arrives at a step."""
    moves = np.random.default_rng(11).integers(0, 2, (_CLASSES, _PERIOD), dtype=np.uint8)
    steps = np.zeros((_CLASSES, 2 * _PERIOD + 1), dtype=np.int64)
    for at in range(2 * _PERIOD - 1, -1, -1):
        steps[:, at] = np.where(moves[:, at % _PERIOD] == 1, 1, steps[:, at + 1] + 1)
    return steps[:, :_PERIOD].ravel()


def _sampled_steps() -> list[np.ndarray]:
    """For each slot, the steps at which a random order over all steps sets a new record.

    The last record before a walk's end is a uniform sample of its steps, and walks of
    almost equal length sample the same step.
    """
    rng = np.random.default_rng(13)
    slots = []
    for _ in range(SLOTS):
        records = [0]
        while records[-1] < 1 << 40:
            records.append(int((records[-1] + 1) / (1.0 - rng.random())))
            if records[-1] == records[-2]:
                records[-1] += 1
        slots.append(np.array(records, dtype=np.int64))
    return slots


class Embedder:
    """Fingerprints of many texts at once; holds the shared random choices."""

    def __init__(self) -> None:
        self.table, self.steps = _walk_table(), _sampled_steps()
        self.steps_on = self.table.tolist()
        self.factors = np.random.default_rng(17).integers(1, 1 << 62, SYMBOL, dtype=np.uint64) | np.uint64(1)

    def fingerprints(self, texts: list[str]) -> np.ndarray:
        """One row of ``SLOTS`` bytes per text; all zero for an empty text."""
        out = np.zeros((len(texts), SLOTS), dtype=np.uint8)
        begin, held = 0, 0
        for i, text in enumerate(texts):
            held += len(text)
            if held >= BLOCK_CHARS or i == len(texts) - 1:
                out[begin : i + 1] = self._block(texts[begin : i + 1])
                begin, held = i + 1, 0
        return out

    def _block(self, texts: list[str]) -> np.ndarray:
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        out = np.zeros((len(texts), SLOTS), dtype=np.uint8)
        order = np.argsort(-lengths, kind="stable")
        order = order[lengths[order] > 0]
        if not len(order):
            return out
        # Longest first: the texts that are still read at a position are always the first.
        codes = np.frombuffer("".join([texts[i] for i in order]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        sizes = lengths[order]
        first = np.cumsum(sizes) - sizes
        kinds = ((codes * np.uint32(2654435761)) >> np.uint32(26)).astype(np.int64) * _PERIOD
        left = np.zeros(len(codes), dtype=np.int64)
        at, step = first.copy(), np.arange(len(order), dtype=np.int64) << 41
        reading = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
        previous = -1
        for n in reading.tolist():
            if n < FEW_TEXTS:
                break
            if n != previous:
                here, now, previous = at[:n], step[:n], n
            now += self.table[kinds[here] + (now & (_PERIOD - 1))]
            left[here] = now
            here += 1
        # Few long texts remain: plain loops over each are faster than short vectors.
        for i in range(len(order)):
            if at[i] == first[i] + sizes[i]:
                break
            now, passed = int(step[i]), []
            for kind in kinds[at[i] : first[i] + sizes[i]].tolist():
                now += self.steps_on[kind + (now & (_PERIOD - 1))]
                passed.append(now)
            left[at[i] : first[i] + sizes[i]] = passed
            step[i] = now
        walked = step - (np.arange(len(order), dtype=np.int64) << 41)
        values = np.zeros((len(order), SLOTS), dtype=np.uint8)
        ends = first + sizes
        for slot, records in enumerate(self.steps):
            sampled = records[np.searchsorted(records, walked, side="left") - 1]
            place = np.searchsorted(left, sampled + (np.arange(len(order), dtype=np.int64) << 41), side="right")
            symbol = np.full(len(order), slot + 1, dtype=np.uint64)
            for i, factor in enumerate(self.factors):
                inside = place + i < ends
                symbol += np.where(inside, codes[np.minimum(place + i, len(codes) - 1)] + np.uint64(1), np.uint64(0)) * factor
            symbol = (symbol ^ (symbol >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            values[:, slot] = symbol >> np.uint64(56)
        out[order] = values
        return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal sampled symbols, row by row."""
    return (a == b).mean(axis=1)


def share_band(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows agree in all symbols of at least one band."""
    return (a == b).reshape(len(a), -1, BAND_SLOTS).all(axis=2).any(axis=1)


def _with_neighbours(docs: DataFrame) -> DataFrame:
    """Rows dealt out in ranges of ``doc_id``, each range followed by the next range's first row.

    Adds ``_range`` and ``_guest``. The first range's first row follows the last range.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = 8 * partitions
    cuts = docs.agg(
        F.min("_key"), F.percentile_approx("_key", [i / ranges for i in range(1, ranges)], 10 * ranges)
    ).first()
    bounds = np.unique(np.array([cuts[0], *(cuts[1] or [])], dtype=np.int64)) if cuts[0] is not None else np.zeros(1, np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("_key").to_numpy()
            own = np.searchsorted(bounds, keys, side="right") - 1
            guests = np.flatnonzero(keys == bounds[own])
            for rows, to, guest in ((None, own, False), (guests, (own[guests] - 1) % len(bounds), True)):
                part = batch if rows is None else batch.take(pa.array(rows))
                part = part.append_column("_range", pa.array(to.astype(np.int32)))
                yield part.append_column("_guest", pa.array(np.full(part.num_rows, guest)))

    dealt = docs.mapInArrow(deal, "doc_id long, text string, _key long, _range int, _guest boolean")
    return dealt.repartition(partitions, "_range").sortWithinPartitions("_range", "_guest", "_key", "text")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of an edited form of it, and how alike they are.

    The edited text is the text whose last half (rounded down, in code points) is replaced
    by as many code points from the start of the next document in order of ``doc_id``, or by
    all it has; the first document follows the last. One row per row of ``docs``: ``doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next,
    matches_edited, matches_next``. The ``near`` columns are shares of equal samples; the
    ``matches`` columns say whether a band agrees and at least 0.8 of the samples with it.
    Null texts count as empty, null ids come first, and rows with equal ids follow each
    other in order of their text. Only ``doc_id`` and ``text`` are read.
    """
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("_key", F.coalesce("doc_id", F.lit(-(2**63)).cast("long")))
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "matches_edited", "matches_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        embedder = Embedder()

        def finish(rows: list[tuple[int | None, str, str]]) -> pa.RecordBatch:
            edited = [text[: len(text) - len(text) // 2] + following[: len(text) // 2] for _, text, following in rows]
            own = embedder.fingerprints([text for _, text, _ in rows] + [rows[-1][2]])
            changed, own, following = embedder.fingerprints(edited), own[:-1], own[1:].copy()
            for i in range(len(rows) - 1):
                if rows[i][2] is not rows[i + 1][1]:
                    following[i] = embedder.fingerprints([rows[i][2]])[0]
            near_edited, near_next = likeness(own, changed), likeness(own, following)
            columns = [
                pa.array([r[0] for r in rows], pa.int64()),
                pa.array([len(r[1]) for r in rows], pa.int64()),
                pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited]),
                pa.array([x.tobytes().hex() for x in own]),
                pa.array([x.tobytes().hex() for x in changed]),
                pa.array(near_edited),
                pa.array(near_next),
                pa.array(share_band(own, changed) & (near_edited >= 0.8)),
                pa.array(share_band(own, following) & (near_next >= 0.8)),
            ]
            return pa.RecordBatch.from_arrays(columns, names=names)

        waiting, rows, held = None, [], 0
        for batch in batches:
            for doc_id, text, part, guest in zip(*(batch.column(c) for c in ("doc_id", "text", "_range", "_guest")), strict=True):
                text, part, guest = text.as_py(), part.as_py(), guest.as_py()
                if waiting is not None and waiting[2] == part:
                    rows.append((waiting[0], waiting[1], text))
                    held += len(waiting[1])
                waiting = None if guest else (doc_id.as_py(), text, part)
                if held >= BLOCK_CHARS:
                    yield finish(rows)
                    rows, held = [], 0
        if rows:
            yield finish(rows)

    kinds = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string"
    kinds += ", near_edited double, near_next double, matches_edited boolean, matches_next boolean"
    return _with_neighbours(keyed).mapInArrow(run, kinds)


def _band_keys(column: str) -> Column:
    """One key per band; with a band more than near fingerprints have unequal samples, one is equal."""
    bands = SLOTS - NEAR_SLOTS + 1
    cuts = [SLOTS * i // bands for i in range(bands + 1)]
    return F.array(*[F.xxhash64(F.lit(i), F.substring(column, a + 1, b - a)) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))])


def near_links(prints: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of near rows that join every row with all that it reaches over near rows."""
    links, rest = [], np.arange(len(prints))
    reached: list[int] = []
    while len(rest):
        if not reached:
            reached, rest = [int(rest[0])], rest[1:]
        at = reached.pop()
        near = np.count_nonzero(prints[rest] == prints[at], axis=1) >= NEAR_SLOTS
        found = rest[near].tolist()
        links += [(at, other) for other in found]
        reached += found
        rest = rest[~near]
    return links


def linked_prints(distinct: DataFrame, block: int = BLOCK_PRINTS) -> DataFrame:
    """Links ``(a, b)`` that join all near fingerprints, however many share a band.

    ``distinct`` has one row per fingerprint, in the binary column ``print``. A band that more
    than ``block`` fingerprints share is dealt into blocks, and every two blocks are compared.
    """
    keyed = distinct.select(F.xxhash64("print").alias("id"), F.explode(_band_keys("print")).alias("key"))
    shared = keyed.groupBy("key").count().where("count > 1").select(F.bitwise_not("key").alias("shared"), "count").checkpoint()
    # Joined on a new key, both sides are shuffled, which lets Spark split a hot band.
    same_band = F.bitwise_not("key") == F.col("shared")
    ids = keyed.join(shared, same_band, "left_semi").select(F.col("id").alias("_id")).distinct()
    near = distinct.join(ids, F.xxhash64("print") == F.col("_id"), "left_semi").select("print", F.explode(_band_keys("print")).alias("key"))
    blocks = F.ceil(F.col("count") / block).cast("int")
    dealt = near.join(shared, same_band).select("print", "key", blocks.alias("blocks"), F.pmod(F.xxhash64(F.lit(block), "print"), blocks).cast("int").alias("own"))
    dealt = dealt.select("print", "key", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    groups = dealt.groupBy("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).agg(F.collect_list("print").alias("prints"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = []
            for row in batch.column(0):
                prints = row.as_py()
                rows = np.frombuffer(b"".join(prints), dtype=np.uint8).reshape(-1, SLOTS)
                pairs += [(prints[a], prints[b]) for a, b in near_links(rows)]
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.binary()) for i in (0, 1)], names=["a", "b"])

    return groups.where(F.size("prints") > 1).select("prints").mapInArrow(run, "a binary, b binary").distinct()


def near_copies(docs: DataFrame, block: int = BLOCK_PRINTS) -> DataFrame:
    """``(fingerprint, class_id)`` of all fingerprints that several documents have or are near to.

    Fingerprints are near when at least 0.8 of their samples are equal. A class holds all that
    are reachable over near fingerprints, wherever their documents stand; ``class_id`` is the
    least ``doc_id`` among them. Null texts count as empty.
    """
    checkpoint_root(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        embedder = Embedder()
        for batch in batches:
            prints = embedder.fingerprints([t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.tobytes() for x in prints], pa.binary())], names=["doc_id", "print"])

    marked = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, print binary")
    firsts = marked.groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).checkpoint()
    roots = components(linked_prints(firsts.select("print"), block))
    grouped = firsts.join(roots, F.col("print") == F.col("key"), "left").where("copies > 1 or root is not null")
    grouped = grouped.select("print", "first", F.coalesce("root", "print").alias("root")).checkpoint()
    least = grouped.groupBy("root").agg(F.min("first").alias("class_id")).select(F.hex("root").alias("_root"), "class_id")
    # A new key here too: a class may be large.
    return grouped.join(least, F.hex("root") == F.col("_root")).select(F.lower(F.hex("print")).alias("fingerprint"), "class_id")


def with_classes(fingerprinted: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``class_id`` to rows with ``doc_id`` and ``fingerprint``; alone in its class, a row has its own id."""
    classes = classes.select(F.col("fingerprint").alias("_fingerprint"), F.col("class_id").alias("_class"))
    joined = fingerprinted.join(classes, F.col("fingerprint") == F.col("_fingerprint"), "left")
    return joined.withColumn("class_id", F.coalesce("_class", "doc_id")).drop("_fingerprint", "_class")
