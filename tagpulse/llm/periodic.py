"""Stretches of text that repeat the same words over and over, such as a looping generator's.

Every earlier occurrence of a word at distance ``q`` lengthens the match on diagonal ``q``;
a diagonal that ends after enough words is a run of period ``q``. A period that repeats
often enough spans whole aligned blocks of up to ``q`` words, so the diagonals from
``2**b`` to ``2**(b + 1) - 1`` advance by blocks of ``2**b`` words, each looked up among its
earlier occurrences, and only their two ends are settled word by word. That needs a number
of steps in proportion to ``n log n`` for ``n`` words, whatever the text repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm import words as W

#: A run holds at least this many words and this many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4

RUN = "struct<start:long,length:long,period:long>"
_ARROW_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _diagonals(hashes: np.ndarray, block: int, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """``(period, first, last)``: diagonals on which consecutive aligned blocks match.

    ``hashes[i]`` stands for the ``block`` words from ``i``. Blocks inside a known run are
    left out: their matches can only belong to multiples of that run's period.
    """
    rows = (len(hashes) - 1) // block - 1
    if rows < 2:
        return
    # Row k is the block at (k + 2) * block, column j the same words 2 * block - 1 - j earlier.
    same = hashes[1 : 1 + rows * block].reshape(rows, block) == hashes[2 * block :: block][:rows, None]
    for start, end, _ in known:
        first, last = -(-(start + 2 * block - 1) // block) - 2, (end - block) // block - 2
        same[max(first, 0) : max(last + 1, 0)] = False
        for k in range(max(-(-(start + block) // block) - 2, 0), min(first, last + 1, rows)):
            same[k, max(0, 2 * block - 1 - ((k + 2) * block - start)) :] = False
    row, column = np.nonzero(same)
    if not len(row):
        return
    order = np.lexsort((row, column))
    row, column = row[order], column[order]
    opens = np.flatnonzero(np.r_[True, (column[1:] != column[:-1]) | (row[1:] != row[:-1] + 1)])
    closes = np.r_[opens[1:], len(row)] - 1
    period = 2 * block - 1 - column[opens]
    # Either end can add block - 1 words, and the sequence's second block is never looked up.
    needed = np.maximum(LEAST_WORDS, LEAST_PERIODS * period) - period
    long = (row[closes] - row[opens] + 1) * block + 3 * block - 2 >= needed
    yield from zip(period[long].tolist(), (row[opens][long] + 2).tolist(), (row[closes][long] + 2).tolist(), strict=True)


def _matching(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading entries of ``a`` and ``b`` are equal."""
    at, step = 0, 64
    while at < len(a):
        equal = a[at : at + step] == b[at : at + step]
        if not equal.all():
            return at + int(np.argmin(equal))
        at, step = at + step, 2 * step
    return len(a)


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, end, period)`` of every run in a sequence of word hashes, by start and period.

    A run is a stretch with a smallest period that no neighbouring word extends, of at
    least :data:`LEAST_WORDS` words and :data:`LEAST_PERIODS` periods.
    """
    found: dict[tuple[int, int], int] = {}
    known: list[tuple[int, int, int]] = []
    hashes, block = words, 1
    while LEAST_PERIODS * block <= len(words):
        for period, first, last in _diagonals(hashes, block, known):
            low, high = first * block, (last + 1) * block
            high += _matching(words[high:], words[high - period : len(words) - period])
            low -= _matching(words[period:low][::-1], words[: low - period][::-1])
            start = low - period
            if high - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                found[start, high] = min(period, found.get((start, high), period))
        known = [(start, end, period) for (start, end), period in found.items()]
        if len(hashes) <= block:
            break
        hashes = W.mix(hashes[:-block] * np.uint64(3) + W.mix(hashes[block:]))
        block *= 2
    return sorted(known, key=lambda run: (run[0], run[2]))


def _rows_of_runs(piece: W.Piece, is_word: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """The runs of every text in ``piece`` that has some; word numbers count from its first."""
    words = W.split_words(piece, is_word)
    hashes = W.hash_words(piece, words)
    # A word that occurs nowhere else keeps texts apart, so that one search covers them all.
    first = np.searchsorted(words.row, np.arange(len(piece)))
    apart = W.mix(np.arange(1, len(piece) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    found: dict[int, list[tuple[int, int, int]]] = {}
    begins = first + np.arange(len(piece)) + 1
    for start, end, period in find_runs(np.insert(hashes, first, apart)):
        row = int(np.searchsorted(begins, start, side="right")) - 1
        found.setdefault(row, []).append((start - int(begins[row]), end - int(begins[row]), period))
    return found


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` with only the first period of every run; a word goes if any run drops it."""
    if not runs:
        return words
    keep = np.ones(len(words), dtype=bool)
    for start, end, period in runs:
        keep[start + period : end] = False
    return [words[i] for i in np.flatnonzero(keep)]


def collapse_runs(docs: DataFrame, digest_only: bool = False) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every row of ``docs(doc_id, text)``.

    ``runs`` lists each run's start (word number from 0), length and period by start, then
    period. ``collapsed`` is the text's words, joined by one space, without the repeats of
    any run; with ``digest_only`` it is the SHA-256 of that text. Words end at ASCII white
    space and compare exactly. Null and empty texts have no runs and collapse to an empty
    text. Repeated rows give repeated results, an empty table an empty one; other columns
    of ``docs`` are ignored.
    """
    is_word = W.word_table(W.WHITE_SPACE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.pieces(batch.column(1)):
                runs, data = _rows_of_runs(piece, is_word), piece.data.tobytes()
                texts = []
                for row in range(len(piece)):
                    words = data[piece.offsets[row] : piece.offsets[row + 1]].split()
                    text = b" ".join(collapse(words, runs.get(row, [])))
                    texts.append(hashlib.sha256(text).hexdigest() if digest_only else text.decode("utf-8", "surrogatepass"))
                listed = [
                    [{"start": s, "length": e - s, "period": p} for s, e, p in runs.get(row, [])] for row in range(len(piece))
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first, len(piece)), pa.array(listed, pa.list_(_ARROW_RUN)), pa.array(texts, pa.string())],
                    names=["doc_id", "runs", "collapsed"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, runs array<{RUN}>, collapsed string")


def run_summary(collapsed: DataFrame) -> DataFrame:
    """One row of plain columns per result of :func:`collapse_runs` with ``digest_only``.

    Besides the number of runs these are the start, length and period of the run with the
    most periods (the first, then the one of least period, if several have as many; null
    without runs), its exponent in thousandths, a SHA-256 of the list of runs and that of the
    collapsed text.
    """
    best = F.expr(
        """array_sort(runs, (a, b) -> CASE
             WHEN a.length * b.period <> b.length * a.period THEN IF(a.length * b.period > b.length * a.period, -1, 1)
             WHEN a.start <> b.start THEN IF(a.start < b.start, -1, 1)
             ELSE CAST(SIGN(a.period - b.period) AS INT) END)"""
    )
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')")
    return collapsed.select("doc_id", "runs", "collapsed", F.get(best, F.lit(0)).alias("best")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.col("collapsed").alias("collapsed_sha256"),
    )
