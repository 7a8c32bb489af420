"""Benchmark passages in documents, found by greedy string tiling.

Word runs that a document shares with a benchmark item are seeds. Seeds on one diagonal
merge into matches. The longest match is marked first, then the longest that does not
overlap marked words, and so on: the tiles. An item counts as leaked when tiles cover
enough of its words. Tiles may lie in any order, so shuffled passages are caught too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm import words as W
from tagpulse.llm.bittable import bit_table, may_contain
from tagpulse.session import checkpoint_root

SEED_WORDS = 5
#: Size of the table that says which word runs any item contains: 4 MB on each worker.
TABLE_BITS = 25

_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())


def _seeds(rows: DataFrame, seed_words: int, table: np.ndarray | None) -> DataFrame:
    """``(id, version, seed, start, n_words)`` for runs of ``seed_words`` words, by rolling hash.

    ``rows`` has an id, a text and a number that tells texts of the same id apart.
    With a ``table`` only runs that may occur in it are returned.
    """
    is_word = W.word_table(_SEPARATORS)
    shared = None if table is None else rows.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.pieces(batch.column(1)):
                words = W.split_words(piece, is_word)
                seeds, whole = W.hash_runs(W.hash_words(piece, words, W.LOWER), words.row, seed_words)
                starts = np.flatnonzero(whole if shared is None else whole & may_contain(shared.value, seeds))
                if not len(starts):
                    continue
                bounds = np.searchsorted(words.row, np.arange(len(piece) + 1))
                row = words.row[starts]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(piece.first + row)),
                        batch.column(2).take(pa.array(piece.first + row)),
                        pa.array(seeds[starts].view(np.int64)),
                        pa.array((starts - bounds[row]).astype(np.int32)),
                        pa.array((bounds[row + 1] - bounds[row]).astype(np.int32)),
                    ],
                    names=["id", "version", "seed", "start", "n_words"],
                )

    return rows.mapInArrow(run, "id long, version long, seed long, start int, n_words int")


def _by_start(seeds: pa.StructArray) -> np.ndarray:
    rows = np.stack([seeds.field(0).to_numpy().astype(np.int64), seeds.field(1).to_numpy()], axis=1)
    return rows[np.argsort(rows[:, 0])]


def tiles(text: np.ndarray, item: np.ndarray, seed_words: int) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(text start, item start, words)`` of two lists of seeds.

    Both have a row ``(start, seed)`` for each seed, by start. Longest first; ties go to the
    earliest place in the text, then in the item. Every tile takes one pass over the text's
    seeds for each seed of the item, whatever they repeat, and memory for one.
    """
    start, seed = text.T
    joined = np.r_[start[1:] == start[:-1] + 1, False]
    free, item_free, found = np.ones(len(text), bool), np.ones(len(item), bool), []
    while True:
        best, after = (0, 0, 0), np.zeros(len(text) + 1, np.int64)
        for place in range(len(item) - 1, -1, -1):
            goes_on = place + 1 < len(item) and item[place + 1, 0] == item[place, 0] + 1
            same = (seed == item[place, 1]) & free if item_free[place] else np.zeros(len(text), bool)
            # Seeds that match from here on, in both texts one after the other.
            after[:-1] = np.where(same, 1 + after[1:] * joined * goes_on, 0)
            longest = int(np.argmax(after))
            best = min(best, (-int(after[longest]), int(start[min(longest, len(text) - 1)]), int(item[place, 0])))
        if not best[0]:
            return found
        size, at, item_at = seed_words - 1 - best[0], *best[1:]
        found.append((at, item_at, size))
        # Seeds that reach into a marked word are gone; what is left in between can be a tile.
        free &= (start <= at - seed_words) | (start >= at + size)
        item_free &= (item[:, 0] <= item_at - seed_words) | (item[:, 0] >= item_at + size)


def leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5, seed_words: int = SEED_WORDS) -> DataFrame:
    """``(doc_id, item_id, share, tiles)`` for every benchmark item that a document contains.

    ``share`` is the part of the item's words that tiles of at least ``seed_words`` words
    cover, at least ``min_share``. Case, punctuation and spacing are ignored. Items with
    fewer than ``seed_words`` words cannot be told from chance and never match, nor do null
    or empty texts or rows without an id. Different texts that share an id are judged apart and
    can have a row each; equal ones are taken as one. Documents without a leak have no row; an
    empty table on either side gives none.
    """
    checkpoint_root(docs.sparkSession)
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), "text", F.xxhash64("text"))
    items = _seeds(items.dropDuplicates(["item_id", "text"]), seed_words, None).select(
        F.struct("id", "version").alias("item"), F.col("seed").alias("item_seed"), "start", F.col("n_words").alias("item_words")
    ).checkpoint()
    table = bit_table(items, "item_seed", TABLE_BITS)
    found = _seeds(docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text", F.xxhash64("text")), seed_words, table)
    hits = found.join(items.select("item", "item_seed").distinct(), F.col("seed") == F.col("item_seed"))
    # A list is at most as long as its text: what a seed matches in the item is found later.
    pairs = hits.groupBy("id", "version", "item").agg(F.collect_set(F.struct("start", "seed")).alias("hits"))
    whole = items.groupBy("item").agg(F.max("item_words").alias("item_words"), F.collect_list(F.struct("start", F.col("item_seed").alias("seed"))).alias("seeds"))
    pairs = pairs.join(whole, "item").where(F.size("hits") >= F.lit(min_share) * F.col("item_words") / seed_words)
    pairs = pairs.select(F.col("id").alias("doc_id"), F.col("item.id").alias("item_id"), "item_words", "hits", "seeds")
    tile = pa.struct([("start", pa.int64()), ("item_start", pa.int64()), ("words", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, item, words, hits, seeds in zip(*batch.columns, strict=True):
                marked = tiles(_by_start(hits.values), _by_start(seeds.values), seed_words)
                share = sum(n for *_, n in marked) / words.as_py()
                if share >= min_share:
                    parts = [{"start": a, "item_start": b, "words": n} for a, b, n in marked]
                    rows.append({"doc_id": doc.as_py(), "item_id": item.as_py(), "share": share, "tiles": parts})
            kinds = [("doc_id", pa.int64()), ("item_id", pa.int64()), ("share", pa.float64()), ("tiles", pa.list_(tile))]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(kinds))

    spans = "array<struct<start:long,item_start:long,words:long>>"
    return pairs.mapInArrow(run, f"doc_id long, item_id long, share double, tiles {spans}")
