"""Exact removal of long word sequences that occur earlier in the corpus.

The corpus is read as a De Bruijn graph. Runs of ``window`` words are its edges, and the runs
one word shorter that two neighbouring windows share are its nodes. Where every occurrence of
a node has the same word before it and the same word after it, the graph does not branch, and
the windows on both sides always occur together. Such windows compact into one path, so that
a copied passage costs a row per place where it stands, not a row per word:

1. Every window names one anchor, the least hash of the shorter word runs inside it. Equal
   windows name equal anchors, so a window whose anchor occurs once in the corpus cannot
   repeat. Grouped counts of anchors fill a bit table of fixed size, and only the windows
   that pass it enter the graph.
2. The nodes of these windows are grouped over the corpus. Those with more than one context
   branch; a second bit table holds them.
3. Each text is read as paths between branching nodes. A path carries its source coordinates:
   document, first word and length.
4. Paths join the first source of the same path. All other sources are repeats; two
   independent hashes (96 bits) must agree.
5. Repeats join the texts by document and merge into spans.

When a corpus outgrows the bit tables, more windows enter the graph and paths are cut more
often. That costs time, but results do not change: equal windows are always treated alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm import words as W
from tagpulse.llm.bittable import bit_table, may_contain
from tagpulse.session import checkpoint_root

#: Words in an anchor. Shorter anchors recur by chance, longer ones are chosen more often.
ANCHOR_WORDS = 8
#: Size of the anchor table in bits: 32 MB on each worker, whatever the corpus.
TABLE_BITS = 28
#: Size of the table of branching nodes in bits: 8 MB on each worker.
BRANCH_BITS = 26
#: Nodes that a task gathers before it combines equal ones.
GATHERED_NODES = 1 << 20

_TEXT_START, _TEXT_END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


def _leftmost_least(values: np.ndarray, width: int) -> np.ndarray:
    """For every stretch of ``width`` values, the index of its least, leftmost value."""
    at, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        reach += step
    return at


def _windows(piece: W.Piece, table: np.ndarray, window: int, anchor: int):
    """``(words, hashes, start of each window, its anchor's index, anchor hashes)``."""
    words = W.split_words(piece, table)
    hashes = W.hash_words(piece, words)
    anchors, _ = W.hash_runs(hashes, words.row, anchor)
    count = len(hashes) - window + 1
    if count <= 0:
        none = np.zeros(0, np.int64)
        return words, hashes, none, none, anchors
    chosen = _leftmost_least(anchors, window - anchor + 1)
    starts = np.flatnonzero(words.row[:count] == words.row[window - 1 :])
    return words, hashes, starts, chosen[starts], anchors


def _repeated_anchors(docs: DataFrame, window: int, anchor: int, bits: int) -> np.ndarray:
    """Bit table (64-bit words) of the anchors that at least two places choose."""
    table = W.word_table(W.WHITE_SPACE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for piece in W.pieces(batch.column(0)):
                _, _, _, chosen, anchors = _windows(piece, table, window, anchor)
                found.append(anchors[np.unique(chosen)])
            if found:
                keys, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(np.minimum(counts, 2).astype(np.int32))], names=["anchor", "places"]
                )

    counted = docs.select("text").mapInArrow(run, "anchor long, places int").groupBy("anchor").agg(F.sum("places").alias("places"))
    return bit_table(counted.where("places > 1"), "anchor", bits)


def _branches(docs: DataFrame, repeated: Broadcast, window: int, anchor: int) -> np.ndarray:
    """Bit table of the nodes that occur in more than one context.

    A context is the word before a node and the word after it; the borders of a text count
    as words of their own. Both windows around a node contain one side of its context, so
    nodes at which neither window may repeat need not be counted.
    """
    table = W.word_table(W.WHITE_SPACE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for piece in W.pieces(batch.column(0)):
                words, hashes, starts, chosen, anchors = _windows(piece, table, window, anchor)
                starts = starts[may_contain(repeated.value, anchors[chosen])]
                if not len(starts):
                    continue
                at = np.union1d(starts, starts + 1)
                nodes, _ = W.hash_runs(hashes, words.row, window - 1)
                # With one more entry on each side, the word before a node stands at the node's own place.
                row, around, own = np.r_[-1, words.row, -1], np.r_[_TEXT_START, hashes, _TEXT_END], words.row[at]
                before = np.where(row[at] == own, around[at], _TEXT_START)
                behind = np.where(row[at + window] == own, around[at + window], _TEXT_END)
                parts.append((nodes[at].view(np.int64), (W.mix(before) + behind).view(np.int64)))
                held += len(at)
                if held > GATHERED_NODES:
                    yield _contexts(parts)
                    parts, held = [], 0
        if parts:
            yield _contexts(parts)

    found = docs.select("text").mapInArrow(run, "node long, low long, high long")
    nodes = found.groupBy("node").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    return bit_table(nodes.where("low != high"), "node", BRANCH_BITS)


def _contexts(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """The least and greatest context of each node."""
    node, context = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.lexsort((context, node))
    node, context = node[order], context[order]
    first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
    last = np.r_[first[1:], len(node)] - 1
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (node[first], context[first], context[last])], names=["node", "low", "high"])


def paths(docs: DataFrame, window: int, anchor: int = ANCHOR_WORDS, table_bits: int = TABLE_BITS) -> DataFrame:
    """``(edge, tag, doc_id, start, length)``: every place of every compacted path.

    ``edge`` and ``tag`` are hashes of the path's first window, ``start`` is that window's
    first word and ``length`` the number of windows. Paths of equal first windows are equal.
    Windows that surely occur once are on no path.
    """
    anchor = min(anchor, window)
    table = W.word_table(W.WHITE_SPACE)
    context = docs.sparkSession.sparkContext
    repeated = context.broadcast(_repeated_anchors(docs, window, anchor, table_bits))
    branches = context.broadcast(_branches(docs, repeated, window, anchor))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for piece in W.pieces(batch.column(1)):
                words, hashes, starts, chosen, anchors = _windows(piece, table, window, anchor)
                starts = starts[may_contain(repeated.value, anchors[chosen])]
                if not len(starts):
                    continue
                nodes, _ = W.hash_runs(hashes, words.row, window - 1)
                row = words.row[starts]
                opens = may_contain(branches.value, nodes[starts])
                opens[0] = True
                opens[1:] |= (starts[1:] != starts[:-1] + 1) | (row[1:] != row[:-1])
                first = np.flatnonzero(opens)
                length = np.diff(np.r_[first, len(starts)])
                at, row = starts[first], row[first]
                edge, _ = W.hash_runs(hashes, words.row, window)
                tag, _ = W.hash_runs(hashes >> np.uint64(1), words.row, window)
                first_word = np.searchsorted(words.row, np.arange(len(piece)))
                columns = {
                    "edge": edge[at].view(np.int64),
                    "tag": (tag[at] >> np.uint64(32)).astype(np.uint32).view(np.int32),
                    "doc_id": ids[piece.first + row],
                    "start": (at - first_word[row]).astype(np.int32),
                    "length": length.astype(np.int32),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "edge long, tag int, doc_id long, start int, length int")


def repeated_windows(docs: DataFrame, window: int = 20, anchor: int = ANCHOR_WORDS, table_bits: int = TABLE_BITS) -> DataFrame:
    """``(doc_id, start, length)``: runs of windows whose words also start earlier.

    Earlier means a smaller ``doc_id``, or the same document and a smaller start. A window has
    at least two words.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    checkpoint_root(docs.sparkSession)
    found = paths(docs.where("doc_id is not null"), window, anchor, table_bits).checkpoint()
    source = F.struct("doc_id", "start")
    sources = found.groupBy("edge", "tag").agg(F.min(source).alias("first"), F.max(source).alias("last")).where("first != last")
    # Joined on a new key, both sides are shuffled, which lets Spark split a path with many places.
    sources = sources.select(F.xxhash64("edge", "tag").alias("_key"), F.col("edge").alias("_edge"), F.col("tag").alias("_tag"), "first")
    same = (F.xxhash64("edge", "tag") == F.col("_key")) & (F.col("edge") == F.col("_edge")) & (F.col("tag") == F.col("_tag"))
    return found.join(sources, same).where(source != F.col("first")).select("doc_id", "start", "length")


def cut(text: str | None, starts: list[int], lengths: list[int], window: int) -> tuple[int, int, str, list[tuple[int, int]]]:
    """``(words, removed words, kept text, removed word spans)`` of one text."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    spans: list[tuple[int, int]] = []
    for start, length in sorted(zip(starts, lengths, strict=True)):
        end = start + length + window - 1
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    kept, at = [], 0
    for start, end in spans:
        kept += words[at:start]
        at = end
    kept += words[at:]
    return len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass"), spans


def remove_repeats(docs: DataFrame, window: int = 20, digest_only: bool = False) -> DataFrame:
    """All rows of ``docs`` with ``n_words``, ``n_removed``, ``kept`` and ``spans``.

    Words end at ASCII white space. A word goes when a window of ``window`` words that
    covers it occurs earlier, judged on the input as it is. ``kept`` holds the remaining
    words joined by one space and ``spans`` the removed word ranges; with ``digest_only``
    they are replaced by ``kept_sha256``. Null and empty texts have no words. Rows with the
    same id count as one document and never repeat each other. Rows without an id are kept
    whole. An empty table gives an empty result. Columns of these names in ``docs`` are
    replaced.
    """
    own = ["n_words", "n_removed", "kept_sha256"] if digest_only else ["n_words", "n_removed", "kept", "spans"]
    found = repeated_windows(docs, window).groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list("start").alias("_starts"), F.collect_list("length").alias("_lengths")
    )
    rest = [c for c in docs.columns if c not in own]
    joined = docs.select(*rest).join(found, F.col("doc_id") == F.col("_id"), "left").drop("_id")
    keep = ["doc_id"] if digest_only else rest
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    kinds = {"n_words": "long", "n_removed": "long", "kept": "string", "spans": "array<struct<start:long,end:long>>", "kept_sha256": "string"}
    schema = ", ".join([schema, *[f"{c} {kinds[c]}" for c in own]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = []
            columns = (batch.column(c) for c in ("text", "_starts", "_lengths"))
            for text, starts, lengths in zip(*columns, strict=True):
                n, removed, kept, spans = cut(text.as_py(), starts.as_py() or [], lengths.as_py() or [], window)
                if digest_only:
                    done.append((n, removed, hashlib.sha256(kept.encode("utf-8", "surrogatepass")).hexdigest()))
                else:
                    done.append((n, removed, kept, [{"start": a, "end": b} for a, b in spans]))
            types = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
            new = [pa.array(list(c), t) for c, t in zip(zip(*done, strict=True), types, strict=False)] if done else []
            if done:
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], *new], names=[*keep, *own])

    return joined.mapInArrow(run, schema)
