"""Toxicity by a bidirectional gated recurrent network with attention pooling.

A text is read in overlapping windows of words. Each word enters as the vector of the word
itself, if training knew it, plus the vectors of its character pairs. One recurrent layer
reads the window forwards and one backwards; attention weighs their states into a single
vector, which gives the window's score. A text scores as its most toxic window.

The network is trained in numpy on a bounded sample: every round takes each training text's
highest-scoring window, so that labels of whole texts find the passages that earned them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm import words as W

WINDOW = 32
STRIDE = 16
HIDDEN = 8
SIZE = 8
PAIRS = 1024

#: At most this many labelled documents are learned from, with this many characters on average.
TRAINING_DOCUMENTS = 4000
TRAINING_CHARACTERS = 6000
#: Words in at least this many training texts get a vector of their own.
KNOWN_IN = 4
#: Training steps, and how many of them take any window because scores mean nothing yet.
STEPS = 480
BLIND_STEPS = 80

_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_WINDOWS_AT_ONCE = 2048


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _hash_in_blocks(piece: W.Piece, words: W.Words, block: int = 1 << 18) -> np.ndarray:
    """Hashes of all words in lower case, in memory that does not grow with the piece's bytes."""
    hashes = [np.zeros(0, np.uint64)]
    for at in range(0, len(words.starts), block):
        starts, ends = words.starts[at : at + block], words.ends[at : at + block]
        part = W.Piece(0, piece.data[starts[0] : ends[-1]], piece.offsets[:0])
        hashes.append(W.hash_words(part, W.Words(starts - starts[0], ends - starts[0], words.row[:0]), W.LOWER))
    return np.concatenate(hashes)


class Text:
    """Words of many texts with what the network reads of them, and the texts' windows."""

    def __init__(self, piece: W.Piece, is_word: np.ndarray, vocabulary: np.ndarray | None):
        self.words = W.split_words(piece, is_word)
        self.hashes = _hash_in_blocks(piece, self.words)
        # The pair of a word's last character reaches the separator after it. Sums stay below 2^15.
        data = W.LOWER[piece.data].astype(np.int16)
        self.pairs = data * np.int16(31)
        self.pairs[:-1] += data[1:] * np.int16(17)
        self.pairs %= np.int16(PAIRS)
        self.known = None if vocabulary is None else self.number(vocabulary)
        # Scoring handles equal words once: ``first`` place of each, and which one a word is.
        _, self.first, self.which = np.unique(self.hashes, return_index=True, return_inverse=True)
        bounds = np.searchsorted(self.words.row, np.arange(len(piece) + 1))
        size = np.diff(bounds)
        count = np.where(size > 0, 1 + np.maximum(0, -(-(size - WINDOW) // STRIDE)), 0)
        self.row = np.repeat(np.arange(len(piece)), count)
        nth = np.arange(len(self.row)) - np.repeat(np.cumsum(count) - count, count)
        self.start = bounds[self.row] + nth * STRIDE
        self.length = np.minimum(WINDOW, bounds[self.row + 1] - self.start)

    def number(self, vocabulary: np.ndarray) -> np.ndarray:
        """Place of each word in the sorted vocabulary, counted from 1; 0 if unknown."""
        if not len(vocabulary):
            return np.zeros(len(self.hashes), dtype=np.int64)
        at = np.minimum(np.searchsorted(vocabulary, self.hashes), len(vocabulary) - 1)
        return np.where(vocabulary[at] == self.hashes, at + 1, 0)


class Network:
    """The weights, scoring and training. ``p`` holds the weights by name."""

    def __init__(self, vocabulary: np.ndarray, p: dict[str, np.ndarray]):
        self.vocabulary, self.p = vocabulary, p

    @classmethod
    def fresh(cls, vocabulary: np.ndarray, bias: float) -> Network:
        rng = np.random.default_rng(5)
        def normal(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)
        p = {"word": normal(len(vocabulary) + 1, SIZE, scale=0.3), "pair": normal(PAIRS, SIZE, scale=0.1)}
        for way in "fb":
            p |= {f"in_{way}": normal(SIZE, 3 * HIDDEN, scale=SIZE**-0.5), f"bias_{way}": np.zeros(3 * HIDDEN, np.float32),
                  f"back_{way}": normal(HIDDEN, 3 * HIDDEN, scale=HIDDEN**-0.5)}
        p |= {"attend": normal(2 * HIDDEN, scale=0.1), "out": normal(2 * HIDDEN, scale=0.3), "bias": np.full(1, bias, np.float32)}
        return cls(vocabulary, p)

    def inputs(self, text: Text, chosen: np.ndarray):
        """Input vectors of the chosen words, and what they are made of."""
        starts, ends, known = text.words.starts[chosen], text.words.ends[chosen], text.known[chosen]
        size = ends - starts
        first = np.cumsum(size) - size
        place = np.arange(int(size.sum())) + np.repeat(starts - first, size)
        pairs = text.pairs[place]
        summed = np.add.reduceat(self.p["pair"][pairs], first, axis=0) if len(size) else np.zeros((0, SIZE), np.float32)
        scale = (1.0 / np.sqrt(size)).astype(np.float32)[:, None]
        return self.p["word"][known] + summed * scale, known, pairs, size, scale

    def _run(self, x: np.ndarray, valid: np.ndarray | None, way: str, keep: list | None = None) -> np.ndarray:
        """States after each word, ``(word, hidden, window)``; padding keeps the state."""
        steps, _, n = x.shape
        back, h = np.ascontiguousarray(self.p[f"back_{way}"].T), np.zeros((HIDDEN, n), np.float32)
        states = np.empty((steps, HIDDEN, n), np.float32)
        for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
            inner = back @ h
            gates = _sigmoid(x[t, : 2 * HIDDEN] + inner[: 2 * HIDDEN])
            z, r = gates[:HIDDEN], gates[HIDDEN:]
            c = np.tanh(x[t, 2 * HIDDEN :] + r * inner[2 * HIDDEN :])
            if keep is not None:
                keep.append((t, h, z, r, c, inner[2 * HIDDEN :]))
            move = z * (c - h)
            h = h + (move if valid is None else move * valid[t])
            states[t] = h
        return states

    def _pool(self, states: np.ndarray, valid: np.ndarray | None):
        heat = self.p["attend"] @ states
        if valid is not None:
            heat = np.where(valid > 0, heat, np.float32(-1e9))
        weight = np.exp(heat - heat.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = (weight[:, None] * states).sum(axis=0)
        return weight, pooled, _sigmoid(self.p["out"] @ pooled + self.p["bias"])

    def window_scores(self, text: Text) -> np.ndarray:
        vectors = self.inputs(text, text.first)[0]
        projected = {way: vectors @ self.p[f"in_{way}"] + self.p[f"bias_{way}"] for way in "fb"}
        scores = np.zeros(len(text.start), np.float32)
        steps = np.arange(WINDOW)[:, None]
        full = text.length == WINDOW
        for group, padded in ((np.flatnonzero(full), False), (np.flatnonzero(~full), True)):
            for at in range(0, len(group), _WINDOWS_AT_ONCE):
                some = group[at : at + _WINDOWS_AT_ONCE]
                valid = (steps < text.length[some]).astype(np.float32) if padded else None
                words = text.which[np.minimum(text.start[some] + steps, len(text.which) - 1)]
                x = {way: np.ascontiguousarray(projected[way].take(words, axis=0).transpose(0, 2, 1)) for way in "fb"}
                states = np.concatenate([self._run(x[way], valid, way) for way in "fb"], axis=1)
                scores[some] = self._pool(states, valid)[2]
        return scores

    def gradients(self, text: Text, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross entropy over some windows, by backpropagation through time."""
        p, n = self.p, len(windows)
        steps = np.arange(WINDOW)[:, None]
        valid = (steps < text.length[windows]).astype(np.float32)
        chosen = np.minimum(text.start[windows] + steps, len(text.hashes) - 1).ravel()
        vectors, known, pairs, size, scale = self.inputs(text, chosen)
        kept = {way: [] for way in "fb"}
        x = {way: (vectors @ p[f"in_{way}"] + p[f"bias_{way}"]).reshape(WINDOW, n, -1).transpose(0, 2, 1) for way in "fb"}
        states = np.concatenate([self._run(x[way], valid, way, kept[way]) for way in "fb"], axis=1)
        weight, pooled, score = self._pool(states, valid)
        g: dict[str, np.ndarray] = {}
        error = ((score - labels) / n).astype(np.float32)
        g["bias"], g["out"] = error.sum(keepdims=True), pooled @ error
        to_pooled = p["out"][:, None] * error
        to_weight = (states * to_pooled).sum(axis=1)
        to_heat = weight * (to_weight - (weight * to_weight).sum(axis=0))
        g["attend"] = (states * to_heat[:, None]).sum(axis=(0, 2))
        to_states = weight[:, None] * to_pooled + to_heat[:, None] * p["attend"][:, None]
        to_vectors = np.zeros_like(vectors)
        for i, way in enumerate("fb"):
            back, carried = p[f"back_{way}"], np.zeros((HIDDEN, n), np.float32)
            to_x, to_back = np.zeros((WINDOW, 3 * HIDDEN, n), np.float32), np.zeros_like(back)
            for t, h, z, r, c, inner in reversed(kept[way]):
                carried = carried + to_states[t, i * HIDDEN : (i + 1) * HIDDEN]
                step = carried * valid[t]
                to_c = step * z * (1 - c * c)
                parts = np.concatenate([step * (c - h) * z * (1 - z), to_c * inner * r * (1 - r), to_c])
                to_x[t] = parts
                parts[2 * HIDDEN :] *= r
                to_back += h @ parts.T
                carried = carried - step * z + back @ parts
            flat = to_x.transpose(0, 2, 1).reshape(len(vectors), -1)
            g[f"back_{way}"], g[f"in_{way}"], g[f"bias_{way}"] = to_back, vectors.T @ flat, flat.sum(axis=0)
            to_vectors += flat @ p[f"in_{way}"].T
        g["word"], g["pair"] = np.zeros_like(p["word"]), np.zeros_like(p["pair"])
        np.add.at(g["word"], known, to_vectors)
        np.add.at(g["pair"], pairs, np.repeat(to_vectors * scale, size, axis=0))
        return g


def _best_windows(text: Text, scores: np.ndarray) -> np.ndarray:
    """For each text with words, its highest-scoring window."""
    order = np.lexsort((scores, text.row))
    return order[np.r_[text.row[order][1:] != text.row[order][:-1], True]] if len(order) else order


def fit(texts: list[str], labels: np.ndarray) -> Network:
    """Train on labelled texts. Equal input gives equal weights."""
    is_word = W.word_table(_SEPARATORS)
    array = pa.array(texts, pa.large_string())
    piece = next(W.pieces(array, limit=1 << 62), W.Piece(0, np.zeros(0, np.uint8), np.zeros(1, np.int64)))
    text = Text(piece, is_word, None)
    order = np.lexsort((text.words.row, text.hashes))
    word, row = text.hashes[order], text.words.row[order]
    again = np.r_[False, (word[1:] == word[:-1]) & (row[1:] == row[:-1])][: len(word)]
    vocabulary, counts = np.unique(word[~again], return_counts=True)
    del order, word, row, again
    vocabulary = vocabulary[counts >= KNOWN_IN]
    text.known = text.number(vocabulary)
    share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
    network = Network.fresh(vocabulary, float(np.log(share / (1 - share))))
    rng = np.random.default_rng(3)
    mean = {k: np.zeros_like(v) for k, v in network.p.items()}
    square = {k: np.zeros_like(v) for k, v in network.p.items()}
    done = 0
    while len(text.start) and done < STEPS:
        scores = rng.random(len(text.start)) if done < BLIND_STEPS else network.window_scores(text)
        windows = rng.permutation(_best_windows(text, scores))
        rate = 0.01 * max(0.0, 1 - done / STEPS) + 0.001
        for at in range(0, len(windows), 128):
            some, done = windows[at : at + 128], done + 1
            for name, g in network.gradients(text, some, labels[text.row[some]]).items():
                g = np.clip(g, -1, 1) + 1e-5 * network.p[name]
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.001 * (g * g - square[name])
                step = (mean[name] / (1 - 0.9**done)) / (np.sqrt(square[name] / (1 - 0.999**done)) + 1e-8)
                network.p[name] = (network.p[name] - rate * step).astype(np.float32)
    return network


def train(labelled: DataFrame, most: int = TRAINING_DOCUMENTS, longest: int = TRAINING_CHARACTERS) -> Network:
    """Fit the network on at most ``most`` documents of ``labelled(doc_id, text, label)``.

    The sample is fixed by a hash of ``doc_id``. Its shorter texts come first, and the longest
    are left out where it would have more than ``most * longest`` characters. Rows without an
    id, a label or a text are skipped.
    """
    known = labelled.where("label is not null and doc_id is not null and text is not null")
    # Ids are chosen first, so that only the sample's texts move.
    ids = known.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = known.join(F.broadcast(ids), "doc_id", "left_semi")
    sizes = sample.select("doc_id", F.length("text").alias("size")).toArrow().sort_by([("size", "ascending"), ("doc_id", "ascending")])
    fits = pa.array(np.cumsum(sizes.column("size").to_numpy()) <= most * longest)
    chosen = known.sparkSession.createDataFrame(pa.table({"doc_id": sizes.column("doc_id").filter(fits)})).distinct()
    sample = known.join(F.broadcast(chosen), "doc_id", "left_semi")
    rows = sample.select("doc_id", "text", F.col("label").cast("float")).toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return fit(rows.column("text").to_pylist(), rows.column("label").to_numpy().astype(np.float32))


def score(docs: DataFrame, network: Network) -> DataFrame:
    """``(doc_id, score, start, end)`` for every row of ``docs``, from its whole text alone.

    ``score`` is that of the text's most toxic window, which spans the words from ``start``
    to before ``end``. Null texts and texts without words score 0 and have no span.
    """
    shared = docs.sparkSession.sparkContext.broadcast((network.vocabulary, network.p))
    is_word = W.word_table(_SEPARATORS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Network(*shared.value)
        for batch in batches:
            for piece in W.pieces(batch.column(1)):
                text = Text(piece, is_word, reader.vocabulary)
                best, scores = np.zeros(len(piece)), np.zeros(0)
                start, end = np.full(len(piece), -1), np.full(len(piece), -1)
                if len(text.start):
                    scores = reader.window_scores(text)
                    windows = _best_windows(text, scores)
                    rows = text.row[windows]
                    best[rows] = scores[windows]
                    start[rows] = text.start[windows] - np.searchsorted(text.words.row, rows)
                    end[rows] = start[rows] + text.length[windows]
                none = start < 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first, len(piece)), pa.array(best), pa.array(start, mask=none), pa.array(end, mask=none)],
                    names=["doc_id", "score", "start", "end"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double, start long, end long")
