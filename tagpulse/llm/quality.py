"""Text quality by nearest-neighbour voting in a latent-semantic space.

Terms are the words themselves, hashed to a fixed number of terms, and the shape of the text:
short runs of character kinds (lower case, capital, digit, bar, ...) and words that repeat one
of the words just before. Words and shape weigh the same in every document. Singular value
decomposition of labelled documents' weighted term counts gives a small latent space. The
labelled vectors are broadcast, every document is compared with all of them by exact cosine
products in blocks, and the nearest vote with their labels, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm import words as W

#: At most this many labelled documents are learned from: 1.5 MB of vectors are broadcast.
TRAINING_DOCUMENTS = 6000
DIMENSIONS = 64
NEIGHBOURS = 15
_DOCUMENTS_AT_ONCE = 256

#: Kinds of characters; any other ASCII character is a kind of its own.
_KINDS = [" \t\v\f\r", "\n", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".", ",", "!?", "|", "#$%&*+<=>@\\^_`~", "\"'()-/:;[]{}"]
_RUN = 3
_BACK = 4
_N_KINDS = len(_KINDS) + 2
_SHAPES = _N_KINDS**_RUN + _BACK
#: Words are hashed to this many terms.
WORD_TERMS = 4096
TERMS = _SHAPES + WORD_TERMS
#: ASCII characters that are no part of a word term.
_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())


def _kind_table() -> np.ndarray:
    table = np.full(256, len(_KINDS), dtype=np.int64)
    table[128:] = len(_KINDS) + 1
    for kind, characters in enumerate(_KINDS):
        table[[ord(c) for c in characters]] = kind
    return table


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The byte tables that :func:`term_counts` reads."""
    return _kind_table(), W.word_table(W.WHITE_SPACE), W.word_table(_SEPARATORS)


def term_counts(piece: W.Piece, kinds: np.ndarray, is_word: np.ndarray, is_term: np.ndarray) -> np.ndarray:
    """Counts of every term in every text of the piece."""
    n = len(piece)
    row = np.repeat(np.arange(n, dtype=np.int64), np.diff(piece.offsets))
    code = kinds[piece.data]
    size = max(0, len(code) - _RUN + 1)
    runs = sum((code[i : size + i] * _N_KINDS ** (_RUN - 1 - i) for i in range(_RUN)), np.zeros(size, np.int64))
    whole = row[:size] == row[_RUN - 1 :] if size else np.zeros(0, bool)
    found = [(row[:size] * TERMS + runs)[whole]]
    words = W.split_words(piece, is_word)
    hashes = W.hash_words(piece, words)
    for back in range(1, _BACK + 1):
        again = (hashes[back:] == hashes[:-back]) & (words.row[back:] == words.row[:-back])
        found.append(words.row[back:][again] * TERMS + _SHAPES - back)
    words = W.split_words(piece, is_term)
    hashed = W.hash_words(piece, words, W.LOWER) % np.uint64(WORD_TERMS)
    found.append(words.row * TERMS + _SHAPES + hashed.astype(np.int64))
    return np.bincount(np.concatenate(found), minlength=n * TERMS).reshape(n, TERMS)


@dataclass
class Model:
    """Term weights, latent directions, labelled vectors and their labels."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        """Latent vectors of unit length; zero for texts without terms."""
        vectors = _weighted(counts, self.weights) @ self.directions
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Likelihood of label 1, from 0 to 1."""
        near = self.project(counts) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        nearest = np.argpartition(-near, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(near, nearest, axis=1), 0.0) ** 4
        prior = self.labels.mean()
        # One thousandth of a vote for the prior decides for texts unlike all others.
        score = ((votes * self.labels[nearest]).sum(axis=1) + 1e-3 * prior) / (votes.sum(axis=1) + 1e-3)
        return np.clip(score, 0.0, 1.0).astype(np.float64)


def _weighted(counts: np.ndarray, weights: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    rows = np.log1p(counts, dtype=np.float32, out=out)
    rows *= weights
    for part in (rows[:, :_SHAPES], rows[:, _SHAPES:]):
        part /= np.maximum(np.sqrt(np.einsum("ij,ij->i", part, part)), 1e-9)[:, None]
    return rows


def _leading_directions(matrix: np.ndarray, count: int) -> np.ndarray:
    """The right singular vectors of the ``count`` largest singular values, as columns.

    Subspace iteration: a block of directions is multiplied by the terms' products until the
    sum of their squared singular values no longer grows.
    """
    wide = min(2 * count, *matrix.shape)
    block = np.random.default_rng(23).standard_normal((matrix.shape[1], wide)).astype(np.float32)
    before = 0.0
    while True:
        block, _ = np.linalg.qr(block)
        image = matrix @ block
        values, turn = np.linalg.eigh(image.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        # The sum only grows, up to that of the singular vectors.
        if values[:count].sum() <= before * (1 + 1e-5):
            return np.ascontiguousarray((block @ turn)[:, :count])
        before, block = values[:count].sum(), matrix.T @ (image @ turn)


def _blocks(texts: pa.Array) -> Iterator[W.Piece]:
    """Whole texts in blocks whose term counts stay small."""
    for piece in W.pieces(texts):
        for at in range(0, len(piece), _DOCUMENTS_AT_ONCE):
            end = min(at + _DOCUMENTS_AT_ONCE, len(piece))
            low, high = piece.offsets[at], piece.offsets[end]
            yield W.Piece(piece.first + at, piece.data[low:high], piece.offsets[at : end + 1] - low)


def _counted(docs: DataFrame, carried: str, kind: str, finish) -> DataFrame:
    """Apply ``finish(carried column, counts)`` to blocks of whole texts."""
    tables = _tables()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _blocks(batch.column(1)):
                yield finish(batch.column(0).slice(part.first, len(part)), term_counts(part, *tables))

    return docs.select(F.col(carried), "text").mapInArrow(run, kind)


def train(labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> Model:
    """Fit the model on at most ``most`` rows of ``labelled(doc_id, text, label)``.

    The sample is fixed by a hash of ``doc_id``. Rows without a label are skipped. Without any
    labelled row every score is 0.5.
    """
    ids = labelled.where("label is not null and doc_id is not null").select("doc_id").distinct()
    ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = labelled.where("label is not null").join(F.broadcast(ids), "doc_id", "left_semi")

    def pack(labels: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        found = [np.flatnonzero(x) for x in counts]
        rows = [np.stack([at, np.minimum(x[at], 2**31 - 1)]).astype(np.int32).tobytes() for at, x in zip(found, counts, strict=True)]
        return pa.RecordBatch.from_arrays([labels, pa.array(rows, pa.binary())], names=["label", "counts"])

    # Only terms that occur are sent, and the driver holds a single matrix.
    counted = _counted(sample.withColumn("label", F.col("label").cast("int")), "label", "label int, counts binary", pack)
    # Rows arrive in any order; sorted, equal input gives an equal model.
    rows = sorted((bytes(row["counts"]), row["label"]) for row in counted.toLocalIterator())
    if not rows:
        return Model(np.ones(TERMS, np.float32), np.eye(TERMS, 1, dtype=np.float32), np.zeros((1, 1), np.float32), np.array([0.5], np.float32))
    return fit([np.frombuffer(counts, dtype=np.int32).reshape(2, -1) for counts, _ in rows], np.array([y for _, y in rows], np.float32))


def fit(texts: list[np.ndarray], labels: np.ndarray) -> Model:
    """Fit the model on texts, each given by the terms it has and how often, and their labels."""
    matrix = np.zeros((len(texts), TERMS), np.float32)
    for row, (terms, counts) in zip(matrix, texts, strict=True):
        row[terms] = counts
    weights = np.log((1 + len(matrix)) / (1 + np.count_nonzero(matrix, axis=0))).astype(np.float32) + np.float32(0.1)
    matrix = _weighted(matrix, weights, out=matrix)
    model = Model(weights, _leading_directions(matrix, DIMENSIONS), np.zeros((0, 0), np.float32), labels)
    vectors = matrix @ model.directions
    model.vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``, from its whole text and nothing else.

    A score near 1 means label 1. Null and empty texts have no terms and get the share of
    label 1 among the labelled documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def pack(ids: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([ids, pa.array(Model(**shared.value).score(counts))], names=["doc_id", "score"])

    return _counted(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", "doc_id long, score double", pack)


def keep_good(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    tables, at = _tables(), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _blocks(batch.column(at)):
                good = Model(**shared.value).score(term_counts(part, *tables)) >= least
                yield batch.slice(part.first, len(part)).filter(pa.array(good))

    return docs.mapInArrow(run, docs.schema)
