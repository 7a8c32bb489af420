"""A hashed maximum-entropy language model that scores whole documents.

The probability of a word given the words before it has two factors: that of the word's
class, a softmax over the summed weights of n-gram and skip features of the context, and
that of the word within its class, from its count. Features are hashed to a fixed number of
weight rows. Classes gather words that keep the same company; a rare word takes the class
of frequent words with the same ending.

Executors train on their own documents, one gradient step for each block of text, and the
changes of all tasks are averaged by how often each feature was seen. Each round takes other
documents, so that together the rounds see every training document once. Word counts cover
the whole vocabulary and stay distributed: a table of fixed size answers for frequent
words, a join for all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm import words as W
from tagpulse.llm.negatives import cluster
from tagpulse.session import checkpoint_root

CLASSES = 32
#: Weight rows that features are hashed to; 16 bits, so that sorting features is cheap.
ROWS = 1 << 15
ROUNDS = 3
#: The table of frequent words has two places for each value of this many hash bits.
TABLE_BITS = 18
#: Words whose neighbours decide the classes, and neighbours that are told apart.
CLUSTERED_WORDS = 4096
NEIGHBOURS = 128
_STEP_TOKENS = 1 << 14
_BLOCKS = 32
_PARTITIONS_PER_TABLE = 8
_END = np.uint64(0x9C6E6877736C46E3)
_ENDINGS = 1 << 16


@dataclass
class Tokens:
    """The lower-cased words of a piece's texts, each text followed by an end token."""

    word: np.ndarray
    ending: np.ndarray
    row: np.ndarray

    @staticmethod
    def of(piece: W.Piece, is_word: np.ndarray) -> Tokens:
        words = W.split_words(piece, is_word)
        last = W.LOWER[piece.data[words.ends - 1]].astype(np.uint16)
        before = np.where(words.ends - words.starts > 1, W.LOWER[piece.data[words.ends - 2]], 0).astype(np.uint16)
        at = np.searchsorted(words.row, np.arange(len(piece)), side="right")
        return Tokens(
            np.insert(W.hash_words(piece, words, W.LOWER), at, _END),
            np.insert(last << np.uint16(8) | before, at, 0),
            np.insert(words.row, at, np.arange(len(piece))),
        )


def _pieces(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, W.Piece, Tokens]]:
    is_word = W.word_table(W.WHITE_SPACE)
    for batch in batches:
        for piece in W.pieces(batch.column(column)):
            yield batch, piece, Tokens.of(piece, is_word)


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, ending, n)``: how often each token occurs; ``word`` is its 64-bit hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, tokens in _pieces(batches, 0):
            word, first, n = np.unique(tokens.word, return_index=True, return_counts=True)
            columns = [word.view(np.int64), tokens.ending[first].astype(np.int32), n]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["word", "ending", "n"])

    found = docs.select("text").mapInArrow(run, "word long, ending int, n long")
    return found.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def _summed(docs: DataFrame, shape: tuple[int, int], count: Callable[[Iterator[Tokens]], np.ndarray]) -> np.ndarray:
    """The sum of the tables that ``count`` makes of every task's texts.

    A task makes one table of several partitions, so that tables stay small beside the texts
    and no task grows with the corpus. Tables travel in blocks of rows, so
    that a task that adds them up holds one block, however many tasks there were.
    """
    height = -(-shape[0] // _BLOCKS)

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = count(tokens for _, _, tokens in _pieces(batches, 0)).astype(np.float32)
        data = [table[i * height : (i + 1) * height].tobytes() for i in range(_BLOCKS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_BLOCKS), pa.int32()), pa.array(data, pa.binary())], names=["block", "data"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                values = np.frombuffer(data.as_buffer(), dtype=np.float32)
                sums[block] = sums[block] + values if block in sums else values.astype(np.float64)
        data = [s.astype(np.float32).tobytes() for s in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(data, pa.binary())], names=["block", "data"])

    texts = docs.select("text")
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, texts.rdd.getNumPartitions() // _PARTITIONS_PER_TABLE)
    parts = texts.coalesce(tasks).mapInArrow(tables, "block int, data binary")
    total = np.zeros(shape, np.float32)
    for row in parts.repartition(_BLOCKS, "block").mapInArrow(add, "block int, data binary").collect():
        part = total[row["block"] * height : (row["block"] + 1) * height]
        part[:] = np.frombuffer(row["data"], dtype=np.float32).reshape(part.shape)
    return total


@dataclass
class Vocabulary:
    """Frequent words by the top bits of their hash, two places each, with counts and classes.

    ``by_ending`` is the class of all other words. ``within`` is the base-10 logarithm of the
    number that word counts of a class are divided by, ``overall`` that for all words.
    """

    word: np.ndarray
    n: np.ndarray
    kind: np.ndarray
    by_ending: np.ndarray
    within: np.ndarray
    overall: float
    tokens: int

    def places(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The table place of every word, and whether the word is there."""
        place = (word >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        place += (self.word[place] != word) * (len(self.word) // 2)
        return place, (self.word[place] == word) & (self.n[place] > 0)

    def kinds(self, tokens: Tokens) -> np.ndarray:
        place, known = self.places(tokens.word)
        return np.where(known, self.kind[place], self.by_ending[tokens.ending])


def _word_classes(docs: DataFrame, word: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table places of the most frequent words, and their classes by the words next to them."""
    top = np.argsort(-n, kind="stable")[:CLUSTERED_WORDS]
    top = top[n[top] > 0]
    if not len(top):
        return top, top
    place = np.full(len(word), len(top), np.int64)
    place[top] = np.arange(len(top))
    width = min(NEIGHBOURS, len(top))
    table = Vocabulary(word, n, place, np.full(_ENDINGS, len(top)), np.zeros(0), 0.0, 0)
    shared = docs.sparkSession.sparkContext.broadcast(vars(table))

    def count(texts: Iterator[Tokens]) -> np.ndarray:
        known, size = Vocabulary(**shared.value), (len(top) + 1) * (width + 1)
        seen = np.zeros((2, size), np.int64)
        for tokens in texts:
            at = known.kinds(tokens)
            near = np.minimum(at, width)
            inside = tokens.row[1:] == tokens.row[:-1]
            seen[0] += np.bincount((at[1:] * (width + 1) + near[:-1])[inside], minlength=size)
            seen[1] += np.bincount((at[:-1] * (width + 1) + near[1:])[inside], minlength=size)
        return np.hstack(seen.reshape(2, len(top) + 1, width + 1))

    near = _summed(docs, (len(top) + 1, 2 * (width + 1)), count)[:-1]
    shared.destroy()
    # Square roots of shares make inner products compare distributions.
    near = np.sqrt(near / np.maximum(near.sum(axis=1, keepdims=True), 1))
    _, kind = cluster(near, CLASSES, rounds=20)
    return top, kind


def _vocabulary(docs: DataFrame, counts: DataFrame) -> Vocabulary:
    """The table of frequent words and the totals of all words in ``counts``."""
    size = 1 << TABLE_BITS
    place = F.shiftrightunsigned("word", 64 - TABLE_BITS)
    order = Window.partitionBy(place).orderBy(F.col("n").desc(), "word")
    frequent = counts.withColumn("way", F.row_number().over(order)).where("way <= 2").toArrow()
    found = frequent.column("word").to_numpy().view(np.uint64)
    at = (found >> np.uint64(64 - TABLE_BITS)).astype(np.int64) + (frequent.column("way").to_numpy() - 1) * size
    word, n, ending = np.zeros(2 * size, np.uint64), np.zeros(2 * size, np.int64), np.zeros(2 * size, np.int64)
    word[at], n[at], ending[at] = found, frequent.column("n").to_numpy(), frequent.column("ending").to_numpy()
    top, kind = _word_classes(docs, word, n)
    votes = np.zeros((_ENDINGS, CLASSES))
    np.add.at(votes, (ending[top], kind), n[top])
    # Endings that no frequent word has follow those with the same last letter.
    letters = votes.reshape(256, 256, CLASSES).sum(axis=1)
    by_ending = np.argmax(votes + 1e-6 * np.repeat(letters, 256, axis=0), axis=1)
    kinds = by_ending[ending]
    kinds[top] = kind
    totals = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    mass = (totals.column("n").to_numpy() + totals.column("words").to_numpy()).astype(np.float64)
    within = np.bincount(by_ending[totals.column("ending").to_numpy()], mass, CLASSES)
    within += np.bincount(kind, n[top] + 1, CLASSES) - np.bincount(by_ending[ending[top]], n[top] + 1, CLASSES)
    # One more for the word that was never seen.
    tokens = int(totals.column("n").to_numpy().sum())
    return Vocabulary(word, n, kinds.astype(np.uint8), by_ending.astype(np.uint8), np.log10(within + 1), float(np.log10(mass.sum() + 1)), tokens)


def _features(tokens: Tokens, kinds: np.ndarray) -> list[np.ndarray]:
    """Weight rows of every token's context: words before it, pairs, skips and classes."""

    def back(values: np.ndarray, steps: int) -> np.ndarray:
        moved = np.zeros(len(values), np.uint64)
        moved[steps:] = np.where(tokens.row[steps:] == tokens.row[:-steps], values[:-steps], 0)
        return moved

    kinds = kinds.astype(np.uint64) + np.uint64(1)
    one, two, three = (back(tokens.word, i) for i in (1, 2, 3))
    company = back(kinds, 1)
    for i in (2, 3):
        company = company * np.uint64(CLASSES + 1) + back(kinds, i)
    contexts = [one, two, three, one * np.uint64(3) + W.mix(two), company]
    kind = np.arange(1, len(contexts) + 1, dtype=np.uint64) * _END
    return [(W.mix(c + k) >> np.uint64(49)).astype(np.uint16) for c, k in zip(contexts, kind, strict=True)]


def _log_classes(weights: np.ndarray, features: list[np.ndarray]) -> np.ndarray:
    """Natural logarithm of every class's probability in every context."""
    logits = weights[features[0]]
    for rows in features[1:]:
        logits += weights[rows]
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _learn(weights: np.ndarray, texts: Iterator[tuple[Tokens, np.ndarray]], rate: float) -> np.ndarray:
    """One pass of gradient steps; returns how often each row was used, as a last column."""
    used, squares = np.zeros((ROWS, 1), np.float32), np.full(weights.shape, 1e-2, np.float32)
    for tokens, kinds in texts:
        features = _features(tokens, kinds)
        for at in range(0, len(kinds), _STEP_TOKENS):
            here = [f[at : at + _STEP_TOKENS] for f in features]
            error = -np.exp(_log_classes(weights, here))
            error[np.arange(len(error)), kinds[at : at + _STEP_TOKENS]] += 1
            for rows in here:
                order = np.argsort(rows, kind="stable")
                ordered = rows[order]
                opens = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
                row, gradient = ordered[opens], np.add.reduceat(error[order], opens, axis=0)
                squares[row] += gradient * gradient
                weights[row] += rate * gradient / np.sqrt(squares[row])
                used[row, 0] += np.diff(np.r_[opens, len(rows)])
    return used


def train(docs: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> np.ndarray:
    """Class weights learned from every row of ``docs(text)``, a share of the rows each round."""
    weights, context = np.zeros((ROWS, CLASSES), np.float32), docs.sparkSession.sparkContext
    for number in range(rounds):
        shared = context.broadcast((vars(vocabulary), weights))
        rate = 0.3 / (1 + number)

        def learn(texts: Iterator[Tokens], shared=shared, rate=rate) -> np.ndarray:
            known, start = shared.value
            known, local = Vocabulary(**known), start.copy()
            used = _learn(local, ((t, known.kinds(t)) for t in texts), rate)
            return np.hstack([(local - start) * used, used])

        share = docs.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == number)
        total = _summed(share, (ROWS, CLASSES + 1), learn)
        weights = weights + total[:, :-1] / np.maximum(total[:, -1:], 1)
        shared.destroy()
    return weights


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """The base-10 log probability of every text in ``docs(doc_id, text)``, learned from ``training(text)``.

    A text is its words, lower-cased (A-Z only) and split at ASCII white space, and one end
    token; null and empty texts are just the end. ``score`` is the model's, ``base_score``
    that of word counts alone, with one added to every count. ``n_known`` counts the tokens
    that occur in ``training``, which has ``train_tokens`` tokens. Repeated rows are scored
    separately, an empty ``docs`` gives an empty result, and without training rows every
    word is unknown. All other columns of ``docs`` are kept, except those of these names.
    """
    checkpoint_root(docs.sparkSession)
    counts = word_counts(training).checkpoint()
    vocabulary = _vocabulary(training, counts)
    weights = train(training, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((vars(vocabulary), weights))
    own = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    rest = [c for c in docs.columns if c not in (*own, "text")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*rest).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = shared.value
        known, row = Vocabulary(**known), TaskContext.get().partitionId() << 36
        for batch, piece, tokens in _pieces(batches, len(rest)):
            kinds, size = known.kinds(tokens), len(piece)
            features = _features(tokens, kinds)
            place, there = known.places(tokens.word)
            chosen = np.concatenate([
                _log_classes(weights, [f[at : at + _STEP_TOKENS] for f in features])[np.arange(len(k)), k]
                for at in range(0, len(kinds), _STEP_TOKENS) for k in [kinds[at : at + _STEP_TOKENS]]
            ])
            counted = np.where(there, np.log10(known.n[place] + 1.0), 0.0)
            length = np.bincount(tokens.row, minlength=size)
            base = np.bincount(tokens.row, counted, size) - length * known.overall
            score = np.bincount(tokens.row, counted + chosen / np.log(10) - known.within[kinds], size)
            found = np.bincount(tokens.row, there, size).astype(np.int64)
            # Counts of the other words are looked up by a join.
            rare = np.flatnonzero(~there)
            order = rare[np.lexsort((tokens.word[rare], tokens.row[rare]))]
            opens = np.flatnonzero(np.r_[True, (np.diff(tokens.row[order]) != 0) | (np.diff(tokens.word[order]) != 0)]) if len(order) else order
            ends = np.searchsorted(tokens.row[order[opens]], np.arange(size + 1))
            entries = [pa.array(tokens.word[order[opens]].view(np.int64)), pa.array(np.diff(np.r_[opens, len(order)]).astype(np.int32))]
            others = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.StructArray.from_arrays(entries, names=["word", "n"]))
            columns = [batch.column(i).slice(piece.first, size) for i in range(len(rest))]
            columns += [pa.array(c) for c in (row + np.arange(size), length, found, base, score)]
            yield pa.RecordBatch.from_arrays([*columns, others], names=[*rest, "_row", "n_tokens", "n_known", "base_score", "score", "_others"])
            row += size

    more = "_row long, n_tokens long, n_known long, base_score double, score double, _others array<struct<word:long,n:int>>"
    # Row numbers hold for one run of the tasks only, so the result is fixed before it is read twice.
    scored = docs.select(*rest, "text").mapInArrow(run, f"{schema}, {more}").checkpoint()
    others = scored.select("_row", F.inline("_others")).join(counts.select("word", F.col("n").alias("_n")), "word")
    others = others.groupBy("_row").agg(F.sum("n").alias("_known"), F.sum(F.col("n") * F.log10(F.col("_n") + 1)).alias("_counted"))
    known, counted = F.coalesce("_known", F.lit(0)), F.coalesce("_counted", F.lit(0.0))
    return scored.drop("_others").join(others, "_row", "left").select(
        *rest,
        "n_tokens",
        (F.col("n_known") + known).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + counted).alias("base_score"),
        (F.col("score") + counted).alias("score"),
    )
