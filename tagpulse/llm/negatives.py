"""Hard negatives: rows of another class that lie almost as near to an anchor as its own class.

Anchors are clustered by direction. For a cluster of anchors within angle ``b`` of its centre,
a candidate of length ``|i|`` at angle ``a`` from the centre scores at most
``|u| |i| cos(a - b)`` with any member ``u``. The cluster's candidates are sorted by that bound
once, and every member walks the shared list until no later candidate can enter its results.
Candidates stay where Spark has put them: each task walks the lists of its own rows, and the
best of all tasks are ranked afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.session import checkpoint_root, work_dir

#: Anchors are searched in groups of this many; a group is all that is broadcast at once.
ANCHORS_AT_ONCE = 16384
CLUSTERS = 16
_CANDIDATES_AT_ONCE = 1 << 15
_STEP = 1024
#: Inner products that one task computes.
_PRODUCTS_PER_TASK = 2e7

_PACKED = "vec_id long, label long, packed binary"


def packed(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, label, packed)`` with every component ``x`` as the integer ``floor(scale * x)``.

    Rows without an id, a label or a vector, or with a component that is null or not finite,
    are left out. ``packed`` holds the integers as doubles.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(2)
            values = np.asarray(vectors.flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
            ends = np.cumsum(np.nan_to_num(vectors.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
            good = np.asarray(pc.is_valid(vectors))
            good[np.searchsorted(ends, np.flatnonzero(~np.isfinite(values)), side="right")] = False
            # Adding zero turns -0.0 into 0.0, so that equal vectors have equal bytes.
            data = (np.floor(np.where(np.isfinite(values), values, 0.0) * scale) + 0.0).tobytes()
            starts = np.r_[0, ends[:-1]]
            cut = [data[8 * a : 8 * b] for a, b in zip(starts[good], ends[good], strict=True)]
            kept = pa.array(good)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(kept), batch.column(1).filter(kept), pa.array(cut, pa.binary())], names=["vec_id", "label", "packed"])

    known = rows.where("vec_id is not null and label is not null and embedding is not null")
    return known.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(run, _PACKED)


def _matrix(vectors: list[bytes], width: int | None = None) -> np.ndarray:
    """Packed vectors as rows; shorter ones end in zeros, longer ones are cut to ``width``."""
    width = max((len(v) // 8 for v in vectors), default=0) if width is None else width
    matrix = np.zeros((len(vectors), width))
    for row, vector in zip(matrix, vectors, strict=True):
        known = np.frombuffer(vector, dtype=np.float64)[:width]
        row[: len(known)] = known
    return matrix


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)


def cluster(vectors: np.ndarray, count: int = CLUSTERS, rounds: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Unit centres and the cluster of every vector, by k-means over directions."""
    units = _directions(vectors)
    centres = units[np.linspace(0, len(units) - 1, min(count, len(units))).astype(int)]
    for _ in range(rounds):
        nearest = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = np.where(np.any(sums != 0, axis=1, keepdims=True), _directions(sums), centres)
    return centres, np.argmax(units @ centres.T, axis=1)


@dataclass
class Searches:
    """What each anchor of a group looks for: ``wanted`` rows for every entry of ``least``.

    ``least`` and ``most`` bound the scores, one column for each search of an anchor.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    centres: np.ndarray
    nearest: np.ndarray
    least: np.ndarray
    most: np.ndarray
    wanted: int
    same_label: bool


@dataclass
class _Best:
    """The best rows found so far, as (search, score, candidate) columns, best first."""

    search: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    score: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    vec_id: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def add(self, search: np.ndarray, score: np.ndarray, vec_id: np.ndarray, wanted: int) -> None:
        search, score, vec_id = np.r_[self.search, search], np.r_[self.score, score], np.r_[self.vec_id, vec_id]
        order = np.lexsort((vec_id, -score, search))
        search = search[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        order = order[place < wanted]
        self.search, self.score, self.vec_id = search[place < wanted], score[order], vec_id[order]

    def raise_limits(self, limits: np.ndarray, wanted: int) -> None:
        """A search that has all its rows takes no row below the last of them."""
        last = np.arange(len(self.search)) - np.searchsorted(self.search, self.search) == wanted - 1
        limits.reshape(-1)[self.search[last]] = self.score[last]


def _products(members: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer inner products; they must fit 64 bits."""
    width = max(members.shape[1], 1)
    if np.abs(members).max(initial=0) * np.abs(candidates).max(initial=0) * width < 2**53:
        return members @ candidates.T
    return members.astype(np.int64) @ candidates.astype(np.int64).T


def walk(find: Searches, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, _Best]]:
    """For every cluster of anchors, its members and their best rows among these candidates."""
    lengths = np.linalg.norm(vectors, axis=1)
    angles = np.arccos(np.clip(_directions(vectors) @ find.centres.T, -1, 1))
    for number, centre in enumerate(find.centres):
        members = np.flatnonzero(find.nearest == number)
        if not len(members):
            continue
        own = find.vectors[members]
        reach = np.arccos(np.clip(_directions(own) @ centre, -1, 1)).max()
        bounds = lengths * np.cos(np.maximum(angles[:, number] - reach, 0))
        order = np.argsort(-bounds)
        size, limits, most, best = np.linalg.norm(own, axis=1), find.least[members].copy(), find.most[members], _Best()
        searches = limits.shape[1]
        active = np.arange(len(members))
        for at in range(0, len(order), _STEP):
            # Scores are integers, so that one covers any rounding of the bound.
            active = active[size[active] * bounds[order[at]] * (1 + 1e-9) + 1 >= limits[active].min(axis=1)]
            if not len(active):
                break
            step = order[at : at + _STEP]
            score = _products(own[active], vectors[step])
            fits = (labels[step] == find.labels[members[active], None]) == find.same_label
            fits &= (score >= limits[active].min(axis=1, keepdims=True)) & (score <= most[active].max(axis=1, keepdims=True))
            fits &= ids[step] != find.ids[members[active], None]
            row, column = np.nonzero(fits)
            found, member, vec_id = score[row, column], active[row], ids[step][column]
            for search in range(searches):
                good = (found >= limits[member, search]) & (found <= most[member, search])
                best.add(member[good] * searches + search, found[good].astype(np.int64), vec_id[good], find.wanted)
            best.raise_limits(limits, find.wanted)
        yield members, best


def _search(candidates: DataFrame, shared: Broadcast, wanted: int) -> DataFrame:
    """``(anchor, search, vec_id, score)``: the best rows of all tasks, with their ``rank``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        what, held, rows = Searches(**shared.value), [], 0

        def best() -> Iterator[pa.RecordBatch]:
            ids, labels = (np.concatenate([b.column(c).to_numpy() for b in held]) for c in (0, 1))
            vectors = _matrix([v for b in held for v in b.column(2).to_pylist()], what.vectors.shape[1])
            for members, found in walk(what, ids, labels, vectors):
                member, search = np.divmod(found.search, what.least.shape[1])
                columns = [members[member].astype(np.int32), search.astype(np.int32), found.vec_id, found.score]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "search", "vec_id", "score"])

        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= _CANDIDATES_AT_ONCE:
                yield from best()
                held, rows = [], 0
        if rows:
            yield from best()

    found = candidates.mapInArrow(run, "anchor int, search int, vec_id long, score long")
    order = Window.partitionBy("anchor", "search").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def _groups(anchors: DataFrame) -> Iterator[list]:
    group = []
    for row in anchors.toLocalIterator():
        group.append(row)
        if len(group) == ANCHORS_AT_ONCE:
            yield group
            group = []
    if group:
        yield group


def hard_negatives(rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """For every anchor and each of its ``positives``, the ``negatives`` to learn to tell apart.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is an SQL condition on
    ``vec_id`` and ``label``. Scores are integer inner products of the vectors of
    :func:`packed`; higher ones come first, ties by smaller id. The positives of an anchor are
    the first other rows with its label. Its negatives for a positive of score ``p`` are the
    first rows of another label that score from ``low`` to ``high`` percent of ``p``, so a
    negative ``p`` has none.

    A row that repeats another changes nothing; rows that share an id but differ count as
    separate rows. An empty table gives an empty result. Other columns are ignored.
    """
    spark, folder = rows.sparkSession, work_dir(rows.sparkSession, "hard-negatives")
    checkpoint_root(spark)
    known = packed(rows).checkpoint()
    # Copies score alike, so that only the first of each label and vector can be among the best.
    copies = Window.partitionBy("label", "packed").orderBy("vec_id")
    most = max(positives + 1, negatives)
    candidates = known.withColumn("place", F.dense_rank().over(copies)).where(F.col("place") <= most).select("vec_id", "label", "packed").distinct().checkpoint()
    anchors = known.where(is_anchor).distinct().checkpoint()
    products = candidates.count() * min(anchors.count(), ANCHORS_AT_ONCE)
    candidates = candidates.repartition(max(1, int(products / _PRODUCTS_PER_TASK)))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    number, share = 0, spark.sparkContext.broadcast
    spark.createDataFrame([], schema).write.parquet(f"{folder}/0")
    for number, group in enumerate(_groups(anchors), 1):
        vectors = _matrix([bytes(row["packed"]) for row in group])
        ids, labels = (np.array([row[c] for row in group], dtype=np.int64) for c in ("vec_id", "label"))
        everything = np.full((len(group), 1), np.inf)
        find = Searches(ids, labels, vectors, *cluster(vectors), -everything, everything, positives, True)
        shared = share(vars(find))
        near = _search(candidates, shared, positives).select("anchor", F.col("rank") - 1, "vec_id", "score").toArrow()
        shared.destroy()
        anchor, place, positive, score = (c.to_numpy() for c in near.columns)
        # Whole numbers from low to high percent of the positive's score.
        find.least, find.most = np.full((len(group), positives), np.inf), np.full((len(group), positives), -np.inf)
        find.least[anchor, place], find.most[anchor, place] = -(-low * score // 100), high * score // 100
        find.wanted, find.same_label = negatives, False
        columns = {"anchor": anchor, "search": place, "anchor_id": ids[anchor], "positive_id": positive, "positive_score": score}
        shared = share(vars(find))
        found = _search(candidates, shared, negatives).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        found = found.join(F.broadcast(spark.createDataFrame(pa.table(columns))), ["anchor", "search"])
        found.select(*(c.split()[0] for c in schema.split(", "))).write.parquet(f"{folder}/{number}")
        shared.destroy()
    return spark.read.schema(schema).parquet(*[f"{folder}/{n}" for n in range(number + 1)])
