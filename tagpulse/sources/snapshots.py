"""A store of published views and of the increments that apply on top of them.

Every view is a Parquet folder with a cut-off, the highest master batch that it covers.
Increments belong to batches too: those above a view's cut-off apply to it. One commit log
lists views and increments, so that a refresh puts new views in place and takes off the
increments they cover in one step. Readers that name a version see the store as it was then.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tagpulse.sources.batches import BatchTable
from tagpulse.sources.commits import CommitLog, State, hadoop_fs


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


class ViewStore:
    """Published views plus their pending increments."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, self.root)

    # Views ---------------------------------------------------------------------------

    def publish(self, views: dict[str, DataFrame], cutoff_batch_id: int | None) -> int:
        """Write every view, then put all of them in place at once; returns the store's new version."""
        folder = f"snapshots/{uuid.uuid4().hex}"
        for name, df in views.items():
            df.write.parquet(f"{self.root}/{folder}/{name}")

        def change(now: State) -> State:
            entries = {f"view/{name}": {"folder": f"{folder}/{name}", "cutoff": cutoff_batch_id} for name in views}
            for name in views if cutoff_batch_id is not None else ():
                entries |= self.increments(name).retired(now, cutoff_batch_id)
            return entries

        return self.log.commit(change)

    def read(self, name: str, schema: str, version: int | None = None) -> DataFrame:
        """A view as last published up to ``version``; empty before that."""
        view = self.log.state(version).get(f"view/{name}")
        return self.spark.read.schema(schema).parquet(f"{self.root}/{view['folder']}") if view else self.spark.createDataFrame([], schema)

    def cutoff(self, name: str | None = None, version: int | None = None) -> int | None:
        """The highest master batch that a view covers, or that any view does; None if unknown."""
        views = {k: v["cutoff"] for k, v in self.log.state(version).items() if k.startswith("view/")}
        return views.get(f"view/{name}") if name else max((c for c in views.values() if c is not None), default=None)

    # Increments ----------------------------------------------------------------------

    def increments(self, view: str, schema: str = "") -> BatchTable:
        """The increments of a view, one batch each."""
        return BatchTable(self.spark, f"{self.root}/deltas/{view}", schema, self.log, f"deltas/{view}")

    def write_deltas(self, view: str, deltas: DataFrame, batches: tuple[int, ...] | list[int] = ()) -> None:
        """Store increments (``deltas`` has a ``batch_id``), replacing those of the same batches.

        ``batches`` names batches that count as written even if ``deltas`` has no row of them.
        """
        self.increments(view).replace(deltas, batches)

    def write_batch(self, batch_id: int, deltas: dict[str, DataFrame]) -> None:
        """Store one batch's increments of several views in one step, replacing earlier ones."""
        changes = [self.increments(view).replacement(rows, [batch_id]) for view, rows in deltas.items()]
        self.log.commit(lambda now: {k: v for change in changes for k, v in change(now).items()})

    def deltas(self, view: str, schema: str, version: int | None = None) -> DataFrame:
        """The increments that apply on top of a view, with their ``batch_id``."""
        return self.increments(view, schema).read(above=self.cutoff(view, version), version=version)

    def claim_batch(self, stream: str, micro_batch: int) -> int:
        """A batch id above all cut-offs for a stream's micro-batch; the same one when asked again."""
        mark, following = f"stream/{stream}", "next"

        def claim(now: State) -> State | None:
            cutoffs = [v["cutoff"] for k, v in now.items() if k.startswith("view/") and v["cutoff"] is not None]
            batch = max([now.get(following, 0), *[c + 1 for c in cutoffs]])
            known = mark in now and now[mark][0] >= micro_batch
            return None if known else {mark: [micro_batch, batch], following: batch + 1}

        self.log.commit(claim)
        return self.log.state()[mark][1]
