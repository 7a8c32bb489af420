"""Tables whose rows belong to numbered batches, with every change made by one commit.

Rows lie in Parquet folders under ``<root>/data``; the commit log says which folders count.
A half-written folder is never listed, so an interrupted write leaves the table as it was.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.sources.commits import CommitLog, State, hadoop_fs

#: Folders are merged into files of about this size.
FILE_BYTES = 256 << 20
# A file's folder, as commits name it: one of this table's, or one batch's part of it.
_FOLDER = "/data/([0-9a-f]{32}(?:/[^/]+)?)/[^/]+$"


class BatchTable:
    """Rows of ``schema`` by ``batch_id``.

    ``log`` and ``name`` let several tables share one commit log, so that a single commit can
    change all of them.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, log: CommitLog | None = None, name: str = "table"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.log = log or CommitLog(spark, root)
        self.name = name
        self._made: set[str] = set()

    # Folders -------------------------------------------------------------------------

    def _key(self, folder: str) -> str:
        return f"{self.name}/data/{folder}"

    def _entries(self, state: State) -> dict[str, dict]:
        return {k: v for k, v in state.items() if k.startswith(self._key(""))}

    def _path(self, key: str) -> str:
        return f"{self.root}/data/{key[len(self._key('')):]}"

    def _entry(self, folder: str, first: int, last: int) -> State:
        fs, path = hadoop_fs(self.spark, f"{self.root}/data/{folder}")
        return {self._key(folder): {"first": first, "last": last, "bytes": fs.getContentSummary(path).getLength()}}

    def _new_folder(self) -> str:
        folder = uuid.uuid4().hex
        self._made.add(folder)
        return folder

    def _write(self, rows: DataFrame) -> str:
        folder = self._new_folder()
        rows.write.parquet(f"{self.root}/data/{folder}")
        return folder

    def _discard(self, folder: str) -> None:
        """Delete a folder that this call has written and that no commit lists."""
        fs, path = hadoop_fs(self.spark, f"{self.root}/data/{folder}")
        fs.delete(path, True)

    def _read(self, entries: dict[str, dict]) -> DataFrame:
        paths = [self._path(k) for k, v in entries.items() if v["bytes"]]
        schema = f"{self.schema}, batch_id BIGINT"
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    # Reading -------------------------------------------------------------------------

    def read(self, above: int | None = None, up_to: int | None = None, version: int | None = None) -> DataFrame:
        """Rows of the batches above ``above`` and up to ``up_to``, with their ``batch_id``."""
        entries = self._entries(self.log.state(version))
        low, high = (-math.inf if above is None else above), (math.inf if up_to is None else up_to)
        rows = self._read({k: v for k, v in entries.items() if v["last"] > low and v["first"] <= high})
        rows = rows if above is None else rows.where(F.col("batch_id") > above)
        return rows if up_to is None else rows.where(F.col("batch_id") <= up_to)

    def folders(self, version: int | None = None) -> set[str]:
        """Names of the folders that hold the rows; what is in a folder never changes."""
        return set(self._entries(self.log.state(version)))

    def read_folders(self, folders: Collection[str], version: int | None = None) -> DataFrame:
        """Rows of some of the :meth:`folders`, with their ``batch_id``."""
        return self._read({k: v for k, v in self._entries(self.log.state(version)).items() if k in folders})

    def last(self, version: int | None = None) -> int | None:
        """The largest batch id there is."""
        return max((v["last"] for v in self._entries(self.log.state(version)).values()), default=None)

    def holds(self, batch_id: int) -> bool:
        """Whether this batch was written, with or without rows."""
        return any(v["first"] <= batch_id <= v["last"] for v in self._entries(self.log.state()).values())

    # Writing -------------------------------------------------------------------------

    def append(self, rows: DataFrame, stream: str | None = None, micro_batch: int = 0, least: int = 0) -> int:
        """Add ``rows`` as a new batch and return its id, the next free one from ``least``.

        Any number of writers can append. The rows of one ``stream``'s ``micro_batch`` are added
        once: writing them again returns the id that they have.
        """
        mark, following = f"{self.name}/stream/{stream}", f"{self.name}/next"
        while True:
            state = self.log.state()
            done = state.get(mark) if stream else None
            if done and done[0] >= micro_batch:
                return done[1]
            batch = max(state.get(following, 0), least)
            folder = self._write(rows.withColumn("batch_id", F.lit(batch).cast("bigint")))
            entries = {**self._entry(folder, batch, batch), following: batch + 1}
            if stream:
                entries[mark] = [micro_batch, batch]

            def add(now: State, entries=entries, batch=batch, done=done) -> State | None:
                taken = now.get(following, 0) > batch or (stream and now.get(mark) != done)
                return None if taken else entries

            if self.log.commit(add):
                return batch
            self._discard(folder)

    def load(self, rows: DataFrame) -> None:
        """Add rows that have a ``batch_id``, with a folder for each batch."""
        self.log.commit(self.replacement(rows, (), keep=True))

    def replace(self, rows: DataFrame, batches: Collection[int]) -> None:
        """Make ``rows`` all that the table holds of ``batches``, some of which may have none."""
        self.log.commit(self.replacement(rows, batches))

    def replacement(self, rows: DataFrame, batches: Collection[int], keep: bool = False) -> Callable[[State], State]:
        """Write ``rows``; the result is the change that puts them in place (see :class:`CommitLog`)."""
        folder = self._new_folder()
        rows.withColumn("batch", F.col("batch_id")).write.partitionBy("batch").parquet(f"{self.root}/data/{folder}")
        fs, path = hadoop_fs(self.spark, f"{self.root}/data/{folder}")
        names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
        found = {int(n.split("=")[1]): f"{folder}/{n}" for n in names}
        new = {k: v for b, f in found.items() for k, v in self._entry(f, b, b).items()}
        new |= {self._key(f"{folder}/none={b}"): {"first": b, "last": b, "bytes": 0} for b in set(batches) - set(found)}
        written = {*batches, *found}

        def change(now: State) -> State:
            entries = dict(new)
            for key, held in self._entries(now).items():
                inside = [] if keep else [b for b in written if held["first"] <= b <= held["last"]]
                if inside:
                    entries[key] = None
                if inside and held["first"] < held["last"]:
                    rest = self._write(self._read({key: held}).where(~F.col("batch_id").isin(inside)))
                    entries |= self._entry(rest, held["first"], held["last"])
            following = f"{self.name}/next"
            return {**entries, following: max([now.get(following, 0), *[b + 1 for b in written]])}

        return change

    def rewrite(self, touched: Column, change: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Put all rows through ``change`` where their folder has a row that is ``touched``.

        Rows keep their batches. One commit swaps all folders, also those that other writers
        added meanwhile, so readers see the rows before or after. Old folders that this object
        has written are deleted; the others are returned, for the caller to delete.
        """
        checked, changed = set(), State()
        while True:
            entries = self._entries(self.log.state())
            changed |= self._rewritten({k: v for k, v in entries.items() if k not in checked and v["bytes"]}, touched, change)
            checked |= set(entries)

            def swap(now: State) -> State | None:
                held = self._entries(now)
                new = {k: v for old, entry in changed.items() if old in held for k, v in {old: None, **entry}.items()}
                return new if held.keys() <= checked else None

            if self.log.commit(swap):
                break
        folders = [old[len(self._key("")) :] for old in changed]
        for folder in folders:
            if folder.split("/")[0] in self._made:
                self._discard(folder)
        return [f"{self.root}/data/{f}" for f in folders if f.split("/")[0] not in self._made]

    def _rewritten(self, entries: dict[str, dict], touched: Column, change: Callable[[DataFrame], DataFrame]) -> dict[str, State]:
        """Write changed copies of those ``entries`` that have touched rows; the new entry for each old one."""
        place = F.regexp_extract("_metadata.file_path", _FOLDER, 1)
        found = self._read(entries).where(touched).select(place).distinct().collect() if entries else []
        old = {self._key(r[0]): entries[self._key(r[0])] for r in found}
        if not old:
            return {}
        folder = self._new_folder()
        change(self._read(old).select("*", F.md5(place).alias("part"))).write.partitionBy("part").parquet(f"{self.root}/data/{folder}")
        new = {}
        for key, held in old.items():
            part = f"{folder}/part={hashlib.md5(key[len(self._key('')) :].encode()).hexdigest()}"
            fs, path = hadoop_fs(self.spark, f"{self.root}/data/{part}")
            empty = {self._key(part): {**held, "bytes": 0}}
            new[key] = self._entry(part, held["first"], held["last"]) if fs.exists(path) else empty
        return new

    def retired(self, state: State, up_to: int) -> State:
        """The change that takes batches up to ``up_to`` off the table, where they have folders of their own."""
        return {k: None for k, v in self._entries(state).items() if v["last"] <= up_to}

    def compact(self, file_bytes: int = FILE_BYTES) -> bool:
        """Merge all folders smaller than half of ``file_bytes`` into files of about that size.

        No row changes. Batches that are added meanwhile stay as they are; if another writer
        replaces one of the merged folders first, nothing happens. Returns whether folders were
        merged. The old folders are no longer listed, but stay on disk for readers that
        started before (see :meth:`unlisted`).
        """
        small = {k: v for k, v in self._entries(self.log.state()).items() if v["bytes"] < file_bytes / 2}
        if len(small) < 2:
            return False
        files = math.ceil(sum(v["bytes"] for v in small.values()) / file_bytes)
        folder = self._write(self._read(small).coalesce(max(files, 1)))
        merged = self._entry(folder, min(v["first"] for v in small.values()), max(v["last"] for v in small.values()))

        def swap(now: State) -> State | None:
            return {**dict.fromkeys(small), **merged} if small.items() <= now.items() else None

        if self.log.commit(swap):
            return True
        self._discard(folder)
        return False

    def files(self) -> int:
        """How many data files the table has now."""
        return len(self._read(self._entries(self.log.state())).inputFiles())

    def unlisted(self) -> list[str]:
        """Folders that no longer count; they can be deleted once no earlier reader runs."""
        fs, path = hadoop_fs(self.spark, f"{self.root}/data")
        listed = {self._path(k)[len(self.root) + 6 :].split("/")[0] for k in self._entries(self.log.state())}
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        return [f"{self.root}/data/{n}" for n in names if n not in listed]
