"""The commit log, the master archive and the view store with several writers and interruptions."""

import collections
import datetime

import pytest

from tagpulse.operators import posts
from tagpulse.plans import reports, views
from tagpulse.sources import tables
from tagpulse.sources.batches import BatchTable
from tagpulse.sources.master import MasterArchive
from tagpulse.sources.snapshots import ViewStore
from tagpulse.sources.stream import parquet_log_stream
from tagpulse.streaming import consumers, live
from tagpulse.streaming.runner import run_to_end


def values(spark, *lines):
    return spark.createDataFrame([(line,) for line in lines], "value string")


def question(number, *tags):
    listed = "".join(f"&lt;{t}&gt;" for t in tags)
    return f'<row Id="{number}" PostTypeId="1" Score="1" OwnerUserId="5" Tags="{listed}" />'


def deliver(spark, log, *lines, start=0):
    """Append made-up log records, one file per call."""
    rows = [(start + i, 0, datetime.datetime(2021, 1, 4), line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, tables.POST_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log)


def counts(df):
    return {r.tag: r["count"] for r in df.collect()}


def test_two_streams_share_an_archive_while_it_is_compacted(spark, tmp_path):
    master, logs = MasterArchive(spark, f"{tmp_path}/master"), [f"{tmp_path}/first", f"{tmp_path}/second"]
    master.append(values(spark, "kept", "kept", "", " \r"))
    expected = collections.Counter(["kept", "kept", "", " \r"])
    for turn in range(3):
        for log in logs:
            deliver(spark, log, f"{log} {turn}", "same", start=2 * turn)
            expected.update([f"{log} {turn}", "same"])
            run_to_end(consumers.archive(parquet_log_stream(spark, log), master, f"{log}-checkpoint"))
        before = {(r.batch_id, r.value) for r in master.read().collect()}
        assert master.compact() and master.files() == 1
        assert {(r.batch_id, r.value) for r in master.read().collect()} == before
    assert collections.Counter(r.value for r in master.read().collect()) == expected
    assert len({r.batch_id for r in master.read().collect()}) == 7
    assert len(master.unlisted()) >= 6


def test_batches_added_during_a_compaction_stay(spark, tmp_path, monkeypatch):
    master = MasterArchive(spark, str(tmp_path))
    for line in "ab":
        master.append(values(spark, line))
    write = BatchTable._write

    def write_and_append(table, rows):
        monkeypatch.setattr(BatchTable, "_write", write)
        MasterArchive(spark, str(tmp_path)).append(values(spark, "late"))
        return write(table, rows)

    monkeypatch.setattr(BatchTable, "_write", write_and_append)
    assert master.compact()
    assert sorted((r.batch_id, r.value) for r in master.read().collect()) == [(0, "a"), (1, "b"), (2, "late")]


def test_replacing_a_batch_inside_a_merged_file(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "value string")
    for line in "abc":
        table.append(values(spark, line))
    table.compact()
    table.replace(spark.createDataFrame([("new", 1)], "value string, batch_id bigint"), [1])
    assert sorted((r.batch_id, r.value) for r in table.read().collect()) == [(0, "a"), (1, "new"), (2, "c")]
    assert [r.value for r in table.read(above=1).collect()] == ["c"] and table.last() == 2


def test_increments_apply_however_the_views_were_published(spark, tmp_path):
    """Views of one store may cover different batches; each takes the increments above its own."""
    store, log = ViewStore(spark, f"{tmp_path}/store"), f"{tmp_path}/log"
    store.publish({live.TAG_COUNTS: spark.createDataFrame([("go", 10)], tables.TAG_COUNT_SCHEMA)}, 400)
    store.publish({live.QUESTIONS: spark.createDataFrame([], tables.QUESTION_LOOKUP_SCHEMA)}, -1)
    deliver(spark, log, question(1, "go", "new"))
    for _ in range(2):
        live.run_live_views(spark, parquet_log_stream(spark, log), store, f"{tmp_path}/checkpoint")
    assert counts(live.live_tag_counts_view(store)) == {"go": 11}


def test_readers_of_a_version_see_its_increments(spark, tmp_path):
    store = ViewStore(spark, str(tmp_path))
    store.publish({"tag_counts": spark.createDataFrame([("go", 1)], tables.TAG_COUNT_SCHEMA)}, 0)
    store.write_deltas("tag_counts", spark.createDataFrame([("go", 5, 1)], "tag string, count bigint, batch_id bigint"))
    before = store.log.version()
    store.publish({"tag_counts": spark.createDataFrame([("go", 6)], tables.TAG_COUNT_SCHEMA)}, 1)
    assert counts(live.live_tag_counts_view(store)) == {"go": 6}
    assert counts(store.deltas("tag_counts", tables.TAG_COUNT_SCHEMA, before)) == {"go": 5}
    assert counts(store.read("tag_counts", tables.TAG_COUNT_SCHEMA, before)) == {"go": 1}


def test_a_batch_without_tags_replaces_its_earlier_counts(spark, tmp_path):
    def master(name, *batches):
        archive = MasterArchive(spark, f"{tmp_path}/{name}")
        for line in batches:
            archive.append(values(spark, line))
        return archive.root

    store = f"{tmp_path}/store"
    first = reports.tag_count_deltas_by_batch(spark, master("old", question(1, "a"), question(2, "b")), store)
    assert {tuple(r) for r in first.collect()} == {(0, "a", 1), (1, "b", 1)}
    second = reports.tag_count_deltas_by_batch(spark, master("new", question(1), question(2, "c")), store)
    assert {tuple(r) for r in second.collect()} == {(1, "c", 1)}


def test_later_increments_find_the_batches_already_applied(spark, small_dir, tmp_path, monkeypatch):
    once = counts(views.increment_tag_counts(spark, small_dir, store_path=str(tmp_path)))
    assert once == counts(views.increment_tag_counts(spark, small_dir))
    parsed = []
    parse = posts.parse_posts
    monkeypatch.setattr(posts, "parse_posts", lambda lines: parsed.append(1) or parse(lines))
    assert counts(views.increment_tag_counts(spark, small_dir, store_path=str(tmp_path))) == once
    assert not parsed


def test_current_posts_merge_one_batch_at_a_time(spark, tmp_path):
    def post(number, active, score):
        return f'<row Id="{number}" PostTypeId="1" Score="{score}" LastActivityDate="{active}" />'

    batches = [[post(1, "b", 1), post(2, "a", 1)], [post(1, "a", 2), post(1, "c", 3), "<broken"], [post(3, "a", 4), post(3, "a", 4)]]
    master, store = MasterArchive(spark, f"{tmp_path}/master"), f"{tmp_path}/store"
    for lines in batches:
        master.append(values(spark, *lines))
        for _ in range(2):
            merged = {tuple(map(str, r)) for r in reports.current_posts(spark, master.root, store).collect()}
        assert merged == {tuple(map(str, r)) for r in reports.current_posts(spark, master.root).collect()}
    assert {(r.id, r.score) for r in reports.current_posts(spark, master.root, store).collect()} == {(1, 3), (2, 1), (3, 4)}
