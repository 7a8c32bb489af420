"""Hand-worked examples: a small history, one live micro-batch on top, then a refresh."""

import datetime
import os
import tempfile

import pytest

from tagpulse.operators import posts, tags, users
from tagpulse.operators.tags import monthly_tag_counts
from tagpulse.plans import views
from tagpulse.sources import tables
from tagpulse.sources.master import MasterArchive
from tagpulse.sources.snapshots import ViewStore
from tagpulse.sources.stream import parquet_log_stream, text_line_stream
from tagpulse.streaming import consumers, live
from tagpulse.streaming.runner import run_to_end

# A made-up history of posts, one XML line each, with the dirt the parser must skip.
HISTORY = [
    '<?xml version="1.0" encoding="utf-8"?>',
    "<posts>",
    '  <row Id="1" PostTypeId="1" Score="50" OwnerUserId="100" Tags="&lt;python&gt;&lt;spark&gt;" Body="&lt;p&gt;a &amp; b&#xA;" />',
    '  <row Id="2" PostTypeId="1" Tags="&lt;python&gt;&lt;c++&gt;" />',
    '  <row Id="3" PostTypeId="1" Tags="&lt;sql&gt;" />',
    '  <row Id="4" PostTypeId="1" Tags="&lt;c#&gt;&lt;.net&gt;" />',
    '  <row Id="5" PostTypeId="1" Tags="&lt;go&gt;&lt;go&gt;" />',
    '  <row Id="6" PostTypeId="1" Tags="" />',
    '  <row Id="7" PostTypeId="1" Tags="&lt;rust&gt;" />',
    '  <row Id="8" PostTypeId="5" Tags="&lt;wiki&gt;" />',
    '  <row Id="9" PostTypeId="1" Tags="&lt;cut-off',
    '  <row Id="11" PostTypeId="2" ParentId="1" Score="10" OwnerUserId="100" />',
    '  <row Id="12" PostTypeId="2" ParentId="2" Score="3" OwnerUserId="100" />',
    '  <row Id="13" PostTypeId="2" ParentId="3" Score="7" OwnerUserId="100" />',
    '  <row Id="14" PostTypeId="2" ParentId="4" Score="4" OwnerUserId="200" />',
    '  <row Id="15" PostTypeId="2" ParentId="1" Score="4" OwnerUserId="200" />',
    '  <row Id="16" PostTypeId="2" ParentId="5" Score="-2" OwnerUserId="0" />',
    '  <row Id="17" PostTypeId="2" ParentId="1" Score="99" />',
    '  <row Id="18" PostTypeId="2" ParentId="1" Score="99" OwnerUserId="-1" />',
    '  <row Id="19" PostTypeId="2" ParentId="1" Score="99" OwnerUserId="" />',
    '  <row Id="20" PostTypeId="2" ParentId="999" Score="5" OwnerUserId="300" />',
    '  <row Id="21" PostTypeId="2" ParentId="6" Score="5" OwnerUserId="400" />',
    '  <row Id="22" PostTypeId="2" ParentId="8" Score="5" OwnerUserId="500" />',
    "</posts>",
]

# A made-up micro-batch of new posts.
MICRO_BATCH = [
    '  <row Id="30" PostTypeId="1" Tags="&lt;python&gt;&lt;zig&gt;" />',
    '  <row Id="31" PostTypeId="2" ParentId="2" Score="20" OwnerUserId="100" />',
    '  <row Id="32" PostTypeId="2" ParentId="1" Score="-8" OwnerUserId="100" />',
    '  <row Id="33" PostTypeId="2" ParentId="3" Score="30" OwnerUserId="100" />',
    '  <row Id="34" PostTypeId="2" ParentId="30" Score="9" OwnerUserId="200" />',
    '  <row Id="35" PostTypeId="2" ParentId="3" Score="1" OwnerUserId="600" />',
]

HISTORY_COUNTS = {"python": 2, "go": 2, "spark": 1, "c++": 1, "sql": 1, "c#": 1, ".net": 1, "rust": 1}
HISTORY_TOP = {
    0: [("go", -4, 2)],
    100: [("spark", 10, 1), ("sql", 7, 1), ("python", 13, 2)],
    200: [(".net", 4, 1), ("c#", 4, 1), ("python", 4, 1)],
}


def _lines(spark, values, batch_id=0):
    return spark.createDataFrame([(v, batch_id) for v in values], tables.POST_LINES_SCHEMA)


def _top(df):
    return {r.owner_id: [(t.tag, t.total_score, t["count"]) for t in r.tags] for r in df.collect()}


def _counts(df):
    return {r.tag: r["count"] for r in df.collect()}


def test_history(spark):
    p = posts.parse_posts(_lines(spark, HISTORY))
    assert _counts(views.tag_counts_view(p)) == HISTORY_COUNTS
    assert _top(views.user_top_tags_view(p)) == HISTORY_TOP


def test_micro_batch_deltas(spark):
    lookup = posts.question_lookup(posts.parse_posts(_lines(spark, HISTORY)))
    batch = posts.parse_posts(_lines(spark, MICRO_BATCH))
    assert _counts(tags.count_tags(tags.question_tag_rows(batch))) == {"python": 1, "zig": 1}
    delta = users.nest_user_tags(users.top_user_tags(users.user_tag_stats(posts.valid_answers(batch), lookup)))
    assert _top(delta) == {
        100: [("sql", 30, 1), ("c++", 20, 1), ("python", 12, 2)],
        600: [("sql", 1, 1)],
    }


def _log(spark, folder, values, start_offset=0):
    base = datetime.datetime(2021, 1, 4, 0, 0, 0)
    rows = [(start_offset + i, 0, base + datetime.timedelta(seconds=start_offset + i), v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, tables.POST_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_live_increments_then_refresh(spark):
    root = tempfile.mkdtemp(prefix="golden-")
    store = ViewStore(spark, f"{root}/store")
    history = posts.parse_posts(_lines(spark, HISTORY))
    store.publish(views.all_views(history), 0)

    log = f"{root}/log"
    _log(spark, log, MICRO_BATCH)
    stream = parquet_log_stream(spark, log, max_files=1)
    live.run_live_views(spark, stream, store, f"{root}/checkpoint")

    assert _counts(live.live_tag_counts_view(store)) == {**HISTORY_COUNTS, "python": 3}
    assert _top(live.live_user_top_tags_view(store)) == {
        0: [("go", -4, 2)],
        100: [("spark", 10, 1), ("sql", 37, 2), ("python", 25, 4)],
        200: [(".net", 4, 1), ("c#", 4, 1), ("python", 4, 1)],
    }

    # The same checkpoint again: nothing new arrives and nothing is applied twice.
    live.run_live_views(spark, parquet_log_stream(spark, log, max_files=1), store, f"{root}/checkpoint")
    assert _counts(live.live_tag_counts_view(store))["python"] == 3

    # A refresh over history plus the archived micro-batch restores what increments lost.
    master = MasterArchive(spark, f"{root}/master")
    master.append(_lines(spark, HISTORY).select("value"))
    master.append(_lines(spark, MICRO_BATCH).select("value"))
    store.publish(views.all_views(posts.parse_posts(master.read())), 1)
    assert _counts(live.live_tag_counts_view(store)) == {**HISTORY_COUNTS, "python": 3, "zig": 1}
    assert _top(live.live_user_top_tags_view(store)) == {
        0: [("go", -4, 2)],
        100: [("sql", 37, 2), ("c++", 23, 2), ("python", 25, 4)],
        200: [("zig", 9, 1), ("python", 13, 2), (".net", 4, 1)],
        600: [("sql", 1, 1)],
    }


def test_archive_restart_is_exactly_once(spark):
    root = tempfile.mkdtemp(prefix="archive-")
    log = f"{root}/log"
    master = MasterArchive(spark, f"{root}/master")
    _log(spark, log, HISTORY[:10])
    run_to_end(consumers.archive(parquet_log_stream(spark, log, max_files=1), master, f"{root}/ckpt"))
    _log(spark, log, HISTORY[10:], start_offset=10)
    run_to_end(consumers.archive(parquet_log_stream(spark, log, max_files=1), master, f"{root}/ckpt"))
    run_to_end(consumers.archive(parquet_log_stream(spark, log, max_files=1), master, f"{root}/ckpt"))
    archived = sorted(r.value for r in master.read().collect())
    assert archived == sorted(HISTORY)
    assert {r.batch_id for r in master.read().collect()} == {0, 1}


def test_live_counts_from_a_text_line_stream(spark):
    root = tempfile.mkdtemp(prefix="text-")
    store = ViewStore(spark, f"{root}/store")
    store.publish(views.all_views(posts.parse_posts(_lines(spark, HISTORY))), 0)
    os.makedirs(f"{root}/incoming")
    with open(f"{root}/incoming/part-0.txt", "w", encoding="utf-8") as f:
        f.write("\n".join(MICRO_BATCH + ["<posts>"]) + "\n")
    live.run_live_views(spark, text_line_stream(spark, f"{root}/incoming"), store, f"{root}/checkpoint")
    assert _counts(live.live_tag_counts_view(store)) == {**HISTORY_COUNTS, "python": 3}


def test_live_job_archives_and_refresh_retires_its_deltas(spark):
    root = tempfile.mkdtemp(prefix="combined-")
    store = ViewStore(spark, f"{root}/store")
    master = MasterArchive(spark, f"{root}/master")
    master.append(_lines(spark, HISTORY).select("value"))
    views.refresh_archive(spark, master, store)
    log = f"{root}/log"
    _log(spark, log, MICRO_BATCH)
    run_to_end(live.start_live_views(parquet_log_stream(spark, log), store, f"{root}/ckpt", archive=master))
    assert _counts(live.live_tag_counts_view(store)) == {**HISTORY_COUNTS, "python": 3}
    # The refresh folds the archived micro-batch in; its delta no longer applies on top.
    views.refresh_archive(spark, master, store)
    assert store.cutoff() == 1
    assert _counts(live.live_tag_counts_view(store)) == {**HISTORY_COUNTS, "python": 3, "zig": 1}


def test_streams_never_replace_what_others_stored(spark, tmp_path):
    log, master = f"{tmp_path}/log", MasterArchive(spark, f"{tmp_path}/master")
    master.append(spark.createDataFrame([("kept",)], "value string"))
    rows = [(0, 0, datetime.datetime(2021, 1, 4), "new")]
    spark.createDataFrame(rows, "offset long, partition int, ts timestamp, value string").write.parquet(log)
    for _ in range(2):
        run_to_end(consumers.archive(parquet_log_stream(spark, log), master, f"{tmp_path}/first"))
    run_to_end(consumers.archive(parquet_log_stream(spark, log), master, f"{tmp_path}/second"))
    assert sorted((r.batch_id, r.value) for r in master.read().collect()) == [(0, "kept"), (1, "new"), (2, "new")]

    store = ViewStore(spark, f"{tmp_path}/store")
    live.run_live_views(spark, parquet_log_stream(spark, log), store, f"{tmp_path}/live", views=(live.TAG_COUNTS,))
    with pytest.raises(ValueError):
        live.run_live_views(spark, parquet_log_stream(spark, log), store, f"{tmp_path}/other", views=(live.TAG_COUNTS,))


def test_months_are_those_of_utc(spark):
    rows = spark.sql("select timestamp'2020-03-01 00:30:00Z' as created, 'a' as tag")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert monthly_tag_counts(rows).first()["month"] == datetime.date(2020, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_batch_and_live_jobs_share_one_store(spark, tmp_path):
    from tagpulse.__main__ import run_live

    raw, log, store = f"{tmp_path}/Posts.xml", f"{tmp_path}/log", f"{tmp_path}/store"
    with open(raw, "w", encoding="utf-8") as f:
        f.write("\n".join(HISTORY) + "\n")
    assert _counts(views.batch_tag_counts(spark, raw, store)) == HISTORY_COUNTS
    assert _top(views.batch_user_top_tags(spark, raw, store)) == HISTORY_TOP
    _log(spark, log, MICRO_BATCH)
    for _ in range(2):
        run_live(spark, log, store, once=True)
    assert _counts(live.live_tag_counts_view(ViewStore(spark, store))) == {**HISTORY_COUNTS, "python": 3}
    assert _top(live.live_user_top_tags_view(ViewStore(spark, store)))[100][1] == ("sql", 37, 2)
