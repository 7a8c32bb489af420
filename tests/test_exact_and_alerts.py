"""Views kept exact by the stream, and alerts for questions that wait too long."""

import collections
import datetime

import brute
import pytest

from tagpulse.plans import streams
from tagpulse.sources import tables
from tagpulse.sources.snapshots import ViewStore
from tagpulse.sources.stream import parquet_log_stream, parquet_stream
from tagpulse.streaming import alerts, exact
from tagpulse.streaming.runner import run_to_end

START = datetime.datetime(2021, 1, 4)


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def both_views(values):
    """Both views of all lines, in plain Python."""
    ps = [p for p in map(brute.parse, values) if p]
    rows = {("tag_counts", -1, None, tag, None, n) for tag, n in brute.tag_counts(ps).items()}
    best = brute.top_tags(brute.user_tag_stats(brute.answer_tag_rows(ps)))
    return rows | {("user_top_tags", owner, rank, *entry) for owner, entries in best.items() for rank, entry in enumerate(entries, 1)}


def test_exact_views_equal_a_recount_of_everything(spark, folder):
    values = [r["value"] for name in ("post_lines", "post_log") for r in brute.read(folder, name)]
    got = streams.exact_live_views(spark, folder).collect()
    assert {tuple(r) for r in got} == both_views(values)
    assert len(got) == len({(r.view, r.owner_id, r.tag) for r in got}) > 0


def question(number, *tags):
    listed = "".join(f"&lt;{t}&gt;" for t in tags)
    return f'<row Id="{number}" PostTypeId="1" OwnerUserId="1" Tags="{listed}" />'


def answer(number, parent, owner=5, score=2):
    return f'<row Id="{number}" PostTypeId="2" ParentId="{parent}" OwnerUserId="{owner}" Score="{score}" />'


def deliver(spark, log, *records):
    """Append made-up log records, given by hour and line."""
    rows = [(round(hour * 1000) + i, 0, START + datetime.timedelta(hours=hour), line) for i, (hour, line) in enumerate(records)]
    spark.createDataFrame(rows, tables.POST_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log)


def test_exact_views_after_every_part_and_a_failure(spark, tmp_path, monkeypatch):
    """Answers come before their question, a question comes twice, and one micro-batch fails midway."""
    log, store, seen = f"{tmp_path}/log", ViewStore(spark, f"{tmp_path}/store"), []

    def run():
        run_to_end(exact.start_parsing(parquet_log_stream(spark, log), f"{tmp_path}/posts", f"{tmp_path}/c/lines"))
        narrow = parquet_stream(spark, f"{tmp_path}/posts", exact.NARROW_POST_SCHEMA)
        run_to_end(exact.start_exact_views(narrow, store, f"{tmp_path}/c/views"))

    parts = [
        [answer(10, 1), answer(11, 2, owner=6), "<broken"],
        [question(1, "go", "sql", "go"), answer(12, 1, score=-5)],
        [question(1, "go"), question(2), answer(11, 2, owner=6)],
        [question(2, "new"), answer(13, 99)],
    ]
    for number, part in enumerate(parts):
        deliver(spark, log, *[(number, line) for line in part])
        seen += part
        if number == 2:
            write = ViewStore.write_batch
            monkeypatch.setattr(ViewStore, "write_batch", lambda *args: write(*args) or 1 / 0)
            with pytest.raises(Exception, match="ZeroDivisionError"):
                run()
            monkeypatch.undo()
        run()
        assert {tuple(r) for r in exact.exact_views(store).collect()} == both_views(seen)
        if number == 1:
            exact.fold_increments(store)
            assert {tuple(r) for r in exact.exact_views(store).collect()} == both_views(seen)


def overdue(log, hours):
    """Questions without an answer in time, from the whole log at once."""
    wait, first, answers = datetime.timedelta(hours=hours), {}, collections.defaultdict(list)
    for r in sorted(log, key=lambda r: (r["ts"], r["partition"], r["offset"])):
        p = brute.parse(r["value"])
        if p and p["id"] is not None:
            first.setdefault(p["id"], (p, r["ts"]))
        if p and p["post_type"] == "2":
            answers[p["parent_id"]].append(r["ts"])
    latest = max(r["ts"] for r in log)
    return {
        (number, at.replace(tzinfo=None), (at + wait).replace(tzinfo=None), None if p["tags"] is None else tuple(p["tags"]))
        for number, (p, at) in first.items()
        if p["post_type"] == "1" and at + wait <= latest and not any(t <= at + wait for t in answers[number])
    }


def plain(rows):
    return {(r.id, r.asked_at, r.overdue_at, None if r.tags is None else tuple(r.tags)) for r in rows.collect()}


@pytest.mark.parametrize("hours", [5, 24])
def test_alerts_equal_a_search_of_the_whole_log(spark, folder, hours):
    expected = overdue(brute.read(folder, "post_log"), hours)
    assert plain(streams.overdue_question_alerts(spark, folder, hours)) == expected != set()


def test_alerts_are_raised_once_and_withdrawn(spark, tmp_path, monkeypatch):
    log, store = f"{tmp_path}/log", ViewStore(spark, f"{tmp_path}/store")

    def run():
        run_to_end(alerts.start_alerts(parquet_log_stream(spark, log, max_files=1), store, f"{tmp_path}/checkpoint"))
        return {r.id for r in alerts.overdue_questions(store).collect()}

    deliver(spark, log, (0, question(1, "go")), (1, question(2)), (2, question(3)), (0, answer(20, 3)))
    assert run() == set()
    # Any record moves time on, and an answer at the last moment is in time.
    deliver(spark, log, (24, "<broken"), (25, answer(21, 2)))
    write = ViewStore.write_batch
    monkeypatch.setattr(ViewStore, "write_batch", lambda *args: write(*args) or 1 / 0)
    with pytest.raises(Exception, match="ZeroDivisionError"):
        run()
    monkeypatch.undo()
    assert run() == {1}
    deliver(spark, log, (30, answer(22, 1)), (30, question(1, "go")), (31, question(4)))
    assert run() == {1}
    assert [(r.id, r.raised) for r in alerts.alert_history(store).collect()] == [(1, True)]
    deliver(spark, log, (23, answer(23, 1)))
    assert run() == set()
    deliver(spark, log, (60, "end"))
    assert run() == {4}
    history = alerts.alert_history(store).orderBy("batch_id").collect()
    assert [(r.id, r.raised) for r in history] == [(1, True), (1, False), (4, True)]
