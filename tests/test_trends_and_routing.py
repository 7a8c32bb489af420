"""Wait curves, bursts, panels, routing and refresh cycles against plain-Python versions."""

import collections
import datetime
import itertools
import math
import re

import brute
import numpy as np
import pytest

from tagpulse.operators import trends
from tagpulse.plans import reports, streams, views
from tagpulse.sources import tables
from tagpulse.sources.batches import BatchTable
from tagpulse.sources.master import MasterArchive
from tagpulse.sources.snapshots import ViewStore
from tagpulse.sources.stream import parquet_log_stream
from tagpulse.streaming import cycle, live, routing
from tagpulse.streaming.runner import run_to_end

DAY = 86_400_000_000
EPOCH = datetime.datetime(1970, 1, 1)


def micros(text):
    """``CreationDate`` text as microseconds since 1970, or None."""
    if not text or not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?", text):
        return None
    try:
        return int((datetime.datetime.fromisoformat(text) - EPOCH) / datetime.timedelta(microseconds=1))
    except ValueError:
        return None


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def dated(folder):
    """Current posts with a creation time."""
    newest = {}
    for p in brute.posts(folder):
        key = (p["batch_id"], p["attrs"].get("LastActivityDate") or "", p["value"])
        if p["id"] is not None and (p["id"] not in newest or key > newest[p["id"]][0]):
            newest[p["id"]] = (key, p)
    found = [{**p, "at": micros(p["attrs"].get("CreationDate"))} for _, p in newest.values()]
    return [p for p in found if p["at"] is not None]


def test_wait_curves(spark, folder, dated):
    first, latest = {}, max(p["at"] for p in dated)
    for p in dated:
        if p["post_type"] == "2":
            first[p["parent_id"]] = min(p["at"], first.get(p["parent_id"], math.inf))
    waits = collections.defaultdict(list)
    for p in dated:
        if p["post_type"] == "1" and p["tags"]:
            for tag in set(p["tags"]):
                waits[tag].append((max(0, first.get(p["id"], latest) - p["at"]), p["id"] in first))
    got = {(r.tag, r.days): r for r in reports.question_wait_curves(spark, folder).collect()}
    assert set(got) == set(itertools.product(waits, (1, 7, 30, 90, 365)))
    for (tag, days), row in got.items():
        limit, share = days * DAY, 1.0
        for w in {w for w, answered in waits[tag] if answered and w <= limit}:
            share *= 1 - sum(x == w and a for x, a in waits[tag]) / sum(x >= w for x, _ in waits[tag])
        share = None if share > 1e-12 and all(w < limit for w, _ in waits[tag]) else share
        assert (row.questions, row.answered) == (len(waits[tag]), sum(a and w <= limit for w, a in waits[tag]))
        assert row.open_share == (None if share is None else pytest.approx(share, abs=1e-9))


def cost(uses, asked, share):
    return -(uses * math.log(share) + (asked - uses) * math.log(1 - share))


def test_cheapest_states_equal_those_of_all_combinations():
    rng = np.random.default_rng(2)
    for _ in range(60):
        asked = rng.integers(0, 30, 9)
        uses = rng.binomial(asked, rng.choice([0.05, 0.3], 9))
        if not 0 < 3 * uses.sum() < asked.sum():
            continue
        share, entry = uses.sum() / asked.sum(), math.log(9)
        best = min(
            (
                round(sum(cost(u, n, share * (3 if s else 1)) for u, n, s in zip(uses, asked, states)) + entry * sum(b > a for a, b in zip((0, *states), states)), 9),
                sum(states),
            )
            for states in itertools.product((0, 1), repeat=9)
        )
        normal, raised = trends._costs(uses, asked, share), trends._costs(uses, asked, 3 * share)
        found = trends.cheapest_states(normal, raised, entry)
        total = np.where(found, raised, normal).sum() + entry * (np.diff(np.r_[0, found.astype(int)]) > 0).sum()
        assert (round(total, 9), found.sum()) == best


def test_bursts(spark, folder, dated):
    month = {p["id"]: (EPOCH + datetime.timedelta(microseconds=p["at"])).strftime("%Y-%m-01") for p in dated}
    asked = [p for p in dated if p["post_type"] == "1" and p["tags"]]
    uses = collections.Counter((tag, month[p["id"]]) for p in asked for tag in set(p["tags"]))
    rows = reports.tag_bursts(spark, folder).collect()
    for r in rows:
        inside = [n for (tag, m), n in uses.items() if tag == r.tag and str(r.first_month) <= m <= str(r.last_month)]
        assert r.questions == sum(inside) and r.weight > 0
    # Made-up questions: one tag is rare but for three months in a row.
    made_up = [(datetime.date(2020, m, 1), ["usual"] if i % 10 or m not in (5, 6, 7) else ["usual", "hot"]) for m in range(1, 13) for i in range(50)]
    made_up += [(datetime.date(2020, 1, 1), ["hot", "hot"])]
    (burst,) = trends.tag_bursts(spark.createDataFrame(made_up, "month date, tags array<string>")).collect()
    assert (burst.tag, burst.first_month.month, burst.last_month.month, burst.questions) == ("hot", 5, 7, 15)
    assert trends.tag_bursts(spark.createDataFrame([], "month date, tags array<string>")).count() == 0


def test_panel_covers_every_tag_with_nearly_best_choices(spark, folder):
    reach = collections.defaultdict(set)
    for owner, _, tag in brute.answer_tag_rows(brute.posts(folder)):
        reach[owner].add(tag)
    covered = set()
    for rank, r in enumerate(reports.expert_cover(spark, folder).orderBy("rank").collect(), 1):
        new = reach[r.owner_id] - covered
        assert (r["rank"], r.new_tags) == (rank, len(new)) and new
        assert len(new) >= 0.9 * max(len(s - covered) for s in reach.values())
        covered |= new
        assert r.covered_tags == len(covered)
    assert covered == set().union(*reach.values())


def suggestions(first, stored):
    """Who should see which question, given every post's earliest record."""
    found = set()
    for number, p in first.items():
        best = {}
        for user in stored if p["post_type"] == "1" else ():
            fits = [(-e["total_score"] / e["count"], e["tag"]) for e in user["tags"] if e["tag"] in (p["tags"] or ()) and e["count"] >= 1]
            if fits and user["owner_id"] != p["owner_id"]:
                best[user["owner_id"]] = min(fits)
        ranked = sorted(best.items(), key=lambda b: (b[1][0], b[0]))[:3]
        found |= {(number, rank, owner, tag, -low) for rank, (owner, (low, tag)) in enumerate(ranked, 1)}
    return found


def test_questions_are_routed_once(spark, folder):
    first = {}
    for r in sorted(brute.read(folder, "post_log"), key=lambda r: (r["ts"], r["partition"], r["offset"])):
        p = brute.parse(r["value"])
        if p and p["id"] is not None:
            first.setdefault(p["id"], p)
    got = streams.route_new_questions(spark, folder).collect()
    assert {tuple(r) for r in got} == suggestions(first, brute.read(folder, "user_top_tag_store"))
    assert len(got) == len({(r.id, r["rank"]) for r in got}) > 0


def question(number, tag, owner=1):
    return f'<row Id="{number}" PostTypeId="1" OwnerUserId="{owner}" Tags="&lt;{tag}&gt;" />'


def deliver(spark, log, *records):
    """Append made-up log records, given by hour and line."""
    start = datetime.datetime(2021, 1, 4)
    rows = [(hour * 10 + i, 0, start + datetime.timedelta(hours=hour), line) for i, (hour, line) in enumerate(records)]
    spark.createDataFrame(rows, tables.POST_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log)


def test_refreshed_top_tags_count_for_later_questions(spark, tmp_path):
    log, out, store = f"{tmp_path}/log", f"{tmp_path}/out", ViewStore(spark, f"{tmp_path}/store")

    def publish(owner):
        store.publish({live.USER_TOP_TAGS: spark.createDataFrame([(owner, [("go", 4, 2)])], tables.USER_TOP_TAGS_SCHEMA)}, 0)

    def run():
        run_to_end(routing.start_routing(parquet_log_stream(spark, log, max_files=1), store, out, f"{tmp_path}/checkpoint"))
        return {(r.id, r.owner_id, r.mean_score) for r in routing.routed(spark, out).collect()}

    publish(50)
    deliver(spark, log, (2, question(1, "go")), (2, "<broken"), (2, question(2, "go", owner=50)))
    assert run() == {(1, 50, 2.0)}
    publish(60)
    deliver(spark, log, (3, question(3, "go")), (3, question(1, "other")))
    assert run() == {(1, 50, 2.0), (3, 60, 2.0)}
    # The question's earliest record arrives last and has another tag.
    deliver(spark, log, (1, question(3, "other")))
    assert run() == {(1, 50, 2.0)}


def cycle_totals(lines, log, hours):
    """What is not known at the start of each period, by recounting all that came before."""
    def known(values):
        ps = [p for p in map(brute.parse, values) if p]
        return set(brute.tag_counts(ps)), {i for i, _ in brute.lookup(ps)}

    periods = collections.defaultdict(list)
    for r in log:
        periods[int((r["ts"].replace(tzinfo=None) - EPOCH).total_seconds()) // (3600 * hours)].append(r["value"])
    expected, before = {}, list(lines)
    for period, values in sorted(periods.items()):
        (tags, ids), ps = known(before), [p for p in map(brute.parse, values) if p]
        uses, answers = brute.tag_counts(ps), brute.valid_answers(ps)
        expected[EPOCH + datetime.timedelta(hours=hours * period)] = (
            len(values), sum(uses.values()), sum(n for t, n in uses.items() if t not in tags), len(answers), sum(a[0] not in ids for a in answers)
        )
        before += values
    return expected


def test_refresh_cycle(spark, odd_dir):
    expected = cycle_totals([r["value"] for r in brute.read(odd_dir, "post_lines")], brute.read(odd_dir, "post_log"), 48)
    got = {r.period_start: tuple(r)[1:] for r in streams.scheduled_refresh_cycle(spark, odd_dir, hours=48).collect()}
    assert got == expected


def test_refresh_cycle_goes_on_after_a_failure(spark, tmp_path, monkeypatch):
    """A job that stops between its steps repeats none of them."""
    log, master, store = f"{tmp_path}/log", MasterArchive(spark, f"{tmp_path}/master"), ViewStore(spark, f"{tmp_path}/store")
    master.append(spark.createDataFrame([(question(1, "go"),)], "value string"))
    records = [(1, question(2, "go")), (2, question(3, "new")), (25, question(4, "new")), (26, question(5, "newer"))]
    deliver(spark, log, *records)

    def run():
        stream = parquet_log_stream(spark, log)
        run_to_end(cycle.start_refresh_cycle(stream, master, store, f"{tmp_path}/report", f"{tmp_path}/checkpoint"))

    apply, calls = cycle.apply_increments, []
    monkeypatch.setattr(cycle, "apply_increments", lambda *args: calls.append(1) or (apply(*args) if len(calls) < 2 else 1 / 0))
    with pytest.raises(Exception, match="ZeroDivisionError"):
        run()
    monkeypatch.undo()
    run()
    run()
    report = cycle.cycle_report(BatchTable(spark, f"{tmp_path}/report", cycle.REPORT_SCHEMA)).orderBy("period_start")
    assert [tuple(r)[1:4] for r in report.collect()] == [(2, 2, 1), (2, 2, 1)]
    assert master.read().count() == 5
    assert {r.tag: r["count"] for r in live.live_tag_counts_view(store).collect()} == {"go": 2, "new": 2}


def test_refresh_cycle_parses_each_archived_line_once(spark, tmp_path, monkeypatch):
    log, master, store = f"{tmp_path}/log", MasterArchive(spark, f"{tmp_path}/master"), ViewStore(spark, f"{tmp_path}/store")
    master.append(spark.createDataFrame([(question(1, "go"),)], "value string"))
    deliver(spark, log, *[(hour, question(2 + hour, "go")) for hour in (1, 25, 26, 50, 75)])
    parse, parsed = views.posts.parse_posts, []
    monkeypatch.setattr(views, "PARSED_PARTS", 2)
    monkeypatch.setattr(views.posts, "parse_posts", lambda lines: parsed.append(lines.count()) or parse(lines))
    run_to_end(cycle.start_refresh_cycle(parquet_log_stream(spark, log), master, store, f"{tmp_path}/report", f"{tmp_path}/checkpoint"))
    # The last refresh comes before the last record.
    assert parsed == [1, 1, 2, 1]
    assert {r.tag: r["count"] for r in live.live_tag_counts_view(store).collect()} == {"go": 6}
