"""Streaming jobs, log reports and fixed-size summaries against brute-force references."""

import collections
import datetime

import brute
import pytest

from tagpulse.plans import reports, streams, views

EPOCH = datetime.datetime(1970, 1, 1)


@pytest.fixture(scope="module")
def log(odd_dir):
    records = brute.read(odd_dir, "post_log")
    for r in records:
        r["post"] = brute.parse(r["value"])
        r["ts"] = r["ts"].astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return records


def _floor(ts, seconds):
    whole = int((ts - EPOCH).total_seconds() // seconds) * seconds
    return EPOCH + datetime.timedelta(seconds=whole)


def _question_tags(log):
    for r in log:
        p = r["post"]
        if p and p["post_type"] == "1" and p["tags"] is not None:
            yield r, p["tags"]


def test_replay_and_quarantine(spark, odd_dir, log):
    got = collections.Counter((r.partition, r.offset, r.value) for r in streams.replay_post_log(spark, odd_dir).collect())
    assert got == collections.Counter((r["partition"], r["offset"], r["value"]) for r in log)
    bad = {(r.partition, r.offset) for r in streams.stream_malformed_quarantine(spark, odd_dir).collect()}
    assert bad == {(r["partition"], r["offset"]) for r in log if r["post"] is None}
    archived = collections.Counter(r.value for r in streams.archive_stream(spark, odd_dir).collect())
    assert archived == collections.Counter(r["value"] for r in log)


def test_live_tag_counts(spark, odd_dir, log):
    used = collections.Counter()
    for _, t in _question_tags(log):
        used.update(t)
    stored = {r["tag"]: r["count"] for r in brute.read(odd_dir, "tag_count_store")}
    got = {r.tag: r["count"] for r in streams.live_tag_counts(spark, odd_dir).collect()}
    assert got == {t: c + used.get(t, 0) for t, c in stored.items()}
    pending = {r.tag: r["count"] for r in reports.pending_store_tags(spark, odd_dir).collect()}
    assert pending == {t: c for t, c in used.items() if t not in stored}


def test_windowed_and_micro_batch_counts(spark, odd_dir, log):
    for seconds, fn, key in [
        (600, streams.windowed_tag_counts, "window_start"),
        (2, reports.micro_batch_tag_counts, "batch_start"),
    ]:
        expected = collections.Counter()
        for r, t in _question_tags(log):
            expected.update((_floor(r["ts"], seconds), tag) for tag in t)
        got = {(r[key], r.tag): r["count"] for r in fn(spark, odd_dir).collect()}
        assert got == dict(expected)


def test_hot_tags(spark, odd_dir, log):
    per_hour = collections.defaultdict(collections.Counter)
    for r, t in _question_tags(log):
        per_hour[_floor(r["ts"], 3600)].update(t)
    expected = {}
    for hour, c in per_hour.items():
        for i, (tag, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:5]):
            expected[(hour, i + 1)] = (tag, n)
    got = {(r.window_start, r["rank"]): (r.tag, r["count"]) for r in streams.stream_hot_tags(spark, odd_dir).collect()}
    assert got == expected


def test_dedup(spark, odd_dir, log):
    best = {}
    for r in log:
        p = r["post"]
        if p is None or p["id"] is None:
            continue
        key = (r["ts"], r["partition"], r["offset"])
        if p["id"] not in best or key < best[p["id"]][0]:
            best[p["id"]] = (key, r["value"])
    got = {r.id: ((r.ts, r.partition, r.offset), r.value) for r in streams.stream_dedup_posts(spark, odd_dir).collect()}
    assert got == best


def test_user_counts_and_sessions(spark, odd_dir, log):
    answers = collections.defaultdict(list)
    for r in log:
        p = r["post"]
        if p and brute.valid_answers([p]):
            answers[p["owner_id"]].append((r["ts"], p["score"]))
    got = {r.owner_id: (r.answers, r.total_score) for r in streams.stream_user_answer_counts(spark, odd_dir).collect()}
    assert got == {o: (len(a), sum(s for _, s in a)) for o, a in answers.items()}

    expected = {}
    gap = datetime.timedelta(minutes=30)
    for owner, items in answers.items():
        times = sorted(t for t, _ in items)
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if t - last > gap:
                expected[(owner, start)] = (last, n)
                start, n = t, 0
            last, n = t, n + 1
        expected[(owner, start)] = (last, n)
    got = {(r.owner_id, r.session_start): (r.session_end, r.answers) for r in streams.answerer_sessions(spark, odd_dir).collect()}
    assert got == expected


def test_stream_static_join(spark, odd_dir, log):
    lookup = collections.defaultdict(list)
    for r in brute.read(odd_dir, "question_lookup"):
        lookup[r["id"]].append(r["tags"])
    expected = collections.Counter()
    for r in log:
        p = r["post"]
        if p and brute.valid_answers([p]):
            for t in lookup.get(p["parent_id"], []):
                expected.update((p["owner_id"], p["score"], tag) for tag in t)
    got = collections.Counter((r.owner_id, r.score, r.tag) for r in streams.stream_static_join(spark, odd_dir).collect())
    assert got == expected


def test_log_partition_summary(spark, odd_dir, log):
    parts = collections.defaultdict(list)
    for r in log:
        parts[r["partition"]].append((r["offset"], r["ts"]))
    expected = {}
    for part, items in parts.items():
        items.sort()
        late, latest = 0, None
        for _, ts in items:
            if latest is not None and ts < latest:
                late += 1
            latest = ts if latest is None else max(latest, ts)
        lo, hi = items[0][0], items[-1][0]
        expected[part] = (len(items), lo, hi, hi - lo + 1 - len(items), late)
    got = {
        r.partition: (r.records, r.min_offset, r.max_offset, r.missing_offsets, r.late_records)
        for r in reports.log_partition_summary(spark, odd_dir).collect()
    }
    assert got == expected


def test_summaries_stay_within_bounds(spark, odd_dir):
    ps = brute.posts(odd_dir)
    exact = brute.tag_counts(ps)
    total = sum(exact.values())
    est = {r.tag: r.count_estimate for r in streams.approx_tag_counts(spark, odd_dir).collect()}
    assert set(est) == set(exact)
    assert all(est[t] >= exact[t] for t in exact)
    assert all(est[t] - exact[t] <= 0.01 * total for t in exact)

    rows = brute.answer_tag_rows(ps)
    owners = collections.defaultdict(set)
    scores = collections.defaultdict(list)
    for owner, score, tag in rows:
        owners[tag].add(owner)
        scores[tag].append(score)
    got = {r.tag: r.answerers_estimate for r in streams.approx_distinct_answerers_by_tag(spark, odd_dir).collect()}
    assert set(got) == set(owners)
    assert all(abs(got[t] - len(o)) <= 0.05 * len(o) for t, o in owners.items())

    for r in streams.approx_tag_score_quantiles(spark, odd_dir).collect():
        s = scores[r.tag]
        assert r.answers == len(s)
        for value, low, high in [(r.p50, 0.51, 0.49), (r.p90, 0.91, 0.89)]:
            assert value in s
            assert sum(x < value for x in s) <= low * len(s)
            assert sum(x <= value for x in s) >= high * len(s)


def test_heavy_hitters(spark, odd_dir, log):
    used = collections.Counter()
    for _, t in _question_tags(log):
        used.update(t)
    n = sum(used.values())
    got = {r.tag: r.count_estimate for r in streams.approx_heavy_hitter_tags(spark, odd_dir).collect()}
    assert all(t in got for t, c in used.items() if c >= 0.01 * n)
    assert all(used[t] >= 0.005 * n for t in got)
    assert all(abs(got[t] - used[t]) <= 0.005 * n for t in got)


def test_increments(spark, odd_dir):
    ps = brute.posts(odd_dir)
    recent = [p for p in ps if p["batch_id"] > 300]
    delta = brute.tag_counts(recent)
    got = {r.tag: r["count"] for r in views.increment_tag_counts(spark, odd_dir).collect()}
    stored = {r["tag"]: r["count"] for r in brute.read(odd_dir, "tag_count_store")}
    assert got == {t: c + delta.get(t, 0) for t, c in stored.items()}

    lookup = collections.defaultdict(list)
    for r in brute.read(odd_dir, "question_lookup"):
        lookup[r["id"]].append(r["tags"])
    rows = [
        (owner, score, tag)
        for parent, score, owner in brute.valid_answers(recent)
        for t in lookup.get(parent, [])
        for tag in t
    ]
    top = brute.top_tags(brute.user_tag_stats(rows))
    expected = {}
    for r in brute.read(odd_dir, "user_top_tag_store"):
        d = {tag: (s, c) for tag, s, c in top.get(r["owner_id"], [])}
        expected[r["owner_id"]] = [
            (e["tag"], e["total_score"] + d.get(e["tag"], (0, 0))[0], e["count"] + d.get(e["tag"], (0, 0))[1])
            for e in r["tags"]
        ]
    got = {
        r.owner_id: [(e.tag, e.total_score, e["count"]) for e in r.tags]
        for r in views.increment_user_top_tags(spark, odd_dir).collect()
    }
    assert got == expected


def test_micro_batch_user_top_tags(spark, odd_dir, log):
    lookup = collections.defaultdict(list)
    for r in brute.read(odd_dir, "question_lookup"):
        lookup[r["id"]].append(r["tags"])
    per_batch = collections.defaultdict(list)
    for r in log:
        p = r["post"]
        if p and brute.valid_answers([p]):
            start = _floor(r["ts"], 2)
            for tags in lookup.get(p["parent_id"], []):
                per_batch[start] += [(p["owner_id"], p["score"], t) for t in tags]
    expected = {}
    for start, rows in per_batch.items():
        for owner, items in brute.top_tags(brute.user_tag_stats(rows)).items():
            for i, (tag, total, count) in enumerate(items):
                expected[(start, owner, i + 1)] = (tag, total, count)
    got = {
        (r.batch_start, r.owner_id, r.tag_rank): (r.tag, r.total_score, r["count"])
        for r in reports.micro_batch_user_top_tags(spark, odd_dir).collect()
    }
    assert got == expected


def test_misra_gries_merge_keeps_its_error_bound(spark):
    import random

    from tagpulse.operators import sketches

    # Made-up tag counts over five batches with a skewed tag distribution.
    rng = random.Random(7)
    batches = []
    for _ in range(5):
        c = collections.Counter(f"t{int(rng.paretovariate(1.2))}" for _ in range(2000))
        batches.append(c)
    capacity = 20
    summary = spark.createDataFrame([], "tag STRING, count BIGINT")
    for c in batches:
        counts = spark.createDataFrame(list(c.items()), "tag STRING, count BIGINT")
        summary = sketches.merge_heavy_hitters(summary, counts, capacity).checkpoint()
    total = collections.Counter()
    for c in batches:
        total.update(c)
    n = sum(total.values())
    got = {r.tag: r["count"] for r in summary.collect()}
    assert len(got) <= capacity
    for tag, true in total.items():
        est = got.get(tag, 0)
        assert true - n / (capacity + 1) <= est <= true
