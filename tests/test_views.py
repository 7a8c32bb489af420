"""Batch views and reports against brute-force references on small tables."""

import collections
import datetime

import brute
import numpy as np
import pytest
from tagpulse.plans import reports, views


def rows(df, *cols):
    return collections.Counter(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module", params=["odd_dir", "small_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def ps(folder):
    return brute.posts(folder)


def test_batch_tag_counts(spark, folder, ps):
    got = rows(views.batch_tag_counts(spark, folder), "tag", "count")
    assert got == collections.Counter(brute.tag_counts(ps).items())


def test_question_tag_rows(spark, folder, ps):
    expected = collections.Counter()
    for p in ps:
        if p["post_type"] == "1" and p["tags"] is not None:
            expected.update((p["id"], i, t) for i, t in enumerate(p["tags"]))
    assert rows(views.question_tag_rows(spark, folder), "id", "pos", "tag") == expected


def test_answer_tag_rows_and_stats(spark, folder, ps):
    expected = brute.answer_tag_rows(ps)
    assert rows(views.answer_tag_rows(spark, folder), "owner_id", "score", "tag") == collections.Counter(expected)
    stats = brute.user_tag_stats(expected)
    got = {(r.owner_id, r.tag): (r.total_score, r["count"]) for r in views.user_tag_stats(spark, folder).collect()}
    assert got == stats


def test_batch_user_top_tags(spark, folder, ps):
    expected = brute.top_tags(brute.user_tag_stats(brute.answer_tag_rows(ps)))
    got = {
        r.owner_id: [(t.tag, t.total_score, t["count"]) for t in r.tags]
        for r in views.batch_user_top_tags(spark, folder).collect()
    }
    assert got == expected


def test_ranked_and_flat(spark, folder, ps):
    stats = brute.user_tag_stats(brute.answer_tag_rows(ps))
    full = brute.top_tags(stats, k=10**9)
    ranked = {(r.owner_id, r.tag): r.tag_rank for r in views.ranked_user_tags(spark, folder).collect()}
    assert ranked == {(o, t[0]): i + 1 for o, items in full.items() for i, t in enumerate(items)}
    flat = rows(views.top_user_tags_flat(spark, folder), "owner_id", "tag_rank", "tag")
    assert flat == collections.Counter((o, i + 1, t[0]) for o, items in full.items() for i, t in enumerate(items[:3]))


def test_lookup_and_valid_answers(spark, folder, ps):
    assert rows(views.valid_answers(spark, folder), "parent_id", "score", "owner_id") == collections.Counter(
        brute.valid_answers(ps)
    )
    got = collections.Counter((r.id, tuple(r.tags)) for r in views.build_question_lookup(spark, folder).collect())
    assert got == collections.Counter((i, tuple(t)) for i, t in brute.lookup(ps))


def test_refresh_views(spark, folder, ps):
    report = {r.view: (r.rows, r.cutoff_batch_id) for r in views.refresh_views(spark, folder).collect()}
    cutoff = max(r["batch_id"] for r in brute.read(folder, "post_lines"))
    top = brute.top_tags(brute.user_tag_stats(brute.answer_tag_rows(ps)))
    assert report == {
        "tag_counts": (len(brute.tag_counts(ps)), cutoff),
        "user_top_tags": (len(top), cutoff),
        "questions": (len(brute.lookup(ps)), cutoff),
    }


def test_duplicates_and_versions(spark, folder, ps):
    lines = brute.read(folder, "post_lines")
    copies = collections.Counter(r["value"] for r in lines)
    batches = collections.defaultdict(set)
    for r in lines:
        batches[r["value"]].add(r["batch_id"])
    expected = {v: (n, len(batches[v])) for v, n in copies.items() if n >= 2}
    got = {r.value: (r.copies, r.batches) for r in reports.duplicate_lines(spark, folder).collect()}
    assert got == expected

    versions = collections.defaultdict(list)
    for p in ps:
        if p["id"] is not None:
            versions[p["id"]].append(p)
    expected = {
        i: (len({p["value"] for p in v}), len(v), min(p["batch_id"] for p in v), max(p["batch_id"] for p in v))
        for i, v in versions.items()
        if len({p["value"] for p in v}) >= 2
    }
    got = {
        r.id: (r.versions, r.lines, r.first_batch, r.last_batch)
        for r in reports.conflicting_post_versions(spark, folder).collect()
    }
    assert got == expected


def test_current_posts(spark, folder, ps):
    best = {}
    for p in ps:
        if p["id"] is None:
            continue
        lad = p["attrs"].get("LastActivityDate")
        key = (p["batch_id"], lad is not None, lad or "", p["value"])
        if p["id"] not in best or key > best[p["id"]][0]:
            best[p["id"]] = (key, p)
    got = {r.id: (r.batch_id, r.value, r.score, r.tags) for r in reports.current_posts(spark, folder).collect()}
    assert got == {i: (p["batch_id"], p["value"], p["score"], p["tags"]) for i, (_, p) in best.items()}


def test_counts_by_kind(spark, folder, ps):
    assert rows(reports.post_type_counts(spark, folder), "post_type", "posts") == collections.Counter(
        collections.Counter(p["post_type"] for p in ps).items()
    )

    def kind(raw):
        if raw is None:
            return "missing"
        if raw == "":
            return "empty"
        if not brute.INTEGER.fullmatch(raw):
            return "invalid"
        return {-1: "minus_one", 0: "zero"}.get(int(raw), "user")

    expected = collections.Counter(kind(p["owner_raw"]) for p in ps if p["post_type"] == "2")
    assert rows(reports.owner_kind_counts(spark, folder), "owner_kind", "answers") == collections.Counter(
        expected.items()
    )


def test_archive_batch_summary(spark, folder):
    expected = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r in brute.read(folder, "post_lines"):
        e = expected[r["batch_id"]]
        e[0] += 1
        p = brute.parse(r["value"])
        if p is not None:
            e[1] += 1
            e[2] += p["post_type"] == "1"
            e[3] += p["post_type"] == "2"
    got = {
        r.batch_id: [r.lines, r.posts, r.questions, r.answers]
        for r in reports.archive_batch_summary(spark, folder).collect()
    }
    assert got == dict(expected)


def test_answers_per_question(spark, folder, ps):
    qids = {p["id"] for p in ps if p["post_type"] == "1" and p["id"] is not None}
    per_parent = collections.defaultdict(lambda: [0, 0])
    for p in ps:
        if p["post_type"] == "2" and p["parent_id"] is not None:
            per_parent[p["parent_id"]][0] += 1
            per_parent[p["parent_id"]][1] += p["score"] or 0
    got = {r.id: (r.answers, r.total_score) for r in reports.question_answer_counts(spark, folder).collect()}
    assert got == {q: tuple(per_parent.get(q, (0, 0))) for q in qids}
    orphans = {k: v[0] for k, v in per_parent.items() if k not in qids}
    assert {r.parent_id: r.answers for r in reports.orphan_answers(spark, folder).collect()} == orphans
    answered = {p["parent_id"] for p in ps if p["post_type"] == "2" and p["parent_id"] is not None}
    expected = collections.Counter()
    for qid, tags in brute.lookup(ps):
        if qid not in answered:
            expected.update(set(tags))
    assert rows(reports.unanswered_questions_by_tag(spark, folder), "tag", "questions") == collections.Counter(
        expected.items()
    )


def test_tag_pairs_and_variants(spark, folder, ps):
    expected = collections.Counter()
    for p in ps:
        if p["post_type"] == "1" and p["tags"]:
            s = sorted(set(p["tags"]))
            expected.update((a, b) for i, a in enumerate(s) for b in s[i + 1 :])
    got = {(r.tag_a, r.tag_b): r.questions for r in reports.tag_pair_counts(spark, folder).collect()}
    assert got == dict(expected)
    counts = brute.tag_counts(ps)
    groups = collections.defaultdict(list)
    for t in counts:
        groups[t.lower()].append(t)
    expected = {t: (t.lower(), counts[t]) for g in groups.values() if len(g) >= 2 for t in g}
    got = {r.tag: (r.tag_lower, r["count"]) for r in reports.tag_case_variants(spark, folder).collect()}
    assert got == expected
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r["rank"], r.tag, r["count"]) for r in reports.top_tags_overall(spark, folder).orderBy("rank").collect()]
    assert got == [(i + 1, t, c) for i, (t, c) in enumerate(top)]


def test_monthly_counts(spark, folder, ps):
    expected = collections.Counter()
    for p in ps:
        created = p["attrs"].get("CreationDate")
        if p["post_type"] != "1" or p["tags"] is None or created is None:
            continue
        try:
            ts = datetime.datetime.strptime(created, "%Y-%m-%dT%H:%M:%S.%f")
        except ValueError:
            continue
        if len(created) != 23:
            continue
        expected.update((datetime.date(ts.year, ts.month, 1), t) for t in p["tags"])
    got = {(r.month, r.tag): r["count"] for r in reports.monthly_tag_counts(spark, folder).collect()}
    assert got == dict(expected)
    growth = {(r.tag, r.month): (r.prev_count, r.change) for r in reports.tag_month_growth(spark, folder).collect()}
    for (month, tag), count in expected.items():
        prev_month = (month - datetime.timedelta(days=1)).replace(day=1)
        prev = expected.get((prev_month, tag), 0)
        assert growth[(tag, month)] == (prev, count - prev)


def test_stale_and_drift(spark, folder, ps):
    stored = collections.defaultdict(set)
    for r in brute.read(folder, "question_lookup"):
        stored[r["id"]].add(tuple(r["tags"]))
    rebuilt = collections.defaultdict(set)
    for i, t in brute.lookup(ps):
        rebuilt[i].add(tuple(t))
    expected = {}
    for i in set(stored) | set(rebuilt):
        if i not in stored:
            expected[i] = "missing"
        elif i not in rebuilt:
            expected[i] = "extra"
        elif stored[i] != rebuilt[i]:
            expected[i] = "different"
    assert {r.id: r.status for r in reports.stale_lookup_questions(spark, folder).collect()} == expected

    stored_counts = {r["tag"]: r["count"] for r in brute.read(folder, "tag_count_store")}
    counts = brute.tag_counts(ps)
    expected = {
        t: (stored_counts.get(t), counts.get(t))
        for t in set(stored_counts) | set(counts)
        if stored_counts.get(t) != counts.get(t)
    }
    got = {r.tag: (r.stored, r.recomputed) for r in reports.tag_count_drift(spark, folder).collect()}
    assert got == expected


def test_tag_graph(spark, folder, ps):
    pairs = collections.Counter()
    for p in ps:
        if p["post_type"] == "1" and p["tags"]:
            s = sorted(set(p["tags"]))
            pairs.update((a, b) for i, a in enumerate(s) for b in s[i + 1 :])
    vertices = sorted(brute.tag_counts(ps))
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for (a, b), n in pairs.items():
        if n >= 2:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    got = {r.tag: r.component for r in reports.tag_components(spark, folder).collect()}
    assert got == {v: find(v) for v in vertices}

    n = len(vertices)
    out = collections.defaultdict(float)
    nbrs = collections.defaultdict(list)
    for (a, b), w in pairs.items():
        out[a] += w
        out[b] += w
        nbrs[a].append((b, w))
        nbrs[b].append((a, w))
    rank = {v: 1.0 / n for v in vertices}
    for _ in range(300):
        dangling = sum(rank[v] for v in vertices if v not in out)
        rank = {
            v: 0.15 / n + 0.85 * (sum(rank[u] * w / out[u] for u, w in nbrs[v]) + dangling / n) for v in vertices
        }
    got = {r.tag: r["rank"] for r in reports.tag_pagerank(spark, folder).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert all(abs(got[v] - rank[v]) < 1e-9 for v in vertices)


def _current_question_words(ps):
    best = {}
    for p in ps:
        if p["id"] is None:
            continue
        lad = p["attrs"].get("LastActivityDate")
        key = (p["batch_id"], lad is not None, lad or "", p["value"])
        if p["id"] not in best or key > best[p["id"]][0]:
            best[p["id"]] = (key, p)
    return {
        i: {w.lower() for w in (p["attrs"].get("Body") or "").split()}
        for i, (_, p) in best.items()
        if p["post_type"] == "1"
    }


def test_near_duplicate_questions(spark, folder, ps):
    words = {i: w for i, w in _current_question_words(ps).items() if w}
    ids = sorted(words)
    exact = {}
    for x, a in enumerate(ids):
        for b in ids[x + 1 :]:
            j = len(words[a] & words[b]) / len(words[a] | words[b])
            if j >= 0.5:
                exact[(a, b)] = j
    got = {(r.id_a, r.id_b): r.similarity_estimate for r in reports.near_duplicate_questions(spark, folder).collect()}
    assert all(pair in got for pair, j in exact.items() if j >= 0.9)
    assert all(abs(got[pair] - exact[pair]) < 1e-9 for pair in got)


def test_similar_users(spark, folder, ps):
    import math

    stats = brute.user_tag_stats(brute.answer_tag_rows(ps))
    vec = collections.defaultdict(dict)
    for (owner, tag), (_, count) in stats.items():
        vec[owner][tag] = count

    def cos(a, b):
        dot = sum(x * vec[b].get(t, 0) for t, x in vec[a].items())
        return dot / math.sqrt(sum(x * x for x in vec[a].values()) * sum(x * x for x in vec[b].values()))

    by_tag = collections.defaultdict(set)
    for owner, v in vec.items():
        for t in v:
            by_tag[t].add(owner)
    best = {}
    for owner, v in vec.items():
        others = set().union(*(by_tag[t] for t in v)) - {owner}
        if others:
            best[owner] = max(cos(owner, o) for o in others)
    got = collections.defaultdict(list)
    for r in reports.similar_users(spark, folder).collect():
        assert abs(r.similarity - cos(r.owner_id, r.other_id)) < 1e-9
        got[r.owner_id].append((r["rank"], r.similarity, r.other_id))
    covered = [o for o in best if o in got]
    assert len(covered) >= 0.9 * len(best)
    weak = [o for o in covered if max(s for _, s, _ in got[o]) < 0.9 * best[o]]
    assert not weak, (len(weak), len(covered))
    for o, items in got.items():
        items.sort()
        assert [r for r, _, _ in items] == list(range(1, len(items) + 1))
        assert all(items[i][1] >= items[i + 1][1] for i in range(len(items) - 1))


def _current(ps):
    best = {}
    for p in ps:
        if p["id"] is None:
            continue
        lad = p["attrs"].get("LastActivityDate")
        key = (p["batch_id"], lad is not None, lad or "", p["value"])
        if p["id"] not in best or key > best[p["id"]][0]:
            best[p["id"]] = (key, p)
    return {i: p for i, (_, p) in best.items()}


def test_accepted_and_latency(spark, folder, ps):
    cur = _current(ps)
    expected = collections.defaultdict(lambda: [0, 0])
    for i, p in cur.items():
        if p["post_type"] != "1" or not p["tags"]:
            continue
        acc = brute.to_int(p["attrs"].get("AcceptedAnswerId"))
        ok = acc in cur and cur[acc]["post_type"] == "2" and cur[acc]["parent_id"] == i
        for t in set(p["tags"]):
            expected[t][0] += 1
            expected[t][1] += ok
    got = {r.tag: [r.questions, r.accepted] for r in reports.accepted_answer_rate_by_tag(spark, folder).collect()}
    assert got == dict(expected)

    def when(p):
        c = p["attrs"].get("CreationDate")
        if c is None or len(c) != 23:
            return None
        return datetime.datetime.strptime(c, "%Y-%m-%dT%H:%M:%S.%f")

    first = {}
    for p in cur.values():
        if p["post_type"] == "2" and when(p) is not None:
            t = when(p)
            first[p["parent_id"]] = min(first.get(p["parent_id"], t), t)
    lat = collections.defaultdict(list)
    for i, p in cur.items():
        if p["post_type"] == "1" and p["tags"] and when(p) is not None and i in first:
            for t in set(p["tags"]):
                lat[t].append((first[i] - when(p)).total_seconds())
    got = {r.tag: (r.answered_questions, r.median_first_answer_seconds) for r in reports.answer_latency_by_tag(spark, folder).collect()}
    assert {t: v[0] for t, v in got.items()} == {t: len(v) for t, v in lat.items()}
    for t, values in lat.items():
        values.sort()
        below = sum(v < got[t][1] for v in values)
        assert got[t][1] in values and below <= len(values) * 0.5 + 1


def test_tag_synonym_candidates(spark, folder, ps):
    together = collections.Counter()
    single = collections.Counter()
    for p in ps:
        if p["post_type"] == "1" and p["tags"] is not None:
            s = sorted(set(p["tags"]))
            single.update(s)
            together.update((a, b) for i, a in enumerate(s) for b in s[i + 1 :])
    expected = {
        (a, b): n
        for (a, b), n in together.items()
        if n >= 5 and n / min(single[a], single[b]) >= 0.9
    }
    got = {(r.tag_a, r.tag_b): r.together for r in reports.tag_synonym_candidates(spark, folder).collect()}
    assert got == expected


def test_tag_first_seen(spark, folder, ps):
    seen = {}
    for p in ps:
        created = p["attrs"].get("CreationDate")
        if p["post_type"] != "1" or p["tags"] is None or created is None or len(created) != 23:
            continue
        try:
            ts = datetime.datetime.strptime(created, "%Y-%m-%dT%H:%M:%S.%f")
        except ValueError:
            continue
        for t in p["tags"]:
            lo, hi = seen.get(t, (ts, ts))
            seen[t] = (min(lo, ts), max(hi, ts))
    got = {r.tag: (r.first_seen, r.last_seen) for r in reports.tag_first_seen(spark, folder).collect()}
    assert got == seen


def test_batch_deltas_sum_to_counts_and_rewrites_replace(spark, folder, ps):
    import tempfile

    from tagpulse.operators import tags as tag_ops
    from tagpulse.sources import tables
    from tagpulse.sources.snapshots import ViewStore

    per_batch = reports.tag_count_deltas_by_batch(spark, folder)
    summed = collections.Counter()
    for r in per_batch.collect():
        summed[r.tag] += r["count"]
    assert dict(summed) == brute.tag_counts(ps)

    store = ViewStore(spark, tempfile.mkdtemp(prefix="deltas-"))
    deltas = tag_ops.count_tags(tag_ops.question_tag_rows(views.narrow_posts(views.master_posts(spark, folder))), "batch_id")
    store.write_deltas("tag_counts", deltas)
    store.write_deltas("tag_counts", deltas)
    again = collections.Counter()
    for r in store.deltas("tag_counts", tables.TAG_COUNT_SCHEMA).collect():
        again[r.tag] += r["count"]
    assert again == summed
