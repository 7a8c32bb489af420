"""Reports on answering users and stored views against plain-Python expectations."""

import collections

import brute
import pytest

from tagpulse.plans import reports


@pytest.fixture(scope="module", params=["odd_dir", "small_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def ps(folder):
    return brute.posts(folder)


@pytest.fixture(scope="module")
def log(folder):
    return [p for p in (brute.parse(r["value"]) for r in brute.read(folder, "post_log")) if p]


def table(df):
    return sorted(tuple(r) for r in df.collect())


def test_answer_summary_and_top_answerers(spark, folder, ps):
    tags = collections.defaultdict(set)
    for owner, _, tag in brute.answer_tag_rows(ps):
        tags[owner].add(tag)
    scores = collections.defaultdict(list)
    for _, score, owner in brute.valid_answers(ps):
        scores[owner].append(score)
    expected = [(o, len(s), sum(s), len(tags[o])) for o, s in scores.items()]
    summary = reports.user_answer_summary(spark, folder).select("owner_id", "answers", "total_score", "distinct_tags")
    assert expected and table(summary) == sorted(expected)
    best = sorted(expected, key=lambda r: (-r[2], r[0]))[:100]
    top = reports.top_answerers(spark, folder).select("rank", "owner_id", "total_score", "answers")
    assert table(top) == [(i + 1, o, total, n) for i, (o, n, total, _) in enumerate(best)]


def test_tag_scores_and_experts(spark, folder, ps):
    scores, per_tag = collections.defaultdict(list), collections.defaultdict(list)
    rows = brute.answer_tag_rows(ps)
    for _, score, tag in rows:
        scores[tag].append(score)
    expected = {t: (len(s), sum(s), pytest.approx(sum(s) / len(s))) for t, s in scores.items()}
    got = {r.tag: (r.answers, r.total_score, r.mean_score) for r in reports.tag_answer_scores(spark, folder).collect()}
    assert got and got == expected
    for (owner, tag), (total, count) in brute.user_tag_stats(rows).items():
        per_tag[tag].append((-total / count, owner, total, count))
    best = [(t, i + 1, *r[1:]) for t, found in per_tag.items() for i, r in enumerate(sorted(found)[:3])]
    experts = reports.tag_experts(spark, folder).select("tag", "expert_rank", "owner_id", "total_score", "count")
    assert table(experts) == sorted(best)


def test_top_tags_that_differ_from_the_store(spark, folder, ps):
    stored = {r["owner_id"]: [t["tag"] for t in r["tags"]] for r in brute.read(folder, "user_top_tag_store")}
    top = brute.top_tags(brute.user_tag_stats(brute.answer_tag_rows(ps)))
    fresh = {o: [t for t, _, _ in found] for o, found in top.items()}
    expected = {o: (stored.get(o), fresh.get(o)) for o in stored.keys() | fresh.keys() if stored.get(o) != fresh.get(o)}
    got = {r.owner_id: (r.stored_tags, r.recomputed_tags) for r in reports.user_top_tags_drift(spark, folder).collect()}
    assert got and got == expected


def test_users_and_answers_the_stores_do_not_know(spark, folder, log):
    known = collections.defaultdict(list)
    for r in brute.read(folder, "question_lookup"):
        known[r["id"]].append(r["tags"] or [])
    stored = {r["owner_id"] for r in brute.read(folder, "user_top_tag_store")}
    pending, deferred = collections.defaultdict(list), collections.Counter()
    asked = {p["id"] for p in log if p["post_type"] == "1"}
    for parent, score, owner in brute.valid_answers(log):
        if owner not in stored:
            pending[owner] += [score for tags in known.get(parent, []) for _ in tags]
        if parent not in known and parent in asked:
            deferred[parent] += 1
    expected = sorted((o, len(s), sum(s)) for o, s in pending.items() if s)
    assert table(reports.pending_store_users(spark, folder).select("owner_id", "rows", "total_score")) == expected
    assert table(reports.deferred_stream_answers(spark, folder).select("parent_id", "answers")) == sorted(deferred.items())
    assert expected or deferred
