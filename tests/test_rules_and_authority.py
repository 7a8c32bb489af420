"""Tags that complete a set of tags, and authority among users, against plain Python."""

import collections
import itertools

import brute
import pytest

from tagpulse.operators import graph, tags
from tagpulse.plans import reports


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def current(folder):
    newest = {}
    for p in brute.posts(folder):
        key = (p["batch_id"], p["attrs"].get("LastActivityDate") or "", p["value"])
        if p["id"] is not None and (p["id"] not in newest or key > newest[p["id"]][0]):
            newest[p["id"]] = (key, p)
    return {number: p for number, (_, p) in newest.items()}


def rules(tag_lists, least):
    support = collections.Counter()
    for listed in tag_lists:
        for size in range(1, len(set(listed)) + 1):
            support.update(itertools.combinations(sorted(set(listed)), size))
    completing = collections.defaultdict(list)
    for items, n in support.items():
        for tag in items if len(items) > 1 and n >= least else ():
            completing[tuple(t for t in items if t != tag)].append((-n, tag))
    return {
        (" ".join(s), rank, tag, -low, -low / support[s])
        for s, found in completing.items()
        for rank, (low, tag) in enumerate(sorted(found)[:3], 1)
    }


@pytest.mark.parametrize("least", [2, 5])
def test_rules_of_stored_questions(spark, folder, least):
    asked = [p["tags"] for p in current(folder).values() if p["post_type"] == "1" and p["tags"]]
    got = reports.tag_set_rules(spark, folder, least).collect()
    assert {tuple(r) for r in got} == rules(asked, least)
    assert len(got) == len({(r.tag_set, r["rank"]) for r in got})
    assert got or least > 2


def test_rules_of_larger_sets(spark):
    lists = [["a", "b", "c", "d"]] * 3 + [["b", "a", "b", "é"]] * 4 + [["c", "Z"], ["a"], [], None, ["b", "c", "d"]]
    got = tags.tag_set_rules(spark.createDataFrame([(t,) for t in lists], "tags array<string>"), 3)
    assert {tuple(r) for r in got.collect()} == rules([t for t in lists if t], 3) != set()
    assert tags.tag_set_rules(spark.createDataFrame([], "tags array<string>")).count() == 0


def fixed_point(weights):
    people = {u for pair in weights for u in pair}
    out = collections.Counter()
    for (u, _), w in weights.items():
        out[u] += w
    rank = dict.fromkeys(people, 1 / len(people))
    for _ in range(300):
        loose = sum(a for u, a in rank.items() if u not in out)
        new = dict.fromkeys(people, (0.15 + 0.85 * loose) / len(people))
        for (u, v), w in weights.items():
            new[v] += 0.85 * rank[u] * w / out[u]
        rank = new
    return rank


def test_authority_of_stored_users(spark, small_dir):
    ps, weights = current(small_dir), collections.Counter()
    for p in ps.values():
        asked = ps.get(p["parent_id"])
        if p["post_type"] == "2" and asked and asked["post_type"] == "1":
            pair = (asked["owner_id"], p["owner_id"])
            if None not in pair and -1 not in pair and pair[0] != pair[1]:
                weights[pair] += 1
    got = {r.owner_id: r.authority for r in reports.answerer_authority(spark, small_dir).collect()}
    assert got == pytest.approx(fixed_point(weights), abs=1e-10)
    assert sum(got.values()) == pytest.approx(1)


def test_authority_without_answers(spark):
    assert graph.authority(spark.createDataFrame([], "asker long, answerer long, weight long")).count() == 0
