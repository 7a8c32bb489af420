"""The search for related questions against a comparison of all pairs."""

import collections
import math
import random
import time

import brute
import pytest
from tagpulse.plans import reports


def all_pairs(questions, wanted=3, size=12):
    """Every open question's best answered ones, as (id, rank) -> (score, related id)."""
    df = collections.Counter(w for _, _, words in questions for w in words)
    terms = {i: sorted((df[w], w) for w in words if df[w] > 1)[:size] for i, _, words in questions}

    def weight(found):
        return sum(math.log(1 + len(questions) / n) ** 2 for n, _ in found)

    best = {}
    for i, answered, _ in questions:
        if answered or not terms[i]:
            continue
        scores = []
        for j, other, _ in questions:
            shared = set(terms[i]) & set(terms[j]) if other else ()
            if shared:
                scores.append((-round(weight(shared) / math.sqrt(weight(terms[i]) * weight(terms[j])), 9), j))
        best |= {(i, rank): pair for rank, pair in enumerate(sorted(scores)[:wanted], 1)}
    return best


def test_related_questions_often_share_a_tag(spark, data_root):
    folder = f"{data_root}/sf0.01"
    newest = {}
    for p in brute.posts(folder):
        key = (p["batch_id"], p["attrs"].get("LastActivityDate") or "", p["value"])
        if p["id"] is not None and (p["id"] not in newest or key > newest[p["id"]][0]):
            newest[p["id"]] = (key, p)
    current = [p for _, p in newest.values()]
    with_answer = {p["parent_id"] for p in current if p["post_type"] == "2"}
    tags = {p["id"]: set(p["tags"]) for p in current if p["post_type"] == "1" and p["tags"]}
    answered, opened = tags.keys() & with_answer, tags.keys() - with_answer
    rows = reports.answers_for_open_questions(spark, folder).collect()
    first = {r.id: r.related_id for r in rows if r["rank"] == 1}
    assert first.keys() <= opened and len(first) >= 0.95 * len(opened)
    assert {r.related_id for r in rows} <= answered and len({(r.id, r.related_id) for r in rows}) == len(rows)
    chance = sum(bool(tags[i] & tags[j]) for i in opened for j in answered) / len(opened) / len(answered)
    assert sum(bool(tags[i] & tags[j]) for i, j in first.items()) / len(first) > 3 * chance
