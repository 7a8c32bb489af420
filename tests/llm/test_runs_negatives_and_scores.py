"""Periodic runs, hard negatives and language-model scores against brute-force versions."""

import collections
import hashlib
import math
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from tagpulse.llm import language_model, negatives, periodic

LEXICON = "stone river light walk seven under green paper often house cloud table quiet north metal glass".split()
PAPIER = "le la des pierre rivière marche vert papier maison nuage table calme nord verre".split()


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - at + period >= max(6, 4 * period):
                found.setdefault((at - period, end), period)
            at = end + 1 if end == at else end
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def looping_text(rng):
    """Made-up words with loops of any period, whole and broken off."""
    few = rng.choice([1, 2, 2, 3, 6])
    words = [rng.randrange(few) for _ in range(rng.randrange(30))]
    for _ in range(rng.randrange(4)):
        loop = [rng.randrange(few) for _ in range(rng.randrange(1, 14))]
        words += (loop * 9)[: rng.randrange(9 * len(loop))] + [rng.randrange(few)] * rng.randrange(3)
    return words


def test_runs_equal_those_of_every_period():
    rng = random.Random(5)
    for _ in range(3000):
        words = looping_text(rng)
        got = periodic.find_runs(periodic.W.mix(np.array(words, dtype=np.uint64) + np.uint64(9)))
        assert [(s, e - s, p) for s, e, p in got] == brute_runs(words)


def test_a_million_equal_words_are_one_run():
    assert periodic.find_runs(np.full(10**6, 7, np.uint64)) == [(0, 10**6, 1)]


def test_collapsed_texts_and_summaries(spark):
    rng = random.Random(6)
    texts = [(i, " ".join(f"w{w}" for w in looping_text(rng))) for i in range(60)]
    texts += [(100, None), (101, ""), (102, " \n"), (103, "a " * 6), (104, "A a " * 9), (105, "é " * 7 + "b"), (103, "a " * 6), (None, "x " * 9)]
    docs = spark.createDataFrame([(t, i, 1) for i, t in texts], "text string, doc_id long, runs int").repartition(3)
    expected, digests = collections.Counter(), collections.Counter()
    for i, text in texts:
        words = spaced(text)
        runs = brute_runs(words)
        gone = {w for s, n, p in runs for w in range(s + p, s + n)}
        kept = " ".join(w for at, w in enumerate(words) if at not in gone)
        expected[i, tuple(runs), kept] += 1
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if runs else (None,) * 3
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        sums = [hashlib.sha256(x.encode()).hexdigest() for x in (listed, kept)]
        digests[i, len(runs), *best, 1000 * best[1] // best[2] if runs else None, *sums] += 1
    got = periodic.collapse_runs(docs).collect()
    assert collections.Counter((r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in got) == expected
    assert collections.Counter(map(tuple, periodic.run_summary(periodic.collapse_runs(docs, digest_only=True)).collect())) == digests
    assert periodic.collapse_runs(docs.limit(0)).count() == 0


def brute_negatives(rows):
    rows = {
        (i, label, tuple(math.floor(256 * x) for x in vector))
        for i, label, vector in rows
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector)
    }
    found = set()
    for i, label, vector in rows:
        if i % 5:
            continue
        others = [(-sum(a * b for a, b in zip(vector, v)), j, other) for j, other, v in rows if j != i]
        others.sort()
        for p, j, _ in [o for o in others if o[2] == label][:5]:
            far = [(-n, k) for n, k, other in others if other != label and -50 * p <= -100 * n <= -95 * p][:3]
            found |= {(i, j, rank, k, -p, n) for rank, (n, k) in enumerate(far, 1)}
    return found


def vectors(rng):
    """Made-up vectors in directions of their class, with copies and rows that take no part."""
    centres = rng.normal(size=(4, 6))
    rows = [(i, int(i % 4), (centres[i % 3] + rng.normal(size=6) * 0.6).tolist()) for i in range(150)]
    rows += [(i, int(i % 2), rows[10][2]) for i in range(200, 240)] + [rows[5], rows[10]]
    rows += [(300, None, rows[0][2]), (305, 1, None), (310, 1, [1.0, None, 2.0, 0.0, 0.0, 0.0]), (315, 2, [math.nan] * 6), (None, 1, rows[0][2])]
    return rows + [(320, 1, [math.inf] + [0.0] * 5), (325, 3, [0.0] * 6), (330, 3, []), (335, 2, [5.0, -5.0]), (340, 1, [-0.0] * 6)]


@pytest.mark.parametrize("at_once", [16384, 20])
def test_hard_negatives_equal_an_exhaustive_search(spark, monkeypatch, at_once):
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", at_once)
    monkeypatch.setattr(negatives, "_STEP", 16)
    rows = vectors(np.random.default_rng(3))
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, rank string")
    got = negatives.hard_negatives(table, "vec_id % 5 = 0").collect()
    expected = brute_negatives(rows)
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 300
    assert negatives.hard_negatives(table.limit(0), "true").count() == 0


def test_a_clustered_list_is_left_early():
    """Members of a narrow cluster stop before candidates that point elsewhere."""
    rng = np.random.default_rng(4)
    near, far = np.eye(8)[0] * 100 + rng.normal(size=(40, 8)), np.eye(8)[1] * 100 + rng.normal(size=(5000, 8))
    candidates, seen = np.floor(np.vstack([near, far])), []
    own = candidates[:8]
    find = negatives.Searches(
        np.arange(8), np.zeros(8, int), own, *negatives.cluster(own, 1), np.full((8, 1), -np.inf), np.full((8, 1), np.inf), 3, True
    )
    products = negatives._products
    negatives._products = lambda a, b: seen.append(len(b)) or products(a, b)
    try:
        list(negatives.walk(find, np.arange(len(candidates)), np.zeros(len(candidates), int), candidates))
    finally:
        negatives._products = products
    assert sum(seen) < len(candidates) / 2


def sentences(seed, words):
    """Made-up sentences in one of two languages, each with a fixed word order."""
    rng = random.Random(seed)
    lexicon = rng.choice([LEXICON, PAPIER])
    half = len(lexicon) // 2
    return " ".join(rng.choice(lexicon[half:] if i % 2 else lexicon[:half]) for i in range(words)).capitalize()


@pytest.mark.parametrize("table_bits", [18, 2])
def test_scores_against_counts_and_held_out_texts(spark, monkeypatch, table_bits):
    monkeypatch.setattr(language_model, "TABLE_BITS", table_bits)  # with few bits most counts come from the join
    texts = [(i, sentences(i, 60)) for i in range(400)]
    texts += [(500, None), (501, ""), (502, "unseen Words only"), (503, "stone " * 3000), (0, texts[0][1]), (None, "river")]
    docs = spark.createDataFrame([(i, t, 5) for i, t in texts], "doc_id long, text string, score int").repartition(4)
    training = [t for i, t in texts if i is not None and i % 7 != 2]
    tokens = {t: [*spaced(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for _, t in texts}
    counts = collections.Counter(w for t in training for w in tokens[t])
    total = math.log10(sum(counts.values()) + len(counts) + 1)
    got = language_model.score_texts(docs, docs.where("doc_id % 7 <> 2")).collect()
    expected = collections.Counter((i, len(tokens[t]), sum(w in counts for w in tokens[t]), sum(counts.values())) for i, t in texts)
    assert collections.Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in got) == expected
    base = {i: sum(math.log10(counts[w] + 1) - total for w in tokens[t]) for i, t in texts}
    assert all(r.base_score == pytest.approx(base[r.doc_id]) and r.score < 0 for r in got)
    held_out = [r for r in got if r.doc_id is not None and r.doc_id < 400 and r.doc_id % 7 == 2]
    # Half of all words can be ruled out by word order, and half of the rest by language.
    if table_bits == 18:
        assert sum(r.score - r.base_score for r in held_out) / sum(r.n_tokens for r in held_out) > 0.35


def test_classes_share_out_all_words(spark):
    docs = spark.createDataFrame([(i, " ".join(f"w{(i * 7 + k * k) % 90}" for k in range(40))) for i in range(50)], "doc_id long, text string")
    counts = language_model.word_counts(docs).collect()
    few = language_model._vocabulary(docs, language_model.word_counts(docs).checkpoint())
    assert few.tokens == sum(r.n for r in counts) == 50 * 41
    assert few.within.shape == (language_model.CLASSES,)
    # Every class also keeps room for one unseen word.
    assert (10**few.within).sum() == pytest.approx(few.tokens + len(counts) + language_model.CLASSES)


def test_scores_without_documents_or_training(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert language_model.score_texts(docs.limit(0), docs).count() == 0
    rows = language_model.score_texts(docs, docs.limit(0)).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows} == {(1, 3, 0, 0, 0.0), (2, 1, 0, 0, 0.0)}
