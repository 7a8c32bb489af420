"""Learned corpus operators: held-out accuracy on invented texts, and odd input for all."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagpulse.llm import decontamination, fingerprints, languages, licences, mixing, quality, simhash, substrings, toxicity, warc

SYLLABLES = "ta ri mo len du ka sti por we na".split()
#: Made-up insults for the test.
INSULTS = ["grobnik", "flarnet", "zusquat"]


def sentence(rng, n, extra=()):
    words = ["".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 3))) for _ in range(n)]
    for word in extra:
        words[rng.randrange(n)] = word
    return " ".join(words)


def test_quality_votes_on_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, 60) + "." if i % 3 else " | ".join([sentence(rng, 1).upper()] * 40), int(i % 3 > 0)) for i in range(240)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.train(frame.where("doc_id < 160"))
    scored = {r.doc_id: r.score for r in quality.score(frame.where("doc_id >= 160"), model).collect()}
    assert all((scored[i] >= 0.5) == bool(y) for i, _, y in rows[160:])
    assert quality.keep_good(frame, model).count() == sum(y for *_, y in rows)


def test_quality_tells_words_apart_in_texts_of_one_shape(spark):
    # Made-up spam and plain prose whose words have the same lengths, in the same order.
    spam, plain = "cheap pills bonus click prize offer".split(), "river stone cloud table north glass".split()
    rng = random.Random(5)
    rows = []
    for i in range(0, 240, 2):
        picked = [rng.randrange(6) for _ in range(50)]
        rows += [(i + good, " ".join(words[at] for at in picked).capitalize() + ".", good) for good, words in enumerate((spam, plain))]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scored = quality.score(frame.where("doc_id >= 160"), quality.train(frame.where("doc_id < 160"))).collect()
    assert len(scored) == 80 and all((r.score >= 0.5) == bool(r.doc_id % 2) for r in scored)


def test_toxicity_finds_the_window(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, rng.randint(10, 120), rng.choices(INSULTS, k=3) if i % 4 == 0 else ()), float(i % 4 == 0)) for i in range(400)]
    network = toxicity.fit([t for _, t, _ in rows], np.array([y for *_, y in rows], np.float32))
    unseen = [(1, sentence(rng, 300) + " grobnik flarnet " + sentence(rng, 300)), (2, sentence(rng, 600)), (3, None), (4, "...")]
    got = {r.doc_id: r for r in toxicity.score(spark.createDataFrame(unseen, "doc_id long, text string"), network).collect()}
    assert got[1].score > 0.5 > got[2].score
    assert got[1].start <= 301 and got[1].end >= 300
    assert (got[3].score, got[3].start, got[4].score) == (0.0, None, 0.0)


def test_toxicity_gradients_match_differences():
    rng = random.Random(3)
    texts = [sentence(rng, 8 + i) for i in range(6)]
    from tagpulse.llm import words as W
    import pyarrow as pa

    piece = next(W.pieces(pa.array(texts)))
    text = toxicity.Text(piece, W.word_table(toxicity._SEPARATORS), None)
    vocabulary = np.unique(text.hashes)
    text.known = text.number(vocabulary)
    network = toxicity.Network.fresh(vocabulary, 0.1)
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    labels, windows = np.array([1, 0, 1, 0, 0, 1.0]), np.arange(6)

    def loss():
        p = network.window_scores(text)[windows].astype(np.float64)
        return -(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean()

    gradients = network.gradients(text, windows, labels)
    for name, g in gradients.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        kept, step = network.p[name][at], 1e-2
        network.p[name][at] = kept + step
        high = loss()
        network.p[name][at] = kept - step
        assert (high - loss()) / (2 * step) == pytest.approx(g[at], rel=0.05, abs=1e-4), name
        network.p[name][at] = kept


def test_languages_fuse_evidence(spark):
    known = spark.createDataFrame(
        [(i, text, lang) for i in range(5) for text, lang in (("the cat and the dog with this house", "en"), ("der hund und die katze mit dem haus", "de"))],
        "doc_id long, text string, lang string",
    )
    rows = [
        (1, "http://a.example.com/", "<html lang='de-AT'><p>der hund mit dem haus und die katze</p>"),
        (2, "http://a.example.com/x", "<html><script>the the the the</script><p>die katze und der hund</p>"),
        (3, "http://b.example.de/", "<html lang=de></html>"), (4, None, None), (5, "not an address", ""),
        (6, "https://c.example.uk/", "<html lang='de'><p>this is the house and the dog with the cat"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in languages.identify(pages, *languages.train(known)).collect()}
    assert [got[i].language for i in (1, 2, 3, 6)] == ["de", "de", "de", "en"]
    assert got[4].text_language is None and 0 < got[4].probability <= 1 and len(got) == 6


OPERATORS = {
    "near_duplicates": simhash.near_duplicates,
    "remove_repeats": substrings.remove_repeats,
    "mix": mixing.mix,
    "edited_fingerprints": fingerprints.edited_fingerprints,
    "scan_licences": licences.scan_licences,
    "quality": lambda d: quality.score(d, quality.train(d.selectExpr("doc_id", "text", "cast(null as int) label"))),
    "toxicity": lambda d: toxicity.score(d, toxicity.train(d.selectExpr("doc_id", "text", "cast(null as int) label"))),
    "languages": lambda d: languages.identify(d.selectExpr("doc_id page_id", "source url", "text html"), *languages.train(d.selectExpr("doc_id", "text", "source lang"))),
    "revisits": lambda d: warc.with_revisits(d.selectExpr("doc_id page_id", "source url", "text html")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_keep_one_result_each(spark, name):
    # Null ids, repeated rows, extra columns named like results.
    rows = [(None, None, None), (None, "a b", "s"), (1, "", "s"), (1, "", "s"), (2, "w " * 30_000, None), (3, "w " * 50, "t")]
    frame = spark.createDataFrame([(*r, "x", 0, 0.5) for r in rows], "doc_id long, text string, source string, kept string, size int, score double")
    assert OPERATORS[name](frame).count() == len(rows)
    assert OPERATORS[name](frame.limit(0)).count() == 0


def test_leaks_of_odd_rows(spark):
    frame = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a")], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.share) for r in decontamination.leaks(frame, benchmark).collect()] == [(1, 1, 1.0)]
    assert decontamination.leaks(frame.limit(0), benchmark).count() == decontamination.leaks(frame, benchmark.limit(0)).count() == 0


def test_training_uses_long_texts_where_there_are_no_others(spark):
    """Made-up insults: networks and language models also learn from long texts alone."""
    calm = "the river runs past a quiet house " * 250
    rows = [(i, calm + ("you worthless fool " * 3 if i % 2 else "") + str(i), i % 2, "en") for i in range(60)]
    long = spark.createDataFrame(rows, "doc_id long, text string, label int, lang string")
    network = toxicity.train(long)
    scored = toxicity.score(spark.createDataFrame([(1, "the river runs past"), (2, "you worthless fool")], "doc_id long, text string"), network)
    calm_score, insult = (r.score for r in scored.orderBy("doc_id").collect())
    assert calm_score < 0.3 < insult
    assert languages.train(long.withColumn("text", F.repeat("text", 3)))[0] == ["en"]


def test_a_page_is_no_evidence_for_itself(spark):
    known = spark.createDataFrame([(1, "the river and the hill", "en"), (2, "der Fluss und das Tal", "de")], "doc_id long, text string, lang string")
    pages = [(1, None, "the hill"), (2, "http://lone.example/", "the hill"), (3, "http://a.co.uk/", "das Tal"), (4, "http://b.co.uk/", "das Tal")]
    rows = languages.identify(spark.createDataFrame(pages, "page_id long, url string, html string"), *languages.train(known)).collect()
    share = {r.page_id: r.probability for r in rows}
    assert abs(share[1] - share[2]) < 1e-9
    hosts = spark.createDataFrame([("a.b.co.uk",), ("www.x.de",), ("x.de",)], "host string")
    assert [r[0] for r in hosts.select(languages.registered_domain(F.col("host"))).collect()] == ["b.co.uk", "x.de", "x.de"]
