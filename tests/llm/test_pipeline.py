"""Every stage of the corpus pipeline on small invented documents, with odd rows among them."""

import collections
import re

import corpus_pipeline as pipeline
import pytest
from test_operators import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def table(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in texts], schema)


def rows(df):
    return sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in df.collect())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up labels and benchmark items beside no other tables."""
    path = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, i % 2, 0) for i in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(900, 40)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_low_quality_goes(spark, folder):
    def text(i):
        return prose(i, 80) if i % 2 else "*** $$$ !! | " * 20 + str(i)

    docs = [(i, text(i), "a") for i in range(140)] + [(101, text(101), "a"), (None, text(7), "a"), (None, text(8), "a")]
    kept = rows(pipeline.drop_low_quality(spark, table(spark, docs), folder))
    assert kept == sorted((i is None, i or 0, t) for i, t, _ in docs if not t.startswith("***"))


def test_one_row_of_every_near_duplicate_stays(spark, folder):
    long = prose(1, 3000)
    docs = [(5, long, "a"), (3, long, "b"), (9, long.replace("river", "lake", 1), "a"), (4, prose(2, 90), "a"), (4, prose(2, 90), "a")]
    docs += [(None, prose(3, 50), "a"), (7, None, "a"), (8, "", "a"), (10, prose(4, 50), None)]
    kept = [r[1] for r in rows(pipeline.drop_near_duplicates(spark, table(spark, docs), folder))]
    assert kept == [3, 4, 7, 10]


def test_repeated_passages_are_cut_once(spark, folder):
    shared = prose(5, 30)
    docs = [(1, f"{prose(6, 20)} {shared}", "a"), (2, f"{shared} {prose(7, 20)}", "a"), (3, shared, "a"), (4, None, "a"), (None, shared, "a")]
    found = pipeline.cut_repeated_passages(spark, table(spark, docs), folder).collect()
    assert {r.doc_id: r.text for r in found} == {1: docs[0][1], 2: prose(7, 20), 4: None, None: shared}
    assert all(r.n_chars == len(r.text or "") for r in found if r.text)


def test_documents_with_benchmark_items_go(spark, folder):
    item = prose(900, 40).split()
    docs = [(1, " ".join(item[20:] + item[:20]), "a"), (2, prose(8, 60), "a"), (2, prose(8, 60), "a"), (3, None, "a"), (None, prose(9, 9), "a")]
    assert [r[1] for r in rows(pipeline.drop_benchmark_leaks(spark, table(spark, docs), folder))] == [2, 2, 3, 0]


def test_sources_come_near_their_targets(spark, folder):
    docs = [(i, prose(i, 20 + i % 30), "abc"[min(2, i % 5)]) for i in range(300)]
    odd = [(None, prose(1, 5000), "a"), (400, None, "a"), (401, "", "b")]
    mixed = pipeline.mix_sources(spark, table(spark, docs + odd), folder).collect()
    sizes, taken = collections.Counter(), collections.Counter()
    for _, text, source in docs:
        sizes[source] += len(text.split())
    for r in mixed:
        assert 1 <= r.copies <= 2 and r.doc_id is not None
        taken[r.source] += r.copies * len(re.findall(r"\S+", r.text))
    # 150% of all words by weights 5, 2 and 1, but no source more than twice.
    total, weights, targets = 1.5 * sum(sizes.values()), {"a": 5, "b": 2, "c": 1}, {}
    while weights:
        share = (total - sum(targets.values())) / sum(weights.values())
        full = {s for s, w in weights.items() if share * w > 2 * sizes[s]}
        targets |= {s: 2 * sizes[s] if s in full else share * weights[s] for s in (full or set(weights))}
        weights = {s: w for s, w in weights.items() if s not in targets}
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())


@pytest.mark.parametrize("stage", [function for _, function in pipeline.STAGES])
def test_stages_take_an_empty_table(spark, folder, stage):
    assert stage(spark, table(spark, []), folder).count() == 0
