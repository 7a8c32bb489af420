"""Each corpus operator against a brute-force version, over small invented texts."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from tagpulse.llm import decontamination, fingerprints, licences, mixing, simhash, substrings, warc

LEXICON = "stone river light walk seven under green paper often house cloud table quiet north metal glass".split()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(LEXICON) + rng.choice(["", "", "s", "ed", "ly", ","]) for _ in range(n))


def texts():
    """Made-up texts with copies, near copies, shared passages, repeats and odd rows."""
    shared, long = prose(1, 60), prose(2, 400)
    return [
        (3, prose(3, 90)), (1, long), (2, long), (4, long.replace("river", "lake", 1)), (5, None), (6, ""), (7, " \n\t "),
        (8, f"{prose(4, 30)}\n{shared} {prose(5, 10)}"), (9, f"{shared} {prose(6, 40)}"), (10, "stone " * 100), (11, "A b"),
        (12, "One"), (13, f"{prose(7, 25)} {shared} {shared}"), (14, "é ü 漢字 " * 12), (15, prose(8, 5000)), (-16, shared),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1) for i, t in texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, start string, n_words int").repartition(3)


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_link_every_pair_within_the_radius(docs):
    def fingerprint(text):
        words = spaced(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if not words:
            return 0
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    marks = {i: fingerprint(t) for i, t in texts()}
    group = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            group[a] = min(group[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 2)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{marks[i]:016x}", group[i]) for i in marks}
    assert got[2][1] == 1 and got[7][1] == 5


def test_linked_fingerprints_cover_chains_and_all_bit_pairs(spark):
    near = [0b11 << 62, 1 << 63, 0, 1, 3, 1 | 1 << 40, 0xFFFF << 20]
    signed = [(x - (1 << 64) if x >> 63 else x,) for x in near]
    links = simhash.linked_fingerprints(spark.createDataFrame(signed, "simhash long"), 2)
    reached = {frozenset(r) for r in links.collect()}
    joined = set().union(*reached)
    assert {x for (x,) in signed[:-1]} == joined
    for masks in [simhash.covering_masks(2)]:
        for a in range(64):
            for b in range(a):
                assert any(not m >> a & 1 and not m >> b & 1 for m in masks)


def test_repeated_windows_are_cut_exactly(docs):
    seen, expected = set(), {}
    for i, text in sorted(texts()):
        words = spaced(text)
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        expected[i] = (len(words), sum(gone), kept)
    whole = substrings.remove_repeats(docs)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in whole.collect()} == expected
    digests = {r.doc_id: r.kept_sha256 for r in substrings.remove_repeats(docs, digest_only=True).collect()}
    assert digests == {i: hashlib.sha256(k.encode()).hexdigest() for i, (_, _, k) in expected.items()}


def test_repeats_are_found_whatever_passes_the_anchor_table(docs):
    def found(bits):
        rows = substrings.repeated_windows(docs, table_bits=bits).collect()
        return {(r.doc_id, r.start + i) for r in rows for i in range(r.length)}

    assert found(8) == found(20) != set()


def test_tiles_cover_reordered_passages(spark):
    item = [f"w{i}" for i in range(30)]
    moved = item[20:] + ["x"] + item[:10] + ["y"] + item[10:20]
    rows = [(1, " ".join(moved)), (2, " ".join(item[:12])), (3, "W0! " + " ".join(item[1:]).upper()), (4, None), (5, "w1 w2")]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "w1 w2"), (9, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.share, len(r.tiles)) for r in decontamination.leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert got == {(1, 7): (1.0, 3), (3, 7): (1.0, 1)}


def test_tiles_take_the_longest_match_first():
    text = [(i, i) for i in range(4)] + [(10 + i, 2 + i) for i in range(6)]
    item = np.array([(i, i) for i in range(8)])
    assert decontamination.tiles(np.array(text), item, 3) == [(10, 2, 8)]
    assert decontamination.tiles(np.array([(0, 0), (1, 0), (2, 0)]), item[:1], 3) == [(0, 0, 3)]


def plain_tiles(text, item, least):
    """Mark the longest common run of unmarked words again and again, comparing every place."""
    found, gone, item_gone = [], set(), set()
    while True:
        best = (1 - least, 0, 0)
        for a in range(len(text)):
            for b in range(len(item)):
                n = 0
                while a + n < len(text) and b + n < len(item) and text[a + n] == item[b + n] and a + n not in gone and b + n not in item_gone:
                    n += 1
                best = min(best, (-n, a, b))
        if best[0] > -least:
            return found
        found.append((best[1], best[2], -best[0]))
        gone.update(range(best[1], best[1] - best[0]))
        item_gone.update(range(best[2], best[2] - best[0]))


def test_tiles_equal_those_of_comparing_every_place(spark):
    rng = random.Random(9)
    items = [[rng.choice("abc"[: rng.randrange(1, 4)]) for _ in range(rng.randrange(5, 30))] for _ in range(12)]
    rows = []
    for i in range(40):
        words = [rng.choice("abc") for _ in range(rng.randrange(0, 30))]
        for item in rng.sample(items, 2):
            cut = rng.randrange(len(item))
            words += item[cut:] + item[:cut]
        rows.append((i // 2, words))
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows] + [(0, " ".join(rows[0][1]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    expected = set()
    for i, words in rows:
        for j, item in enumerate(items):
            found = plain_tiles(words, item, 5)
            if sum(n for *_, n in found) >= 0.5 * len(item):
                expected.add((i, j, tuple(found)))
    got = decontamination.leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, tuple(map(tuple, r.tiles))) for r in got} == expected != set()


def test_a_million_repeated_words_stay_in_proportion(spark):
    """Tables of zeros against a repetitive item: neither lists nor times grow with the product."""
    docs = spark.createDataFrame([(1, "0 " * 10**6)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "0 " * 100), (2, "0 1 " * 50)], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.share, len(r.tiles)) for r in decontamination.leaks(docs, benchmark).collect()] == [(1, 1, 1.0, 1)]


def test_licence_phrases_match_word_by_word(spark):
    rows = [
        (1, "Under the MIT license, not the GNU GENERAL public license."), (2, "cc by-sa; CC-BY"), (3, None), (4, "apache licenses"),
        (5, "Permission is hereby granted, free of charge, to any person obtaining a copy"), (6, "é" * 5000), (7, "mit mit license license"),
    ]
    got = {r.doc_id: r for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(p.start, p.label) for p in got[1].places] == [(2, "mit"), (6, "gpl")]
    assert got[1].labels == got[1].base_labels == "gpl,mit"
    assert [p.start for p in got[2].places] == [0, 3]
    assert (got[3].n_words, got[3].score, got[4].labels, got[6].n_words) == (0, 0.0, "", 1)
    assert (got[5].base_labels, got[5].labels) == ("", "mit") and 0.6 < got[5].score < 1
    assert [p.start for p in got[7].places] == [1]


def test_licence_notices_get_their_own_label_only(spark):
    notice = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation"
    rows = {
        notice.format("General"): "gpl", notice.format("Lesser General"): "lgpl", notice.format("Affero General") + ", either version 3": "agpl",
        "# The above copyright notice and this permission notice shall be\n# included in all copies or substantial portions of the Software.": "mit",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.": "isc",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0": "epl",
        "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.": "zlib",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
        "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
        "If you redistribute software, state the terms that you chose and keep the notice of whoever wrote it.": "",
    }
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licences.scan_licences(frame).collect()}
    assert got == dict(enumerate(rows.values()))


def test_licence_wording_that_two_share_follows_the_rest_of_the_text():
    shared, own = (0, 30, "gpl/agpl", 30, 1.0), (40, 70, "agpl", 30, 1.0)
    assert licences.notice_labels([shared], 100, set()) == {"gpl"}
    assert licences.notice_labels([shared, own], 100, set()) == {"agpl"}
    assert licences.notice_labels([shared, (0, 30, "mit", 20, 0.7)], 100, {"agpl"}) == set()


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randint(0, 90)), rng.choice(["a", "b", "b", "b", "é", None])) for i in range(600)]
    frame = spark.createDataFrame([*rows, (700, None, "empty")], "doc_id long, text string, source string")
    got = {r.doc_id: r for r in mixing.mix(frame).collect()}
    assert len(got) == 601
    total = sum(r.size for r in got.values())
    targets = {r.source: r.target for r in got.values()}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in got.values() if r.source == source]
        assert abs(sum(r.taken for r in own) - target) <= 1
        assert target <= 2 * own[0].source_size + 1e-6
    assert all(r.taken in (0, r.size, 2 * r.size) for r in got.values())
    again = {r.doc_id: r.taken for r in mixing.mix(frame.repartition(7)).collect()}
    assert again == {i: r.taken for i, r in got.items()}


def test_lengths_come_nearest_to_the_budget_from_either_side():
    def words(sizes, counts, budget):
        taken = mixing.fit_lengths(np.array(sizes), np.array(counts), budget)
        assert (taken <= counts).all()
        return int((taken * sizes).sum())

    assert words([5000], [1], 4900) == 5000
    assert words([5000], [1], 2500) == words([5000], [1], 2000) == 0
    assert words([30, 70], [2, 1], 95) == 100
    assert words([30, 70], [2, 1], 62) == 60


def test_archives_survive_a_round_trip(spark, tmp_path):
    html = ["<p>ä\r\n\r\nWARC/1.1</p>", "", None, "x" * 500_000, "<p>ä\r\n\r\nWARC/1.1</p>", "one"]
    pages = spark.createDataFrame([(i, f"http://a/{i}" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    whole = warc.write_archives(warc.with_revisits(pages.repartition(2)), f"{tmp_path}/whole")
    got = {r.page_id: r for r in warc.read_pages(warc.normalise(whole, f"{tmp_path}/records")).collect()}
    assert {i: r.record_type for i, r in got.items()} == {0: "revisit", 1: "revisit", 2: "response", 3: "response", 4: "response", 5: "response"}
    assert (got[0].refers_to, got[1].refers_to) == (4, 2)
    for i, h in enumerate(html):
        payload = (h or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), warc.payload_digest(payload))
        assert got[i].html == (h or "") or got[i].record_type == "revisit"


def test_fingerprints_follow_edit_distance():
    embedder = fingerprints.Embedder()
    text = prose(9, 900)
    near = text[:500] + "x" + text[500:3000] + text[3001:]
    many = embedder.fingerprints([text, near, prose(10, 900), "", text] + [prose(i, 20) for i in range(60)])
    assert (many[0] == many[4]).all() and not many[3].any()
    assert (embedder.fingerprints([text])[0] == many[0]).all()
    alike = fingerprints.likeness(many[[0, 0]], many[[1, 2]])
    assert alike[0] > 0.5 and alike[1] < 0.2


@pytest.mark.parametrize("block", [4096, 3])
def test_near_copies_are_found_wherever_they_stand(spark, block):
    long = [prose(20 + i, 700) for i in range(3)]
    rows = [(i, prose(100 + i, 60)) for i in range(40)]
    rows += [(100 + 7 * i, long[i % 3][: 300 * i] + "x" + long[i % 3][300 * i :]) for i in range(12)] + [(900, rows[5][1]), (901, None), (902, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    marks = dict(zip([i for i, _ in rows], fingerprints.Embedder().fingerprints([t or "" for _, t in rows]), strict=True))
    expected = {i: i for i in marks}
    for _ in range(5):
        expected = {a: min(expected[b] for b in marks if (marks[a] == marks[b]).mean() >= 0.8) for a in marks}
    prints = spark.createDataFrame([(i, x.tobytes().hex()) for i, x in marks.items()], "doc_id long, fingerprint string")
    got = {r.doc_id: r.class_id for r in fingerprints.with_classes(prints, fingerprints.near_copies(frame, block)).collect()}
    assert got == expected
    assert got[900] == 5 and got[902] == 901 and got[121] == 100


def test_edited_texts_use_the_next_document(docs):
    ordered = [(i, t or "") for i, t in sorted(texts())]
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs).collect()}
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert got[1].fingerprint == got[2].fingerprint and got[1].near_next == 1.0


def test_repeats_in_a_branching_graph_are_found_exactly(spark):
    """Few different words make nodes with many contexts, loops and texts that end on a path."""
    rng = np.random.default_rng(11)
    pool = [[f"w{x}" for x in rng.integers(0, 2 + i % 4, rng.integers(3, 60))] for i in range(12)]
    rows = [(i, " ".join(w for p in rng.integers(0, 12, rng.integers(0, 4)) for w in pool[p])) for i in range(120)]
    rows += [(120, "a " * 50), (121, "a " * 30), (122, "b a b a b a b a b"), (123, None), (124, rows[5][1]), (125, rows[5][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for window in (2, 5, 9):
        seen, expected = set(), set()
        for i, text in rows:
            words = (text or "").split()
            for at in range(len(words) - window + 1):
                key = tuple(words[at : at + window])
                if key in seen:
                    expected.add((i, at))
                seen.add(key)
        found = substrings.repeated_windows(docs, window=window, table_bits=20).collect()
        assert {(r.doc_id, r.start + i) for r in found for i in range(r.length)} == expected


def test_a_copied_passage_is_one_path(spark):
    passage = " ".join(f"p{i}" for i in range(200))
    rows = [(i, f"x{i} {passage} y{i}") for i in range(6)]
    found = substrings.paths(spark.createDataFrame(rows, "doc_id long, text string"), window=20, table_bits=24).collect()
    assert sorted((r.doc_id, r.start, r.length) for r in found if r.length > 1) == [(i, 1, 181) for i in range(6)]
