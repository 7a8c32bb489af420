"""Brute-force references, in plain Python, for checking the Spark jobs on small tables.

Lines are parsed one at a time with ``xml.etree.ElementTree`` and everything else is
dictionaries and loops, so these functions share no code with the library.
"""

from __future__ import annotations

import collections
import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq

INTEGER = re.compile(r"[+-]?[0-9]+")
SEPARATORS = re.compile(r"[<>]")


def read(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def to_int(text):
    if text is None or not INTEGER.fullmatch(text):
        return None
    n = int(text)
    return n if -(2**63) <= n < 2**63 else None


def split_tags(text):
    if text is None:
        return None
    return SEPARATORS.sub(" ", text).split()


def parse(value: str):
    """A dict of post fields, or None when the line is not a post."""
    try:
        e = ET.fromstring(value)
    except ET.ParseError:
        return None
    return {
        "id": to_int(e.get("Id")),
        "post_type": e.get("PostTypeId"),
        "parent_id": to_int(e.get("ParentId")),
        "score": to_int(e.get("Score")),
        "owner_raw": e.get("OwnerUserId"),
        "owner_id": to_int(e.get("OwnerUserId")),
        "tags": split_tags(e.get("Tags")),
        "attrs": dict(e.attrib),
    }


def posts(folder: str):
    out = []
    for row in read(folder, "post_lines"):
        p = parse(row["value"])
        if p is not None:
            p["batch_id"] = row["batch_id"]
            p["value"] = row["value"]
            out.append(p)
    return out


def lookup(ps):
    return [(p["id"], p["tags"]) for p in ps if p["post_type"] == "1" and p["id"] is not None and p["tags"] is not None]


def valid_answers(ps):
    return [
        (p["parent_id"], p["score"], p["owner_id"])
        for p in ps
        if p["post_type"] == "2"
        and p["parent_id"] is not None
        and p["score"] is not None
        and p["owner_id"] is not None
        and p["owner_id"] != -1
    ]


def tag_counts(ps):
    c = collections.Counter()
    for p in ps:
        if p["post_type"] == "1" and p["tags"] is not None:
            c.update(p["tags"])
    return dict(c)


def answer_tag_rows(ps):
    by_id = collections.defaultdict(list)
    for qid, tags in lookup(ps):
        by_id[qid].append(tags)
    rows = []
    for parent, score, owner in valid_answers(ps):
        for tags in by_id.get(parent, []):
            rows += [(owner, score, t) for t in tags]
    return rows


def user_tag_stats(rows):
    stats = collections.defaultdict(lambda: [0, 0])
    for owner, score, tag in rows:
        stats[(owner, tag)][0] += score
        stats[(owner, tag)][1] += 1
    return {k: tuple(v) for k, v in stats.items()}


def top_tags(stats, k=3):
    per_owner = collections.defaultdict(list)
    for (owner, tag), (total, count) in stats.items():
        per_owner[owner].append((tag, total, count))
    out = {}
    for owner, items in per_owner.items():
        # Python compares str by code point, the order the tie-break asks for.
        items.sort(key=lambda x: (-(x[1] / x[2]), x[0]))
        out[owner] = items[:k]
    return out
