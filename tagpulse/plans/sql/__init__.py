"""DuckDB SQL that states what several queries return, for checking them.

``parse_lines.sql`` parses post lines with DuckDB's own regular expressions and list
functions; each ``<query>.sql`` file computes one query from the parsed tables
``posts_all`` (master lines), ``log_all`` (log records) and the stored tables. The
statements run over the data folder's tables registered as views under their names.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))
ATTRIBUTES = {
    "id": "r_id",
    "type": "r_type",
    "parent": "r_parent",
    "score": "r_score",
    "owner": "r_owner",
    "tags": "r_tags",
    "created": "r_created",
    "lad": "r_lad",
}


def _read(name: str) -> str:
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as f:
        return "\n".join(line for line in f.read().splitlines() if not line.startswith("--"))


def _parse(name: str, source: str) -> str:
    decode = _read("decode_entities")
    text = _read("parse_lines")
    for key, column in ATTRIBUTES.items():
        text = text.replace("{decode_" + key + "}", decode.replace("{x}", column))
    return text.replace("{name}", name).replace("{source}", source)


def names() -> list[str]:
    """Queries with a statement in this folder."""
    skip = {"parse_lines", "decode_entities"}
    return sorted(f[:-4] for f in os.listdir(HERE) if f.endswith(".sql") and f[:-4] not in skip)


def statement(query: str) -> str:
    """The complete DuckDB statement for ``query``."""
    body = _read(query).strip()
    ctes = _parse("posts_all", "post_lines") + ",\n" + _parse("log_all", "post_log")
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
