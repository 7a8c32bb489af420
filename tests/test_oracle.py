"""Spark queries against independent DuckDB statements over the same tables."""

import collections
import math
import os

import duckdb
import pytest

from tagpulse.plans import reports, sql, streams, views

TABLES = ("post_lines", "post_log", "question_lookup", "tag_count_store", "user_top_tag_store")


def _spark_query(name):
    for module in (views, reports, streams):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def _norm(value):
    if isinstance(value, float):
        return round(value, 9) if math.isfinite(value) else value
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def _duck(folder, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql.statement(name))
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("name", sql.names())
@pytest.mark.parametrize("sub", ["odd", "sf0.01"])
def test_query_matches_duckdb(spark, data_root, name, sub):
    folder = os.path.join(data_root, sub)
    columns, expected = _duck(folder, name)
    df = _spark_query(name)(spark, folder)
    assert df.columns == columns
    got = collections.Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = collections.Counter(tuple(_norm(v) for v in r) for r in expected)
    assert got == want, (len(got), len(want), list((got - want).items())[:3], list((want - got).items())[:3])
