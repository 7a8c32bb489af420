"""Scalar column functions for tags, words, numbers, owners and post times.

Each function has a ``*_sql`` form that builds Spark SQL text from an expression and a
column form that wraps it with one ``expr`` call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagpulse.functions.xml import sql_str

# Characters that separate tags: the angle brackets plus every white-space character
# Python's str.split() splits on (tab, LF, VT, FF, CR, U+001C..U+001F, U+0085 and the
# Unicode space, line and paragraph separators, category Z).
TAG_TOKEN = "[^<>\\t\\n\\u000B\\f\\r\\u001C-\\u001F\\u0085\\p{Z}]+"

# Words of a text: maximal runs of non-white-space characters, same white-space set.
WORD_TOKEN = "[^\\t\\n\\u000B\\f\\r\\u001C-\\u001F\\u0085\\p{Z}]+"

# An integer as posts write it: an optional sign followed by ASCII decimal digits.
INTEGER = "\\A[+-]?[0-9]+\\z"

# Post times: yyyy-MM-ddTHH:mm:ss.SSS, read as UTC.
POST_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"
POST_TIME = "\\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}\\z"


def _col(name: str) -> str:
    return f"`{name}`"


def tokenize_tags_sql(raw: str) -> str:
    """Tags of a decoded ``Tags`` value; case, order and repeats kept; null stays null."""
    return f"regexp_extract_all({raw}, {sql_str(TAG_TOKEN)}, 0)"


def words_sql(text: str) -> str:
    """Non-empty runs of non-white-space characters."""
    return f"regexp_extract_all({text}, {sql_str(WORD_TOKEN)}, 0)"


def parse_long_sql(raw: str) -> str:
    """A 64-bit integer when ``raw`` is an optional sign and digits, else null."""
    return f"CASE WHEN {raw} RLIKE {sql_str(INTEGER)} THEN try_cast({raw} AS BIGINT) END"


def owner_kind_sql(raw: str) -> str:
    """``missing``, ``empty``, ``invalid`` (not a sign and digits), ``minus_one``, ``zero``
    or ``user`` (any other integer, including one too long for 64 bits)."""
    n = parse_long_sql(raw)
    return (
        f"CASE WHEN {raw} IS NULL THEN 'missing' WHEN {raw} = '' THEN 'empty' "
        f"WHEN NOT {raw} RLIKE {sql_str(INTEGER)} THEN 'invalid' WHEN {n} = -1 THEN 'minus_one' "
        f"WHEN {n} = 0 THEN 'zero' ELSE 'user' END"
    )


def post_time_sql(raw: str) -> str:
    """``CreationDate``-style text as a UTC timestamp, else null."""
    return (
        f"CASE WHEN {raw} RLIKE {sql_str(POST_TIME)} "
        f"THEN try_to_timestamp(concat({raw}, 'Z'), {sql_str(POST_TIME_FORMAT)}) END"
    )


def tokenize_tags(raw: str) -> Column:
    return F.expr(tokenize_tags_sql(_col(raw)))


def words(text: str) -> Column:
    return F.expr(words_sql(_col(text)))


def parse_long(raw: str) -> Column:
    return F.expr(parse_long_sql(_col(raw)))


def owner_kind(raw: str) -> Column:
    return F.expr(owner_kind_sql(_col(raw)))


def post_time(raw: str) -> Column:
    return F.expr(post_time_sql(_col(raw)))
