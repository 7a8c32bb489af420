"""Take users out of raw post lines and leave everything else as it is."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.text import parse_long_sql
from tagpulse.functions.xml import ATTRIBUTE_TEXT, OPENING, decode_entities_sql, is_element_line, sql_str, unquote_attribute_sql, without_content_sql

# The attribute's name in any letter case, with what follows it up to the next quote.
_MENTION = "(?i)OwnerUserId(?=[ \\t\\r\\n]*=[ \\t\\r\\n]*[\"']([^\"']*))"
# The same with an integer in quotes right after the equals sign, as broken lines are searched for it.
_PLAIN_MENTION = "(?i)OwnerUserId=(?=([\"'])(-?[0-9]+)\\1)"
_OWNER = "(?i)\\A[ \\t\\r\\n]+OwnerUserId[ \\t\\r\\n]*="
_QUOTED = "\\A[^=]*=[ \\t\\r\\n]*((?s:.*))\\z"


def names_user(users: Collection[int]) -> Column:
    """Whether a line may name one of ``users`` as an owner. True for every line that does."""
    ids = ", ".join(f"{int(u)}L" for u in users)
    mentions = f"regexp_extract_all(value, {sql_str(_MENTION)}, 1)"
    return F.expr(f"coalesce(exists({mentions}, m -> instr(m, '&') > 0 OR coalesce({parse_long_sql('m')} IN ({ids}), false)), false)")


def _without_owner_sql(users: Collection[int]) -> str:
    """The element line ``value`` without the owner attributes that read as one of ``users``."""
    ids = ", ".join(f"{int(u)}L" for u in users)
    quoted = f"regexp_extract(a, {sql_str(_QUOTED)}, 1)"
    texts = f"array({unquote_attribute_sql(quoted)})"
    for step in decode_entities_sql("__t__"):
        texts = f"transform({texts}, t -> {step.replace('__t__', 't')})"
    named = f"(a RLIKE {sql_str(_OWNER)} AND exists({texts}, t -> coalesce({parse_long_sql('t')} IN ({ids}), false)))"
    start, attributes = (f"regexp_extract(value, {sql_str(OPENING)}, {group})" for group in (1, 2))
    kept = f"filter(regexp_extract_all({attributes}, {sql_str(ATTRIBUTE_TEXT)}, 0), a -> NOT {named})"
    return f"concat({start}, array_join({kept}, ''), substring(value, length({start}) + length({attributes}) + 1))"


def without_users(lines: DataFrame, users: Collection[int]) -> DataFrame:
    """``lines`` (``value`` and any other columns) without ``users`` as owners.

    In posts, each owner attribute of the outer element that reads as a listed id is cut out
    with the white space before it; the post itself stays. Lines that are no posts are dropped
    if they name a listed id as an owner. Nothing else changes, and a second run changes nothing.
    """
    columns = [c for c in lines.columns if c != "value"]
    plain = ", ".join(f"'{int(u)}'" for u in users)
    staged = lines.select("*", names_user(users).alias("_named"))
    bare = f"CASE WHEN _named THEN {without_content_sql('value')} END"
    staged = staged.select("*", F.inline(F.array(F.struct(F.expr(bare).alias("_line")))))
    staged = staged.select("*", F.coalesce(is_element_line("_line"), F.lit(False)).alias("_is_post"))
    mentioned = F.expr(f"arrays_overlap(regexp_extract_all(value, {sql_str(_PLAIN_MENTION)}, 2), array({plain}))")
    staged = staged.where(~(F.col("_named") & ~F.col("_is_post") & F.coalesce(mentioned, F.lit(False))))
    value = F.expr(f"CASE WHEN _is_post THEN {_without_owner_sql(users)} ELSE value END")
    return staged.select(value.alias("value"), *columns)
