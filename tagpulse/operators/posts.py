"""From raw lines to typed posts, questions and answers.

Every job starts here. A line is parsed once: the parse runs inside a generator
(``inline(array(struct(...)))``) so the optimizer cannot copy the regular expressions
into later filters, and everything downstream reads the generated columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.text import parse_long_sql, tokenize_tags_sql
from tagpulse.functions.xml import (
    attribute_names_sql,
    attribute_values_sql,
    decode_entities_sql,
    has_element_shape_sql,
    is_element_line,
    quoted_attribute_sql,
    references_ok_sql,
    unique_names_sql,
    unquote_attribute_sql,
    without_content_sql,
)

QUESTION = "1"
ANSWER = "2"

# The post columns, in the order every job returns them.
POST_COLUMNS = ("id", "post_type", "parent_id", "score", "owner_id", "tags")

# What a parsed line can give besides plain attributes: the attribute each column reads,
# and how its decoded text becomes the column.
_PARSED = {
    "id": ("Id", parse_long_sql),
    "post_type": ("PostTypeId", str),
    "parent_id": ("ParentId", parse_long_sql),
    "score": ("Score", parse_long_sql),
    "owner_id": ("OwnerUserId", parse_long_sql),
    "tags": ("Tags", tokenize_tags_sql),
    "owner_raw": ("OwnerUserId", str),
}


def parse_lines(
    lines: DataFrame,
    attributes: Sequence[str] = (),
    keep: Sequence[str] = ("batch_id",),
    keep_value: bool = False,
    columns: Sequence[str] = tuple(_PARSED),
    known_posts: bool = False,
) -> DataFrame:
    """Parse every line; non-posts stay as rows with ``is_post`` false.

    Returns ``keep`` columns, ``value`` when ``keep_value``, ``is_post``, the six post
    columns, ``owner_raw`` (the decoded ``OwnerUserId``, null when absent) and one string
    column per name in ``attributes``, holding that attribute's decoded value or null.
    ``columns`` names the post columns to return, where not all are needed. With
    ``known_posts`` every line must have passed the check before, and it is not repeated.

    The work is staged so that each regular expression runs once per line: the
    well-formedness check, then the attribute arrays, then the raw values, then their
    decoding. Each stage reads the previous one's columns, which the optimizer keeps
    as separate projections rather than inlining expensive expressions twice.
    """
    wanted = list(dict.fromkeys([*[_PARSED[c][0] for c in columns], *attributes]))
    slots = {name: f"_a{i}" for i, name in enumerate(wanted)}
    passthrough = [F.col(c) for c in keep] + ([F.col("value")] if keep_value else [])
    carry = [*passthrough, F.col("_line")]
    v = "`_line`"
    staged = lines.select(*passthrough, F.expr(without_content_sql("`value`")).alias("_line"))
    staged = staged.select(
        *carry,
        F.expr("true" if known_posts else has_element_shape_sql(v)).alias("_shape"),
        F.expr("true" if known_posts else references_ok_sql(v)).alias("_refs_ok"),
        F.expr(attribute_names_sql(v)).alias("_names"),
    )
    unique = "true" if known_posts else unique_names_sql("_names")
    staged = staged.select(*carry, F.expr(f"_shape AND _refs_ok AND {unique}").alias("_ok"), "_names")
    staged = staged.select(
        *carry,
        "_ok",
        F.expr("CASE WHEN _ok THEN _names END").alias("_names"),
        F.expr(f"CASE WHEN _ok THEN {attribute_values_sql(v)} END").alias("_values"),
    )
    staged = staged.select(
        *carry,
        "_ok",
        *[F.expr(quoted_attribute_sql("_names", "_values", n)).alias(s) for n, s in slots.items()],
    )
    staged = staged.select(*carry, "_ok", *[F.expr(unquote_attribute_sql(s)).alias(s) for s in slots.values()])
    for step in decode_entities_sql("__t__"):
        staged = staged.select(
            *carry, "_ok", *[F.expr(step.replace("__t__", f"`{s}`")).alias(s) for s in slots.values()]
        )

    fields = [
        F.col("_ok").alias("is_post"),
        *[F.expr(convert(f"`{slots[name]}`")).alias(c) for c, (name, convert) in _PARSED.items() if c in columns],
        *[F.col(slots[a]).alias(a) for a in attributes],
    ]
    # The generator is a barrier: filters on its output are not pushed into the stages.
    return staged.select(*passthrough, F.inline(F.array(F.struct(*fields))))


def parse_posts(lines: DataFrame) -> DataFrame:
    """Typed posts: one row per post line, repeats kept, bad lines skipped.

    Columns: id, post_type, parent_id, score, owner_id, tags, batch_id.
    """
    return (
        parse_lines(lines)
        .where("is_post")
        .select(*POST_COLUMNS, "batch_id")
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not posts (declarations, root tags, blank, truncated or junk-trailed).

    ``value`` and ``batch_id`` are copied unchanged; repeated lines give repeated rows.
    Only the well-formedness check runs, not the attribute decoding.
    """
    return not_elements(lines).select("value", "batch_id")


def not_elements(lines: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose ``value`` is not exactly one well-formed XML element."""
    bare = F.struct(F.expr(without_content_sql("`value`")).alias("_line"))
    return lines.select("*", F.inline(F.array(bare))).where(~is_element_line("_line")).drop("_line")


def questions(posts: DataFrame) -> DataFrame:
    """Question posts: ``post_type`` exactly ``'1'``."""
    return posts.where(F.col("post_type") == QUESTION)


def answers(posts: DataFrame) -> DataFrame:
    """Answer posts: ``post_type`` exactly ``'2'``."""
    return posts.where(F.col("post_type") == ANSWER)


def question_lookup(posts: DataFrame) -> DataFrame:
    """``(id, tags)`` of every question line with an id and a ``Tags`` attribute.

    Repeated lines give repeated rows; tags may be empty.
    """
    return (
        questions(posts)
        .where(F.col("id").isNotNull() & F.col("tags").isNotNull())
        .select("id", "tags")
    )


def is_valid_answer() -> Column:
    """An answer the top-tags job counts.

    Parent and score must be integers; the owner must be an integer other than -1
    (owner 0 is a real user). Missing, empty and non-integer owners drop the answer.
    """
    return (
        (F.col("post_type") == ANSWER)
        & F.col("parent_id").isNotNull()
        & F.col("score").isNotNull()
        & F.col("owner_id").isNotNull()
        & (F.col("owner_id") != -1)
    )


def valid_answers(posts: DataFrame) -> DataFrame:
    """``(parent_id, score, owner_id)`` of the answers the top-tags job counts."""
    return posts.where(is_valid_answer()).select("parent_id", "score", "owner_id")


def rejected_posts(parsed: DataFrame) -> DataFrame:
    """Well-formed questions and answers that lack a field their projection needs.

    ``parsed`` comes from :func:`parse_lines` with ``keep_value=True``. The reason is the
    first failing check: questions ``question_id`` then ``question_tags``; answers
    ``answer_parent``, ``answer_score`` then ``answer_owner`` (an owner that is present,
    non-empty and not an integer).
    """
    pt = F.col("post_type")
    reason = (
        F.when((pt == QUESTION) & F.col("id").isNull(), F.lit("question_id"))
        .when((pt == QUESTION) & F.col("tags").isNull(), F.lit("question_tags"))
        .when((pt == ANSWER) & F.col("parent_id").isNull(), F.lit("answer_parent"))
        .when((pt == ANSWER) & F.col("score").isNull(), F.lit("answer_score"))
        .when(
            (pt == ANSWER)
            & F.col("owner_raw").isNotNull()
            & (F.col("owner_raw") != "")
            & F.col("owner_id").isNull(),
            F.lit("answer_owner"),
        )
    )
    return (
        parsed.where("is_post")
        .select("value", "batch_id", "post_type", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
