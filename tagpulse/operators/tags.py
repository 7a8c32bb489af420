"""Tag counting: per tag, per batch, per month, per pair and per case variant."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.operators.posts import questions


def question_tag_rows(posts: DataFrame) -> DataFrame:
    """One row per tag token on a question line: ``id`` (may be null), ``pos`` (0-based), ``tag``.

    Repeats inside a question and repeated lines all count; empty tags give no rows.
    Extra columns of ``posts`` other than the post columns are carried along.
    """
    carried = [c for c in posts.columns if c not in ("id", "tags", "post_type", "parent_id", "score", "owner_id")]
    return (
        questions(posts)
        .where(F.col("tags").isNotNull())
        .select("id", *carried, F.posexplode("tags").alias("pos", "tag"))
        .select("id", "pos", "tag", *carried)
    )


def count_tags(tag_rows: DataFrame, *keys: str) -> DataFrame:
    """Number of rows per ``keys`` and ``tag`` (map-side combined before the shuffle)."""
    return tag_rows.groupBy(*keys, "tag").agg(F.count(F.lit(1)).alias("count"))


def ranked_top(df: DataFrame, k: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order``, numbered from 1 in ``rank_name``.

    The limit runs as a per-partition top-k followed by a merge of at most ``k`` rows
    per partition, so no step sees more than that.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_tags(tag_counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most used tags: ``rank``, ``tag``, ``count``; ties by tag."""
    ranked = ranked_top(tag_counts, k, [F.col("count").desc(), F.col("tag").asc()])
    return ranked.select("rank", "tag", "count")


def tag_case_variants(tag_counts: DataFrame) -> DataFrame:
    """Tags that differ only in letter case: ``tag``, ``tag_lower``, ``count``.

    Groups hold one row per distinct spelling, so they stay small even for hot tags.
    """
    lowered = tag_counts.withColumn("tag_lower", F.lower("tag"))
    spellings = lowered.groupBy("tag_lower").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2")
    return lowered.join(spellings.select("tag_lower"), "tag_lower").select("tag", "tag_lower", "count")


def distinct_tag_pairs(tags: Column) -> Column:
    """Every unordered pair of two different tags of an array, ``tag_a`` < ``tag_b``."""
    s = F.array_sort(F.array_distinct(tags))
    n = F.size(s)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
            lambda i: F.transform(
                F.slice(s, i + 1, F.greatest(n - i, F.lit(0))),
                lambda b: F.struct(F.element_at(s, i).alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )


def tag_pair_counts(posts: DataFrame) -> DataFrame:
    """Question lines carrying both tags of a pair: ``tag_a``, ``tag_b``, ``questions``.

    Pairs come from each line's own distinct tags, so the work per line is bounded by
    its tag count, never by the size of any group of lines.
    """
    return (
        questions(posts)
        .where(F.size("tags") >= 2)
        .select(F.inline(distinct_tag_pairs(F.col("tags"))))
        .groupBy("tag_a", "tag_b")
        .agg(F.count(F.lit(1)).alias("questions"))
    )


def tag_question_counts(posts: DataFrame) -> DataFrame:
    """Question lines carrying each tag at least once: ``tag``, ``questions``."""
    return (
        questions(posts)
        .where(F.col("tags").isNotNull())
        .select(F.explode(F.array_distinct("tags")).alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("questions"))
    )


def synonym_candidates(pairs: DataFrame, per_tag: DataFrame, min_support: int = 5, min_overlap: float = 0.9) -> DataFrame:
    """Tag pairs that almost always appear together: candidates for merging.

    ``overlap`` is the share of the rarer tag's questions that carry both tags; pairs
    need ``min_support`` shared questions and an overlap of at least ``min_overlap``.
    """
    a = per_tag.select(F.col("tag").alias("tag_a"), F.col("questions").alias("questions_a"))
    b = per_tag.select(F.col("tag").alias("tag_b"), F.col("questions").alias("questions_b"))
    scored = (
        pairs.where(F.col("questions") >= min_support)
        .join(a, "tag_a")
        .join(b, "tag_b")
        .withColumn("overlap", F.col("questions") / F.least("questions_a", "questions_b"))
    )
    return scored.where(F.col("overlap") >= min_overlap).select(
        "tag_a", "tag_b", F.col("questions").alias("together"), "questions_a", "questions_b", "overlap"
    )


def utc_month(created: str) -> Column:
    """The first day of a timestamp's month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(created) / 86_400_000_000).cast("int")), "month")


def monthly_tag_counts(dated_tag_rows: DataFrame) -> DataFrame:
    """Tag uses per calendar month: ``month`` (first day), ``tag``, ``count``.

    ``dated_tag_rows`` holds ``created`` (timestamp) and ``tag``; undated rows are left out.
    Months are those of UTC, whatever the session's time zone.
    """
    return (
        dated_tag_rows.where(F.col("created").isNotNull())
        .withColumn("month", utc_month("created"))
        .groupBy("month", "tag")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def tag_month_growth(monthly: DataFrame) -> DataFrame:
    """Change against the calendar month before: ``tag, month, count, prev_count, change``.

    A join on the previous month, not a lag, so a gap month counts as zero.
    """
    prev = monthly.select(
        "tag",
        F.add_months("month", 1).alias("month"),
        F.col("count").alias("prev_count"),
    )
    return (
        monthly.join(prev, ["tag", "month"], "left")
        .select(
            "tag",
            "month",
            "count",
            F.coalesce("prev_count", F.lit(0)).cast("bigint").alias("prev_count"),
        )
        .withColumn("change", F.col("count") - F.col("prev_count"))
    )


def tag_first_seen(dated_tag_rows: DataFrame) -> DataFrame:
    """Earliest and latest question time per tag: ``tag``, ``first_seen``, ``last_seen``."""
    return (
        dated_tag_rows.where(F.col("created").isNotNull())
        .groupBy("tag")
        .agg(F.min("created").alias("first_seen"), F.max("created").alias("last_seen"))
    )


def time_bucket(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long interval holding ``ts``, aligned to Unix time 0."""
    width = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / width) * width)


def tag_set_rules(questions: DataFrame, min_questions: int = 5, k: int = 3) -> DataFrame:
    """``tag_set, rank, tag, questions, share``: the tags that most often complete a set of tags.

    ``questions`` has ``tags``. A tag can complete a set, of any size, when at least
    ``min_questions`` questions carry all of them; ``share`` is their part of the questions with
    the set. Repeats within a question do not count, and ties go to the first tag. Sets are found
    by pattern growth, which spreads the questions by tag and never lists sets that are too rare.
    """
    baskets = questions.where(F.size("tags") > 0).select(F.array_distinct("tags").alias("items")).persist()
    n = baskets.count()
    if n < min_questions:
        baskets.unpersist()
        return baskets.sparkSession.createDataFrame([], "tag_set string, rank long, tag string, questions long, share double")
    # Half a question below the minimum, so that rounding the share of n never excludes the minimum itself.
    model = FPGrowth(itemsCol="items", minSupport=(min_questions - 0.5) / n, minConfidence=1.0).fit(baskets)
    baskets.unpersist()
    frequent = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("questions"))
    parts = frequent.where(F.size("items") > 1).select("questions", "items", F.explode("items").alias("tag"))
    rules = parts.select(F.array_join(F.array_remove("items", F.col("tag")), " ").alias("tag_set"), "tag", "questions")
    order = Window.partitionBy("tag_set").orderBy(F.col("questions").desc(), "tag")
    best = rules.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= k)
    whole = frequent.select(F.array_join("items", " ").alias("tag_set"), F.col("questions").alias("_with_set"))
    return best.join(whole, "tag_set").select("tag_set", "rank", "tag", "questions", (F.col("questions") / F.col("_with_set")).alias("share"))
