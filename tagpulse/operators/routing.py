"""Finding people for questions: by their best tags, and as a panel that covers all tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.session import checkpoint_root

SUGGESTIONS = 3
#: Candidates that the driver looks at in one round of :func:`cover_tags`.
PANEL_CANDIDATES = 256


def best_users_by_tag(top_tags: DataFrame, users: int = SUGGESTIONS + 1) -> DataFrame:
    """``(tag, owner_id, mean_score)``: the users with the best stored mean score in each tag.

    ``top_tags`` has ``owner_id`` and ``tags``, as stored. Elements with a missing field or a
    count below 1 are ignored. One user more than is suggested is enough for any question:
    whoever ranks before a suggested user in a tag ranks before them overall, or is the asker.
    """
    elements = top_tags.where("owner_id is not null").select("owner_id", F.inline("tags"))
    elements = elements.where("tag is not null and total_score is not null and count >= 1")
    means = elements.groupBy("tag", "owner_id").agg(F.max(F.col("total_score") / F.col("count")).alias("mean_score"))
    order = Window.partitionBy("tag").orderBy(F.col("mean_score").desc(), "owner_id")
    return means.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= users).drop("_place")


def suggest_users(questions: DataFrame, best: DataFrame, suggestions: int = SUGGESTIONS) -> DataFrame:
    """``(id, rank, owner_id, tag, mean_score)``: who should see each of ``questions(id, tags, asker)``.

    ``best`` comes from :func:`best_users_by_tag`. Users rank by their best mean score in any of
    the question's tags (the first tag, if several are as good), ties by id. The asker is
    never suggested, and questions without a candidate have no row.
    """
    wanted = questions.select("id", "asker", F.explode(F.array_distinct("tags")).alias("tag"))
    found = wanted.join(best, "tag").where("asker is null or owner_id <> asker")
    found = found.groupBy("id", "owner_id").agg(F.min(F.struct((-F.col("mean_score")).alias("_low"), "tag")).alias("_best"))
    order = Window.partitionBy("id").orderBy("_best._low", "owner_id")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= suggestions)
    return ranked.select("id", "rank", "owner_id", "_best.tag", (0 - F.col("_best._low")).alias("mean_score"))


def cover_tags(stats: DataFrame, tolerance: float = 0.9) -> DataFrame:
    """``(rank, owner_id, new_tags, covered_tags)``: few users who together answered in every tag.

    ``stats`` has ``owner_id`` and ``tag``. Members are chosen greedily. Each adds at least
    ``tolerance`` times as many tags as any other user could have added in their place.

    A round counts the uncovered tags of all users and sends the driver those with the most,
    up to a fixed number. What a user adds can only shrink, so the largest count of the round
    bounds everyone's, and members can be chosen from the candidates until none comes close to it.
    """
    spark = stats.sparkSession
    checkpoint_root(spark)
    left, panel, covered = stats.select("owner_id", "tag").distinct().checkpoint(), [], 0
    while True:
        gains = left.groupBy("owner_id").agg(F.count("*").alias("gain"))
        first = gains.orderBy(F.col("gain").desc(), "owner_id").limit(PANEL_CANDIDATES)
        sets = {r["owner_id"]: set(r["tags"]) for r in left.join(F.broadcast(first), "owner_id").groupBy("owner_id").agg(F.collect_set("tag").alias("tags")).collect()}
        if not sets:
            break
        most, done = max(map(len, sets.values())), set()
        while True:
            owner = min(sets, key=lambda o: (-len(sets[o] - done), o))
            new = sets[owner] - done
            if not new or len(new) < tolerance * most:
                break
            done |= new
            covered += len(new)
            panel.append((len(panel) + 1, owner, len(new), covered))
        taken = spark.createDataFrame([(t,) for t in done], "tag string")
        left = left.join(taken, "tag", "left_anti").checkpoint()
    return spark.createDataFrame(panel, "rank long, owner_id long, new_tags long, covered_tags long")
