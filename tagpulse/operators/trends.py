"""How long askers wait, and when tags are used far more than usual."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000


def wait_curves(questions: DataFrame, days: Sequence[int]) -> DataFrame:
    """Per tag, the share of questions still open after each number of ``days``.

    ``questions`` has ``tags``, ``waited`` (microseconds to the first answer, or until now)
    and ``answered``. The share is a Kaplan-Meier estimate: an open question counts among those
    waiting for as long as it has been open. It is null where no question has waited that
    long and some were still open. Times are added up per day first and then within each day,
    so that the questions of a popular tag are spread over many tasks.
    """
    times = (
        questions.select(F.explode(F.array_distinct("tags")).alias("tag"), "waited", "answered")
        .groupBy("tag", F.floor(F.col("waited") / DAY).alias("_day"), "waited")
        .agg(F.count("*").alias("all"), F.count_if("answered").alias("answered"))
    )
    per_day = times.groupBy("tag", "_day").agg(F.sum("all").alias("_all"))
    later = Window.partitionBy("tag").orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.withColumn("_later", F.coalesce(F.sum("_all").over(later), F.lit(0))).drop("_all")
    within = Window.partitionBy("tag", "_day").orderBy(F.col("waited").desc())
    waiting = F.sum("all").over(within) + F.col("_later")
    times = times.join(per_day, ["tag", "_day"]).withColumn("_left", 1 - F.col("answered") / waiting)
    sums = []
    for n in days:
        due = F.col("waited") <= n * DAY
        log_share = F.sum(F.when(due & (F.col("_left") > 0), F.log("_left")).otherwise(0.0))
        none_left = F.coalesce(F.max(due & (F.col("_left") <= 0)), F.lit(False))
        share = F.when(none_left, 0.0).when(F.max("waited") >= n * DAY, F.exp(log_share))
        answered = F.sum(F.when(due, F.col("answered")).otherwise(0))
        sums.append(F.struct(F.lit(n).cast("int").alias("days"), F.sum("all").alias("questions"), answered.alias("answered"), share.alias("open_share")))
    return times.groupBy("tag").agg(F.array(*sums).alias("_points")).select("tag", F.inline("_points"))


def _costs(uses: np.ndarray, questions: np.ndarray, share: float) -> np.ndarray:
    """What each month costs if every question has the tag with probability ``share``."""
    return -(uses * math.log(share) + (questions - uses) * math.log1p(-share))


def cheapest_states(normal: np.ndarray, raised: np.ndarray, entry: float) -> np.ndarray:
    """Whether each month is raised, at least total cost and then with fewest raised months.

    Entering the raised state costs ``entry``, also in the first month; leaving it is free.
    """
    ends, came_from = [(0.0, 0), (math.inf, 0)], []
    for low, high in zip(normal.tolist(), raised.tolist(), strict=True):
        entered, stayed = (ends[0][0] + entry, ends[0][1]), ends[1]
        came_from.append((int(ends[1] < ends[0]), int(stayed < entered)))
        before, inside = min(ends), min(entered, stayed)
        ends = [(before[0] + low, before[1]), (inside[0] + high, inside[1] + 1)]
    states, state = np.zeros(len(normal), dtype=bool), int(ends[1] < ends[0])
    for month in range(len(normal) - 1, -1, -1):
        states[month] = state
        state = came_from[month][state]
    return states


def tag_bursts(questions: DataFrame, raised: float = 3.0, entry: float = 1.0) -> DataFrame:
    """Runs of months in which a tag was used ``raised`` times as much as over all time.

    ``questions`` has ``month`` (a date) and ``tags``. Every month of a tag is normal or raised,
    whichever explains its share of questions at least cost over all months; to enter the
    raised state costs ``entry * ln(months)``. ``weight`` is what the run's months would cost
    more if they were normal. Questions are counted by tag and month first, so that a tag's
    states are found from one number for each month.
    """
    # One row for each month since the first question.
    known = {r["month"]: r["d"] for r in questions.groupBy("month").agg(F.count("*").alias("d")).collect()}
    months = pd.date_range(min(known), max(known), freq="MS").date.tolist() if known else []
    asked = np.array([known.get(m, 0) for m in months], dtype=np.int64)

    def bursts(counts: pd.DataFrame) -> pd.DataFrame:
        uses = counts.set_index("month")["r"].reindex(months, fill_value=0).to_numpy()
        share, found = uses.sum() / asked.sum(), []
        if raised * uses.sum() < asked.sum():
            normal, high = _costs(uses, asked, share), _costs(uses, asked, raised * share)
            edges = np.flatnonzero(np.diff(np.r_[False, cheapest_states(normal, high, entry * math.log(len(months))), False]))
            for start, end in edges.reshape(-1, 2):
                weight = (normal[start:end] - high[start:end]).sum()
                found.append((counts["tag"].iloc[0], months[start], months[end - 1], uses[start:end].sum(), weight))
        return pd.DataFrame(found, columns=["tag", "first_month", "last_month", "questions", "weight"])

    counts = questions.select("month", F.explode(F.array_distinct("tags")).alias("tag")).groupBy("tag", "month").agg(F.count("*").alias("r"))
    return counts.groupBy("tag").applyInPandas(bursts, "tag string, first_month date, last_month date, questions long, weight double")
