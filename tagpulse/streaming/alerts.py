"""Alerts for streamed questions that nobody answered in time.

Spark's state holds, for every question id, its earliest record and its earliest answer. The
questions that are not due yet are one small table, written anew by each micro-batch; as the
log's time moves on, those that fall due raise an alert. Only record times decide, so a record
that arrives late can still withdraw an alert or correct it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.operators import posts
from tagpulse.operators.posts import parse_lines
from tagpulse.sources.snapshots import ViewStore
from tagpulse.streaming.runner import start

QUESTION_SCHEMA = "id BIGINT, asked_at TIMESTAMP, overdue_at TIMESTAMP, tags ARRAY<STRING>"
ALERT_SCHEMA = f"{QUESTION_SCHEMA}, raised BOOLEAN"
WAITING, ALERTS = "waiting_questions", "question_alerts"
ALERT_INTERVAL = "1 minute"


def question_facts(log_stream: DataFrame) -> DataFrame:
    """Streaming state by question id: ``first`` record and time of the first answer, ``answered``.

    The row without an id has the latest time in the log, ``seen``, to which every record
    counts, post or not.
    """
    records = parse_lines(log_stream, keep=("partition", "offset", "ts"))
    first = "struct(ts, partition, offset, post_type, tags)"
    is_answer = f"is_post AND post_type = '{posts.ANSWER}'"

    def fact(number: str, when_first: str = "false", when_answered: str = "false") -> str:
        return (
            f"named_struct('id', {number}, 'seen', ts, 'first', CASE WHEN {when_first} THEN {first} END, "
            f"'answered', CASE WHEN {when_answered} THEN ts END)"
        )

    time = fact("CAST(NULL AS BIGINT)")
    post = fact("CASE WHEN is_post THEN id END", when_first="is_post")
    answer = fact(f"CASE WHEN {is_answer} THEN parent_id END", when_answered=is_answer)
    facts = F.expr(f"inline(array({time}, {post}, {answer}))")
    return records.select(facts).groupBy("id").agg(F.max("seen").alias("seen"), F.min("first").alias("first"), F.min("answered").alias("answered"))


def _standing(alerts: DataFrame) -> DataFrame:
    """Alerts that were raised and not withdrawn since."""
    latest = alerts.groupBy("id").agg(F.max_by(F.struct("asked_at", "overdue_at", "tags", "raised"), "batch_id").alias("_last"))
    return latest.select("id", "_last.*").where("raised").drop("raised")


def start_alerts(log_stream: DataFrame, store: ViewStore, checkpoint: str, hours: int = 24, once: bool = True):
    """Raise an alert in ``store`` for each question without an answer ``hours`` after it was asked.

    Waiting questions and alerts change in one commit per micro-batch, which a batch that Spark
    runs again replaces: after a restart no question is forgotten and no alert is raised twice.
    """
    waiting, alerts = store.increments(WAITING, QUESTION_SCHEMA), store.increments(ALERTS, ALERT_SCHEMA)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        facts = batch.select("id", "seen", "first.*", "answered").persist()
        now = facts.where("id is null").agg(F.unix_micros(F.max("seen"))).first()[0]
        overdue_at = F.timestamp_micros(F.unix_micros("ts") + hours * 3_600_000_000)
        changed = facts.where("id is not null").select("id", F.col("ts").alias("asked_at"), overdue_at.alias("overdue_at"), "tags", "post_type", "answered")
        still_open = changed.where((F.col("post_type") == posts.QUESTION) & (F.col("answered").isNull() | (F.col("answered") > F.col("overdue_at"))))
        before = waiting.read(above=batch_id - 2, up_to=batch_id - 1).drop("batch_id").join(changed.select("id"), "id", "left_anti")
        unanswered = before.unionByName(still_open.drop("post_type", "answered")).persist()
        is_due = F.coalesce(F.unix_micros("overdue_at") <= F.lit(now), F.lit(False))

        earlier = _standing(alerts.read(up_to=batch_id - 1).join(changed.select("id"), "id", "left_semi"))
        due, old = unanswered.where(is_due).alias("due"), earlier.alias("old")
        both = due.join(old, F.expr("due.id = old.id"), "full").where("due.id is null or old.id is null or not (due.asked_at <=> old.asked_at and due.tags <=> old.tags)")
        columns = [F.coalesce(f"due.{c}", f"old.{c}").alias(c) for c in ("id", "asked_at", "overdue_at", "tags")]
        news = both.select(*columns, F.expr("due.id is not null").alias("raised"))

        number = F.lit(batch_id).cast("bigint")
        store.write_batch(batch_id, {WAITING: unanswered.where(~is_due).withColumn("batch_id", number), ALERTS: news.withColumn("batch_id", number)})
        store.log.commit(lambda state: waiting.retired(state, batch_id - 2) or None)
        unanswered.unpersist()
        facts.unpersist()

    return start(question_facts(log_stream), on_batch, checkpoint, once=once, output_mode="update", interval=ALERT_INTERVAL)


def overdue_questions(store: ViewStore) -> DataFrame:
    """The alerts that stand now: ``id, asked_at, overdue_at, tags``."""
    return _standing(store.increments(ALERTS, ALERT_SCHEMA).read())


def alert_history(store: ViewStore) -> DataFrame:
    """Every alert and withdrawal in the order of ``batch_id``; ``raised`` is false where one was withdrawn."""
    return store.increments(ALERTS, ALERT_SCHEMA).read()
