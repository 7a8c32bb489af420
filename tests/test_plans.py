"""Physical-plan properties the jobs rely on at scale."""

from tagpulse.operators import posts, users
from tagpulse.sources import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_answers_are_combined_before_the_join(spark, odd_dir):
    p = posts.parse_posts(tables.post_lines(spark, odd_dir))
    plan = _plan(users.user_tag_stats(posts.valid_answers(p), posts.question_lookup(p)))
    # Partial then final aggregation per (parent, owner), and again per (owner, tag).
    assert plan.count("partial_sum") >= 2
    join_at = max(plan.find("BroadcastHashJoin"), plan.find("SortMergeJoin"))
    assert join_at >= 0
    assert "keys=[parent_id" in plan[join_at:]


def test_top_k_runs_as_a_group_limit_on_both_sides(spark, odd_dir):
    p = posts.parse_posts(tables.post_lines(spark, odd_dir))
    stats = users.user_tag_stats(posts.valid_answers(p), posts.question_lookup(p))
    plan = _plan(users.top_user_tags(stats))
    assert "WindowGroupLimit" in plan and ", Partial" in plan and ", Final" in plan


def test_reads_prune_to_the_needed_columns(spark, odd_dir):
    plan = _plan(tables.post_log(spark, odd_dir).select("partition", "offset", "ts"))
    assert "ReadSchema: struct<offset:bigint,partition:int,ts:timestamp>" in plan
