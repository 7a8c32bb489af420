"""Graphs of tags and of users: connected components and PageRank.

In the tag graph, vertices are tags and edges are tag pairs that share questions, so it grows
with the tag vocabulary, not with the number of posts. In the user graph, askers point at those
who answered them. Both algorithms iterate with joins and
aggregations over edge and vertex tables; every few rounds the state is written as a
reliable checkpoint so the lineage stays short and a lost executor re-reads that state
instead of recomputing every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKPOINT_EVERY = 4


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge ``(tag_a, tag_b)`` as ``(src, dst)``."""
    forward = edges.select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"))
    return forward.unionByName(forward.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """``(tag, component)``: component is the least tag of the connected component.

    Min-label propagation: each round every tag takes the least label among itself and
    its neighbours. Rounds stop when no label changes; their number is bounded
    by the graph's diameter, and more than ``max_rounds`` is an error.
    """
    links = _undirected(edges).persist()
    labels = vertices.select("tag", F.col("tag").alias("component"))
    previous = None
    for round_no in range(1, max_rounds + 1):
        # One read of the previous labels: each tag keeps its own label and offers it to
        # every neighbour; the least offer wins.
        sent = labels.join(links, labels["tag"] == links["src"], "left").select(
            F.explode(
                F.array(
                    F.struct(F.col("tag").alias("tag"), F.col("component").alias("offer"), F.lit(True).alias("own")),
                    F.struct(F.col("dst").alias("tag"), F.col("component").alias("offer"), F.lit(False).alias("own")),
                )
            ).alias("m")
        ).where(F.col("m.tag").isNotNull())
        updated = sent.groupBy(F.col("m.tag").alias("tag")).agg(
            F.min("m.offer").alias("component"),
            F.min(F.when(F.col("m.own"), F.col("m.offer"))).alias("_old"),
        ).where(F.col("_old").isNotNull())
        updated = updated.withColumn("_changed", F.col("component") < F.col("_old")).drop("_old")
        updated = updated.checkpoint() if round_no % CHECKPOINT_EVERY == 0 else updated.persist()
        changed = updated.where("_changed").limit(1).count()
        if previous is not None:
            previous.unpersist()
        previous = updated
        labels = updated.select("tag", "component")
        if not changed:
            break
    else:
        raise RuntimeError(f"tags still change their component after {max_rounds} rounds")
    links.unpersist()
    return labels


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_rounds: int = 500,
) -> DataFrame:
    """``(tag, rank)`` of the undirected weighted graph; ranks sum to 1.

    ``edges`` holds ``(tag_a, tag_b, weight)``. A tag passes its rank to neighbours in
    proportion to edge weight; tags without edges spread theirs evenly over all tags.
    Rounds stop when no rank moves by more than ``tolerance``; more than ``max_rounds`` is an error.
    """
    forward = edges.select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"), "weight")
    links = forward.unionByName(forward.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    return _ranks(vertices, links, damping, tolerance, max_rounds)


def authority(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-12, max_rounds: int = 500) -> DataFrame:
    """``(owner_id, authority)``: PageRank over ``links`` (``asker``, ``answerer``, ``weight``); sums to 1.

    A user passes their authority to those who answered them, in proportion to the answers.
    That of users whom nobody answered is spread evenly over all users.
    """
    links = links.select(F.col("asker").alias("src"), F.col("answerer").alias("dst"), "weight").persist()
    people = links.select(F.explode(F.array("src", "dst")).alias("tag")).distinct()
    ranks = _ranks(people, links, damping, tolerance, max_rounds)
    links.unpersist()
    return ranks.select(F.col("tag").alias("owner_id"), F.col("rank").alias("authority"))


def _ranks(vertices: DataFrame, links: DataFrame, damping: float, tolerance: float, max_rounds: int) -> DataFrame:
    """PageRank of ``vertices`` (``tag``) over the directed ``links`` (``src``, ``dst``, ``weight``)."""
    n = vertices.count()
    if n == 0:
        return vertices.select("tag", F.lit(0.0).alias("rank"))
    out_weight = links.groupBy("src").agg(F.sum("weight").alias("_out"))
    shares = links.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("share")).persist()
    has_edges = out_weight.select(F.col("src").alias("tag"), F.lit(True).alias("_linked"))
    state = (
        vertices.join(has_edges, "tag", "left")
        .select("tag", F.coalesce("_linked", F.lit(False)).alias("_linked"), F.lit(1.0 / n).alias("rank"))
        .persist()
    )
    ranks = state
    dangling = state.where(~F.col("_linked")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for round_no in range(1, max_rounds + 1):
        base = (1.0 - damping) / n + damping * dangling / n
        # One read of the previous ranks: each tag keeps a row of its own and sends a
        # share of its rank along every edge.
        sent = ranks.join(shares, ranks["tag"] == shares["src"], "left").select(
            F.explode(
                F.array(
                    F.struct(
                        F.col("tag").alias("tag"),
                        F.lit(0.0).alias("give"),
                        F.col("rank").alias("old"),
                        F.col("_linked").alias("linked"),
                    ),
                    F.struct(
                        F.col("dst").alias("tag"),
                        (F.col("rank") * F.col("share")).alias("give"),
                        F.lit(None).cast("double").alias("old"),
                        F.lit(None).cast("boolean").alias("linked"),
                    ),
                )
            ).alias("m")
        ).where(F.col("m.tag").isNotNull())
        updated = sent.groupBy(F.col("m.tag").alias("tag")).agg(
            F.max("m.linked").alias("_linked"),
            (F.lit(base) + F.lit(damping) * F.sum("m.give")).alias("rank"),
            F.max("m.old").alias("_old"),
        )
        updated = updated.checkpoint() if round_no % (2 * CHECKPOINT_EVERY) == 0 else updated.persist()
        # One pass gives both the largest move and the rank mass of tags without edges.
        summary = updated.agg(
            F.max(F.abs(F.col("rank") - F.col("_old"))).alias("moved"),
            F.coalesce(F.sum(F.when(~F.col("_linked"), F.col("rank"))), F.lit(0.0)).alias("dangling"),
        ).first()
        moved, dangling = summary["moved"], summary["dangling"]
        state.unpersist()
        state = updated
        ranks = updated.select("tag", "_linked", "rank")
        if moved is None or moved <= tolerance:
            break
    else:
        raise RuntimeError(f"a rank still moves by {moved} after {max_rounds} rounds")
    shares.unpersist()
    return ranks.select("tag", "rank")
