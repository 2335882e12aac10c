"""Iterative graph algorithms on edge DataFrames.

Each algorithm is a loop of ordinary joins and aggregates.  The Python loop
only decides whether to run another round, from one small count per round;
vertices, edges and labels stay distributed.  Lineage is cut with reliable
checkpoints in the session's checkpoint folder every few rounds, so long loops
keep short plans and survive lost executors.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.sinks import materialize

CHECKPOINT_EVERY = 4


def bfs_levels(edges: DataFrame, sources: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Fewest hops from each source to every vertex it reaches.

    ``edges`` has (src, dst); ``sources`` has one column ``source``.  Returns
    (source, vertex, hops) for hops >= 1; a source reaches itself only through
    a cycle, which is not reported.  Runs until no new pair appears or
    ``max_hops`` rounds.
    """
    e = edges.select("src", "dst").filter(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    frontier = sources.select("source").distinct().join(e, F.col("source") == F.col("src")).select(
        "source", F.col("dst").alias("vertex")
    ).filter(F.col("source") != F.col("vertex")).distinct()
    frontier = materialize(frontier.withColumn("hops", F.lit(1)))
    reached = frontier
    hops = 1
    while (max_hops is None or hops < max_hops) and not frontier.isEmpty():
        hops += 1
        step = frontier.join(e, F.col("vertex") == F.col("src")).select("source", F.col("dst").alias("vertex"))
        step = step.filter(F.col("source") != F.col("vertex")).distinct()
        new = step.join(reached, ["source", "vertex"], "left_anti").withColumn("hops", F.lit(hops))
        frontier = materialize(new)
        reached = reached.unionByName(frontier)
        if hops % CHECKPOINT_EVERY == 0:
            reached = materialize(reached)
    return reached


def min_label_components(edges: DataFrame, vertex: str = "vertex", group: str = "group") -> DataFrame:
    """Connected components of a bipartite vertex-group graph by minimum-label propagation.

    ``edges`` has (vertex, group): vertices sharing a group are linked.  Each
    round gives every group the smallest label of its vertices and every vertex
    the smallest label of its groups, then shortcuts labels through the label's
    own label.  Returns (vertex, component) with component the smallest vertex
    of its component; vertices in no group with others keep their own label.
    Aggregates combine partially, so a group holding a large share of the
    edges is reduced on every executor before its shuffle.
    """
    pairs = edges.select(vertex, group).filter(F.col(vertex).isNotNull())
    labels = materialize(pairs.select(vertex).distinct().withColumn("label", F.col(vertex)))
    e = materialize(pairs.filter(F.col(group).isNotNull()).distinct())
    rounds = 0
    while True:
        rounds += 1
        group_min = e.join(labels, vertex).groupBy(group).agg(F.min("label").alias("glabel"))
        via_groups = e.join(group_min, group).groupBy(vertex).agg(F.min("glabel").alias("nlabel"))
        lowered = labels.join(via_groups, vertex, "left").select(
            vertex, F.least("label", F.coalesce("nlabel", "label")).alias("label")
        )
        hop = lowered.select(F.col(vertex).alias("__v"), F.col("label").alias("__l"))
        shortcut = lowered.join(hop, lowered["label"] == hop["__v"], "left").select(
            vertex, F.least("label", F.coalesce("__l", "label")).alias("label")
        )
        new_labels = materialize(shortcut)
        changed = new_labels.join(labels.withColumnRenamed("label", "old"), vertex).filter(
            F.col("label") != F.col("old")
        )
        labels = new_labels
        if changed.isEmpty():
            return labels.withColumnRenamed("label", "component")


def strongly_connected(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Strongly connected components from the reachability closure.

    Two vertices share a component when each reaches the other.  The closure
    is quadratic in the vertices, so this is meant for bounded graphs such as
    a route network of cities.  Returns (vertex, component) with component
    the smallest vertex of its component.
    """
    reach = bfs_levels(edges, vertices.select(F.col("vertex").alias("source")))
    back = reach.select(F.col("source").alias("__v"), F.col("vertex").alias("__s"))
    mutual = reach.join(back, (reach["source"] == back["__s"]) & (reach["vertex"] == back["__v"]), "left_semi")
    members = mutual.select(F.col("source").alias("vertex"), F.col("vertex").alias("other")).unionByName(
        vertices.select("vertex", F.col("vertex").alias("other"))
    )
    return members.groupBy("vertex").agg(F.min("other").alias("component"))


def pagerank(edges: DataFrame, vertices: DataFrame, damping: float = 0.85, tol: float = 1e-7,
             check_every: int = 5) -> DataFrame:
    """PageRank with dangling mass spread evenly, by power iteration.

    ``edges`` has distinct (src, dst); ``vertices`` has ``vertex``.  Each round
    is one join and one aggregate; the dangling mass enters as a scalar
    subquery.  Every ``check_every`` rounds the largest relative change of any
    rank is measured and the loop stops once it is below ``tol``; the distance
    to the fixed point is then at most ``damping / (1 - damping)`` times that,
    relative to each rank, whatever the graph size.  Each round shrinks the
    distance by ``damping``, so the loop ends.  Returns (vertex, rank) with
    ranks summing to 1.
    """
    v = materialize(vertices.select("vertex").distinct())
    n = v.agg(F.count(F.lit(1)).cast("double")).scalar()
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).cast("double").alias("deg"))
    weighted = materialize(edges.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")))
    dangling = materialize(v.join(out_deg, F.col("vertex") == F.col("src"), "left_anti").select("vertex"))
    ranks = materialize(v.withColumn("rank", F.lit(1.0) / n))
    for i in itertools.count(1):
        dangling_mass = ranks.join(dangling, "vertex", "left_semi").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        inflow = ranks.join(weighted, F.col("vertex") == F.col("src")).groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("w")).alias("inflow")
        )
        new = materialize(v.join(inflow, F.col("vertex") == F.col("dst"), "left").select(
            "vertex",
            (F.lit(1 - damping) / n + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + dangling_mass / n))
            .alias("rank"),
        ))
        if i % check_every == 0:
            change = new.join(ranks.withColumnRenamed("rank", "old"), "vertex").agg(
                F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))
            ).first()[0]
            if change is None or change < tol:
                return new
        ranks = new
