"""Ranking over the list-valued state form (id, rank, followings).

This is the form saved in snapshots: each user carries the list of users it
follows. These operators inspect, save and resume ranking from that form;
long runs use the flat graph in :mod:`followrank.operators.ranking`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followrank.operators.graph import adjacency_lists
from followrank.operators.ranking import (
    DEFAULT_DAMPING,
    MOST_SPLIT,
    check_damping,
    contributions,
    damped,
    initial_ranks,
    prepare_graph,
)

EMPTY_IDS = "array<bigint>"


def initial_state(adjacency: DataFrame) -> DataFrame:
    """Round 0 from adjacency lists: every vertex at rank 1.0."""
    return adjacency.select("id", F.lit(1.0).alias("rank"), "followings")


def initial_state_from_edges(edges: DataFrame, partitions: int | None = None) -> DataFrame:
    """Round 0 straight from (src, dst) edges, in ``partitions`` placed by id if given."""
    return initial_state(adjacency_lists(edges, partitions))


def state_contributions(state: DataFrame) -> DataFrame:
    """One row per list entry: (src, dst, contribution = rank / list length).

    A user with an empty list sends nothing.
    """
    return state.select(
        F.col("id").alias("src"),
        F.explode("followings").alias("dst"),
        (F.col("rank") / F.size("followings")).alias("contribution"),
    )


def state_step(
    state: DataFrame, damping: float = DEFAULT_DAMPING, partitions: int | None = None
) -> DataFrame:
    """One round over a state frame, carrying every list forward, sorted ascending.

    Every id with a row or named in any list gets a row; an id found only in
    lists gets an empty list. One row per id in the input is assumed. With
    ``partitions``, the result has that many, placed by id.
    """
    check_damping(damping)
    sums = (
        state_contributions(state)
        .groupBy(F.col("dst").alias("id"))
        .agg(F.sum("contribution").alias("incoming"))
    )
    lists = state.select("id", "followings")
    if partitions:
        lists, sums = (side.repartition(partitions, "id") for side in (lists, sums))
    joined = lists.join(sums, "id", "full")
    if partitions:
        # A join never has fewer partitions than the session's shuffles.
        joined = joined.coalesce(partitions)
    return joined.select(
        "id",
        damped(F.coalesce(F.col("incoming"), F.lit(0.0)), damping).alias("rank"),
        F.sort_array(
            F.coalesce(F.col("followings"), F.array().cast(EMPTY_IDS))
        ).alias("followings"),
    )


def placed_state_step(state: DataFrame, part: Column, partitions: int, damping: float = DEFAULT_DAMPING) -> DataFrame:
    """:func:`state_step` with a column ``part``, a function of the id, whose equal values share one of ``partitions``.

    Lists move once, to where they are to be saved, and the new ranks meet them there.
    """
    check_damping(damping)
    sums = state_contributions(state).groupBy(F.col("dst").alias("id")).agg(F.sum("contribution").alias("incoming"))
    rows = state.select("id", "followings").unionByName(sums, allowMissingColumns=True).select(part.alias("part"), "*")
    met = rows.repartition(partitions, "part").groupBy("part", "id").agg(
        F.first("followings", ignorenulls=True).alias("followings"), F.max("incoming").alias("incoming")
    )
    return met.select(
        "part",
        "id",
        damped(F.coalesce(F.col("incoming"), F.lit(0.0)), damping).alias("rank"),
        F.sort_array(F.coalesce(F.col("followings"), F.array().cast(EMPTY_IDS))).alias("followings"),
    )


def edge_contributions(edges: DataFrame) -> DataFrame:
    """Round-0 contributions per edge: (src, dst, 1.0 / out-degree of src), repeats kept.

    The edges of the ``MOST_SPLIT`` busiest followers stay where they are and
    meet a broadcast table, so none of them lands in one task.
    """
    degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    busiest = F.broadcast(degree.orderBy(F.desc("degree"), "src").limit(MOST_SPLIT))
    others = edges.join(busiest.select("src"), "src", "left_anti").join(degree, "src")
    return (
        edges.join(busiest, "src")
        .unionByName(others)
        .select("src", "dst", (F.lit(1.0) / F.col("degree")).alias("contribution"))
    )


def incoming_rank(edges: DataFrame) -> DataFrame:
    """Round-0 rank each followed user receives: (id, incoming), sum of 1.0 / out(src)."""
    graph = prepare_graph(edges)
    return (
        contributions(graph, initial_ranks(graph))
        .groupBy(F.col("dst").alias("id"))
        .agg(F.sum("contribution").alias("incoming"))
    )


def orphan_ids(state: DataFrame) -> DataFrame:
    """Ids named in some list that have no row of their own: (id, mentions).

    ``mentions`` counts list entries naming the id, repeats included.
    """
    mentioned = (
        state.select(F.explode("followings").alias("id"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    return mentioned.join(state.select("id"), "id", "left_anti")


def state_profile(state: DataFrame) -> DataFrame:
    """One row: lines, entries, dangling, orphans, total_rank, max_list of a state frame."""
    per_line = state.agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.size("followings")), F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce(F.sum(F.when(F.size("followings") == 0, 1).otherwise(0)), F.lit(0))
        .cast("bigint")
        .alias("dangling"),
        F.coalesce(F.sum("rank"), F.lit(0.0)).alias("total_rank"),
        F.coalesce(F.max(F.size("followings")), F.lit(0)).cast("bigint").alias("max_list"),
        F.lit(None).cast("bigint").alias("orphans"),
    )
    orphans = orphan_ids(state).agg(F.count(F.lit(1)).alias("orphans"))
    stacked = per_line.unionByName(
        orphans.select(
            F.lit(None).cast("bigint").alias("lines"),
            F.lit(None).cast("bigint").alias("entries"),
            F.lit(None).cast("bigint").alias("dangling"),
            F.lit(None).cast("double").alias("total_rank"),
            F.lit(None).cast("bigint").alias("max_list"),
            F.col("orphans").cast("bigint"),
        )
    )
    return stacked.agg(
        F.max("lines").alias("lines"),
        F.max("entries").alias("entries"),
        F.max("dangling").alias("dangling"),
        F.max("orphans").alias("orphans"),
        F.max("total_rank").alias("total_rank"),
        F.max("max_list").alias("max_list"),
    )
