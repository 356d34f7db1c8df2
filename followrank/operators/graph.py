"""Graph-building operators over follow edges.

A follows table holds (user, follower) pairs: the follower follows the user,
so every pair is one directed edge ``src = follower -> dst = user``. Repeated
pairs are separate edges and self-follows count. The vertex set is every id
found in either column.

The operators are single aggregations wherever possible: vertices, in- and
out-degrees come out of one grouped pass in which each edge contributes a
row for both endpoints, so they cost one shuffle with map-side partial
aggregation. A very popular user or a very active follower therefore
collapses to one partial row per map task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def follow_edges(
    df: DataFrame, user: str = "user_id", follower: str = "follower_id"
) -> DataFrame:
    """Orient (user, follower) pairs as edges ``src`` (follower) to ``dst`` (user).

    Every input row gives one edge; repeats are kept. A null id fails the job,
    naming the offending pair.
    """
    u = F.col(user).cast("bigint")
    f = F.col(follower).cast("bigint")
    message = F.concat(
        F.lit("null id in follow pair (user, follower) = ("),
        F.coalesce(u.cast("string"), F.lit("null")),
        F.lit(", "),
        F.coalesce(f.cast("string"), F.lit("null")),
        F.lit(")"),
    )
    # The check is part of each id, so no plan can drop a null before it is seen.
    # The filter then removes nothing; it tells later plans that ids are never null,
    # and every branch that reads the edges can share one scan.
    failed = F.raise_error(message).cast("bigint")
    return df.select(F.coalesce(f, failed).alias("src"), F.coalesce(u, failed).alias("dst")).filter(
        F.col("src").isNotNull() & F.col("dst").isNotNull()
    )


def _endpoint_rows(edges: DataFrame) -> DataFrame:
    """Two rows per edge: (src, out 1, in 0) and (dst, out 0, in 1)."""
    ends = F.explode(
        F.array(
            F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
            F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
        )
    ).alias("e")
    return edges.select(ends).select("e.id", "e.o", "e.i")


def degrees(edges: DataFrame) -> DataFrame:
    """Every vertex with its ``out_degree`` and ``in_degree``, repeats counted, zeros kept."""
    return (
        _endpoint_rows(edges)
        .groupBy("id")
        .agg(
            F.sum("o").cast("bigint").alias("out_degree"),
            F.sum("i").cast("bigint").alias("in_degree"),
        )
    )


def vertices(edges: DataFrame) -> DataFrame:
    """Every id that appears as follower or followed, once."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def out_degree(edges: DataFrame) -> DataFrame:
    """How many edges leave each vertex; 0 for vertices that follow nobody."""
    return degrees(edges).select("id", "out_degree")


def in_degree(edges: DataFrame) -> DataFrame:
    """How many edges reach each vertex; 0 for vertices nobody follows."""
    return degrees(edges).select("id", "in_degree")


def pair_counts(edges: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs with their multiplicity ``copies``.

    Collapsing copies first bounds every later step by the number of
    distinct pairs, however many times one pair was recorded.
    """
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))


def adjacency_lists(edges: DataFrame, partitions: int | None = None) -> DataFrame:
    """For every vertex, the ascending list of users it follows, repeats kept.

    Vertices that follow nobody get an empty array. One follower's list is one
    output row, so one task holds all that follower's followings. With
    ``partitions``, the result has that many, placed by id, and only edges move.
    """
    ends = F.explode(
        F.array(
            F.struct(F.col("src").alias("id"), F.col("dst").alias("following")),
            F.struct(F.col("dst").alias("id"), F.lit(None).cast("bigint").alias("following")),
        )
    ).alias("e")
    rows = edges.select(ends).select("e.id", "e.following")
    placed = rows.repartition(partitions, "id") if partitions else rows
    return placed.groupBy("id").agg(F.sort_array(F.collect_list("following")).alias("followings"))
