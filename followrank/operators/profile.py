"""Descriptive statistics of a follower graph and of its rankings.

All of these are grouped aggregations with map-side partial aggregation;
heavy users collapse to one partial row per map task. Global figures are
single-row aggregates, and quantiles come from one distributed sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from followrank.operators.graph import degrees, pair_counts
from followrank.operators.topk import DEFAULT_K, top_ranks, with_position

DEFAULT_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def self_loops(edges: DataFrame) -> DataFrame:
    """Users who follow themselves: (id, loops = number of such edges)."""
    return (
        edges.filter(F.col("src") == F.col("dst"))
        .groupBy(F.col("src").alias("id"))
        .agg(F.count(F.lit(1)).alias("loops"))
    )


def repeat_edges(edges: DataFrame) -> DataFrame:
    """Follow pairs recorded more than once: (src, dst, copies)."""
    return pair_counts(edges).filter(F.col("copies") > 1)


def dangling_users(edges: DataFrame) -> DataFrame:
    """Users who follow nobody, with their follower counts: (id, followers)."""
    return (
        degrees(edges)
        .filter(F.col("out_degree") == 0)
        .select("id", F.col("in_degree").alias("followers"))
    )


def users_without_followers(edges: DataFrame) -> DataFrame:
    """Users nobody follows, with how many users they follow: (id, following)."""
    return (
        degrees(edges)
        .filter(F.col("in_degree") == 0)
        .select("id", F.col("out_degree").alias("following"))
    )


def degree_histogram(edges: DataFrame, direction: str) -> DataFrame:
    """How many users have each degree value; ``direction`` is ``"out"`` or ``"in"``."""
    if direction not in ("out", "in"):
        raise ValueError("direction must be 'out' or 'in'")
    column = f"{direction}_degree"
    return degrees(edges).groupBy(column).agg(F.count(F.lit(1)).alias("users"))


def top_degree(edges: DataFrame, direction: str, k: int = DEFAULT_K) -> DataFrame:
    """The k users with the most followers (``"in"``) or followings (``"out"``).

    Larger id first on ties. Columns: position, id, followers|following.
    """
    if direction not in ("out", "in"):
        raise ValueError("direction must be 'out' or 'in'")
    name = "followers" if direction == "in" else "following"
    counted = (
        edges.groupBy(F.col("dst" if direction == "in" else "src").alias("id"))
        .agg(F.count(F.lit(1)).alias(name))
    )
    top = top_ranks(counted, k, score=name, key="id")
    return with_position(top, score=name, key="id").select("position", "id", name)


def graph_profile(edges: DataFrame) -> DataFrame:
    """One row: vertices, edges, repeat_edges, self_loops, dangling, no_followers, max_in, max_out.

    Two aggregations (over distinct pairs and over vertex degrees) each give
    one row; they are stacked and folded into one row with ``max``.
    """
    pair_cols = ["edges", "distinct_pairs", "self_loops"]
    vertex_cols = ["vertices", "dangling", "no_followers", "max_in", "max_out"]
    pairs = pair_counts(edges).agg(
        F.sum("copies").alias("edges"),
        F.count(F.lit(1)).alias("distinct_pairs"),
        F.sum(F.when(F.col("src") == F.col("dst"), F.col("copies")).otherwise(0)).alias("self_loops"),
    )
    verts = degrees(edges).agg(
        F.count(F.lit(1)).alias("vertices"),
        F.sum(F.when(F.col("out_degree") == 0, 1).otherwise(0)).alias("dangling"),
        F.sum(F.when(F.col("in_degree") == 0, 1).otherwise(0)).alias("no_followers"),
        F.max("in_degree").alias("max_in"),
        F.max("out_degree").alias("max_out"),
    )
    stacked = pairs.select(
        *[F.col(c).cast("bigint").alias(c) for c in pair_cols],
        *[F.lit(None).cast("bigint").alias(c) for c in vertex_cols],
    ).unionByName(
        verts.select(
            *[F.lit(None).cast("bigint").alias(c) for c in pair_cols],
            *[F.col(c).cast("bigint").alias(c) for c in vertex_cols],
        )
    )
    one = stacked.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in pair_cols + vertex_cols])
    return one.select(
        "vertices",
        "edges",
        (F.col("edges") - F.col("distinct_pairs")).alias("repeat_edges"),
        "self_loops",
        "dangling",
        "no_followers",
        "max_in",
        "max_out",
    )


def exact_quantiles(
    values: DataFrame, column: str, qs=DEFAULT_QUANTILES, tiebreak: str | None = None
) -> DataFrame:
    """Nearest-rank quantiles: for each q, the value at position ceil(q * N) in ascending order.

    One range-partitioned sort numbers the values, then a broadcast of the
    few wanted positions (one per q) picks them out. Returns (q, <column>).
    ``tiebreak`` names a second sort column (a unique id) so that a value
    shared by many rows is split across range partitions instead of landing
    in one task.
    """
    order = [column] + ([tiebreak] if tiebreak else [])
    numbered = _number_ascending(values.select(*order), order)
    n = F.col("n")
    total = values.agg(F.count(F.lit(1)).alias("n"))
    targets = total.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(float(q)).alias("q"),
                        F.greatest(F.lit(1), F.ceil(F.lit(float(q)) * n)).cast("bigint").alias("pos"),
                    )
                    for q in qs
                ]
            )
        ).alias("t")
    ).select("t.q", "t.pos")
    return numbered.join(F.broadcast(targets), "pos").select("q", column)


def _number_ascending(values: DataFrame, order: list[str]) -> DataFrame:
    """Give each row its 1-based position in ascending ``order``, as ``pos``.

    Range-partitions and sorts the values, counts rows per partition, and adds
    each partition's offset; no step holds more than one partition.
    """
    column = order[0]
    ordered = values.repartitionByRange(*order).sortWithinPartitions(*order)
    marked = ordered.select(
        column,
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("mark"),
    )
    parts = marked.groupBy("part").agg(
        F.count(F.lit(1)).alias("cnt"), F.min("mark").alias("first_mark")
    )
    w = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "part", "first_mark", F.coalesce(F.sum("cnt").over(w), F.lit(0)).alias("before")
    )
    return marked.join(F.broadcast(offsets), "part").select(
        column, (F.col("before") + F.col("mark") - F.col("first_mark") + 1).alias("pos")
    )


def approx_quantiles(values: DataFrame, column: str, qs=DEFAULT_QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles with ``percentile_approx`` (rank error about 1/accuracy)."""
    arr = values.agg(
        F.percentile_approx(column, [float(q) for q in qs], accuracy).alias("vals")
    )
    pairs = [
        F.struct(F.lit(float(q)).alias("q"), F.col("vals")[i].alias("v")) for i, q in enumerate(qs)
    ]
    return arr.select(F.explode(F.array(*pairs)).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.v").alias(column)
    )
