"""Top-k selection: global leaders and leaders per group.

Ties go to the larger id, both at the cut-off and in the output order.
A global top k plans as ``TakeOrderedAndProject``: every task keeps its own
best k and only those reach the final merge, so no full sort happens. A top
k per group is a ``row_number`` filter, which Spark plans with a partial
group limit before the shuffle, so a huge group sends at most k rows per map
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_K = 5


def check_k(k: int) -> int:
    if int(k) != k or k < 0:
        raise ValueError(f"k must be a non-negative integer, got {k}")
    return int(k)


def _order(score: str, key: str) -> list[Column]:
    return [F.col(score).desc(), F.col(key).desc()]


def top_ranks(ranks: DataFrame, k: int = DEFAULT_K, score: str = "rank", key: str = "id") -> DataFrame:
    """The k rows with the highest ``score``, larger ``key`` first on ties, best first."""
    return ranks.orderBy(*_order(score, key)).limit(check_k(k))


def with_position(top: DataFrame, score: str = "rank", key: str = "id") -> DataFrame:
    """Number an already-limited leader frame 1, 2, ... best first.

    Only for bounded frames (a top k): the numbering runs in one task.
    """
    w = Window.orderBy(*_order(score, key))
    return top.withColumn("position", F.row_number().over(w).cast("int"))


def top_k_per_group(
    df: DataFrame, group: list[str], k: int = DEFAULT_K, score: str = "rank", key: str = "id"
) -> DataFrame:
    """The best k rows of every group with a 1-based ``position``, larger key first on ties."""
    k = check_k(k)
    w = Window.partitionBy(*group).orderBy(*_order(score, key))
    return (
        df.withColumn("position", F.row_number().over(w).cast("int"))
        .filter(F.col("position") <= k)
    )
