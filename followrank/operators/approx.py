"""Cheap estimates for sizing and monitoring ranking runs.

* Distinct users: HyperLogLog++ (``approx_count_distinct``).
* Rank quantiles: Greenwald-Khanna style summaries (``percentile_approx``).
* Heavily followed users: frequent-items sketches (``approx_top_k``).
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values that a frequent-items sketch tracks; counts are off by a few ten-thousandths of all rows.
TRACKED = 20_000


def approx_distinct_ids(edges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: ``estimated_vertices``, the approximate number of distinct ids in either column."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("estimated_vertices")
    )


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01) -> DataFrame:
    """Values of ``column`` that hold at least ``share`` of all rows: (value, estimate).

    Every such value appears, and none that holds less than half of ``share``.
    Needs a ``share`` of at least 0.001.
    """
    least = 0.75 * share
    top = F.expr(f"approx_top_k(`{column}`, {ceil(1 / least)}, {TRACKED})")
    return (
        df.agg(top.alias("top"), F.count(F.lit(1)).alias("rows"))
        .select("rows", F.explode("top").alias("found"))
        .filter(F.col("found.count") >= F.lit(least) * F.col("rows"))
        .select(F.col("found.item").alias(column), F.col("found.count").alias("estimate"))
    )
