"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followrank.llm.tables import join_groups, saved


def _with_lowest(links: DataFrame, total: int) -> DataFrame:
    """Each link (a, b) with ``low``: the smallest node among a and all its partners."""
    lows = links.groupBy("a").agg(F.count("*").alias("size"), F.least(F.col("a"), F.min("b")).alias("low"))
    return join_groups(links, lows, ["a"], total).select("a", "b", "low")


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links (a, b)``; the root is the smallest node it can reach.

    Each round first hangs the larger partners of a node, then the smaller
    ones, under the smallest of them, until no link changes. Links only ever
    shrink in number. Every round is written to the checkpoint folder; the
    caller gets two numbers from it, never links.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links")
    state = None
    while True:
        total, check = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if total == 0 or (total, check) == state:
            break
        state = (total, check)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = saved(
            _with_lowest(both, 2 * total).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(),
            "large-stars",
        )
        small = _with_lowest(large, total)
        links = saved(
            small.select("a", F.col("low").alias("b"))
            .unionByName(small.select(F.col("b").alias("a"), F.col("low").alias("b")))
            .filter("a > b")
            .distinct(),
            "small-stars",
        )
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
