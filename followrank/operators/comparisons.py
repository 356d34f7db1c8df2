"""What differs between two saved snapshots, and between a stored table and a newer dump."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followrank.functions.text import fail_unless

# Ranks that are closer than this, relative to the larger one, count as equal: sums in another order differ as much.
TOLERANCE = 1e-9


def snapshot_diff(resumed: DataFrame, full: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """(id, resumed_rank, full_rank, rank_changed, list_changed) for each id whose record differs.

    Both are states (id, rank, followings). Lists are equal if they hold each id
    equally often, in any order; only a hash of each sorted list is compared, so
    long lists never leave the task that reads them. A missing record has a null
    rank and counts as changed in both. An id with two records in one snapshot
    fails the job.
    """

    def records(state: DataFrame, side: str) -> DataFrame:
        digest = F.sha2(F.array_join(F.sort_array("followings"), ","), 256)
        return state.select("id", F.lit(side).alias("side"), F.struct("rank", digest.alias("list")).alias("record"))

    one = {side: F.col("side") == side for side in ("resumed", "full")}
    both = (
        records(resumed, "resumed")
        .unionByName(records(full, "full"))
        .groupBy("id")
        .agg(
            *(F.max(F.when(here, F.col("record"))).alias(side) for side, here in one.items()),
            F.greatest(*(F.count(F.when(here, 1)) for here in one.values())).alias("most"),
        )
        .filter(fail_unless(F.col("most") == 1, F.concat(F.lit("two records in one snapshot for id "), F.col("id").cast("string"))))
    )
    a, b = F.col("resumed.rank"), F.col("full.rank")
    missing = F.col("resumed").isNull() | F.col("full").isNull()
    return (
        both.select(
            "id",
            a.alias("resumed_rank"),
            b.alias("full_rank"),
            (missing | (F.abs(a - b) > tolerance * F.greatest(F.abs(a), F.abs(b)))).alias("rank_changed"),
            (missing | (F.col("resumed.list") != F.col("full.list"))).alias("list_changed"),
        )
        .filter("rank_changed OR list_changed")
    )


def changed_follows(stored: DataFrame, dump: DataFrame) -> DataFrame:
    """(user_id, follower_id, old_count, new_count) for each pair that the dump has more or less often than the table."""
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    return (
        stored.select("user_id", "follower_id", one.alias("old"), none.alias("new"))
        .unionByName(dump.select("user_id", "follower_id", none.alias("old"), one.alias("new")))
        .groupBy("user_id", "follower_id")
        .agg(F.sum("old").alias("old_count"), F.sum("new").alias("new_count"))
        .filter("old_count <> new_count")
    )
