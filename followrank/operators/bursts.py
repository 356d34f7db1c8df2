"""Bursts of new followers: runs of follows of one user, each sent soon after the one before.

Two follows sent within the same clock hour are less than an hour apart, so they
always belong to the same burst. Follows are therefore summed per user and hour
first. Only these sums are put in order and chained, so a user who gains millions
of followers costs one row for each hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from followrank.operators.groups import join_groups
from followrank.session import written


def follow_bursts(follows: DataFrame, least: int = 2) -> DataFrame:
    """(user_id, first_sent, last_sent, follows, followers) for each burst of at least ``least`` follows.

    ``follows`` holds (user_id, follower_id, sent_at). A burst is a longest run of a
    user's follows in which each was sent less than one hour after the one before.
    ``followers`` counts each follower once, ``follows`` every row.
    """
    hour = F.floor(F.unix_seconds("sent_at") / 3600).alias("hour")
    # Saved, since the hours, their bursts and the number of follows all come from these sums.
    pairs = written(
        follows.groupBy("user_id", hour, "follower_id").agg(
            F.min("sent_at").alias("first"), F.max("sent_at").alias("last"), F.count(F.lit(1)).alias("follows")
        ),
        "hourly-follows",
    )
    total = pairs.agg(F.sum("follows")).first()[0] or 0
    hours = pairs.groupBy("user_id", "hour").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("follows").alias("size")
    )
    in_order = Window.partitionBy("user_id").orderBy("hour")
    goes_on = F.col("first") < F.lag("last").over(in_order) + F.expr("INTERVAL 1 HOUR")
    opened = hours.withColumn("opens", F.when(F.coalesce(goes_on, F.lit(False)), None).otherwise(F.col("first")))
    placed = opened.select(
        "user_id", "hour", "size", F.last("opens", ignorenulls=True).over(in_order).alias("first_sent")
    )
    return (
        join_groups(pairs, placed, ["user_id", "hour"], "size", total)
        .groupBy("user_id", "first_sent", "follower_id")
        .agg(F.max("last").alias("last"), F.sum("follows").alias("follows"))
        .groupBy("user_id", "first_sent")
        .agg(F.max("last").alias("last_sent"), F.sum("follows").alias("follows"), F.count(F.lit(1)).alias("followers"))
        .filter(F.col("follows") >= least)
    )
