"""How far messages spread from follower to follower.

All messages spread at once. Each user carries one bit for each message that
has reached them, and only users whom a new message has just reached pass it
on. Links of widely followed users are dealt into buckets as for ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followrank.operators.ranking import DEFAULT_HOT_CHUNK, saved_graph
from followrank.session import written

# Bits of a long that can stand for messages.
MOST_MESSAGES = 62


def message_reach(edges: DataFrame, starts: list[int], hot_chunk: int = DEFAULT_HOT_CHUNK) -> DataFrame:
    """(leader_id, hop, new_users, reached): users whom a message of each start reaches first at each hop.

    A message goes from a user to their followers, hop by hop, until it
    reaches nobody new. The start itself never counts. Every hop is saved, and
    only its counts, one for each start, come back to the caller.
    """
    if len(starts) > MOST_MESSAGES:
        raise ValueError(f"at most {MOST_MESSAGES} messages can spread at once")
    spark = edges.sparkSession
    # Repeated follows become one link there.
    graph = saved_graph(edges.filter("src <> dst").select(F.col("dst").alias("src"), F.col("src").alias("dst")), hot_chunk)
    # Few users have more than one bucket; see the ranking module.
    wide = F.broadcast(graph.vertex_table.filter("buckets > 1").select("id", "buckets"))
    state = spark.createDataFrame([(s, 0, 1 << i) for i, s in enumerate(starts)], "id long, seen long, fresh long")
    rows: list[tuple[int, int, int, int]] = []
    reached, hop = [0] * len(starts), 0
    while True:
        hop += 1
        known = F.col("seen").bitwiseOR(F.col("fresh"))
        buckets = F.sequence(F.lit(0), F.coalesce(F.col("buckets"), F.lit(1)) - 1)
        sending = state.filter("fresh <> 0").join(wide, "id", "left").select(F.col("id").alias("src"), "fresh", F.explode(buckets).alias("bucket"))
        arriving = graph.links.join(sending, ["src", "bucket"]).select(F.col("dst").alias("id"), F.lit(0).cast("long").alias("seen"), "fresh")
        merged = (
            state.select("id", known.alias("seen"), F.lit(0).cast("long").alias("fresh"))
            .unionByName(arriving)
            .groupBy("id")
            .agg(F.bit_or("seen").alias("seen"), F.bit_or("fresh").alias("fresh"))
        )
        state = written(merged.select("id", "seen", F.col("fresh").bitwiseAND(F.bitwise_not("seen")).alias("fresh")), "reached-users")
        counts = state.agg(*(F.sum(F.shiftright("fresh", i).bitwiseAND(F.lit(1))) for i in range(len(starts)))).first() if starts else []
        if not any(counts):
            break
        for i, number in enumerate(counts):
            if number:
                reached[i] += number
                rows.append((starts[i], hop, number, reached[i]))
    graph.release()
    return spark.createDataFrame(rows, "leader_id long, hop int, new_users long, reached long")
