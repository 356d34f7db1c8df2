"""Communities: groups of users who follow one another more than chance would have it.

Every user starts alone. Round by round, users move to the community that they
share most ties with, less the ties that its size alone would explain (the gain in
modularity). Then each community counts as one user and the same is done again,
until no communities join. In every round a random half of the users may move, so
that two of them can't swap places for ever.

Ties stay where they are while users move, as ``community_moves`` describes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followrank.operators.community_moves import settled_communities
from followrank.operators.groups import join_groups
from followrank.operators.ranking import DEFAULT_HOT_CHUNK

DEFAULT_ROUNDS = 12
DEFAULT_LEVELS = 4


def follow_communities(
    edges: DataFrame, rounds: int = DEFAULT_ROUNDS, levels: int = DEFAULT_LEVELS, hot_chunk: int = DEFAULT_HOT_CHUNK
) -> DataFrame:
    """(id, community, ties, inside): the community of every user who follows, or is followed by, another user.

    ``community`` is the id of one of its members. ``ties`` counts the distinct
    follows of the community's members in either direction, and ``inside`` those
    between two members, each from both ends. Repeated follows count once and
    self-follows don't count.
    """
    if hot_chunk < 1:
        raise ValueError("hot_chunk must be at least 1")
    # A follow and its other end differ in copies, so that repeated follows can be told from mutual ones.
    there, back = F.struct("src", "dst", F.lit(1).alias("copies")), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(2).alias("copies"))
    ties = edges.filter("src <> dst").select(F.explode(F.array(there, back)).alias("e")).select("e.*")
    if ties.isEmpty():
        return edges.sparkSession.createDataFrame([], "id long, community long, ties long, inside long")
    found, names = [], None
    for _ in range(levels):
        # From the second level on each community is one node; ties inside it lead back to itself.
        members, ties, count = settled_communities(ties, names, rounds, hot_chunk)
        found.append((members, count))
        names = members.select(F.col("place").alias("node"), "name")
        if ties.select("src").distinct().count() == count:
            break
    inside = F.sum(F.when(F.col("src") == F.col("dst"), F.col("copies")).otherwise(0))
    shares = ties.groupBy(F.col("src").alias("node")).agg(F.sum("copies").alias("ties"), inside.alias("inside"))
    groups = shares.join(names, "node").withColumnRenamed("name", "joined")
    for members, count in reversed(found):
        sizes = members.groupBy("community").agg(F.count("*").alias("members"))
        groups = sizes.join(groups.withColumnRenamed("node", "community"), "community")
        groups = join_groups(members, groups, ["community"], "members", count).select("node", "joined", "ties", "inside")
    return groups.select(F.col("node").alias("id"), F.col("joined").alias("community"), "ties", "inside")
