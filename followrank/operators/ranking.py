"""Damped PageRank over follow edges, as the ranking job defines it.

The update, applied synchronously for a fixed number of rounds::

    r0(v)   = 1.0
    rt+1(v) = (1.0 - d) + d * SUM over edges f -> v of rt(f) / outdegree(f)

Duplicate edges count in both the degree and the sum, self-loops count, a
vertex that follows nobody (dangling) sends nothing, and nothing is divided
by the vertex count or renormalised.

Physical design
---------------
The loop runs over a narrow, flat form of the graph, never over lists:

* ``links``: one row per distinct (src, dst) pair with its multiplicity and a
  ``bucket``. Copies of a pair are collapsed once, up front, so a pair
  recorded a million times costs one row.
* ``vertex_table``: one row per vertex with its out-degree and ``buckets``.

A source with many distinct followings is split over several buckets
(``bucket = hash(dst) mod buckets``), and its rank row is replicated once per
bucket on the rank side of the join. The join key is (src, bucket), so a join
task holds about ``hot_chunk`` pairs of one source, even when a single account
follows a third of the graph. Only the ``MOST_SPLIT`` widest sources are split,
so their table can be broadcast whatever the graph; any other source has less
than one in ``MOST_SPLIT`` of all pairs.

Each round is then: rank rows (one per vertex, plus one per extra bucket)
shuffle to the link partitions, each link emits ``rank / degree * copies``
to its destination, and a grouped sum with map-side partial aggregation
shuffles at most one row per destination per map task. Every vertex also
sends a row to a bucket without links (bucket -1). An outer join keeps it, and
it carries the vertex's own row, with a zero contribution, into the same sum.
So every vertex gets its new rank without a second join and each round reads
the previous ranks exactly once; an unpopular vertex gets exactly ``1.0 - d``. A
heavily followed user therefore costs one partial sum per map task, not one
row per follower.

Within one query plan the link exchange is identical in every round and is
reused. Long runs work on blocks of links instead, which move far less in each
round (see :mod:`followrank.operators.rank_blocks`); only a long history, which
needs every user's rank after each round anyway, persists these links, partitioned
and sorted by the join key. Ranks are checkpointed to the shared checkpoint
folder every few rounds, which bounds both the plan and the recomputation after
an executor loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followrank.operators.graph import pair_counts
from followrank.operators.rank_blocks import first_ranks, next_ranks, rank_blocks, ranked_users
from followrank.session import reliable_checkpoint, written

DEFAULT_DAMPING = 0.85
DEFAULT_ROUNDS = 3

# Distinct followings of one source handled by one join task before the
# source is split into more buckets.
DEFAULT_HOT_CHUNK = 1 << 17

# Sources that are split into buckets, at most: those with the most distinct followings.
MOST_SPLIT = 10_000

# A bucket without links: what a vertex sends there comes back to itself.
BASE_BUCKET = -1

# Runs longer than this keep the links in place and checkpoint ranks periodically.
LAZY_ROUNDS = 5
CHECKPOINT_EVERY = 5


def check_damping(damping: float) -> float:
    if not 0.0 <= float(damping) <= 1.0:
        raise ValueError(f"damping must lie in [0, 1], got {damping}")
    return float(damping)


def check_rounds(rounds: int) -> int:
    if int(rounds) != rounds or rounds < 0:
        raise ValueError(f"rounds must be a non-negative integer, got {rounds}")
    return int(rounds)


def damped(incoming: Column, damping: float) -> Column:
    """``(1.0 - d) + d * incoming`` with both constants as doubles."""
    d = float(damping)
    return F.lit(1.0 - d) + F.lit(d) * incoming


@dataclass
class RankGraph:
    """The graph prepared for ranking: flat links and a vertex table."""

    links: DataFrame
    vertex_table: DataFrame
    cached: bool = False

    def release(self) -> None:
        if self.cached:
            self.links.unpersist()
            self.vertex_table.unpersist()
            self.cached = False


def prepare_graph(edges: DataFrame, hot_chunk: int = DEFAULT_HOT_CHUNK) -> RankGraph:
    """Build the flat links and the vertex table from (src, dst) edges."""
    if hot_chunk < 1:
        raise ValueError("hot_chunk must be at least 1")
    return _graph_of_pairs(pair_counts(edges), hot_chunk)


def _bucketed(pairs: DataFrame, split: DataFrame) -> DataFrame:
    """Links: ``pairs`` with their bucket, where ``split`` (id, buckets) holds the sources with more than one."""
    return pairs.join(split.withColumnRenamed("id", "src"), "src", "left").select(
        "src",
        F.coalesce(F.pmod(F.xxhash64("dst"), F.col("buckets")), F.lit(0)).cast("int").alias("bucket"),
        "dst",
        "copies",
    )


def _graph_of_pairs(pairs: DataFrame, hot_chunk: int) -> RankGraph:
    ends = F.explode(
        F.array(
            F.struct(
                F.col("src").alias("id"),
                F.col("copies").alias("out"),
                F.lit(1).cast("bigint").alias("fanout"),
            ),
            F.struct(
                F.col("dst").alias("id"),
                F.lit(0).cast("bigint").alias("out"),
                F.lit(0).cast("bigint").alias("fanout"),
            ),
        )
    ).alias("e")
    totals = (
        pairs.select(ends)
        .select("e.id", "e.out", "e.fanout")
        .groupBy("id")
        .agg(F.sum("out").alias("degree"), F.sum("fanout").alias("fanout"))
    )
    split = F.broadcast(
        # Both uses of the totals read the same columns, so that they are computed once.
        totals.filter(F.col("fanout") > hot_chunk)
        .orderBy(F.desc("fanout"), F.desc("degree"), "id")
        .limit(MOST_SPLIT)
        .select("id", F.ceil(F.col("fanout") / F.lit(hot_chunk)).cast("int").alias("buckets"))
    )
    vertex_table = totals.join(split, "id", "left").select(
        "id", "degree", F.when(F.col("fanout") > hot_chunk, F.coalesce("buckets", F.lit(1))).otherwise(1).alias("buckets")
    )
    return RankGraph(links=_bucketed(pairs, split), vertex_table=vertex_table)


def cache_graph(graph: RankGraph, partitions: int) -> RankGraph:
    """Persist the links partitioned and sorted by the join key.

    Every round then joins against them without shuffling or sorting them
    again; only the rank rows move.
    """
    links = (
        graph.links.repartition(partitions, "src", "bucket")
        .sortWithinPartitions("src", "bucket")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    vertex_table = graph.vertex_table.persist(StorageLevel.MEMORY_AND_DISK)
    return RankGraph(links=links, vertex_table=vertex_table, cached=True)


def saved_graph(edges: DataFrame, hot_chunk: int = DEFAULT_HOT_CHUNK) -> RankGraph:
    """The prepared graph for several jobs, cached as by :func:`cache_graph`; edges are put into pairs only once."""
    pairs = written(pair_counts(edges), "rank-pairs")
    graph = _graph_of_pairs(pairs, hot_chunk)
    vertex_table = written(graph.vertex_table, "rank-vertices")
    links = _bucketed(pairs, F.broadcast(vertex_table.filter("buckets > 1").select("id", "buckets")))
    return cache_graph(RankGraph(links, vertex_table), int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def initial_ranks(graph: RankGraph) -> DataFrame:
    """Round 0: every vertex at rank 1.0 (with its degree and bucket count)."""
    return graph.vertex_table.select(
        "id",
        # Always 1.0. Reading all columns lets this round share the totals with the others.
        F.when(F.col("degree") + F.col("buckets") > 0, 1.0).otherwise(0.0).alias("rank"),
        "degree",
        "buckets",
    )


def _sender_rows(ranks: DataFrame, with_base: bool) -> DataFrame:
    """Rank rows keyed for the join: one per bucket of a source, plus a base row."""
    sending = F.when(F.col("degree") > 0, F.sequence(F.lit(0), F.col("buckets") - 1)).otherwise(
        F.array().cast("array<int>")
    )
    if with_base:
        sending = F.concat(F.array(F.lit(BASE_BUCKET)), sending)
    return ranks.select(
        F.col("id").alias("src"),
        F.col("rank").alias("sender_rank"),
        "degree",
        "buckets",
        F.explode(sending).alias("bucket"),
    )


def contributions(graph: RankGraph, ranks: DataFrame) -> DataFrame:
    """(src, dst, contribution) per distinct pair: rank(src) / degree(src) * copies."""
    return graph.links.join(_sender_rows(ranks, False), ["src", "bucket"]).select(
        "src",
        "dst",
        (F.col("sender_rank") / F.col("degree") * F.col("copies")).alias("contribution"),
    )


def incoming_sums(graph: RankGraph, ranks: DataFrame) -> DataFrame:
    """Sum of contributions per vertex, with a row for every vertex of ``ranks``.

    Each rank row is read once: its bucket rows meet its links in an outer join,
    which also keeps its base row. The base row carries a zero
    contribution and the vertex's degree and bucket count, so one grouped sum
    gives every vertex all it needs for the next round without another join.
    """
    # A bucket of a split source can be empty too; nothing comes of it.
    joined = graph.links.join(_sender_rows(ranks, True), ["src", "bucket"], "right").filter(
        F.col("dst").isNotNull() | (F.col("bucket") == BASE_BUCKET)
    )
    base = F.col("bucket") == BASE_BUCKET
    sent = joined.select(
        F.when(base, F.col("src")).otherwise(F.col("dst")).alias("id"),
        F.when(base, F.lit(0.0))
        .otherwise(F.col("sender_rank") / F.col("degree") * F.col("copies"))
        .alias("contribution"),
        F.when(base, F.col("degree")).alias("degree"),
        F.when(base, F.col("buckets")).alias("buckets"),
    )
    return sent.groupBy("id").agg(
        F.sum("contribution").alias("incoming"),
        F.max("degree").alias("degree"),
        F.max("buckets").alias("buckets"),
    )


def rank_step(graph: RankGraph, ranks: DataFrame, damping: float = DEFAULT_DAMPING) -> DataFrame:
    """One synchronous round over the flat graph: (id, rank, degree, buckets)."""
    return incoming_sums(graph, ranks).select("id", damped(F.col("incoming"), damping).alias("rank"), "degree", "buckets")


def rank_rounds(
    graph: RankGraph,
    rounds: int,
    damping: float = DEFAULT_DAMPING,
    checkpoint_every: int | None = None,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(t, ranks_t)`` for t = 0 .. rounds, each round reading only the previous one.

    ``checkpoint_every`` truncates lineage with a reliable checkpoint every
    that many rounds; None leaves the plan lazy.
    """
    check_rounds(rounds)
    check_damping(damping)
    ranks = initial_ranks(graph)
    yield 0, ranks
    for t in range(1, rounds + 1):
        ranks = rank_step(graph, ranks, damping)
        if checkpoint_every and t % checkpoint_every == 0 and t < rounds:
            ranks = reliable_checkpoint(ranks)
        yield t, ranks


def pagerank_state(
    edges: DataFrame,
    rounds: int = DEFAULT_ROUNDS,
    damping: float = DEFAULT_DAMPING,
    hot_chunk: int = DEFAULT_HOT_CHUNK,
) -> DataFrame:
    """Ranks after ``rounds`` rounds, with each vertex's out-degree: (id, rank, degree)."""
    check_rounds(rounds)
    check_damping(damping)
    if rounds > LAZY_ROUNDS:
        return _ranked_in_blocks(edges, rounds, damping)
    final = None
    for _, ranks in rank_rounds(prepare_graph(edges, hot_chunk), rounds, damping):
        final = ranks
    return final.select("id", "rank", "degree")


def _ranked_in_blocks(edges: DataFrame, rounds: int, damping: float) -> DataFrame:
    blocks = rank_blocks(edges)
    ranks = first_ranks(blocks, damping)
    for t in range(1, rounds + 1):
        ranks = next_ranks(blocks, ranks, damping)
        if t % CHECKPOINT_EVERY == 0 and t < rounds:
            ranks = reliable_checkpoint(ranks)
    final = reliable_checkpoint(ranked_users(blocks, ranks))
    blocks.release()
    return final


def pagerank(
    edges: DataFrame,
    rounds: int = DEFAULT_ROUNDS,
    damping: float = DEFAULT_DAMPING,
    hot_chunk: int = DEFAULT_HOT_CHUNK,
) -> DataFrame:
    """Every vertex's rank after ``rounds`` rounds: (id, rank).

    Up to ``LAZY_ROUNDS`` rounds this only builds a plan; longer runs compute the ranks at once.
    """
    return pagerank_state(edges, rounds, damping, hot_chunk).select("id", "rank")


def pagerank_history(
    edges: DataFrame,
    rounds: int = DEFAULT_ROUNDS,
    damping: float = DEFAULT_DAMPING,
    hot_chunk: int = DEFAULT_HOT_CHUNK,
) -> DataFrame:
    """Every vertex's rank at every round 0 .. rounds: (iteration, id, rank)."""
    check_rounds(rounds)
    check_damping(damping)
    graph, every = prepare_graph(edges, hot_chunk), None
    if rounds > LAZY_ROUNDS:
        graph, every = cache_graph(graph, int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))), CHECKPOINT_EVERY
    history = graph_history(graph, rounds, damping, every)
    if graph.cached:
        history = reliable_checkpoint(history)
        graph.release()
    return history


def graph_history(graph: RankGraph, rounds: int, damping: float = DEFAULT_DAMPING, checkpoint_every: int | None = None) -> DataFrame:
    """The history of a prepared graph, as :func:`pagerank_history` gives it."""
    frames = [
        ranks.select(F.lit(t).alias("iteration"), "id", "rank", "degree")
        for t, ranks in rank_rounds(graph, rounds, damping, checkpoint_every)
    ]
    return reduce(DataFrame.unionByName, frames)


def pagerank_converged(
    edges: DataFrame,
    tolerance: float = 1e-6,
    max_rounds: int = 100,
    damping: float = DEFAULT_DAMPING,
    block: int = CHECKPOINT_EVERY,
) -> DataFrame:
    """Run rounds until no rank moves by more than ``tolerance`` (or ``max_rounds``).

    Returns (id, rank, rounds). Rounds run in blocks: the rounds of a block
    are persisted as they are computed, one job finds the largest move of
    every round in the block (only those few numbers reach the driver), and
    the block's last round is checkpointed before the next block starts.
    """
    check_damping(damping)
    if max_rounds < 1:
        raise ValueError("max_rounds must be at least 1")
    if block < 1:
        raise ValueError("block must be at least 1")
    graph = rank_blocks(edges)
    start = first_ranks(graph, damping)
    done = 0
    result = None
    while result is None:
        frames = []
        current = start
        for _ in range(min(block, max_rounds - done)):
            current = next_ranks(graph, current, damping, compare=True).persist(StorageLevel.MEMORY_AND_DISK)
            frames.append(current)
        moves = None
        for i, frame in enumerate(frames):
            one = frame.agg(F.max("moved").alias("moved")).select(F.lit(i).alias("i"), "moved")
            moves = one if moves is None else moves.unionByName(one)
        moved = {row["i"]: row["moved"] for row in moves.collect()}
        for i, frame in enumerate(frames):
            value = moved[i]
            if value is None or value <= tolerance or done + i + 1 >= max_rounds:
                result, done = frame, done + i + 1
                break
        if result is None:
            done += len(frames)
            start = reliable_checkpoint(frames[-1])
        keep = result
        for frame in frames:
            if frame is not keep:
                frame.unpersist()
    final = reliable_checkpoint(ranked_users(graph, result).select("id", "rank", F.lit(done).cast("int").alias("rounds")))
    result.unpersist()
    graph.release()
    return final
