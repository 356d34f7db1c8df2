"""Small follower graphs with ranks worked out by hand in exact fractions.

Each pair is one follows row, (user, follower): the follower follows the user.
"""

from __future__ import annotations

from fractions import Fraction

MIXED = [(2, 1), (3, 1), (3, 2), (1, 3), (3, 4), (3, 4), (5, 4), (6, 4), (5, 5), (6, 5), (1, 7)]
CYCLE = [(2, 1), (3, 2), (4, 3), (5, 4), (6, 5), (1, 6)]
STAR = [(1, 2), (1, 3), (1, 9), (1, 10), (1, 11), (1, 100)]
CHAIN = [(2, 1), (3, 2), (4, 3), (5, 4)]
PAIR = [(1, 2)]

# Ranks of the mixed graph after rounds 1, 2 and 3.
MIXED_RANKS = {
    1: {1: 1.85, 2: 0.575, 3: 1.85, 4: 0.15, 5: 0.7875, 6: 0.7875, 7: 0.15},
    2: {1: 1.85, 2: 0.93625, 3: 1.48875, 4: 0.15, 5: 0.5165625, 6: 0.5165625, 7: 0.15},
    3: {1: 1.5429375, 2: 0.93625, 3: 1.7958125, 4: 0.15, 5: 0.4014140625, 6: 0.4014140625, 7: 0.15},
}
MIXED_TOP = [3, 1, 2, 6, 5]
MIXED_ROUND0_LINES = [
    "1\t1.0 2,3,",
    "2\t1.0 3,",
    "3\t1.0 1,",
    "4\t1.0 3,3,5,6,",
    "5\t1.0 5,6,",
    "6\t1.0 ,",
    "7\t1.0 1,",
]


def exact_pagerank(pairs, rounds=3, damping=Fraction(85, 100)):
    """Expected ranks, computed in exact fractions: {id: Fraction}."""
    out_edges = {}
    vertices = set()
    for user, follower in pairs:
        out_edges.setdefault(follower, []).append(user)
        vertices.update((user, follower))
    rank = {v: Fraction(1) for v in vertices}
    for _ in range(rounds):
        incoming = {v: Fraction(0) for v in vertices}
        for src, dsts in out_edges.items():
            for dst in dsts:
                incoming[dst] += rank[src] / len(dsts)
        rank = {v: (1 - damping) + damping * incoming[v] for v in vertices}
    return rank


def edges_frame(spark, pairs):
    """A follows frame from (user, follower) pairs."""
    return spark.createDataFrame(pairs, "user_id bigint, follower_id bigint")
