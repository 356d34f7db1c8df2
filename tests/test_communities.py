"""Communities are found in graphs that were built with them, and every user gets one."""

from __future__ import annotations

import random

from followrank.operators import community_moves
from followrank.operators.communities import follow_communities
from followrank.operators.graph import follow_edges
from followrank.operators.groups import join_groups
from followrank.session import written
from tests.graphs import edges_frame


def _planted(groups=4, users=30):
    """Each user follows six of their own group, one of any group, and the celebrity 1000."""
    draw = random.Random(3)
    pairs = []
    for user in range(groups * users):
        own = [u for u in range(groups * users) if u % groups == user % groups and u != user]
        pairs += [(u, user) for u in draw.sample(own, 6)]
        pairs += [(draw.randrange(groups * users), user), (1000, user)]
    return pairs


def test_planted_communities_are_found_despite_a_celebrity(spark):
    pairs = _planted()
    # A small chunk deals the celebrity's links into several buckets.
    rows = follow_communities(follow_edges(edges_frame(spark, pairs)), hot_chunk=20).collect()
    found = {r["id"]: r["community"] for r in rows}
    assert len(found) == len(rows) == 121
    by_group = [{found[u] for u in range(120) if u % 4 == g} for g in range(4)]
    assert [len(c) for c in by_group] == [1, 1, 1, 1]
    assert len(set.union(*by_group)) == 4

    ties = {(a, b) for a, b in pairs if a != b}
    for r in rows:
        ends = [found[x] == r["community"] for pair in ties for x in pair]
        inside = [1 for a, b in ties for _ in (a, b) if found[a] == found[b] == r["community"]]
        assert (r["ties"], r["inside"]) == (sum(ends), len(inside))


def test_rounds_move_users_not_ties(spark, monkeypatch):
    """Ties that are ten times as many are kept once, and what a round saves doesn't grow with them."""
    saved = []

    def noted(df, label):
        kept = written(df, label)
        if label in ("communities", "community-volumes"):
            saved.append(sum(len(r[c] or b"") for r in kept.collect() for c in "abcd"))
        return kept

    monkeypatch.setattr(community_moves, "written", noted)
    draw = random.Random(5)
    sizes = []
    for follows in (4, 40):
        pairs = [(u, user) for user in range(300) for u in draw.sample(range(300), follows)]
        saved.clear()
        follow_communities(follow_edges(edges_frame(spark, pairs)), rounds=2, levels=1)
        sizes.append(max(saved))
    assert sizes[1] < 2 * sizes[0]


def test_communities_do_not_depend_on_segments_or_wide_users(spark, monkeypatch):
    # Some follows are mutual, and some come twice.
    pairs = _planted(users=12)
    edges = follow_edges(edges_frame(spark, pairs + [(b, a) for a, b in pairs[::5]] + pairs[::7]))
    whole = sorted(map(tuple, follow_communities(edges, rounds=4, levels=2).collect()))
    monkeypatch.setattr(community_moves, "SMALL_SEGMENT_TIES", 100)
    # With a chunk of 1 nearly every user is wide.
    for hot_chunk in (1, 15, 1000):
        assert sorted(map(tuple, follow_communities(edges, rounds=4, levels=2, hot_chunk=hot_chunk).collect())) == whole


def test_no_follows_give_no_communities(spark):
    assert follow_communities(follow_edges(edges_frame(spark, []))).collect() == []


def test_rows_meet_their_group_however_wide(spark):
    rows = spark.range(5000).selectExpr("if(id % 3 = 0, 0, id) AS g", "id")
    sizes = rows.groupBy("g").count()
    got = join_groups(rows, sizes, ["g"], "count", 5000).select("id", "g", "count").collect()
    assert sorted(tuple(r) for r in got) == [(i, 0, 1667) if i % 3 == 0 else (i, i, 1) for i in range(5000)]
