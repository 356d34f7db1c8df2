"""Audiences, campaigns and feeds against plain SQL and plain Python."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import duckdb
import pytest

from followrank.operators import reach
from followrank.operators.comparisons import snapshot_diff
from followrank.operators.graph import follow_edges
from tests.graphs import edges_frame as pairs_frame
from tests.test_reports_sql import _key


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder, con = os.path.join(data_root, request.param), duckdb.connect()
    for t in ("follows", "follow_lines", "follow_imports", "rank_state_lines", "full_run_state_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


def edges_frame(spark, pairs):
    return follow_edges(pairs_frame(spark, pairs))


def busy_graph() -> list[tuple[int, int]]:
    """(user, follower) pairs made up for the test: user 0 is followed by many and follows many."""
    drawn = random.Random(3)
    pairs = [(0, i) for i in range(1, 60)] + [(i, 0) for i in range(40, 110)]
    return pairs + [(drawn.randrange(120), drawn.randrange(120)) for _ in range(400)]


def test_messages_spread_over_follows_that_are_grouped_once(spark, monkeypatch):
    """A second grouping in the same tasks would hold all their follows in memory twice."""
    given = []

    def graph_of(edges, hot_chunk):
        given.append(edges._jdf.queryExecution().optimizedPlan().toString())
        return saved_graph(edges, hot_chunk)

    saved_graph = reach.saved_graph
    monkeypatch.setattr(reach, "saved_graph", graph_of)
    got = reach.message_reach(edges_frame(spark, [(1, 2), (1, 2), (2, 3), (1, 1), (3, 4), (3, 2)]), [1]).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, 1, 1), (1, 2, 1, 2), (1, 3, 1, 3)]
    assert len(given) == 1 and "Aggregate" not in given[0]


def picked(pairs: list[tuple[int, int]], picks: int) -> list[tuple]:
    members = defaultdict(set)
    for user, follower in pairs:
        if user != follower:
            members[user].add(follower)
    rows, reached = [], set()
    for position in range(1, picks + 1):
        added, user = max(((len(m - reached), u) for u, m in members.items()), default=(0, None))
        if not added:
            break
        reached |= members[user]
        rows.append((position, user, len(members[user]), added, len(reached)))
    return rows


def spread(pairs: list[tuple[int, int]], start: int) -> list[tuple]:
    seen, front, rows = {start}, {start}, []
    while front := {f for u, f in pairs if u in front} - seen:
        seen |= front
        rows.append((start, len(rows) + 1, len(front), len(seen) - 1))
    return rows


def test_messages_spread_to_the_end(spark):
    chain = [(i, i + 1) for i in range(200, 212)] + [(212, 205)]
    pairs = busy_graph() + chain
    starts = [0, 200, 211, 7]
    got = reach.message_reach(edges_frame(spark, pairs), starts, hot_chunk=10).collect()
    assert sorted(map(tuple, got)) == sorted(r for s in starts for r in spread(pairs, s))


def test_two_records_of_one_id_fail(spark):
    state = spark.createDataFrame([(1, 1.0, [2]), (1, 1.0, [2])], "id long, rank double, followings array<long>")
    assert snapshot_diff(state.limit(1), state.limit(1)).count() == 0
    with pytest.raises(Exception, match="two records"):
        snapshot_diff(state, state.limit(1)).collect()
