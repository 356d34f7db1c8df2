"""PageRank semantics on hand-worked graphs, and properties of the update."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from followrank.operators import graph, ranking, state, topk
from followrank.operators.graph import follow_edges
from tests.graphs import (
    CHAIN,
    CYCLE,
    MIXED,
    MIXED_RANKS,
    MIXED_TOP,
    PAIR,
    STAR,
    edges_frame,
    exact_pagerank,
)


def ranks_of(df):
    return {r["id"]: r["rank"] for r in df.collect()}


def edges(spark, pairs):
    return follow_edges(edges_frame(spark, pairs))


@pytest.mark.parametrize("rounds", [1, 2, 3])
def test_mixed_graph_each_round(spark, rounds):
    got = ranks_of(ranking.pagerank(edges(spark, MIXED), rounds))
    assert set(got) == set(MIXED_RANKS[rounds])
    for v, expected in MIXED_RANKS[rounds].items():
        assert got[v] == pytest.approx(expected, abs=1e-12)


def test_unfollowed_user_gets_exact_floor(spark):
    got = ranks_of(ranking.pagerank(edges(spark, MIXED), 3))
    assert got[4] == 0.15000000000000002
    assert got[7] == 0.15000000000000002


@pytest.mark.parametrize(
    "pairs, top",
    [
        (MIXED, MIXED_TOP),
        (CYCLE, [6, 5, 4, 3, 2]),
        (STAR, [1, 100, 11, 10, 9]),
        (CHAIN, [5, 4, 3, 2, 1]),
        (PAIR, [1, 2]),
    ],
)
def test_leaders_break_ties_by_larger_id(spark, pairs, top):
    leaders = topk.top_ranks(ranking.pagerank(edges(spark, pairs), 3), 5).collect()
    assert [r["id"] for r in leaders] == top


def test_small_graphs_match_exact_fractions(spark):
    for pairs in (CYCLE, STAR, CHAIN, PAIR, MIXED):
        got = ranks_of(ranking.pagerank(edges(spark, pairs), 3))
        exact = exact_pagerank(pairs)
        assert set(got) == set(exact)
        for v, value in exact.items():
            assert got[v] == pytest.approx(float(value), abs=1e-12)


def test_empty_graph_gives_no_rows(spark):
    empty = edges_frame(spark, [])
    assert topk.top_ranks(ranking.pagerank(follow_edges(empty), 3), 5).collect() == []


def test_zero_rounds_is_all_ones(spark):
    got = ranks_of(ranking.pagerank(edges(spark, MIXED), 0))
    assert set(got.values()) == {1.0}


def test_history_has_every_vertex_every_round(spark):
    history = ranking.pagerank_history(edges(spark, MIXED), 3).collect()
    assert len(history) == 4 * 7
    by_round = {}
    for r in history:
        by_round.setdefault(r["iteration"], {})[r["id"]] = r["rank"]
    assert set(by_round[0].values()) == {1.0}
    for t in (1, 2, 3):
        for v, expected in MIXED_RANKS[t].items():
            assert by_round[t][v] == pytest.approx(expected, abs=1e-12)


def test_parameters_are_validated(spark):
    e = edges(spark, MIXED)
    with pytest.raises(ValueError):
        ranking.pagerank(e, -1)
    with pytest.raises(ValueError):
        ranking.pagerank(e, 3, damping=1.5)
    with pytest.raises(ValueError):
        topk.top_ranks(ranking.pagerank(e), -2)


def test_hot_sources_split_into_buckets_give_same_ranks(spark):
    # A follower of many users: with a tiny chunk its links spread over buckets.
    pairs = [(u, 1) for u in range(2, 60)] + [(1, u) for u in range(2, 30)] + [(5, 1), (5, 1)]
    plain = ranks_of(ranking.pagerank(edges(spark, pairs), 3))
    split = ranks_of(ranking.pagerank(edges(spark, pairs), 3, hot_chunk=3))
    exact = exact_pagerank(pairs)
    assert set(plain) == set(split) == set(exact)
    for v, value in exact.items():
        assert plain[v] == pytest.approx(float(value), abs=1e-12)
        assert split[v] == pytest.approx(float(value), abs=1e-12)


def test_long_run_with_checkpoints_matches_exact(spark):
    got = ranks_of(ranking.pagerank(edges(spark, MIXED), 12))
    exact = exact_pagerank(MIXED, rounds=12)
    for v, value in exact.items():
        assert got[v] == pytest.approx(float(value), abs=1e-12)


def test_converged_stops_at_first_quiet_round(spark):
    out = ranking.pagerank_converged(edges(spark, CHAIN), tolerance=1e-9, max_rounds=50, block=3)
    rows = out.collect()
    rounds = {r["rounds"] for r in rows}
    assert len(rounds) == 1
    t = rounds.pop()
    # Vertex k of the chain settles in round k, so round 6 is the first that moves nothing.
    assert t == 6
    exact = exact_pagerank(CHAIN, rounds=t)
    for r in rows:
        assert r["rank"] == pytest.approx(float(exact[r["id"]]), abs=1e-12)


def test_converged_respects_round_limit(spark):
    out = ranking.pagerank_converged(edges(spark, MIXED), tolerance=0.0, max_rounds=4, block=3)
    assert {r["rounds"] for r in out.collect()} == {4}


def test_state_steps_equal_flat_rounds(spark):
    e = edges(spark, MIXED)
    s = state.initial_state_from_edges(e)
    for _ in range(3):
        s = state.state_step(s)
    got = ranks_of(s)
    flat = ranks_of(ranking.pagerank(e, 3))
    assert set(got) == set(flat)
    for v in flat:
        assert got[v] == pytest.approx(flat[v], abs=1e-12)


def test_state_step_adds_ids_found_only_in_lists(spark):
    s = spark.createDataFrame(
        [(1, 2.0, [7, 7, 1]), (2, 1.0, [])], "id bigint, rank double, followings array<bigint>"
    )
    got = {r["id"]: (r["rank"], r["followings"]) for r in state.state_step(s).collect()}
    assert got[7] == (pytest.approx(0.15 + 0.85 * 4 / 3), [])
    assert got[1][1] == [1, 7, 7]
    assert got[2] == (pytest.approx(0.15), [])


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-5, 12), st.integers(-5, 12)), min_size=1, max_size=40
    )
)
def test_properties_on_random_graphs(spark, pairs):
    e = edges(spark, pairs)
    verts = {v for p in pairs for v in p}
    d = 0.85
    history = ranking.pagerank_history(e, 3).collect()
    by_round = {}
    for r in history:
        by_round.setdefault(r["iteration"], {})[r["id"]] = (r["rank"], r["degree"])
    exact = exact_pagerank(pairs)
    for t in range(4):
        assert set(by_round[t]) == verts
        assert all(rank >= 1 - d - 1e-12 for rank, _ in by_round[t].values())
    for t in range(3):
        total = sum(rank for rank, _ in by_round[t].values())
        dangling = sum(rank for rank, deg in by_round[t].values() if deg == 0)
        nxt = sum(rank for rank, _ in by_round[t + 1].values())
        assert nxt == pytest.approx((1 - d) * len(verts) + d * (total - dangling), rel=1e-9)
    for v, value in exact.items():
        assert by_round[3][v][0] == pytest.approx(float(value), abs=1e-9)


def test_partitioning_does_not_change_ranks(spark):
    base = edges_frame(spark, MIXED * 3)
    one = ranks_of(ranking.pagerank(follow_edges(base.coalesce(1)), 3))
    many = ranks_of(ranking.pagerank(follow_edges(base.repartition(7).orderBy(F.rand(3))), 3))
    for v in one:
        assert one[v] == pytest.approx(many[v], abs=1e-9)


def test_adjacency_lists_keep_repeats_sorted(spark):
    got = {r["id"]: r["followings"] for r in graph.adjacency_lists(edges(spark, MIXED)).collect()}
    assert got == {1: [2, 3], 2: [3], 3: [1], 4: [3, 3, 5, 6], 5: [5, 6], 6: [], 7: [1]}


def test_hub_graph_with_hot_follower_and_copied_pair(spark):
    # A skewed graph made up for the test: user 0 is followed by every user,
    # user 1 follows every user, and the pair (2 follows 3) is recorded as
    # often as all other rows together.
    n = 600
    pairs = [(0, u) for u in range(1, n)] + [(u, 1) for u in range(2, n)] + [(3, 2)] * (2 * n)
    e = follow_edges(edges_frame(spark, pairs).repartition(8))
    graph = ranking.prepare_graph(e, hot_chunk=50)
    spread = (
        graph.links.filter((F.col("src") == 1) & (F.col("bucket") >= 0))
        .groupBy("bucket")
        .count()
        .collect()
    )
    assert len(spread) == 12
    assert max(r["count"] for r in spread) < n // 4
    got = ranks_of(ranking.pagerank(e, 3, hot_chunk=50))
    exact = exact_pagerank(pairs)
    assert set(got) == set(exact)
    for v, value in exact.items():
        assert got[v] == pytest.approx(float(value), rel=1e-12)
    top = topk.top_ranks(ranking.pagerank(e, 3, hot_chunk=50), 2).collect()
    assert top[0]["id"] == 0


def test_long_history_matches_exact(spark):
    history = ranking.pagerank_history(edges(spark, MIXED), 8).collect()
    by_round = {}
    for r in history:
        by_round.setdefault(r["iteration"], {})[r["id"]] = r["rank"]
    assert sorted(by_round) == list(range(9))
    exact = exact_pagerank(MIXED, rounds=8)
    for v, value in exact.items():
        assert by_round[8][v] == pytest.approx(float(value), abs=1e-12)


def test_long_runs_of_an_empty_graph_give_no_rows(spark):
    empty = edges(spark, [])
    assert ranking.pagerank(empty, 12).collect() == []
    assert ranking.pagerank_converged(empty).collect() == []


def test_saved_graph_gives_its_history_with_split_followers(spark):
    pairs = [(u, 1) for u in range(2, 40)] + [(1, u) for u in range(2, 30)] + [(5, 1), (5, 1)]
    graph = ranking.saved_graph(edges(spark, pairs), hot_chunk=5)
    assert graph.links.filter("src = 1").select("bucket").distinct().count() > 1
    history = {(r["iteration"], r["id"]): r["rank"] for r in ranking.graph_history(graph, 3).collect()}
    graph.release()
    assert history == {(t, v): pytest.approx(float(r), abs=1e-12) for t in range(4) for v, r in exact_pagerank(pairs, t).items()}
