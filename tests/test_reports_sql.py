"""Every report with reference SQL matches DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pytest

from followrank.plans import reports, saved

CASES = {
    "follow_edges": (reports.follow_edges, reports.FOLLOW_EDGES_SQL),
    "vertices": (reports.vertices, reports.VERTICES_SQL),
    "out_degree": (reports.out_degree, reports.OUT_DEGREE_SQL),
    "in_degree": (reports.in_degree, reports.IN_DEGREE_SQL),
    "adjacency_lists": (reports.adjacency_lists, reports.ADJACENCY_LISTS_SQL),
    "self_loops": (reports.self_loops, reports.SELF_LOOPS_SQL),
    "repeat_edges": (reports.repeat_edges, reports.REPEAT_EDGES_SQL),
    "dangling_users": (reports.dangling_users, reports.DANGLING_USERS_SQL),
    "users_without_followers": (reports.users_without_followers, reports.USERS_WITHOUT_FOLLOWERS_SQL),
    "out_degree_histogram": (reports.out_degree_histogram, reports.OUT_DEGREE_HISTOGRAM_SQL),
    "in_degree_histogram": (reports.in_degree_histogram, reports.IN_DEGREE_HISTOGRAM_SQL),
    "top_followed": (reports.top_followed, reports.TOP_FOLLOWED_SQL),
    "top_following": (reports.top_following, reports.TOP_FOLLOWING_SQL),
    "graph_profile": (reports.graph_profile, reports.GRAPH_PROFILE_SQL),
    "initial_state": (reports.initial_state, reports.INITIAL_STATE_SQL),
    "rank_contributions": (reports.rank_contributions, reports.RANK_CONTRIBUTIONS_SQL),
    "incoming_rank": (reports.incoming_rank, reports.INCOMING_RANK_SQL),
    "pagerank_step": (reports.pagerank_step, reports.PAGERANK_STEP_SQL),
    "pagerank": (reports.pagerank, reports.PAGERANK_SQL),
    "pagerank_history": (reports.pagerank_history, reports.PAGERANK_HISTORY_SQL),
    "top_ranks": (reports.top_ranks, reports.TOP_RANKS_SQL),
    "pagerank_long_run": (reports.pagerank_long_run, reports.PAGERANK_LONG_RUN_SQL),
    "top_influencers_custom": (reports.top_influencers_custom, reports.TOP_INFLUENCERS_CUSTOM_SQL),
    "damping_sweep": (reports.damping_sweep, reports.DAMPING_SWEEP_SQL),
    "top_ranks_per_round": (reports.top_ranks_per_round, reports.TOP_RANKS_PER_ROUND_SQL),
    "rank_totals": (reports.rank_totals, reports.RANK_TOTALS_SQL),
    "rank_change": (reports.rank_change, reports.RANK_CHANGE_SQL),
    "top_contributors": (reports.top_contributors, reports.TOP_CONTRIBUTORS_SQL),
    "influencer_profile": (reports.influencer_profile, reports.INFLUENCER_PROFILE_SQL),
    "rank_quantiles": (reports.rank_quantiles, reports.RANK_QUANTILES_SQL),
    "import_source_summary": (reports.import_source_summary, reports.IMPORT_SOURCE_SUMMARY_SQL),
    "import_line_rejects": (reports.import_line_rejects, reports.IMPORT_LINE_REJECTS_SQL),
    "ingest_follow_imports": (saved.ingest_follow_imports, reports.INGEST_FOLLOW_IMPORTS_SQL),
    "merged_follows": (saved.merged_follows, reports.MERGED_FOLLOWS_SQL),
    "rank_state_sink": (saved.rank_state_sink, saved.RANK_STATE_SINK_SQL),
    "top_ranks_sink": (saved.top_ranks_sink, reports.TOP_RANKS_SQL),
    "incremental_pagerank": (saved.incremental_pagerank, reports.MERGED_PAGERANK_SQL),
    "reload_history": (saved.reload_history, reports.PAGERANK_HISTORY_SQL),
    "legacy_layout_snapshot": (saved.legacy_layout_snapshot, saved.LEGACY_LAYOUT_SNAPSHOT_SQL),
    "snapshot_orphan_ids": (saved.snapshot_orphan_ids, saved.SNAPSHOT_ORPHAN_IDS_SQL),
    "snapshot_profile": (saved.snapshot_profile, saved.SNAPSHOT_PROFILE_SQL),
}

TABLES = ["follows", "follow_lines", "follow_imports", "rank_state_lines"]


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, tables, name):
    folder, con = tables
    query, sql = CASES[name]
    df = query(spark, folder)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    rel = con.sql(sql)
    want = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert _same(g, w), (g, w)
