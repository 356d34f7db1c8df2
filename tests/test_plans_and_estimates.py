"""Plan shapes that matter at scale, and the accuracy of the cheap estimates."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from followrank.operators import approx, profile, ranking, topk
from followrank.operators.graph import follow_edges
from followrank.plans import reports
from followrank.sources.tables import read_follow_edges
from tests.graphs import MIXED, edges_frame


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_plan_has_no_python_and_no_cartesian(spark, tiny_tables):
    ranks = ranking.pagerank(read_follow_edges(spark, tiny_tables), 3)
    plan = plan_text(topk.top_ranks(ranks, 5))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_the_two_id_columns(spark, tiny_tables):
    plan = plan_text(read_follow_edges(spark, tiny_tables))
    assert "ReadSchema: struct<user_id:bigint,follower_id:bigint>" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark):
    df = spark.range(0, 2000).select(
        (F.col("id") % 3).alias("g"), F.col("id").alias("id"), (F.col("id") * 7 % 101).cast("double").alias("rank")
    )
    best = topk.top_k_per_group(df, ["g"], 5)
    plan = plan_text(best)
    assert "WindowGroupLimit" in plan
    rows = best.collect()
    assert len(rows) == 15
    for g in range(3):
        mine = sorted((r for r in rows if r["g"] == g), key=lambda r: r["position"])
        expect = sorted(
            ((i * 7 % 101, i) for i in range(2000) if i % 3 == g), key=lambda t: (-t[0], -t[1])
        )[:5]
        assert [(r["rank"], r["id"]) for r in mine] == [(float(a), b) for a, b in expect]


def test_long_runs_reuse_partitioned_links(spark):
    graph = ranking.cache_graph(ranking.prepare_graph(follow_edges(edges_frame(spark, MIXED))), 8)
    try:
        step = ranking.rank_step(graph, ranking.initial_ranks(graph))
        plan = step._jdf.queryExecution().sparkPlan().toString()
        assert "InMemoryTableScan" in plan
    finally:
        graph.release()


def test_heavy_hitters_bounds(spark):
    # A skewed column made up for the test: a few heavy values, some near the bounds, and many rare ones.
    heavy = {1: 60_000, 2: 2_500, 3: 2_000, 4: 1_900, 5: 990, 6: 500}
    rows = sum(heavy.values()) + 132_110
    df = spark.createDataFrame([(v, c) for v, c in heavy.items()], "user_id bigint, copies int").selectExpr(
        "explode(array_repeat(user_id, copies)) AS user_id"
    ).unionAll(spark.range(100, 132_210).selectExpr("id % 60000 + 100 AS user_id")).repartition(6)
    assert df.count() == rows
    found = approx.heavy_hitters(df, "user_id", 0.01)
    got = {r["user_id"]: r["estimate"] for r in found.collect()}
    assert {v for v, c in heavy.items() if c >= 0.01 * rows} <= set(got)
    assert all(heavy.get(v, 0) >= 0.005 * rows and abs(e - heavy[v]) <= 0.001 * rows for v, e in got.items())
    assert "Python" not in found._jdf.queryExecution().toString() and "Pandas" not in found._jdf.queryExecution().toString()


def test_approx_distinct_within_five_percent(spark):
    edges = spark.range(0, 20000).select((F.col("id") % 7919).alias("src"), (F.col("id") % 3001 + 10000).alias("dst"))
    est = approx.approx_distinct_ids(edges).first()["estimated_vertices"]
    assert abs(est - (7919 + 3001)) <= 0.05 * (7919 + 3001)


def test_exact_quantiles_are_nearest_rank(spark):
    rng = random.Random(3)
    vals = [float(rng.randrange(0, 50)) for _ in range(997)]
    df = spark.createDataFrame([(v,) for v in vals], "rank double").repartition(5)
    got = {r["q"]: r["rank"] for r in profile.exact_quantiles(df, "rank").collect()}
    ordered = sorted(vals)
    for q in (0.5, 0.9, 0.99, 0.999):
        assert got[q] == ordered[max(1, math.ceil(q * len(vals))) - 1]


def test_exact_quantiles_split_a_shared_value(spark):
    # Most rows share one value; the id tiebreak spreads them over partitions.
    rows = [(i, 0.15 if i < 700 else float(i)) for i in range(1000)]
    df = spark.createDataFrame(rows, "id bigint, rank double")
    got = {r["q"]: r["rank"] for r in profile.exact_quantiles(df, "rank", tiebreak="id").collect()}
    ordered = sorted(v for _, v in rows)
    for q in (0.5, 0.9, 0.99, 0.999):
        assert got[q] == ordered[math.ceil(q * 1000) - 1]


def test_approx_quantiles_close_in_position(spark):
    vals = [float(i) for i in range(5000)]
    df = spark.createDataFrame([(v,) for v in vals], "rank double")
    got = {r["q"]: r["rank"] for r in profile.approx_quantiles(df, "rank").collect()}
    for q, v in got.items():
        assert abs(v - q * 5000) <= 0.01 * 5000


def test_rounds_share_one_shuffle_of_links(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        top = topk.top_ranks(ranking.pagerank(follow_edges(edges_frame(spark, MIXED)), 3), 5)
        top.collect()
        final = plan_text(top).split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    by_source = [line for line in final.splitlines() if "Exchange hashpartitioning(src" in line and "bucket" in line]
    assert sum("ReusedExchange" in line for line in by_source) == 2
    assert sum("ReusedExchange" not in line for line in by_source) == 4  # the ranks of three rounds, and the links


def test_a_ranking_reads_the_graph_once(spark, tiny_tables):
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for query in (reports.top_ranks, reports.pagerank, reports.pagerank_history, reports.incoming_rank):
            assert plan_text(query(spark, tiny_tables)).split("== Physical Plan ==")[-1].count("FileScan parquet") == 1, query
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
