"""Graph and ranking reports over a folder of typed tables.

Every function here takes ``(spark, tables_dir)`` and returns a lazy
DataFrame over the ``follows`` table (and, for imports, ``follow_imports``).
The ``*_SQL`` constants state the same results in plain SQL over tables
registered under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followrank.operators import approx, graph, imports, profile, ranking, state, topk
from followrank.session import reliable_checkpoint
from followrank.sources.tables import read_follow_edges, read_follows, read_table

# ---------------------------------------------------------------------------
# Reference SQL building blocks.

def edges_cte(table: str = "follows") -> str:
    """CTEs ``e`` (edges), ``v`` (vertices), ``deg`` (out-degrees) and ``w`` (edges with degree)."""
    return f"""e AS (SELECT follower_id AS src, user_id AS dst FROM {table}),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
deg AS (SELECT v.id, count(e.dst) AS degree FROM v LEFT JOIN e ON e.src = v.id GROUP BY v.id),
w AS (SELECT e.src, e.dst, deg.degree FROM e JOIN deg ON deg.id = e.src)"""


EDGES_CTE = edges_cte()


def rounds_sql(rounds: int, damping: float = 0.85, prefix: str = "r") -> str:
    """CTEs ``r0`` .. ``r<rounds>`` computing the ranks of each round in SQL."""
    d = repr(float(damping))
    parts = [f"{prefix}0 AS (SELECT id, 1::DOUBLE AS rank FROM v)"]
    for t in range(1, rounds + 1):
        parts.append(
            f"{prefix}s{t} AS (SELECT w.dst AS id, sum(r.rank / w.degree) AS s FROM w "
            f"JOIN {prefix}{t - 1} r ON r.id = w.src GROUP BY w.dst),\n"
            f"{prefix}{t} AS (SELECT id, (1 - {d}::DOUBLE) + {d}::DOUBLE * coalesce(s, 0) AS rank "
            f"FROM v LEFT JOIN {prefix}s{t} USING (id))"
        )
    return ",\n".join(parts)


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


ADJ_CTE = """adj AS (SELECT v.id, coalesce(list(e.dst ORDER BY e.dst) FILTER (WHERE e.dst IS NOT NULL), []) AS followings
        FROM v LEFT JOIN e ON e.src = v.id GROUP BY v.id)"""

# ---------------------------------------------------------------------------
# Graph structure.

FOLLOW_EDGES_SQL = _with(EDGES_CTE) + "SELECT src, dst FROM e"


def follow_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follows as directed edges: (src = follower, dst = followed user), repeats kept."""
    return read_follow_edges(spark, tables_dir)


VERTICES_SQL = _with(EDGES_CTE) + "SELECT id FROM v"


def vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user id that appears as follower or followed, once."""
    return graph.vertices(read_follow_edges(spark, tables_dir))


OUT_DEGREE_SQL = _with(EDGES_CTE) + "SELECT id, degree AS out_degree FROM deg"


def out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users each user follows, repeats counted, zero for those who follow nobody."""
    return graph.out_degree(read_follow_edges(spark, tables_dir))


IN_DEGREE_SQL = _with(EDGES_CTE) + (
    "SELECT v.id, count(e.src) AS in_degree FROM v LEFT JOIN e ON e.dst = v.id GROUP BY v.id"
)


def in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's follower count, repeats counted, zero for users nobody follows."""
    return graph.in_degree(read_follow_edges(spark, tables_dir))


ADJACENCY_LISTS_SQL = _with(EDGES_CTE, ADJ_CTE) + "SELECT id, followings FROM adj"


def adjacency_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every user, the ascending list of users it follows, repeats kept."""
    return graph.adjacency_lists(read_follow_edges(spark, tables_dir))


SELF_LOOPS_SQL = (
    "SELECT user_id AS id, count(*) AS loops FROM follows WHERE user_id = follower_id GROUP BY user_id"
)


def self_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who follow themselves, with the number of such rows."""
    return profile.self_loops(read_follow_edges(spark, tables_dir))


REPEAT_EDGES_SQL = (
    "SELECT follower_id AS src, user_id AS dst, count(*) AS copies FROM follows "
    "GROUP BY follower_id, user_id HAVING count(*) > 1"
)


def repeat_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow pairs recorded more than once, with their number of copies."""
    return profile.repeat_edges(read_follow_edges(spark, tables_dir))


DEGREES_CTE = """dg AS (SELECT v.id,
    (SELECT count(*) FROM e WHERE e.src = v.id) AS out_degree,
    (SELECT count(*) FROM e WHERE e.dst = v.id) AS in_degree FROM v)"""

DANGLING_USERS_SQL = _with(EDGES_CTE, DEGREES_CTE) + (
    "SELECT id, in_degree AS followers FROM dg WHERE out_degree = 0"
)


def dangling_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who follow nobody (their rank is lost each round), with follower counts."""
    return profile.dangling_users(read_follow_edges(spark, tables_dir))


USERS_WITHOUT_FOLLOWERS_SQL = _with(EDGES_CTE, DEGREES_CTE) + (
    "SELECT id, out_degree AS following FROM dg WHERE in_degree = 0"
)


def users_without_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users nobody follows (their rank is the floor), with how many users they follow."""
    return profile.users_without_followers(read_follow_edges(spark, tables_dir))


OUT_DEGREE_HISTOGRAM_SQL = _with(EDGES_CTE, DEGREES_CTE) + (
    "SELECT out_degree, count(*) AS users FROM dg GROUP BY out_degree"
)


def out_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users follow each number of users, zero included."""
    return profile.degree_histogram(read_follow_edges(spark, tables_dir), "out")


IN_DEGREE_HISTOGRAM_SQL = _with(EDGES_CTE, DEGREES_CTE) + (
    "SELECT in_degree, count(*) AS users FROM dg GROUP BY in_degree"
)


def in_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users have each follower count, zero included."""
    return profile.degree_histogram(read_follow_edges(spark, tables_dir), "in")


TOP_FOLLOWED_SQL = """SELECT CAST(row_number() OVER (ORDER BY followers DESC, id DESC) AS INTEGER) AS position,
       id, followers
FROM (SELECT user_id AS id, count(*) AS followers FROM follows GROUP BY user_id)
ORDER BY followers DESC, id DESC LIMIT 5"""


def top_followed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five users with the most followers, repeats counted, larger id first on ties."""
    return profile.top_degree(read_follow_edges(spark, tables_dir), "in", 5)


TOP_FOLLOWING_SQL = """SELECT CAST(row_number() OVER (ORDER BY following DESC, id DESC) AS INTEGER) AS position,
       id, following
FROM (SELECT follower_id AS id, count(*) AS following FROM follows GROUP BY follower_id)
ORDER BY following DESC, id DESC LIMIT 5"""


def top_following(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five users who follow the most users: bulk followers that spread rank thinly."""
    return profile.top_degree(read_follow_edges(spark, tables_dir), "out", 5)


GRAPH_PROFILE_SQL = _with(EDGES_CTE, DEGREES_CTE) + """SELECT
  (SELECT count(*) FROM v) AS vertices,
  (SELECT count(*) FROM e) AS edges,
  (SELECT count(*) FROM e) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e)) AS repeat_edges,
  (SELECT count(*) FROM e WHERE src = dst) AS self_loops,
  (SELECT count(*) FROM dg WHERE out_degree = 0) AS dangling,
  (SELECT count(*) FROM dg WHERE in_degree = 0) AS no_followers,
  (SELECT coalesce(max(in_degree), 0) FROM dg) AS max_in,
  (SELECT coalesce(max(out_degree), 0) FROM dg) AS max_out"""


def graph_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile: size, repeat and self follows, dangling and unfollowed users, largest degrees."""
    return profile.graph_profile(read_follow_edges(spark, tables_dir))


def approx_vertex_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct users (HyperLogLog), to size a ranking run."""
    return approx.approx_distinct_ids(read_follow_edges(spark, tables_dir))


def approx_top_followed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users holding at least 1% of all follow rows, with estimated follower counts."""
    follows = read_follows(spark, tables_dir)
    return approx.heavy_hitters(follows, "user_id", share=0.01).select(
        "user_id", F.col("estimate").cast("double").alias("estimated_followers")
    )


# ---------------------------------------------------------------------------
# Round-0 state and one round.

INITIAL_STATE_SQL = _with(EDGES_CTE, ADJ_CTE) + "SELECT id, 1::DOUBLE AS rank, followings FROM adj"


def initial_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-0 state: every user at rank 1.0 with the sorted list of users it follows."""
    return state.initial_state_from_edges(read_follow_edges(spark, tables_dir))


RANK_CONTRIBUTIONS_SQL = _with(EDGES_CTE) + "SELECT src, dst, 1::DOUBLE / degree AS contribution FROM w"


def rank_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-0 rank split evenly over each user's follows: one contribution per edge."""
    return state.edge_contributions(read_follow_edges(spark, tables_dir))


INCOMING_RANK_SQL = _with(EDGES_CTE, rounds_sql(0)) + (
    "SELECT w.dst AS id, sum(1::DOUBLE / w.degree) AS incoming FROM w GROUP BY w.dst"
)


def incoming_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-0 rank each followed user receives."""
    return state.incoming_rank(read_follow_edges(spark, tables_dir))


PAGERANK_STEP_SQL = _with(EDGES_CTE, ADJ_CTE, rounds_sql(1)) + (
    "SELECT id, rank, followings FROM r1 JOIN adj USING (id)"
)


def pagerank_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One round applied to the round-0 state, carrying every list forward."""
    edges = read_follow_edges(spark, tables_dir)
    return state.state_step(state.initial_state_from_edges(edges))


# ---------------------------------------------------------------------------
# Ranking.

PAGERANK_SQL = _with(EDGES_CTE, rounds_sql(3)) + "SELECT id, rank FROM r3"


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's rank after three rounds with damping 0.85."""
    return ranking.pagerank(read_follow_edges(spark, tables_dir), 3, 0.85)


PAGERANK_HISTORY_SQL = _with(EDGES_CTE, rounds_sql(3)) + """SELECT 0 AS iteration, id, rank FROM r0
UNION ALL SELECT 1, id, rank FROM r1 UNION ALL SELECT 2, id, rank FROM r2 UNION ALL SELECT 3, id, rank FROM r3"""


def pagerank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's rank at each round 0 to 3."""
    history = ranking.pagerank_history(read_follow_edges(spark, tables_dir), 3, 0.85)
    return history.select(F.col("iteration").cast("int"), "id", "rank")


TOP_RANKS_SQL = _with(EDGES_CTE, rounds_sql(3)) + (
    "SELECT id, rank FROM r3 ORDER BY rank DESC, id DESC LIMIT 5"
)


def top_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest-ranked users after three rounds, best first."""
    ranks = ranking.pagerank(read_follow_edges(spark, tables_dir), 3, 0.85)
    return topk.top_ranks(ranks, 5)


TOP_INFLUENCERS_TABLE_SQL = TOP_RANKS_SQL


def top_influencers_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ranking job over the typed follows table, without snapshots."""
    return top_ranks(spark, tables_dir)


PAGERANK_LONG_RUN_SQL = _with(EDGES_CTE, rounds_sql(30)) + "SELECT id, rank FROM r30"


def pagerank_long_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's rank after thirty rounds."""
    return ranking.pagerank(read_follow_edges(spark, tables_dir), 30, 0.85)


def pagerank_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks once no rank moves by more than 1e-6 in a round (at most 100 rounds), with the round count."""
    return ranking.pagerank_converged(
        read_follow_edges(spark, tables_dir), tolerance=1e-6, max_rounds=100, damping=0.85
    )


TOP_INFLUENCERS_CUSTOM_SQL = _with(EDGES_CTE, rounds_sql(10, 0.9)) + """SELECT
  CAST(row_number() OVER (ORDER BY rank DESC, id DESC) AS INTEGER) AS position, id, rank
FROM r10 ORDER BY rank DESC, id DESC LIMIT 20"""


def top_influencers_custom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking job with its constants as parameters: ten rounds, damping 0.9, top twenty."""
    ranks = ranking.pagerank(read_follow_edges(spark, tables_dir), 10, 0.9)
    return topk.with_position(topk.top_ranks(ranks, 20)).select("position", "id", "rank")


DAMPING_SWEEP_SQL = (
    "WITH "
    + EDGES_CTE
    + ",\n"
    + ",\n".join(rounds_sql(3, d, prefix=p) for d, p in ((0.5, "a"), (0.85, "b"), (0.95, "c")))
    + "\n"
    + "\nUNION ALL\n".join(
        f"""(SELECT {d}::DOUBLE AS damping,
  CAST(row_number() OVER (ORDER BY rank DESC, id DESC) AS INTEGER) AS position, id, rank
FROM {p}3 ORDER BY rank DESC, id DESC LIMIT 5)"""
        for d, p in ((0.5, "a"), (0.85, "b"), (0.95, "c"))
    )
)


def damping_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five leaders under damping 0.5, 0.85 and 0.95, three rounds each."""
    edges = read_follow_edges(spark, tables_dir)
    frames = []
    for d in (0.5, 0.85, 0.95):
        top = topk.with_position(topk.top_ranks(ranking.pagerank(edges, 3, d), 5))
        frames.append(top.select(F.lit(d).alias("damping"), "position", "id", "rank"))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


TOP_RANKS_PER_ROUND_SQL = _with(EDGES_CTE, rounds_sql(3)) + "\nUNION ALL\n".join(
    f"""(SELECT {t} AS iteration,
  CAST(row_number() OVER (ORDER BY rank DESC, id DESC) AS INTEGER) AS position, id, rank
FROM r{t} ORDER BY rank DESC, id DESC LIMIT 5)"""
    for t in range(4)
)


def top_ranks_per_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five leaders after each round 0 to 3, to see how the leaders settle."""
    edges = read_follow_edges(spark, tables_dir)
    g = ranking.prepare_graph(edges)
    frames = []
    for t, ranks in ranking.rank_rounds(g, 3, 0.85):
        top = topk.with_position(topk.top_ranks(ranks.select("id", "rank"), 5))
        frames.append(top.select(F.lit(t).cast("int").alias("iteration"), "position", "id", "rank"))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


RANK_TOTALS_SQL = _with(EDGES_CTE, rounds_sql(3)) + "\nUNION ALL\n".join(
    f"""SELECT {t} AS iteration, count(*) AS vertices, sum(r.rank) AS total_rank,
  coalesce(sum(r.rank) FILTER (WHERE deg.degree = 0), 0) AS dangling_rank
FROM r{t} r JOIN deg USING (id)"""
    for t in range(4)
)


def rank_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rank and rank held by dangling users after each round 0 to 3 (the lost mass)."""
    history = ranking.pagerank_history(read_follow_edges(spark, tables_dir), 3, 0.85)
    return history.groupBy(F.col("iteration").cast("int").alias("iteration")).agg(
        F.count(F.lit(1)).alias("vertices"),
        F.sum("rank").alias("total_rank"),
        F.coalesce(F.sum(F.when(F.col("degree") == 0, F.col("rank"))), F.lit(0.0)).alias("dangling_rank"),
    )


RANK_CHANGE_SQL = _with(EDGES_CTE, rounds_sql(3)) + """SELECT id, r2.rank AS rank_before, r3.rank AS rank_after,
  r3.rank / r2.rank AS ratio FROM r2 JOIN r3 USING (id)"""


def rank_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each user's rank moved in the last of three rounds."""
    g = ranking.prepare_graph(read_follow_edges(spark, tables_dir))
    rounds = dict(ranking.rank_rounds(g, 3, 0.85))
    before = rounds[2].select("id", F.col("rank").alias("rank_before"))
    after = rounds[3].select("id", F.col("rank").alias("rank_after"))
    return before.join(after, "id").select(
        "id", "rank_before", "rank_after", (F.col("rank_after") / F.col("rank_before")).alias("ratio")
    )


TOP_CONTRIBUTORS_SQL = _with(
    EDGES_CTE,
    rounds_sql(3),
    "leaders AS (SELECT id FROM r3 ORDER BY rank DESC, id DESC LIMIT 5)",
    """c AS (SELECT w.dst AS leader_id, w.src AS follower_id, count(*) * r2.rank / any_value(w.degree) AS contribution
      FROM w JOIN leaders l ON l.id = w.dst JOIN r2 ON r2.id = w.src GROUP BY w.dst, w.src, r2.rank)""",
) + """SELECT leader_id, position, follower_id, contribution FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY leader_id ORDER BY contribution DESC, follower_id DESC) AS INTEGER) AS position
  FROM c) WHERE position <= 5"""


def top_contributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each of the five leaders, the five followers who gave it the most rank in round 3."""
    g = ranking.prepare_graph(read_follow_edges(spark, tables_dir))
    rounds = dict(ranking.rank_rounds(g, 3, 0.85))
    leaders = topk.top_ranks(rounds[3].select("id", "rank"), 5).select(F.col("id").alias("dst"))
    to_leaders = ranking.RankGraph(g.links.join(F.broadcast(leaders), "dst", "left_semi"), g.vertex_table)
    given = ranking.contributions(to_leaders, rounds[2])
    best = topk.top_k_per_group(
        given.select(F.col("dst").alias("leader_id"), F.col("src").alias("follower_id"), "contribution"),
        ["leader_id"],
        5,
        score="contribution",
        key="follower_id",
    )
    return best.select("leader_id", "position", "follower_id", "contribution")


INFLUENCER_PROFILE_SQL = _with(EDGES_CTE, rounds_sql(3)) + """SELECT
  CAST(row_number() OVER (ORDER BY rank DESC, id DESC) AS INTEGER) AS position, id, rank,
  (SELECT count(*) FROM e WHERE e.dst = l.id) AS followers,
  (SELECT count(DISTINCT e.src) FROM e WHERE e.dst = l.id) AS distinct_followers,
  (SELECT count(*) FROM e WHERE e.src = l.id) AS following
FROM (SELECT id, rank FROM r3 ORDER BY rank DESC, id DESC LIMIT 5) l"""


def influencer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five leaders after three rounds with follower, distinct follower and following counts."""
    edges = read_follow_edges(spark, tables_dir)
    ranks = ranking.pagerank(edges, 3, 0.85)
    leaders = topk.with_position(topk.top_ranks(ranks, 5))
    ids = leaders.select("id")
    pairs = graph.pair_counts(edges)
    incoming = (
        pairs.join(F.broadcast(ids.withColumnRenamed("id", "dst")), "dst", "left_semi")
        .groupBy(F.col("dst").alias("id"))
        .agg(F.sum("copies").alias("followers"), F.count(F.lit(1)).alias("distinct_followers"))
    )
    outgoing = (
        pairs.join(F.broadcast(ids.withColumnRenamed("id", "src")), "src", "left_semi")
        .groupBy(F.col("src").alias("id"))
        .agg(F.sum("copies").alias("following"))
    )
    return (
        leaders.join(incoming, "id", "left")
        .join(outgoing, "id", "left")
        .select(
            "position",
            "id",
            "rank",
            F.coalesce("followers", F.lit(0)).cast("bigint").alias("followers"),
            F.coalesce("distinct_followers", F.lit(0)).cast("bigint").alias("distinct_followers"),
            F.coalesce("following", F.lit(0)).cast("bigint").alias("following"),
        )
    )


RANK_QUANTILES_SQL = _with(
    EDGES_CTE,
    rounds_sql(3),
    "qs AS (SELECT unnest([0.5, 0.9, 0.99, 0.999]::DOUBLE[]) AS q)",
    "n AS (SELECT count(*) AS n FROM r3)",
    "ordered AS (SELECT rank, row_number() OVER (ORDER BY rank) AS pos FROM r3)",
) + """SELECT q, rank FROM qs, n JOIN ordered ON ordered.pos = greatest(1, ceil(q * n.n))"""


def rank_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank quantiles (0.5, 0.9, 0.99, 0.999) of the round-3 ranks."""
    ranks = ranking.pagerank(read_follow_edges(spark, tables_dir), 3, 0.85)
    # The ranks are read several times (sampled for range boundaries, counted,
    # numbered): materialise them once.
    return profile.exact_quantiles(reliable_checkpoint(ranks), "rank", tiebreak="id")


def approx_rank_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the round-3 ranks, cheap enough for every run."""
    ranks = ranking.pagerank(read_follow_edges(spark, tables_dir), 3, 0.85)
    return profile.approx_quantiles(ranks, "rank", accuracy=10000)


# ---------------------------------------------------------------------------
# Partner imports.

_VALID_LINE = r"""len(regexp_extract_all(line, '[^ \t\n\r\f]+')) >= 2
  AND regexp_matches(regexp_extract_all(line, '[^ \t\n\r\f]+')[1], '^[+-]?[0-9]+$')
  AND TRY_CAST(regexp_extract_all(line, '[^ \t\n\r\f]+')[1] AS BIGINT) IS NOT NULL
  AND regexp_matches(regexp_extract_all(line, '[^ \t\n\r\f]+')[2], '^[+-]?[0-9]+$')
  AND TRY_CAST(regexp_extract_all(line, '[^ \t\n\r\f]+')[2] AS BIGINT) IS NOT NULL"""

DELIVERIES_CTE = """d AS (SELECT import_id, arg_min_null(source, received_at) AS source,
  arg_min_null(sent_at, received_at) AS sent_at, min(received_at) AS received_at,
  arg_min_null(line, received_at) AS line, count(*) AS arrivals
  FROM follow_imports GROUP BY import_id)"""

IMPORT_SOURCE_SUMMARY_SQL = _with(DELIVERIES_CTE) + f"""SELECT s.source, sum(s.arrivals)::BIGINT AS rows,
  count(*) AS deliveries, (sum(s.arrivals) - count(*))::BIGINT AS repeats,
  count(*) FILTER (WHERE d.line IS NOT NULL AND {_VALID_LINE.replace("line", "d.line")}) AS accepted,
  count(*) FILTER (WHERE NOT (d.line IS NOT NULL AND {_VALID_LINE.replace("line", "d.line")})) AS rejected
FROM (SELECT source, import_id, count(*) AS arrivals FROM follow_imports GROUP BY source, import_id) s
JOIN d USING (import_id) GROUP BY s.source"""


def import_source_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partner feed: rows received, deliveries, repeats, accepted and rejected deliveries."""
    return imports.source_summary(read_table(spark, tables_dir, "follow_imports"))


REASONS_CTE = r"""t AS (SELECT *, regexp_extract_all(line, '[^ \t\n\r\f]+') AS f FROM d),
r AS (SELECT *, CASE
    WHEN line IS NULL THEN 'null_line'
    WHEN len(f) < 2 THEN 'too_few_fields'
    WHEN NOT regexp_matches(f[1], '^[+-]?[0-9]+$') THEN 'not_an_integer'
    WHEN TRY_CAST(f[1] AS BIGINT) IS NULL THEN 'out_of_range'
    WHEN NOT regexp_matches(f[2], '^[+-]?[0-9]+$') THEN 'not_an_integer'
    WHEN TRY_CAST(f[2] AS BIGINT) IS NULL THEN 'out_of_range' END AS reason FROM t)"""

IMPORT_LINE_REJECTS_SQL = _with(DELIVERIES_CTE, REASONS_CTE) + (
    "SELECT import_id, source, received_at, line, reason FROM r WHERE reason IS NOT NULL"
)

INGEST_FOLLOW_IMPORTS_SQL = _with(DELIVERIES_CTE, REASONS_CTE) + """SELECT import_id, source, sent_at,
  received_at, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS follower_id
FROM r WHERE reason IS NULL"""


def import_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every uploaded line that cannot be loaded, once per delivery, with the reason."""
    return imports.rejected_imports(read_table(spark, tables_dir, "follow_imports"))


MERGED_FOLLOWS_SQL = _with(DELIVERIES_CTE) + rf"""SELECT user_id, follower_id FROM follows
UNION ALL
SELECT CAST(regexp_extract_all(line, '[^ \t\n\r\f]+')[1] AS BIGINT),
       CAST(regexp_extract_all(line, '[^ \t\n\r\f]+')[2] AS BIGINT)
FROM d WHERE line IS NOT NULL AND {_VALID_LINE}"""


MERGED_PAGERANK_SQL = _with(
    DELIVERIES_CTE,
    REASONS_CTE,
    """merged AS (SELECT user_id, follower_id FROM follows UNION ALL
  SELECT CAST(f[1] AS BIGINT), CAST(f[2] AS BIGINT) FROM r WHERE reason IS NULL)""",
    edges_cte("merged"),
    rounds_sql(3),
) + "SELECT id, rank FROM r3"

MERGED_TOP_RANKS_SQL = MERGED_PAGERANK_SQL.replace(
    "SELECT id, rank FROM r3", "SELECT id, rank FROM r3 ORDER BY rank DESC, id DESC LIMIT 5"
)
