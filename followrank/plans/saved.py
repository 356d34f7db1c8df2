"""Jobs over the typed tables that save their output, each returning what was saved.

Every function takes ``(spark, tables_dir)``. Output goes to a fresh folder
under the session's shared checkpoint folder (see
:func:`followrank.session.work_dir`), and the returned frame reads it back
from there, so what is checked is what was written.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followrank.functions.text import field
from followrank.operators import imports, ranking, state, topk
from followrank.operators.graph import follow_edges
from followrank.operators.incremental import SavedRanks
from followrank.plans import jobs
from followrank.plans.reports import PAGERANK_HISTORY_SQL
from followrank.session import work_dir
from followrank.sources import fs
from followrank.sources.edge_text import read_text_lines
from followrank.sources.snapshots import (
    DEFAULT_PARTITIONS,
    ITERATION_PATTERN,
    hadoop_partition,
    parse_rank_lines,
    parse_state_lines,
    read_ranks,
    read_state,
    write_legacy_state,
    write_state,
    write_top_ranks,
)
from followrank.sources.tables import read_follow_edges, read_follows, read_table

RANK_STATE_SINK_SQL = """WITH e AS (SELECT follower_id AS src, user_id AS dst FROM follows),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
adj AS (SELECT v.id, coalesce(string_agg(e.dst::VARCHAR || ',', '' ORDER BY e.dst), ',') AS followings
        FROM v LEFT JOIN e ON e.src = v.id GROUP BY v.id)
SELECT concat(id, chr(9), '1.0 ', followings) AS value FROM adj"""


def rank_state_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the round-0 state of follows as snapshot text (16 files by id) and return its lines."""
    target = work_dir(spark, "round-0-state")
    write_state(state.initial_state_from_edges(read_follow_edges(spark, tables_dir), DEFAULT_PARTITIONS), target, None)
    return spark.read.text(target)


def top_ranks_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the five leaders after three rounds as one result file and read it back."""
    target = work_dir(spark, "result")
    ranks = ranking.pagerank(read_follow_edges(spark, tables_dir), 3, 0.85)
    write_top_ranks(topk.top_ranks(ranks, 5), target)
    return read_ranks(spark, target)


def save_history(
    spark: SparkSession,
    edges: DataFrame,
    root: str,
    rounds: int = 3,
    damping: float = 0.85,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Write the state after each round 0 .. rounds as snapshot folders, then read all back.

    Each round reads the previous snapshot from disk. Returns (iteration, id, rank).
    """
    jobs.write_first_state(state.initial_state_from_edges(edges, partitions), root, None)
    for t in range(rounds):
        jobs.iterate_snapshot(spark, root, t, damping, partitions)
    return jobs.run_history(spark, root)


def reload_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots of rounds 0 to 3 of follows, written to disk and reloaded as one rank table."""
    root = work_dir(spark, "history")
    return save_history(spark, read_follow_edges(spark, tables_dir), root)


def edge_list_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the edge-list lines of ``follow_lines`` into a typed follows table, validating every line."""
    lines = read_table(spark, tables_dir, "follow_lines").select("file_name", "line_no", "line")
    return jobs.load_edge_table(lines, work_dir(spark, "follows-table"))


def merge_accepted(
    spark: SparkSession, table: str, accepted: DataFrame, key: str = "import_id"
) -> DataFrame:
    """Append accepted rows whose key is not yet in ``table``; a rerun adds nothing.

    The new rows are found with an anti-join against the keys already
    saved; the table is only ever appended to, never overwritten.
    """
    if fs.exists(spark, table):
        existing = spark.read.parquet(table).select(key)
        new = accepted.join(existing, key, "left_anti")
    else:
        new = accepted
    new.write.mode("append").parquet(table)
    return spark.read.parquet(table)


def ingest_imports(
    spark: SparkSession, uploads: DataFrame, table: str, quarantine: str
) -> DataFrame:
    """Validate uploads, merge accepted deliveries into ``table`` and bad ones into ``quarantine``.

    Both are keyed by import_id, so reruns and re-deliveries add nothing.
    Bad lines never fail the job. Returns the accepted table.
    """
    verdicts = imports.checked(imports.deliveries(uploads)).persist()
    try:
        valid = F.col("reason").isNull()
        merge_accepted(spark, quarantine, verdicts.filter(~valid).select(*imports.REJECTED_COLUMNS))
        return merge_accepted(spark, table, verdicts.filter(valid).select(*imports.ACCEPTED_COLUMNS))
    finally:
        verdicts.unpersist()


def ingest_follow_imports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest ``follow_imports``: accepted follows to a typed table, bad lines to quarantine."""
    root = work_dir(spark, "imports")
    uploads = read_table(spark, tables_dir, "follow_imports")
    return ingest_imports(spark, uploads, f"{root}/accepted", f"{root}/quarantine").select(
        *imports.ACCEPTED_COLUMNS
    )


def merge_into_follows(
    spark: SparkSession, follows: DataFrame, uploads: DataFrame, table: str
) -> DataFrame:
    """Upsert accepted imports into a follows table at ``table``: (user_id, follower_id, import_id).

    The first merge writes the follows rows (import_id null) plus one row
    per accepted delivery; later merges add only deliveries not yet
    present, so merging the same imports again changes nothing.
    """
    accepted = imports.accepted_imports(uploads).select("user_id", "follower_id", "import_id")
    if not fs.is_complete(spark, table):
        base = follows.select(
            "user_id", "follower_id", F.lit(None).cast("bigint").alias("import_id")
        )
        base.write.mode("overwrite").parquet(table)
    existing = spark.read.parquet(table).filter(F.col("import_id").isNotNull()).select("import_id")
    accepted.join(existing, "import_id", "left_anti").select(
        "user_id", "follower_id", "import_id"
    ).write.mode("append").parquet(table)
    return spark.read.parquet(table)


def merged_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The follows rows plus one edge per accepted partner import, saved as a table."""
    table = work_dir(spark, "merged-follows")
    merged = merge_into_follows(
        spark,
        read_follows(spark, tables_dir),
        read_table(spark, tables_dir, "follow_imports"),
        table,
    )
    return merged.select("user_id", "follower_id")


SNAPSHOT_STATE_CTE = r"""st AS (SELECT CAST(f[1] AS BIGINT) AS id, CAST(f[2] AS DOUBLE) AS rank,
  CASE WHEN f[3] = ',' THEN []::BIGINT[]
       ELSE list_transform(string_split(rtrim(f[3], ','), ','), lambda x: CAST(x AS BIGINT)) END AS followings
  FROM (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS f FROM rank_state_lines)),
entries AS (SELECT unnest(followings) AS id FROM st)"""

SNAPSHOT_ORPHAN_IDS_SQL = "WITH " + SNAPSHOT_STATE_CTE + """
SELECT id, count(*) AS mentions FROM entries WHERE id NOT IN (SELECT id FROM st) GROUP BY id"""

SNAPSHOT_PROFILE_SQL = "WITH " + SNAPSHOT_STATE_CTE + """
SELECT count(*) AS lines, sum(len(followings))::BIGINT AS entries,
  count(*) FILTER (WHERE len(followings) = 0) AS dangling,
  (SELECT count(DISTINCT id) FROM entries WHERE id NOT IN (SELECT id FROM st)) AS orphans,
  sum(rank) AS total_rank, max(len(followings))::BIGINT AS max_list FROM st"""


def _snapshot_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "rank_state_lines")
    return parse_state_lines(lines, "line", file_name="file_name")


def snapshot_orphan_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids followed in some snapshot list that have no snapshot line, with their mentions."""
    return state.orphan_ids(_snapshot_table(spark, tables_dir))


def snapshot_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of a saved snapshot: lines, entries, dangling, orphans, total rank, longest list."""
    return state.state_profile(_snapshot_table(spark, tables_dir))


def incremental_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after three rounds over follows plus accepted imports, updated from a saved run.

    The run over ``follows`` alone is saved first as its per-round history;
    in each round, only users whom the new edges changed then pass on the
    difference (see :mod:`followrank.operators.incremental`).
    """
    ranked = SavedRanks(read_follow_edges(spark, tables_dir), 3, 0.85)
    accepted = imports.accepted_imports(read_table(spark, tables_dir, "follow_imports"))
    ranks = ranked.updated(follow_edges(accepted.select("user_id", "follower_id"))).select("id", "rank")
    ranked.release()
    return ranks


# The lines of rounds 0 to 3 with their place: the Hadoop hash partitioner (16 reducers) names an id's part-r file.
LEGACY_LAYOUT_SNAPSHOT_SQL = f"""WITH history AS ({PAGERANK_HISTORY_SQL}),
e AS (SELECT follower_id AS src, user_id AS dst FROM follows),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
adj AS (SELECT v.id, coalesce(string_agg(e.dst::VARCHAR || ',', '' ORDER BY e.dst), ',') AS followings
        FROM v LEFT JOIN e ON e.src = v.id GROUP BY v.id),
placed AS (SELECT *, 'part-r-' || lpad(((id & 2147483647) % 16)::VARCHAR, 5, '0') AS file_name FROM history JOIN adj USING (id))
SELECT iteration, file_name, row_number() OVER (PARTITION BY iteration, file_name ORDER BY id) AS line_no, id, rank, followings
FROM placed"""


def legacy_layout_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The states of follows after rounds 0 to 3 saved in the classic ``part-r-NNNNN`` layout, read back.

    Each round reads the previous snapshot from disk. Returns (iteration,
    file_name, line_no, id, rank, followings): every line with its place, its
    list as written.
    """
    root = work_dir(spark, "legacy-snapshot")

    def write(snapshot: DataFrame, t: int) -> None:
        staging = f"{root}/staging-{t}"
        write_legacy_state(snapshot, jobs.iteration_path(root, t), staging)
        fs.remove_own_folder(spark, staging)

    write(state.initial_state_from_edges(read_follow_edges(spark, tables_dir)), 0)
    for t in range(ranking.DEFAULT_ROUNDS):
        # Lists and contributions both come from these lines, which are parsed once.
        previous = read_state(spark, jobs.iteration_path(root, t)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write(state.placed_state_step(previous, hadoop_partition("id", DEFAULT_PARTITIONS), DEFAULT_PARTITIONS), t + 1)
        finally:
            previous.unpersist()
    lines = read_text_lines(spark, f"{root}/iteration-*").select(
        F.regexp_extract("file_name", ITERATION_PATTERN, 1).cast("int").alias("iteration"),
        F.substring_index("file_name", "/", -1).alias("file_name"),
        "line_no",
        field("line", 2).alias("followings"),
        "line",
    )
    return parse_rank_lines(lines, "line", "file_name", keep=["iteration", "file_name", "line_no", "followings"]).select(
        "iteration", "file_name", "line_no", "id", "rank", "followings"
    )
