"""The ranking job and its stages, with snapshots on disk.

A full run reads edge-list text, writes the round-0 state to
``<root>/iteration-0``, then each round reads the previous snapshot and
writes the next one, and finally writes the leaders to ``<root>/result``.
Re-reading every snapshot from disk cuts the lineage after each round, so a
lost executor never sends recomputation back further than one round, and a
stopped run can resume from its last complete snapshot.

A run also writes ``<root>/_rounds``, the number of rounds of the latest
run. Snapshot folders of a longer earlier run are left in place (this
library never deletes folders it did not make in the same run) but are no
longer part of the run's history: :func:`run_history` reads only rounds up
to that number.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followrank.functions.text import edge_reject_reason
from followrank.operators.graph import follow_edges
from followrank.operators.ranking import (
    DEFAULT_DAMPING,
    DEFAULT_ROUNDS,
    check_damping,
    check_rounds,
    pagerank,
)
from followrank.operators.state import initial_state_from_edges, state_step
from followrank.operators.topk import DEFAULT_K, check_k, top_ranks
from followrank.sources import fs
from followrank.sources.edge_text import parse_edge_lines, read_edge_list
from followrank.sources.snapshots import (
    DEFAULT_PARTITIONS,
    read_history,
    read_ranks,
    read_state,
    write_state,
    write_top_ranks,
)

ROUNDS_FILE = "_rounds"
RESULT_FOLDER = "result"


def iteration_path(root: str, t: int) -> str:
    return f"{root.rstrip('/')}/iteration-{t}"


def result_path(root: str) -> str:
    return f"{root.rstrip('/')}/{RESULT_FOLDER}"


def validated_edges(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read and validate every edge line once, keeping the parsed edges for the run.

    The count forces the validating scan before anything is written; the
    parsed edges stay cached (memory, then disk) for the first stage.
    """
    edges = follow_edges(read_edge_list(spark, path)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        edges.count()
    except Exception:
        edges.unpersist()
        raise
    return edges


def preprocess_snapshot(
    spark: SparkSession,
    path: str | list[str],
    root: str,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """First stage: edge-list text to the round-0 state, saved as ``iteration-0``.

    Returns the saved state as read back from disk.
    """
    edges = validated_edges(spark, path)
    try:
        write_first_state(initial_state_from_edges(edges, partitions), root, None)
    finally:
        edges.unpersist()
    return read_state(spark, iteration_path(root, 0))


def _file_count(spark: SparkSession, partitions: int | None) -> int:
    return partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))


def iterate_snapshot(
    spark: SparkSession,
    root: str,
    iteration: int,
    damping: float = DEFAULT_DAMPING,
    partitions: int | None = None,
) -> DataFrame:
    """One round from ``iteration-<i>`` to ``iteration-<i+1>``; the input is left unchanged.

    The new snapshot has ``partitions`` files, by default as many as the session
    has shuffle partitions. Returns the new state as read back from disk.
    """
    target = iteration_path(root, iteration + 1)
    # Lists and contributions both come from these lines, which are parsed once.
    state = read_state(spark, iteration_path(root, iteration)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_state(state_step(state, damping, _file_count(spark, partitions)), target, None)
    finally:
        state.unpersist()
    _record(spark, root, iteration + 1)
    return read_state(spark, target)


def topn_from_snapshot(
    spark: SparkSession, snapshot: str, result: str, k: int = DEFAULT_K
) -> DataFrame:
    """Last stage: the k highest ranks of a snapshot, saved as one result file.

    Only ids and ranks are decoded. Returns the result as read back.
    """
    write_top_ranks(top_ranks(read_ranks(spark, snapshot), check_k(k)), result)
    return read_ranks(spark, result)


def _record(spark: SparkSession, root: str, iteration: int | None) -> None:
    """Note the last round that the latest run under root has finished."""
    fs.write_text_file(spark, f"{root.rstrip('/')}/{ROUNDS_FILE}", "none\n" if iteration is None else f"{iteration}\n")


def write_first_state(state: DataFrame, root: str, partitions: int | None = DEFAULT_PARTITIONS) -> None:
    """Begin a run: from here on, snapshots of earlier runs under root no longer count.

    The snapshot has a file for each of ``partitions``, or of the frame's own if None.
    """
    _record(state.sparkSession, root, None)
    write_state(state, iteration_path(root, 0), partitions)
    _record(state.sparkSession, root, 0)


def last_complete_iteration(spark: SparkSession, root: str) -> int | None:
    """The last round that the latest run under root finished, or None.

    Snapshots without a run's record, from another tool, count by their
    ``_SUCCESS`` markers.
    """
    record = fs.read_text_file(spark, f"{root.rstrip('/')}/{ROUNDS_FILE}")
    if record is not None:
        return int(record) if record.strip().isdigit() else None
    found = []
    for name in fs.child_dirs(spark, root):
        if name.startswith("iteration-") and name[len("iteration-"):].isdigit():
            t = int(name[len("iteration-"):])
            if fs.is_complete(spark, iteration_path(root, t)):
                found.append(t)
    return max(found) if found else None


def _finish(
    spark: SparkSession, root: str, start: int, rounds: int, damping: float, k: int, partitions: int | None
) -> DataFrame:
    for t in range(start, rounds):
        iterate_snapshot(spark, root, t, damping, partitions)
    return topn_from_snapshot(spark, iteration_path(root, rounds), result_path(root), k)


def run_ranking_job(
    spark: SparkSession,
    path: str | list[str],
    root: str,
    rounds: int = DEFAULT_ROUNDS,
    damping: float = DEFAULT_DAMPING,
    k: int = DEFAULT_K,
    partitions: int | None = None,
) -> DataFrame:
    """The whole job with snapshots: text edges to ``iteration-0..n`` and ``result`` under root.

    All input is read and validated before anything is written. Returns the
    leaders as read back from the result file.
    """
    check_rounds(rounds)
    check_damping(damping)
    check_k(k)
    preprocess_snapshot(spark, path, root, _file_count(spark, partitions))
    return _finish(spark, root, 0, rounds, damping, k, partitions)


def resume_ranking(
    spark: SparkSession,
    root: str,
    rounds: int = DEFAULT_ROUNDS,
    damping: float = DEFAULT_DAMPING,
    k: int = DEFAULT_K,
    partitions: int | None = None,
) -> DataFrame:
    """Finish a stopped run from its last complete snapshot; earlier snapshots are untouched.

    Only the missing rounds run; a finished run is only re-reported.
    """
    check_rounds(rounds)
    last = last_complete_iteration(spark, root)
    if last is None:
        raise FileNotFoundError(f"no complete iteration-<n> snapshot under {root}")
    if last > rounds:
        raise ValueError(f"{root} already holds iteration-{last}, beyond {rounds} rounds")
    return _finish(spark, root, last, rounds, damping, k, partitions)


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """(iteration, id, rank) of every snapshot of the latest run under root, read from disk."""
    history = read_history(spark, root)
    last = last_complete_iteration(spark, root)
    return history.filter(F.col("iteration") <= (-1 if last is None else last))


def top_influencers(
    spark: SparkSession,
    path: str | list[str],
    output: str | None = None,
    rounds: int = DEFAULT_ROUNDS,
    damping: float = DEFAULT_DAMPING,
    k: int = DEFAULT_K,
    partitions: int | None = None,
) -> DataFrame:
    """Edge-list text to the k top-ranked users.

    With ``output``, keeps every round's snapshot and the result file under
    that root (see :func:`run_ranking_job`). Without it, runs in memory over
    the flat graph.
    """
    if output is not None:
        return run_ranking_job(spark, path, output, rounds, damping, k, partitions)
    return top_ranks(pagerank(follow_edges(read_edge_list(spark, path)), rounds, damping), k)


def load_edge_table(lines: DataFrame, table: str) -> DataFrame:
    """Validate edge lines (file_name, line_no, line) and save them as a typed table.

    The table (file_name, line_no, user_id, follower_id) replaces any
    previous load. Every line is validated before writing. If any is invalid,
    the job fails, naming the first one by file and line number, and writes nothing.
    """
    bad = (
        lines.select("file_name", F.col("line_no").cast("bigint"), "line", edge_reject_reason("line").alias("reason"))
        .filter("reason IS NOT NULL")
        .orderBy("file_name", "line_no")
        .first()
    )
    if bad is not None:
        raise ValueError(f"invalid edge line in {bad['file_name']} at line {bad['line_no']} ({bad['reason']}): {bad['line']}")
    typed = parse_edge_lines(
        lines, "line", file_name="file_name", line_no="line_no", keep=["file_name", "line_no"]
    )
    typed = typed.select("file_name", F.col("line_no").cast("bigint"), "user_id", "follower_id")
    typed.write.mode("overwrite").parquet(table)
    return lines.sparkSession.read.parquet(table)
