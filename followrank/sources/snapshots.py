"""Rank snapshots and result files as text.

A state snapshot folder holds one line per user::

    <id>\\t<rank> <id>,<id>,...,      (a lone "," when the user follows nobody)

hash-partitioned by id over a fixed number of files, each sorted by id. A
result file holds ``<id>\\t<rank>`` lines, best first. A ranking run keeps one
snapshot folder per round, ``iteration-0`` .. ``iteration-n``, and a
``result`` folder under one output root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followrank.sources import fs
from followrank.functions.text import (
    decode_id_list,
    fail_unless,
    fields,
    format_rank_line,
    format_state_line,
    parse_double,
    parse_long,
    with_parsed,
)

DEFAULT_PARTITIONS = 16
ITERATION_PATTERN = r"iteration-([0-9]+)/[^/]*$"


def _message(kind: str, line: str, file_name: str | None) -> F.Column:
    parts = [F.lit(f"invalid {kind} line")]
    if file_name is not None:
        parts += [F.lit(" in "), F.coalesce(F.col(file_name).cast("string"), F.lit("?"))]
    parts += [F.lit(": "), F.coalesce(F.col(line), F.lit("<null>"))]
    return F.concat(*parts)


def _parsed(lines: DataFrame, line: str, **more: F.Column) -> DataFrame:
    """``lines`` with their id and rank, null where malformed, and ``more`` columns of their ``_fields``."""
    split = with_parsed(lines, _fields=fields(line))
    return with_parsed(split, _id=parse_long(F.get("_fields", F.lit(0))), _rank=parse_double(F.get("_fields", F.lit(1))), **more)


def parse_state_lines(
    lines: DataFrame, line: str = "line", file_name: str | None = None, keep: list[str] | None = None
) -> DataFrame:
    """State lines as (id, rank, followings), failing on the first malformed line.

    ``followings`` keeps the written order and repeats; a lone comma is an
    empty array. A missing list, an empty entry or a non-numeric entry fails.
    """
    keep = list(keep or [])
    parsed = _parsed(lines, line, _ids=decode_id_list(F.get("_fields", F.lit(2))))
    valid = F.col("_id").isNotNull() & F.col("_rank").isNotNull() & F.col("_ids").isNotNull()
    return parsed.filter(fail_unless(valid, _message("state", line, file_name))).select(
        *keep, F.col("_id").alias("id"), F.col("_rank").alias("rank"), F.col("_ids").alias("followings")
    )


def parse_rank_lines(
    lines: DataFrame, line: str = "line", file_name: str | None = None, keep: list[str] | None = None
) -> DataFrame:
    """Rank or state lines as (id, rank); fields after the second are not decoded."""
    keep = list(keep or [])
    valid = F.col("_id").isNotNull() & F.col("_rank").isNotNull()
    return _parsed(lines, line).filter(fail_unless(valid, _message("rank", line, file_name))).select(
        *keep, F.col("_id").alias("id"), F.col("_rank").alias("rank")
    )


def _text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_name")
    )


def read_state(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """A saved state snapshot as (id, rank, followings), ready to rank further."""
    return parse_state_lines(_text(spark, path), "line", "file_name")


def read_ranks(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Only (id, rank) from a snapshot or result file; lists are not decoded."""
    return parse_rank_lines(_text(spark, path), "line", "file_name")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All ``iteration-<n>`` snapshots under a root as (iteration, id, rank)."""
    lines = _text(spark, f"{root.rstrip('/')}/iteration-*").withColumn(
        "iteration", F.regexp_extract("file_name", ITERATION_PATTERN, 1).cast("int")
    )
    return parse_rank_lines(lines, "line", "file_name", keep=["iteration"])


def state_lines(state: DataFrame, partitions: int | None = DEFAULT_PARTITIONS) -> DataFrame:
    """Snapshot text lines of a state frame, hash-partitioned by id and sorted by id.

    None keeps the partitions that the frame has.
    """
    if partitions is not None and partitions < 1:
        raise ValueError("partitions must be at least 1")
    placed = state if partitions is None else state.repartition(partitions, "id")
    return (
        placed.sortWithinPartitions("id")
        .select(format_state_line("id", "rank", "followings").alias("value"))
    )


def write_state(state: DataFrame, path: str, partitions: int | None = DEFAULT_PARTITIONS) -> None:
    """Save a state frame (id, rank, followings) as a snapshot folder, replacing it.

    It gets one file for each of ``partitions``, or of the frame's own if None.
    """
    state_lines(state, partitions).write.mode("overwrite").text(path)


def write_top_ranks(top: DataFrame, path: str) -> None:
    """Save leaders (id, rank) as one tab-separated file, best first, replacing it.

    Only the leaders reach the single writing task.
    """
    (
        top.coalesce(1)
        .sortWithinPartitions(F.desc("rank"), F.desc("id"))
        .select(format_rank_line("id", "rank").alias("value"))
        .write.mode("overwrite")
        .text(path)
    )


def hadoop_partition(id_col: str, partitions: int) -> F.Column:
    """The reducer a 64-bit id goes to under Hadoop's default hash partitioner.

    The key's hash is its low 32 bits; the sign bit is cleared and the result
    taken modulo the reducer count.
    """
    return (F.col(id_col).bitwiseAND(F.lit(0x7FFFFFFF)) % F.lit(partitions)).cast("int")


def legacy_file_name(part: int) -> str:
    """Name of reducer ``part``'s output file: ``part-r-00000`` and so on."""
    return f"part-r-{part:05d}"


def write_legacy_state(
    state: DataFrame, path: str, staging: str, partitions: int = DEFAULT_PARTITIONS
) -> None:
    """Save a state frame in the classic reducer layout: ``part-r-NNNNN`` files.

    Each id goes to the file its Hadoop hash partition names, files are
    sorted by id, every one of the ``partitions`` files exists (empty when
    no id falls in it), and a ``_SUCCESS`` marker is written last. Lists are
    written in ascending order. Spark writes one file per partition under
    ``staging`` (a folder the caller creates for this call and may remove
    afterwards); the files are then moved into place. ``path`` must not
    exist yet. A state that has a column ``part`` is already placed by it.
    """
    spark = state.sparkSession
    if fs.exists(spark, path):
        raise FileExistsError(f"{path} exists; legacy snapshots are written to a new folder")
    if "part" not in state.columns:
        state = state.withColumn("part", hadoop_partition("id", partitions)).repartition(partitions, "part")
    (
        state.sortWithinPartitions("part", "id")
        .select("part", format_state_line("id", "rank", "followings").alias("value"))
        .write.partitionBy("part")
        .text(staging)
    )
    fs.make_dirs(spark, path)
    for part in range(partitions):
        written = [f for f in fs.files_in(spark, f"{staging}/part={part}") if "/part-" in f]
        target = f"{path.rstrip('/')}/{legacy_file_name(part)}"
        if len(written) > 1:
            raise RuntimeError(f"partition {part} was written as {len(written)} files")
        if written:
            fs.rename(spark, written[0], target)
        else:
            fs.write_text_file(spark, target, "")
    fs.write_text_file(spark, f"{path.rstrip('/')}/_SUCCESS", "")
