"""Edge-list text input: ``<user> <follower>`` lines, one follow per line.

Text is read with Spark's line-oriented text source, so files are split and
scanned in parallel. Validation is a filter that raises on the first bad
line it meets; a filter is never pruned, so even ``count()`` validates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from followrank.functions.text import edge_reject_reason, fail_unless, fields, parse_long, with_parsed


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Text files as (file_name, line_no, line), with 1-based line numbers per file.

    Spark splits large files into blocks. Lines of one block are contiguous
    within one scan partition, so a line's number is the count of lines in
    earlier blocks of its file plus its offset inside its block. The
    per-block counts are one small aggregation (one row per block) that every
    task gets whole, so no line moves and no step orders whole files.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_mark"),
    )
    blocks = raw.groupBy("file_name", "block_start").agg(
        F.count(F.lit(1)).alias("block_lines"), F.min("row_mark").alias("first_mark")
    )
    by_file = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.select(
        "file_name",
        "block_start",
        "first_mark",
        F.coalesce(F.sum("block_lines").over(by_file), F.lit(0)).alias("lines_before"),
    )
    return raw.join(F.broadcast(blocks), ["file_name", "block_start"]).select(
        "file_name",
        (F.col("lines_before") + F.col("row_mark") - F.col("first_mark") + 1).alias("line_no"),
        "line",
    )


def _bad_line_message(line: str, file_name: str | None, line_no: str | None) -> F.Column:
    parts = [F.lit("invalid edge line")]
    if file_name is not None:
        parts += [F.lit(" in "), F.coalesce(F.col(file_name).cast("string"), F.lit("?"))]
    if line_no is not None:
        parts += [F.lit(" at line "), F.coalesce(F.col(line_no).cast("string"), F.lit("?"))]
    parts += [
        F.lit(" ("),
        F.coalesce(edge_reject_reason(line), F.lit("invalid")),
        F.lit("): "),
        F.coalesce(F.col(line), F.lit("<null>")),
    ]
    return F.concat(*parts)


def parse_edge_lines(
    lines: DataFrame,
    line: str = "line",
    file_name: str | None = None,
    line_no: str | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Parse edge lines into (user_id, follower_id), failing on the first invalid line.

    The failure names the line, and its file and number when those columns
    are given. ``keep`` lists input columns to carry through.
    """
    keep = list(keep or [])
    split = with_parsed(lines, _fields=fields(line))
    parsed = with_parsed(split, _user=parse_long(F.get("_fields", F.lit(0))), _follower=parse_long(F.get("_fields", F.lit(1))))
    valid = F.col("_user").isNotNull() & F.col("_follower").isNotNull()
    checked = parsed.filter(fail_unless(valid, _bad_line_message(line, file_name, line_no)))
    return checked.select(*keep, F.col("_user").alias("user_id"), F.col("_follower").alias("follower_id"))


def read_edge_list(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Edge-list text files as typed (user_id, follower_id) rows, one per line.

    Ids compare as numbers (``007``, ``+7`` and ``7`` are one user); fields
    after the second are ignored. An invalid line fails the read, naming its
    file and text.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_name")
    )
    return parse_edge_lines(lines, "line", file_name="file_name")
