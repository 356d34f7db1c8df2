"""Typed tables of the follower graph, read as parquet.

A table folder holds one ``<name>.parquet`` per table: ``follows`` (user_id,
follower_id), ``follow_lines`` (file_name, line_no, line),
``follow_imports`` (import_id, source, sent_at, received_at, line) and
``rank_state_lines`` (file_name, line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from followrank.operators.graph import follow_edges


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a table folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The follows table: (user_id, follower_id), one row per follow."""
    return read_table(spark, tables_dir, "follows").select("user_id", "follower_id")


def read_follow_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The follows table as (src, dst) edges, follower to followed user."""
    return follow_edges(read_follows(spark, tables_dir))
