"""Joins that give every row the one row of its group, also where a few groups hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group is wide when it holds more than one in this many of all rows, so at most this many groups are wide.
WIDE_SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, total: int) -> DataFrame:
    """``rows`` with the columns of their group, joined by ``keys``.

    ``size`` names a column of ``groups`` that is at least the group's number of
    rows, and sums up to ``total``. Groups above ``total / WIDE_SHARE`` number at
    most ``WIDE_SHARE`` and are broadcast, so their rows stay where they are. The
    others are small and join by shuffle.
    """
    limit = total // WIDE_SHARE
    wide = F.broadcast(groups.filter(F.col(size) > limit))
    others = rows.join(F.broadcast(wide.select(*keys)), keys, "left_anti")
    return rows.join(wide, keys).unionByName(others.join(groups.filter(F.col(size) <= limit), keys))
