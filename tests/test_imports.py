"""Partner uploads: validation reasons, idempotent merges and exactly-once streaming."""

from __future__ import annotations

import datetime
import os
import time

import pytest
from followrank.plans.saved import ingest_imports, merge_into_follows

SCHEMA = "import_id bigint, source string, sent_at timestamp, received_at timestamp, line string"


def ts(day, hour, minute=0):
    return datetime.datetime(2026, 11, day, hour, minute)


# Upload rows made up for the test: repeats, a re-delivery, late rows and bad lines
# (including a no-break space, which is not a field separator).
UPLOADS = [
    (1, "bulk-sync", ts(1, 10, 5), ts(1, 10, 6), "10 20"),
    (1, "bulk-sync", ts(1, 10, 5), ts(1, 10, 6), "10 20"),
    (1, None, ts(1, 10, 5), ts(2, 9), "10 20"),
    (2, "feed-a", ts(1, 10, 30), ts(1, 14, 0), "+0011 -3 trailing words"),
    (3, "feed-a", ts(1, 11, 0), ts(1, 11, 1), None),
    (4, None, ts(1, 11, 0), ts(1, 11, 2), "   "),
    (5, "feed-b", ts(1, 11, 0), ts(1, 11, 3), "12"),
    (6, "feed-b", ts(1, 11, 0), ts(1, 11, 4), "1.5 2"),
    (7, "feed-b", ts(1, 11, 0), ts(1, 11, 5), "3 99999999999999999999"),
    (8, "feed-b", ts(1, 11, 0), ts(1, 11, 6), "3\u00a04"),
    (9, "feed-b", ts(1, 12, 0), ts(1, 12, 1), "30 40"),
    (10, "feed-c", ts(1, 12, 0), ts(1, 16, 0), "30 41"),
]


@pytest.fixture
def uploads(spark):
    return spark.createDataFrame(UPLOADS, SCHEMA)


def test_ingest_twice_adds_nothing(spark, uploads, tmp_path):
    table, quarantine = str(tmp_path / "accepted"), str(tmp_path / "quarantine")
    first = sorted(tuple(r) for r in ingest_imports(spark, uploads, table, quarantine).collect())
    second = sorted(tuple(r) for r in ingest_imports(spark, uploads, table, quarantine).collect())
    assert first == second
    assert len(first) == 4
    assert spark.read.parquet(quarantine).count() == 6


def test_merge_into_follows_is_idempotent(spark, uploads, tmp_path):
    follows = spark.createDataFrame([(10, 20), (5, 6)], "user_id bigint, follower_id bigint")
    table = str(tmp_path / "merged")
    once = sorted((r["user_id"], r["follower_id"]) for r in merge_into_follows(spark, follows, uploads, table).collect())
    twice = sorted((r["user_id"], r["follower_id"]) for r in merge_into_follows(spark, follows, uploads, table).collect())
    assert once == twice == sorted([(10, 20), (5, 6), (10, 20), (11, -3), (30, 40), (30, 41)])


def _land(spark, rows, folder, name, order):
    """Write upload rows as one parquet file and date it ``order`` minutes after a fixed time."""
    staging = folder + f"-staging-{name}"
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    final = os.path.join(folder, f"{name}.parquet")
    os.rename(os.path.join(staging, part), final)
    stamp = time.time() - 3600 + order * 60
    os.utime(final, (stamp, stamp))
