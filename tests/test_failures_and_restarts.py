"""Bad input fails loudly, and stopped or sparse runs carry on correctly."""

from __future__ import annotations

import datetime

import pytest

from followrank.operators.graph import follow_edges
from followrank.plans import jobs, reports


@pytest.mark.parametrize("pair", [(None, 5), (5, None)])
def test_a_null_id_fails_the_job(spark, tmp_path, pair):
    spark.createDataFrame([(1, 2), pair, (3, 4)], "user_id bigint, follower_id bigint").write.parquet(str(tmp_path / "follows.parquet"))
    follows = spark.read.parquet(str(tmp_path / "follows.parquet"))
    named = ", ".join("null" if i is None else str(i) for i in pair)
    for run in (lambda: follow_edges(follows).collect(), lambda: reports.top_influencers_table(spark, str(tmp_path)).collect()):
        with pytest.raises(Exception, match=f"null id in follow pair.*{named}"):
            run()


def _lines(folder, pairs):
    folder.mkdir(exist_ok=True)
    (folder / "edges.txt").write_text("".join(f"{a} {b}\n" for a, b in pairs))
    return str(folder)


def test_resuming_a_stopped_rerun_continues_the_new_run(spark, tmp_path):
    root = str(tmp_path / "run")
    jobs.run_ranking_job(spark, _lines(tmp_path / "old", [(1, 2), (2, 3), (3, 1)]), root)
    jobs.preprocess_snapshot(spark, _lines(tmp_path / "new", [(100, 200), (200, 300)]), root)  # and stopped here
    assert jobs.last_complete_iteration(spark, root) == 0
    assert {r["id"] for r in jobs.resume_ranking(spark, root).collect()} == {100, 200, 300}
    assert {r["id"] for r in jobs.run_history(spark, root).select("id").distinct().collect()} == {100, 200, 300}


def test_the_first_bad_line_is_named(spark, tmp_path):
    # Lines corrupted for the test.
    rows = [("b", 1, "x"), ("a", 9, "1,2"), ("a", 2, "nobody"), ("a", 1, "1 2")]
    with pytest.raises(ValueError, match="in a at line 2 "):
        jobs.load_edge_table(spark.createDataFrame(rows, "file_name string, line_no long, line string"), str(tmp_path / "table"))
