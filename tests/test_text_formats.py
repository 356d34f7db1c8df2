"""Edge-list, snapshot and result line formats: accepted and rejected lines, round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from followrank.sources.edge_text import parse_edge_lines, read_edge_list, read_text_lines
from followrank.sources.snapshots import (
    parse_rank_lines,
    parse_state_lines,
    read_ranks,
    read_state,
    write_state,
    write_top_ranks,
)
from followrank.operators import state
from followrank.operators.graph import follow_edges
from tests.graphs import MIXED, MIXED_ROUND0_LINES, edges_frame


def lines_frame(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


@pytest.mark.parametrize(
    "line, expected",
    [
        ("1 2", (1, 2)),
        ("1\t2", (1, 2)),
        ("\t1  2 x", (1, 2)),
        ("007 +7", (7, 7)),
        ("-3 -9223372036854775808", (-3, -9223372036854775808)),
        ("5 6\r", (5, 6)),
        ("5 6 # a trailing comment with many words", (5, 6)),
    ],
)
def test_valid_edge_lines(spark, line, expected):
    rows = parse_edge_lines(lines_frame(spark, [line])).collect()
    assert [(r["user_id"], r["follower_id"]) for r in rows] == [expected]


# Deliberately corrupted lines, made up for the test: separators that are not
# whitespace, a byte-order mark, and Arabic-Indic and full-width digits.
@pytest.mark.parametrize(
    "line",
    [
        "",
        "1",
        "1,2",
        "x y",
        "# note",
        "1.5 2",
        "1e3 2",
        "9223372036854775808 1",
        "1\u00a02",
        "\ufeff1 2",
        "\u0661 2",
        "\uff11 2",
    ],
)
def test_invalid_edge_lines_fail_and_name_the_line(spark, line):
    with pytest.raises(Exception) as err:
        parse_edge_lines(lines_frame(spark, ["1 2", line])).collect()
    assert "invalid edge line" in str(err.value)


def test_validation_survives_a_count(spark):
    with pytest.raises(Exception):
        parse_edge_lines(lines_frame(spark, ["1 2", "bad"])).count()


def test_text_files_keep_line_numbers_per_file(spark, tmp_path):
    folder = tmp_path / "edges"
    folder.mkdir()
    (folder / "a.txt").write_text("1 2\n3 4\n5 6\n")
    (folder / "b.txt").write_text("7 8\n9 10\n")
    rows = read_text_lines(spark, str(folder)).collect()
    got = sorted((os.path.basename(r["file_name"]), r["line_no"], r["line"]) for r in rows)
    assert got == [
        ("a.txt", 1, "1 2"),
        ("a.txt", 2, "3 4"),
        ("a.txt", 3, "5 6"),
        ("b.txt", 1, "7 8"),
        ("b.txt", 2, "9 10"),
    ]
    typed = read_edge_list(spark, str(folder)).collect()
    assert sorted((r["user_id"], r["follower_id"]) for r in typed) == [
        (1, 2), (3, 4), (5, 6), (7, 8), (9, 10)
    ]


def test_read_edge_list_names_the_bad_file(spark, tmp_path):
    folder = tmp_path / "bad"
    folder.mkdir()
    (folder / "edges.txt").write_text("1 2\nuser follower\n")
    with pytest.raises(Exception) as err:
        read_edge_list(spark, str(folder)).collect()
    assert "edges.txt" in str(err.value)
    assert "user follower" in str(err.value)


def test_state_lines_decode(spark):
    rows = parse_state_lines(
        lines_frame(spark, ["6\t1.0 ,", "4\t1.23456789E7 3,3,", "8\t2.0 -1,00123,+5,"])
    ).collect()
    got = {r["id"]: (r["rank"], r["followings"]) for r in rows}
    assert got == {6: (1.0, []), 4: (12345678.9, [3, 3]), 8: (2.0, [-1, 123, 5])}


@pytest.mark.parametrize("line", ["4\t1.0 x,", "4\t1.0 1,,2,", "4\t1.0", "4\t1.0 1,2", "x\t1.0 ,", "4\tabc ,"])
def test_malformed_state_lines_fail(spark, line):
    with pytest.raises(Exception):
        parse_state_lines(lines_frame(spark, [line])).collect()


def test_rank_reader_ignores_lists(spark):
    rows = parse_rank_lines(lines_frame(spark, ["4\t1.0", "5\t2.5E7 x,y", "6\t0.15000000000000002 1,"])).collect()
    assert {r["id"]: r["rank"] for r in rows} == {4: 1.0, 5: 25000000.0, 6: 0.15000000000000002}
    with pytest.raises(Exception):
        parse_rank_lines(lines_frame(spark, ["4"])).collect()


def test_round0_snapshot_text_is_exact(spark, tmp_path):
    target = str(tmp_path / "iteration-0")
    s0 = state.initial_state_from_edges(follow_edges(edges_frame(spark, MIXED)))
    write_state(s0, target)
    lines = sorted(r["value"] for r in spark.read.text(target).collect())
    assert lines == sorted(MIXED_ROUND0_LINES)
    files = [f for f in os.listdir(target) if f.startswith("part-")]
    assert 1 <= len(files) <= 16
    back = {r["id"]: (r["rank"], r["followings"]) for r in read_state(spark, target).collect()}
    assert back[4] == (1.0, [3, 3, 5, 6])
    assert back[6] == (1.0, [])


def test_result_file_is_one_file_best_first(spark, tmp_path):
    target = str(tmp_path / "result")
    top = spark.createDataFrame([(3, 2.0), (9, 1.0), (1, 2.0)], "id bigint, rank double")
    write_top_ranks(top, target)
    files = [f for f in os.listdir(target) if f.startswith("part-")]
    assert len(files) == 1
    text = open(os.path.join(target, files[0])).read().splitlines()
    assert text == ["3\t2.0", "1\t2.0", "9\t1.0"]
    assert [(r["id"], r["rank"]) for r in read_ranks(spark, target).collect()] == [
        (3, 2.0), (1, 2.0), (9, 1.0)
    ]
    # A second write replaces the first.
    write_top_ranks(top.limit(0), target)
    assert read_ranks(spark, target).count() == 0


def test_numbering_lines_moves_none_of_them(spark, tmp_path):
    from followrank.sources.edge_text import read_text_lines

    (tmp_path / "a.txt").write_text("x\ny\n")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = read_text_lines(spark, str(tmp_path))
        plan = lines._jdf.queryExecution().executedPlan().toString()
        assert [tuple(r) for r in lines.select("line_no", "line").orderBy("line_no").collect()] == [(1, "x"), (2, "y")]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_each_state_line_is_parsed_once(spark, tmp_path):
    from followrank.sources.snapshots import read_state

    (tmp_path / "part-0").write_text("1\t1.0 2,3,\n")
    state = read_state(spark, str(tmp_path))
    plan = state._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == 1
    assert [tuple(r) for r in state.collect()] == [(1, 1.0, [2, 3])]


def _hadoop_part(spark, key: int, parts: int) -> int:
    """What Hadoop's own partitioner says."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop
    return hadoop.mapreduce.lib.partition.HashPartitioner().getPartition(hadoop.io.LongWritable(key), None, parts)


def test_legacy_layout_places_ids_like_the_hash_partitioner(spark, tmp_path):
    from followrank.sources.snapshots import write_legacy_state

    ids = [0, 1, 7, 16, -1, -9223372036854775808, 9223372036854775807, 4294967296, 123456789012]
    frame = spark.createDataFrame(
        [(i, 1.0, [1, 2] if i % 2 else []) for i in ids], "id bigint, rank double, followings array<bigint>"
    )
    target = tmp_path / "iteration-0"
    write_legacy_state(frame, str(target), str(tmp_path / "staging"))
    names = sorted(n for n in os.listdir(target) if not n.startswith("."))
    assert names == ["_SUCCESS"] + [f"part-r-{p:05d}" for p in range(16)]
    for p in range(16):
        lines = (target / f"part-r-{p:05d}").read_text().splitlines()
        want = sorted(i for i in ids if _hadoop_part(spark, i, 16) == p)
        assert [int(x.split("\t")[0]) for x in lines] == want
    with pytest.raises(FileExistsError):
        write_legacy_state(frame, str(target), str(tmp_path / "staging2"))


def test_legacy_layout_holds_every_round(spark, tmp_path):
    from followrank.plans.saved import legacy_layout_snapshot

    big = 4294967296
    follows = [(-1, big), (-1, big), (-1, 16), (big, 16)]
    spark.createDataFrame(follows, "user_id bigint, follower_id bigint").write.parquet(str(tmp_path / "follows.parquet"))
    got = {(r["iteration"], r["id"]): tuple(r)[1:3] + tuple(r)[4:] for r in legacy_layout_snapshot(spark, str(tmp_path)).collect()}
    ranks, want = {-1: 1.0, 16: 1.0, big: 1.0}, {}
    for t in range(4):
        want[t, 16] = ("part-r-00000", 1, pytest.approx(ranks[16]), f"-1,{big},")
        want[t, big] = ("part-r-00000", 2, pytest.approx(ranks[big]), "-1,-1,")
        want[t, -1] = ("part-r-00015", 1, pytest.approx(ranks[-1]), ",")
        ranks = {-1: 0.15 + 0.85 * (ranks[big] + ranks[16] / 2), 16: 0.15, big: 0.15 + 0.85 * ranks[16] / 2}
    assert got == want


def test_placed_round_keeps_each_part_together_and_moves_lists_once(spark):
    from followrank.operators.state import placed_state_step, state_step

    rows = [(1, 1.0, [2, 3, 2]), (2, 0.5, [1]), (3, 2.0, []), (20, 1.0, [20, 1, 99])]
    state = spark.createDataFrame(rows, "id bigint, rank double, followings array<bigint>")
    placed = placed_state_step(state, F.col("id") % 3, 4)
    # One move for the sums of ranks, one for lists and sums together.
    assert placed._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    got = {r["id"]: (pytest.approx(r["rank"]), r["followings"]) for r in placed.collect()}
    assert got == {r["id"]: (r["rank"], r["followings"]) for r in state_step(state).collect()}
    homes = {tuple(r) for r in placed.select("part", F.spark_partition_id()).collect()}
    assert sorted(part for part, _ in homes) == [0, 1, 2]
