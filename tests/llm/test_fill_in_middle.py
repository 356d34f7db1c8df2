from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from followrank.llm.boundary_sets import STRETCH, Bitmap, BoundarySet, Listed, Runs
from followrank.llm.fill_in_middle import document_middles, fill_in_middle, restored
from tests.llm.rows import empty_documents, odd_documents


def places(text: str) -> list[int]:
    found = [0]
    for line in re.findall(r"[^\n]*\n|[^\n]+", text):
        found.append(found[-1] + len(line))
    return found


@pytest.mark.parametrize(
    "text, form",
    [
        ("one\ntwo 漢\n\nthree", Listed),
        ("\n" * 3 * STRETCH, Runs),
        ("a\n" * STRETCH, Bitmap),
        ("a" * (STRETCH - 1) + "\n", Listed),
        ("a" * (STRETCH - 1) + "\nb", Listed),
        ("a" * STRETCH, Listed),
        ("", Listed),
    ],
)
def test_every_boundary_is_found_by_its_rank(text, form):
    found, expected = BoundarySet(text), places(text)
    assert isinstance(found.containers[0], form)
    assert len(found) == len(expected)
    drawn = random.Random(1).sample(range(len(expected)), min(len(expected), 2000)) + [len(expected) - 1]
    assert [found.select(i) for i in drawn] == [expected[i] for i in drawn]


def test_random_boundaries():
    drawn = random.Random(2)
    for _ in range(60):
        text = "".join(drawn.choices("a😀\n", weights=(drawn.random(), 0.1, drawn.random()), k=drawn.randrange(200_000)))
        found, expected = BoundarySet(text), places(text)
        assert [found.select(i) for i in range(0, len(found), 97)] == expected[::97]


def expected_middle(doc_id, text: str | None, moved: int = 100) -> tuple:
    text = text or ""
    draws = [int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[i : i + 8], 16) for i in (0, 8, 16, 24)]
    ends = places(text)
    n = len(ends) - 1
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= moved:
        return n, "plain", None, None, text
    a, b = sorted(ends[d % (n + 1)] for d in draws[:2])
    if draws[3] % 100 < 50:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("moved", [100, 40, 0])
def test_texts_are_cut_as_drawn_and_come_back(spark, moved):
    lines = [(100 + i, f"line {i}\n" * i + "end" * (i % 2), "s", 1, "x") for i in range(60)]
    marked = [(200, "a <S> b\nc", "s", 1, "x"), (201, "a <<M\nP>", "s", 1, "x")]
    docs = odd_documents(spark).unionByName(spark.createDataFrame(lines + marked, odd_documents(spark).schema))
    rows = fill_in_middle(docs, moved_percent=moved).withColumn("original", restored(F.col("output"), F.col("form"))).collect()
    given = [(r["doc_id"], r["text"]) for r in docs.collect()]
    key = lambda row: tuple(map(repr, row))
    assert sorted((tuple(r)[:6] for r in rows), key=key) == sorted(((i, *expected_middle(i, t, moved)) for i, t in given), key=key)
    assert sorted((repr(r["doc_id"]), r["original"]) for r in rows) == sorted((repr(i), t or "") for i, t in given)
    assert fill_in_middle(empty_documents(spark)).count() == 0


def test_document_hashes(spark, data_root):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    got = document_middles(spark, f"{data_root}/odd").collect()
    assert len(got) == len(texts)
    for row in got:
        *parts, output = expected_middle(row["doc_id"], texts[row["doc_id"]])
        assert tuple(row)[1:] == (*parts, sha(output), sha(texts[row["doc_id"]] or ""))
