from __future__ import annotations

from collections import defaultdict

import pytest

from followrank.llm.lexicon_fingerprints import build_lexicon, lexicon_fingerprints, likeness
from followrank.llm.source_mix import BLOCK_WORDS, apportion, mix_sources, mixed_documents
from pyspark.sql import functions as F
from tests.llm.rows import empty_documents, odd_documents, sentence


def test_seats_equal_handing_them_out_one_by_one(spark):
    votes = {"a": 53_000, "b": 24_000, "c": 23_000, "d": 23_000, "e": 10, "f": 0}
    for seats in (0, 1, 7, 100, 1003):
        won = defaultdict(int)
        for _ in range(seats):
            won[min(votes, key=lambda p: (-votes[p] / (2 * won[p] + 1), p))] += 1
        table = spark.createDataFrame([(p, v, seats) for p, v in votes.items()], "party string, votes long, seats long")
        got = {r["party"]: r["blocks"] for r in apportion(table, [], "party", "votes", "seats").collect()}
        assert {p: n for p, n in got.items() if n} == {p: n for p, n in won.items() if n}


def _targets(words: dict[str, int], weights: dict[str, float], total: float) -> dict[str, float]:
    """Share by weight, cap at twice the words and share the rest again, until nothing is above its cap."""
    fixed: dict[str, float] = {}
    while True:
        free = [s for s in words if s not in fixed]
        level = (total - sum(fixed.values())) / (sum(weights[s] for s in free) or 1)
        over = [s for s in free if weights[s] * level > 2 * words[s]]
        if not over:
            return fixed | {s: weights[s] * level for s in free}
        fixed |= {s: 2.0 * words[s] for s in over}


def test_the_mix_meets_its_targets(spark):
    docs = spark.createDataFrame(
        [(i, sentence(i, 20 + i % 90), "big" if i % 2 else f"s{i % 7}") for i in range(900)], "doc_id long, text string, source string"
    )
    rows = mix_sources(docs).collect()
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    words, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        words[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(words))}
    assert target == pytest.approx(_targets(words, weights, 1.5 * sum(words.values())))
    assert all(abs(taken[s] - target[s]) <= BLOCK_WORDS for s in words)
    assert sorted(mix_sources(docs.repartition(7)).collect()) == sorted(rows)


def test_the_mix_of_odd_rows(spark):
    docs = odd_documents(spark)
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    assert all(r["taken"] == 0 for r in rows if r["size"] == 0)
    assert mixed_documents(docs).columns == docs.columns
    assert mix_sources(empty_documents(spark)).count() == 0


def test_fingerprints_change_with_the_text_only(spark):
    docs = odd_documents(spark)
    lexicon = build_lexicon(docs, idf_band=(0.0, 7.0))
    got = {r["doc_id"]: r["fingerprint"] for r in lexicon_fingerprints(docs, lexicon).collect()}
    assert got[1] == got[2] == got[3] != got[9]
    assert got[4] == got[5] and got[4].startswith("=") and got[6].startswith("=")
    assert len(got) == docs.select("doc_id").distinct().count()
    assert lexicon_fingerprints(empty_documents(spark), lexicon).count() == 0


def test_terms_in_no_subset_count_where_there_are_no_others(spark):
    texts = [(2 * i + k, text) for i in range(40) for k, text in enumerate((f"w{i}", f"W{i}!"))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r["doc_id"]: r["fingerprint"] for r in lexicon_fingerprints(docs, build_lexicon(docs)).collect()}
    assert all(got[2 * i] == got[2 * i + 1] for i in range(40))
    assert len(set(got.values())) == 40 and {f[0] for f in got.values()} > {"~"}


def test_likeness_counts_used_parts(spark):
    pairs = [("a,,b", "a,,c", 0.5), ("a,,", "a,,", 1.0), ("=x", "=y", 0.0), ("a,b,", "=y", 0.0)]
    got = spark.createDataFrame(pairs, "a string, b string, want double").select(likeness(F.col("a"), F.col("b")), "want").collect()
    assert all(r[0] == r[1] for r in got)
