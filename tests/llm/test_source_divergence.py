from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from followrank.llm import source_divergence as module
from followrank.llm.source_divergence import document_divergence, shares, source_divergence, terms


def expected_rows(rows: list[tuple], least_docs: int) -> list[tuple]:
    """The result by the plain definition, for rows of text, lang and source."""
    words, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        words[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    result = []
    for lang in {lang for lang, _ in words}:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        sources = {s: c for (name, s), c in words.items() if name == lang}

        def share(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        by_source, whole = {s: share(c) for s, c in sources.items()}, share(sum(sources.values(), Counter()))
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        for s, p in by_source.items():
            parts = {
                "pair": [(-sum(apart(p[t], q[t]) for t in kept), o.encode()) for o, q in by_source.items() if o != s],
                "term": [(-apart(p[t], whole[t]), t.encode()) for t in kept if sources[s][t] and p[t] > whole[t]],
            }
            for part, found in parts.items():
                ranked = sorted(found)[: 10 if part == "term" else None]
                result += [(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(result)


def made_up_rows() -> list[tuple]:
    drawn = random.Random(5)
    words = ["Été", "été", "the", "The", "a1b", "漢字", "x-y", "ok"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [
        (" ".join(drawn.choices(words, k=drawn.randint(0, 30))), drawn.choice(["en", "de", None]), drawn.choice(["a", "b", "", None, "ß"]))
        for _ in range(150)
    ]
    return rows + [(None, "en", "silent"), ("", "xx", "alone"), ("zz", "yy", "a"), ("zz", "yy", "b"), ("yes " * 5000, "en", "a")]


@pytest.mark.parametrize("limits", [(250_000, 2_000_000, 1 << 20), (20, 5, 16)])
def test_differences_by_definition(spark, monkeypatch, limits):
    for name, limit in zip(("MOST_COUNTED", "MOST_POSTINGS", "SPLIT_BYTES"), limits):
        monkeypatch.setattr(module, name, limit)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, value int, term string")
    for least_docs in (1, 10):
        assert sorted(map(tuple, source_divergence(docs, least_docs).collect())) == expected_rows(rows, least_docs)
    assert source_divergence(docs.limit(0)).count() == 0


def test_document_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("text", "lang", "source")
    got = sorted(map(tuple, document_divergence(spark, f"{data_root}/odd").collect()))
    assert got == expected_rows(list(map(tuple, docs.collect())), 10)


def test_shares_are_exact_for_large_counts():
    for count, total, kept in [(0, 0, 1), (10**15, 10**15 + 7, 3), (123_456_789_012_345, 4 * 10**15, 10**6), (0, 10**15, 5)]:
        assert shares(np.array([count]), total, kept).tolist() == [1 + 10**9 * (count + 2) // (total + 2 * kept)]


def test_long_texts_are_split_between_terms(monkeypatch):
    monkeypatch.setattr(module, "SPLIT_BYTES", 7)
    text = "Ab cdefghijklmnopq, r s\tÜb9t " * 9
    assert [t for some in terms(text.encode()) for t in some] == [t.encode() for t in "ab cdefghijklmnopq r s Üb t".split()] * 9
