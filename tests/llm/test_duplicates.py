from __future__ import annotations

import itertools
import re

import xxhash

from followrank.llm.components import components
from followrank.llm.duplicate_texts import drop_duplicate_texts, duplicate_texts
from followrank.llm.near_duplicates import drop_near_duplicates, fingerprint, fingerprint_links, near_duplicates
from tests.llm.rows import empty_documents, odd_documents, sentence


def _groups(pairs, nodes):
    """Smallest reachable node of each node, by plain search."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_equal_texts_keep_the_longest_then_the_smallest_id(spark):
    docs = odd_documents(spark)
    got = duplicate_texts(docs).collect()
    assert len(got) == docs.count()
    by_id = {r["doc_id"]: r for r in got}
    assert {by_id[i]["keep_id"] for i in (1, 2, 3)} == {2}  # the copy with more blanks has the most characters
    assert {by_id[i]["keep_id"] for i in (4, 5, 6)} == {6}
    assert by_id[7]["group_size"] == 1 and by_id[7]["kept"] and by_id[None]["kept"]
    assert [r["kept"] for r in got if r["doc_id"] == 9].count(True) == 1
    expected = {re.sub(r"[ \t-\r]", "", r["text"] or "") for r in docs.collect()}
    assert sum(r["kept"] for r in got) == len(expected)
    kept = drop_duplicate_texts(docs)
    assert kept.columns == docs.columns and kept.count() == len(expected)


def test_same_length_and_prefix_are_still_told_apart(spark):
    head = "a" * 100
    docs = spark.createDataFrame([(1, head + "b"), (2, head + "c"), (3, head + " c")], "doc_id long, text string")
    assert {r["doc_id"]: r["keep_id"] for r in duplicate_texts(docs).collect()} == {1: 1, 2: 3, 3: 3}


def test_duplicates_of_an_empty_table(spark):
    assert duplicate_texts(empty_documents(spark)).count() == 0
    assert near_duplicates(empty_documents(spark)).count() == 0


def _plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_comparing_all_pairs(spark):
    docs = odd_documents(spark).filter("doc_id IS NOT NULL")
    got = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    prints = {r["doc_id"]: _plain_fingerprint(r["text"] or "") for r in docs.collect()}
    pairs = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {i: r["component_id"] for i, r in got.items()} == _groups(pairs, prints)
    assert {i: r["fingerprint"] for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(_groups(pairs, prints).values()))


def test_a_long_text_is_counted_in_pieces():
    text = sentence(5, 70_000)
    assert fingerprint(text) % 2**64 == _plain_fingerprint(text)


def test_links_connect_what_comparing_all_pairs_connects(spark):
    # Around each of a few centres, fingerprints with up to five changed bits; with small buckets all are dealt out again.
    import random

    drawn, prints = random.Random(7), set()
    for _ in range(6):
        centre = drawn.getrandbits(64)
        for _ in range(60):
            changed = centre
            for _ in range(drawn.randrange(6)):
                changed ^= 1 << drawn.randrange(64)
            prints.add(changed - 2**64 if changed >= 2**63 else changed)
    pairs = [(a, b) for a, b in itertools.combinations(prints, 2) if ((a ^ b) % 2**64).bit_count() <= 3]
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    for large in (5, 2000):
        found = [tuple(r) for r in fingerprint_links(table, large=large).collect()]
        assert all(((a ^ b) % 2**64).bit_count() <= 3 for a, b in found)
        assert _groups(found, prints) == _groups(pairs, prints)


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
