from __future__ import annotations

import random
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest
import tokenizers

from followrank.llm.dominance_packing import Slots, fix_dominating, pack_lengths
from followrank.llm.sequence_packing import document_sequences, pack_documents, token_sequences
from followrank.llm.vocabularies import default_vocabulary
from tests.llm.rows import empty_documents, odd_documents

WORDS = default_vocabulary("word_bpe_49k.json")


def fewest(lengths: tuple[int, ...], capacity: int) -> int:
    """The least number of sequences, by trying everything."""

    @lru_cache(maxsize=None)
    def rest(left: tuple[int, ...], rooms: tuple[int, ...]) -> int:
        if not left:
            return 0
        first, others = left[0], left[1:]
        tries = {tuple(sorted((*rooms[:i], r - first, *rooms[i + 1 :]))) for i, r in enumerate(rooms) if r >= first}
        best = 1 + rest(others, tuple(sorted((*rooms, capacity - first))))
        return min([best, *(rest(others, t) for t in tries)])

    return rest(tuple(sorted(lengths, reverse=True)), ())


def test_fixed_sets_leave_the_fewest_sequences_within_reach():
    drawn = random.Random(4)
    fixed_any = 0
    for _ in range(400):
        capacity = drawn.randint(5, 30)
        lengths = [drawn.randint(max(1, capacity // drawn.randint(2, 8)), capacity) for _ in range(drawn.randint(1, 9))]
        counts = np.bincount(lengths, minlength=capacity + 1)
        fixed = fix_dominating(counts, capacity)
        left = tuple(np.repeat(np.arange(capacity + 1), counts).tolist())
        assert sum(p.sequences for p in fixed) + fewest(left, capacity) == fewest(tuple(lengths), capacity)
        fixed_any += any(len(p.contents) > 2 for p in fixed)
    assert fixed_any > 5


def plain_best_fit(lengths: list[int], capacity: int) -> int:
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        room = min(fitting, default=capacity)
        if fitting:
            rooms.remove(room)
        rooms.append(room - length)
    return len(rooms)


@pytest.mark.parametrize("capacity", [1, 7, 100])
def test_slots_hold_every_document_once(capacity):
    drawn = random.Random(capacity)
    for _ in range(30):
        lengths = [drawn.randint(1, capacity) for _ in range(drawn.randint(1, 300))]
        counts = {length: lengths.count(length) for length in lengths}
        patterns = pack_lengths(counts, capacity)
        slots, places = Slots(patterns), defaultdict(list)
        for length, count in counts.items():
            for sequence, offset in zip(*slots.find(np.full(count, length), np.arange(count))):
                places[int(sequence)].append((int(offset), length))
        assert len(places) == sum(p.sequences for p in patterns) <= plain_best_fit(lengths, capacity) + 1
        for held in places.values():
            held.sort()
            assert [offset for offset, _ in held] == [sum(size for _, size in held[:i]) for i in range(len(held))]
            assert sum(size for _, size in held) <= capacity


def test_lengths_beyond_the_capacity_are_refused():
    with pytest.raises(ValueError):
        pack_lengths({5: 1}, 4)


def test_packed_documents_hold_all_ids(spark):
    library, capacity = tokenizers.Tokenizer.from_file(WORDS), 64
    docs = odd_documents(spark)
    packed = pack_documents(docs, WORDS, capacity).cache()
    joined = defaultdict(list)
    for row in packed.orderBy("piece").collect():
        joined[row["doc_id"]].append((row["start"], row["token_ids"]))
    expected = defaultdict(list)
    for row in docs.collect():
        ids = np.array([*library.encode(row["text"] or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        expected[row["doc_id"]] += [(i // 4, ids[i : i + 4 * capacity]) for i in range(0, len(ids), 4 * capacity)]
    assert {k: sorted(v) for k, v in joined.items()} == {k: sorted(v) for k, v in expected.items()}
    sequences = {r["sequence_id"]: r["token_ids"] for r in token_sequences(packed).collect()}
    assert max(map(len, sequences.values())) <= 4 * capacity
    for row in packed.collect():
        at = 4 * row["offset"]
        assert sequences[row["sequence_id"]][at : at + 4 * row["length"]] == row["token_ids"]
    assert sum(map(len, sequences.values())) == sum(4 * r["length"] for r in packed.collect())
    assert pack_documents(empty_documents(spark), WORDS).count() == 0


def test_document_checksums(spark, data_root):
    library = tokenizers.Tokenizer.from_file(WORDS)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    expected = set()
    for doc_id, text in texts.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, at in enumerate(range(0, len(ids), 4096)):
            part = ids[at : at + 4096]
            expected.add((doc_id, piece, at, len(part), zlib.crc32(part.tobytes())))
    got = document_sequences(spark, f"{data_root}/odd").collect()
    assert {tuple(r)[:5] for r in got} == expected and len(got) == len(expected)
