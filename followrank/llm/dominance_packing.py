"""Packing of lengths into sequences of one capacity: fix what is surely right, then best fit.

Only the number of documents of each length matters, so the work depends on
the capacity and not on how many documents there are. The reduction of
Martello and Toth goes through the lengths from the longest. Where one small
set around a length is at least as good as every other set that could hold
it, some best packing uses that set, so it is fixed for good. What remains is
smaller and goes where it fits best, longest first.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """``sequences`` sequences with the same ``contents``: lengths and how often each occurs in one."""

    contents: tuple[tuple[int, int], ...]
    sequences: int


def dominating_set(counts: np.ndarray, length: int, capacity: int) -> tuple[int, ...] | None:
    """Lengths that some best packing puts together with a document of ``length``, itself included; None if unclear.

    ``counts`` holds how many documents are left of each length. A set is as
    good as another if each of its members can take the place of one or more
    members of the other.
    """
    room = capacity - length
    counts[length] -= 1
    try:
        others = np.flatnonzero(counts[: room + 1])
        if not others.size:
            return (length,)
        best = int(others[-1])
        smallest = np.repeat(others[:3], np.minimum(counts[others[:3]], 3))[:3]
        if best == room or smallest.size < 2 or smallest[:2].sum() > room:
            return length, best
        if smallest.size > 2 and smallest.sum() <= room:
            return None
        # At most two others fit. One may be worth any two of them.
        low = others[2 * others <= room]
        high = others[np.searchsorted(others, room - low, "right") - 1]
        pairs = (low + high)[(high > low) | (counts[low] > 1)]
        if not pairs.size or best >= pairs.max():
            return length, best
        # Or the largest one and the largest that fits beside it, if no two larger than the latter fit.
        counts[best] -= 1
        beside = np.flatnonzero(counts[: room - best + 1])
        counts[best] += 1
        if not beside.size:
            return None
        larger = others[others > beside[-1]][:2]
        larger = np.repeat(larger, np.minimum(counts[larger], 2))[:2]
        if larger.size < 2 or larger.sum() > room:
            return length, best, int(beside[-1])
        return None
    finally:
        counts[length] += 1


def fix_dominating(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """The sets that can be fixed, with their documents taken out of ``counts``.

    Fewer documents leave fewer alternatives, so a set that dominates once does
    so as long as its lengths last, and passes go on until one fixes nothing.
    """
    fixed: list[Pattern] = []
    before = -1
    while before < len(fixed):
        before = len(fixed)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (members := dominating_set(counts, length, capacity)):
                contents = tuple(Counter(members).items())
                times = min(int(counts[size]) // number for size, number in contents)
                for size, number in contents:
                    counts[size] -= number * times
                fixed.append(Pattern(contents, times))
    return fixed


def best_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Every document in the fullest sequence that has room for it, longest documents first."""
    by_room: dict[int, list[Pattern]] = {}
    rooms: list[int] = []

    def put(room: int, pattern: Pattern) -> None:
        if pattern.sequences:
            if room not in by_room:
                by_room[room] = []
                insort(rooms, room)
            by_room[room].append(pattern)

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                pattern = by_room[room].pop()
                if not by_room[room]:
                    del by_room[room], rooms[at]
            else:
                room, pattern = capacity, Pattern((), -(-left // (capacity // length)))
            each = room // length
            filled = min(pattern.sequences, left // each)
            rest = left - filled * each if filled < pattern.sequences else 0
            put(room - each * length, Pattern((*pattern.contents, (length, each)), filled))
            if rest:
                put(room - rest * length, Pattern((*pattern.contents, (length, rest)), 1))
            put(room, Pattern(pattern.contents, pattern.sequences - filled - bool(rest)))
            left -= filled * each + rest
    return [pattern for patterns in by_room.values() for pattern in patterns]


def pack_lengths(lengths: dict[int, int], capacity: int) -> list[Pattern]:
    """A packing of documents, given how many there are of each length from 1 to ``capacity``."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, number in lengths.items():
        if not 1 <= length <= capacity:
            raise ValueError(f"no sequence of {capacity} holds a length of {length}")
        counts[length] = number
    return fix_dominating(counts, capacity) + best_fit(counts, capacity)


class Slots:
    """Where the documents of each length go, by their rank among those of the same length.

    The table has an entry for each length of each pattern, so its size depends
    on the capacity alone.
    """

    def __init__(self, patterns: list[Pattern]):
        ranks: Counter[int] = Counter()
        entries = []
        first = 0
        for contents, sequences in patterns:
            offset = 0
            for length, times in contents:
                entries.append((length, ranks[length], sequences, first, offset))
                ranks[length] += times * sequences
                offset += times * length
            first += sequences
        table = np.array(entries, np.int64).reshape(-1, 5)
        self.table = table[np.lexsort((table[:, 1], table[:, 0]))]
        self.keys = self._key(self.table[:, 0], self.table[:, 1])

    @staticmethod
    def _key(length: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return (length.astype(np.int64) << 40) + rank

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset for each length and rank."""
        _, before, sequences, first, offset = self.table[np.searchsorted(self.keys, self._key(length, rank), "right") - 1].T
        copy, sequence = np.divmod(rank - before, sequences)
        return first + sequence, offset + copy * length
