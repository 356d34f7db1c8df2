"""Simple-8b: 64-bit words whose top four bits say how many numbers the other 60 hold.

Numbers are coded in blocks of ``BLOCK``, each starting with a new word. The
word at which every block starts is kept, so any block decodes alone and all
of them decode together without a loop over numbers. Numbers of more than 60
bits are escapes: their word holds a place in a separate list.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 256

#: How many numbers of how many bits each selector stands for; the escape selector follows them.
LAYOUTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
ESCAPE = len(LAYOUTS)
COUNTS = np.array([*(n for n, _ in LAYOUTS), 1])


class Packed(NamedTuple):
    """``size`` numbers: their words, the first word of each block, and the escaped numbers."""

    size: int
    words: np.ndarray
    starts: np.ndarray
    escapes: np.ndarray


def _highest_within(need: np.ndarray, count: int) -> np.ndarray:
    """At each place, the highest of the ``count`` values from there on (rows end in at least 60 zeros)."""
    reach, high = 1, need
    while reach < count:
        step = min(reach, count - reach)
        moved = np.zeros_like(high)
        moved[:, :-step] = high[:, step:]
        high = np.maximum(high, moved)
        reach += step
    return high


def pack(numbers: np.ndarray) -> Packed:
    """Code unsigned numbers of up to 64 bits."""
    size = len(numbers)
    blocks = -(-size // BLOCK)
    values = np.zeros((blocks, BLOCK + 60), np.uint64)
    need = np.zeros((blocks, BLOCK + 60), np.uint8)
    flat = np.zeros(blocks * BLOCK, np.uint64)
    flat[:size] = numbers
    values[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    need[:, :BLOCK] = np.searchsorted([1 << bits for _, bits in LAYOUTS], values[:, :BLOCK].ravel(), "right").reshape(blocks, BLOCK)

    # The layout that packs the most numbers from each place on.
    best = np.full(need.shape, ESCAPE, np.uint8)
    for layout in range(ESCAPE - 1, -1, -1):
        best[_highest_within(need, LAYOUTS[layout][0]) <= layout] = layout

    # Go through all blocks side by side, one word at a time.
    ends = np.minimum(size - np.arange(blocks) * BLOCK, BLOCK)
    block, place, steps = np.arange(blocks), np.zeros(blocks, np.int64), []
    while block.size:
        layout = best[block, place]
        steps.append((block, place, layout))
        place = place + COUNTS[layout]
        going = place < ends[block]
        block, place = block[going], place[going]
    if not steps:
        return Packed(0, np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(0, np.uint64))
    block, place, layout = (np.concatenate(x) for x in zip(*steps))
    order = np.argsort(block, kind="stable")
    block, place, layout = block[order], place[order], layout[order]

    words = layout.astype(np.uint64) << np.uint64(60)
    for i, (count, bits) in enumerate(LAYOUTS):
        at = np.flatnonzero(layout == i)
        for k in range(count):
            words[at] |= values[block[at], place[at] + k] << np.uint64(k * bits)
    at = np.flatnonzero(layout == ESCAPE)
    words[at] |= np.arange(at.size, dtype=np.uint64)
    return Packed(size, words, np.searchsorted(block, np.arange(blocks)).astype(np.uint32), values[block[at], place[at]])


def unpack(packed: Packed, first: int = 0, last: int | None = None) -> np.ndarray:
    """The numbers of blocks ``first`` to ``last`` (exclusive; None: to the end)."""
    size, all_words, starts, escapes = packed
    last = len(starts) if last is None else min(last, len(starts))
    if first >= last:
        return np.zeros(0, np.uint64)
    end = int(starts[last]) if last < len(starts) else len(all_words)
    words, heads = all_words[int(starts[first]) : end], starts[first:last].astype(np.int64) - int(starts[first])
    layout = (words >> np.uint64(60)).astype(np.int64)
    before = np.cumsum(COUNTS[layout]) - COUNTS[layout]
    block = np.repeat(np.arange(last - first), np.diff(np.r_[heads, len(words)]))
    place = before - before[heads][block]
    out = np.zeros((last - first, BLOCK + 60), np.uint64)
    for i, (count, bits) in enumerate(LAYOUTS):
        at = np.flatnonzero(layout == i)
        for k in range(count):
            out[block[at], place[at] + k] = words[at] >> np.uint64(k * bits) & np.uint64((1 << bits) - 1)
    at = np.flatnonzero(layout == ESCAPE)
    out[block[at], place[at]] = escapes[(words[at] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return out[:, :BLOCK].ravel()[: size - first * BLOCK]
