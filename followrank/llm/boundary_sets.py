"""Ascending places in a text as a compressed set, with the place of any rank at hand.

Places share a container with all others in the same stretch of 65,536. Each
container takes the smallest of three forms: a list of places, a bitmap, or
runs of adjoining places. Running counts lead first to the container and then
to the place within it, so a rank is found without unpacking the set.
"""

from __future__ import annotations

from itertools import accumulate
from bisect import bisect_right
from typing import NamedTuple

import numpy as np

#: Places that one container covers.
STRETCH = 1 << 16


class Listed(NamedTuple):
    """The places themselves."""

    places: np.ndarray

    def select(self, rank: int) -> int:
        return int(self.places[rank])


class Bitmap(NamedTuple):
    """One bit for each place, in bytes, and how many bits are set up to the end of each byte."""

    bits: np.ndarray
    counts: np.ndarray

    def select(self, rank: int) -> int:
        byte = int(np.searchsorted(self.counts, rank, "right"))
        before = int(self.counts[byte - 1]) if byte else 0
        return byte * 8 + int(np.flatnonzero(np.unpackbits(self.bits[byte : byte + 1], bitorder="little"))[rank - before])


class Runs(NamedTuple):
    """The first place of each run of adjoining ones, and how many places end with it."""

    starts: np.ndarray
    counts: np.ndarray

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.counts, rank, "right"))
        return int(self.starts[run]) + rank - (int(self.counts[run - 1]) if run else 0)


def container(places: np.ndarray) -> Listed | Bitmap | Runs:
    """The smallest form of ascending places below ``STRETCH``."""
    breaks = np.flatnonzero(places[1:] != places[:-1] + 1) + 1
    if 2 * (breaks.size + 1) < min(places.size, STRETCH // 16):
        return Runs(places[np.r_[0, breaks]].astype(np.uint16), np.r_[breaks, places.size])
    if places.size <= STRETCH // 16:
        return Listed(places.astype(np.uint16))
    marks = np.zeros(STRETCH, bool)
    marks[places] = True
    bits = np.packbits(marks, bitorder="little")
    return Bitmap(bits, np.cumsum(np.bitwise_count(bits), dtype=np.int32))


class BoundarySet:
    """The places where the lines of a text begin or end: 0, and the place after each line.

    A line ends with its line break; the last one may lack it.
    """

    def __init__(self, text: str):
        self.containers: list[Listed | Bitmap | Runs] = []
        self.keys: list[int] = []
        sizes = []
        for start in range(0, len(text) + 1, STRETCH):
            # A place counts if a line break stands right before it, as if one stood before the text.
            before = text[start - 1 : start + STRETCH - 1] if start else "\n" + text[: STRETCH - 1]
            places = np.flatnonzero(np.frombuffer(before.encode("utf-32-le", "surrogatepass"), "<u4") == ord("\n"))
            if start + STRETCH > len(text) and text and text[-1] != "\n":
                places = np.append(places, len(text) - start)
            if places.size:
                self.containers.append(container(places))
                self.keys.append(start)
                sizes.append(places.size)
        self.counts = list(accumulate(sizes))

    def __len__(self) -> int:
        return self.counts[-1]

    def select(self, rank: int) -> int:
        """The place of that rank, counted from 0."""
        at = bisect_right(self.counts, rank)
        return self.keys[at] + self.containers[at].select(rank - (self.counts[at - 1] if at else 0))
