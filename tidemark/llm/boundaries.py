"""A compressed set of positions that answers "where is the k-th one?".

Positions are grouped by their upper bits into blocks of 65,536, and each block
is kept in the smallest of three containers: a sorted array of the lower 16
bits, a bitmap, or runs of consecutive positions.  Next to the containers stand
their cumulative sizes, so the k-th position is found by one binary search for
its container and a selection inside it; nothing else is unpacked.
"""

from __future__ import annotations

import numpy as np

BLOCK_BITS = 16
BLOCK = 1 << BLOCK_BITS
BITMAP_BYTES = BLOCK // 8
ONES = np.array([bin(byte).count("1") for byte in range(256)], np.uint8)


class ArrayContainer:
    """Sorted lower bits, two bytes each."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.low[k])


class BitmapContainer:
    """One bit for every possible position of the block."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(BLOCK, bool)
        bits[low] = True
        self.bytes = np.packbits(bits, bitorder="little")
        self.ends = np.cumsum(ONES[self.bytes], dtype=np.int32)

    def select(self, k: int) -> int:
        byte = int(np.searchsorted(self.ends, k, "right"))
        before = int(self.ends[byte - 1]) if byte else 0
        bits = np.flatnonzero(np.unpackbits(self.bytes[byte:byte + 1], bitorder="little"))
        return 8 * byte + int(bits[k - before])


class RunContainer:
    """First position of each run of consecutive positions."""

    def __init__(self, low: np.ndarray, starts: np.ndarray):
        self.first = low[starts].astype(np.uint16)
        self.ends = np.append(starts[1:], len(low)).astype(np.int32)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.ends, k, "right"))
        before = int(self.ends[run - 1]) if run else 0
        return int(self.first[run]) + k - before


def _container(low: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The container that takes the fewest bytes."""
    starts = np.flatnonzero(np.diff(low, prepend=-2) != 1)
    if 4 * len(starts) < min(2 * len(low), BITMAP_BYTES):
        return RunContainer(low, starts)
    return ArrayContainer(low) if 2 * len(low) <= BITMAP_BYTES else BitmapContainer(low)


class BoundarySet:
    """A set of positions, built from a strictly ascending array of them."""

    def __init__(self, positions: np.ndarray):
        blocks = positions >> BLOCK_BITS
        cuts = np.flatnonzero(np.diff(blocks, prepend=-1))
        self.high = blocks[cuts]
        self.ends = np.append(cuts[1:], len(positions)) if len(positions) else cuts
        self.containers = [_container(part & (BLOCK - 1)) for part in np.split(positions, cuts[1:])] if len(positions) else []

    def __len__(self) -> int:
        return int(self.ends[-1]) if self.containers else 0

    def select(self, k: int) -> int:
        """The k-th smallest position, counted from 0."""
        if not 0 <= k < len(self):
            raise IndexError(k)
        at = int(np.searchsorted(self.ends, k, "right"))
        before = int(self.ends[at - 1]) if at else 0
        return (int(self.high[at]) << BLOCK_BITS) + self.containers[at].select(k - before)
