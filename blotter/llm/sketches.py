"""Bounded summaries of all keys of a corpus: which may repeat, and roughly how often.

Tasks summarise their rows in arrays of a fixed size. The arrays are cut into
segments, equal segments of all tasks are united, and the result, whose size
does not depend on the corpus beyond a stated bound, goes to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SEGMENT = 1 << 16
PARTS = "segment long, first binary, second binary"

Hashes = Callable[[pa.RecordBatch], np.ndarray]
Pair = tuple[np.ndarray, np.ndarray]


def power_of_two(n: int, low: int, high: int) -> int:
    """The power of two at or above ``n``, within bounds that are powers of two."""
    return min(high, max(low, 1 << max(n - 1, 1).bit_length()))


class Bits:
    """A Bloom filter with two hash functions."""

    def __init__(self, data: np.ndarray):
        self.data, self.mask = data, np.uint64(len(data) * 8 - 1)

    def _places(self, hashes: np.ndarray) -> Iterator[Pair]:
        for h in (hashes & self.mask, (hashes >> np.uint64(32)) & self.mask):
            yield (h >> np.uint64(3)).astype(np.int64), np.left_shift(np.uint8(1), (h & np.uint64(7)).astype(np.uint8))

    def add(self, hashes: np.ndarray) -> None:
        for at, bit in self._places(hashes):
            np.bitwise_or.at(self.data, at, bit)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for at, bit in self._places(hashes):
            found &= (self.data[at] & bit) != 0
        return found


def _segments(parts: dict[int, Pair]) -> Iterator[pa.RecordBatch]:
    for i, (first, second) in parts.items():
        if first.any():
            yield pa.RecordBatch.from_pydict({"segment": pa.array([i], pa.int64()), "first": [first.tobytes()], "second": [second.tobytes()]})


def _united(rows: DataFrame, summarise: Callable[[Iterator[pa.RecordBatch]], Pair], unite: Callable[[Pair, Pair], Pair], kind: type, size: int, wanted: str) -> np.ndarray:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = summarise(batches)
        yield from _segments({i: (first[i:i + SEGMENT], second[i:i + SEGMENT]) for i in range(0, len(first), SEGMENT)})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, Pair] = {}
        for batch in batches:
            for i, *both in zip(*[c.to_pylist() for c in batch.columns]):
                got = tuple(np.frombuffer(x, kind) for x in both)
                parts[i] = unite(parts[i], got) if i in parts else got
        yield from _segments(parts)

    merged = rows.mapInArrow(cut, PARTS).repartition(min(max(size // SEGMENT, 1), 64), "segment").mapInArrow(merge, PARTS)
    data = np.zeros(size, kind)
    for row in merged.select("segment", wanted).toLocalIterator():
        part = np.frombuffer(row[wanted], kind)
        data[row["segment"]:row["segment"] + len(part)] = part
    return data


def repeated_keys(rows: DataFrame, hashes: Hashes, n_bits: int) -> Bits:
    """A filter that holds every key that occurs twice or more among the hashes of ``rows``.

    Two filters are kept: keys seen once and keys seen twice. A key is seen
    twice if either task saw it twice, or both saw it.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Pair:
        once, twice = Bits(np.zeros(n_bits // 8, np.uint8)), Bits(np.zeros(n_bits // 8, np.uint8))
        for batch in batches:
            found, counts = np.unique(hashes(batch), return_counts=True)
            twice.add(found[(counts > 1) | once.has(found)])
            once.add(found)
        return once.data, twice.data

    unite = lambda a, b: (a[0] | b[0], a[1] | b[1] | (a[0] & b[0]))
    return Bits(_united(rows, summarise, unite, np.uint8, n_bits // 8, "second"))


def rough_counts(rows: DataFrame, hashes: Hashes, slots: int) -> np.ndarray:
    """How many hashes fall into each of ``slots`` (a power of two), at most 65,535 each."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Pair:
        total = np.zeros(slots, np.int64)
        for batch in batches:
            total += np.bincount((hashes(batch) & np.uint64(slots - 1)).astype(np.int64), minlength=slots)
        return np.minimum(total, 65_535).astype(np.uint16), np.zeros(slots, np.uint16)

    unite = lambda a, b: (np.minimum(a[0].astype(np.uint32) + b[0], 65_535).astype(np.uint16), a[1])
    return _united(rows, summarise, unite, np.uint16, slots, "first")
