"""Two Bloom filters that tell which keys occur in more than one document.

Each task keeps one filter of the keys it has seen and one of the keys it has
seen in a second document.  Two tasks' pairs merge by bit operations: a key in
both "seen" filters was seen twice.  Only the merged "twice" filter returns to
the tasks.  It may name a key that occurs once, but never misses a repeated
one, so what it lets through still needs exact confirmation.

The filter grows with the number of keys up to ``MAX_BITS``.  Beyond that more
single keys pass, which costs time and never changes a result.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 128 MB: the most that is broadcast, whatever the size of the data.
MAX_BITS = 1 << 30
MIN_BITS = 1 << 20
BITS_PER_KEY = 12

_SLICE_BYTES = 1 << 16


def filter_bits(keys: int, most: int = MAX_BITS) -> int:
    """A power of two with about ``BITS_PER_KEY`` bits for each key, within the bounds."""
    return min(most, max(MIN_BITS, 1 << int(keys * BITS_PER_KEY - 1).bit_length()))


def _places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64(bits - 1)
    return (hashes & mask).astype(np.int64), ((hashes >> np.uint64(32)) & mask).astype(np.int64)


def _has(array: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (array[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1


def _put(array: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(array, places >> 3, np.left_shift(1, places & 7).astype(np.uint8))


class _Pair:
    """One task's filters of keys seen once and twice."""

    def __init__(self, bits: int):
        self.bits = bits
        self.once = np.zeros(bits // 8, np.uint8)
        self.twice = np.zeros(bits // 8, np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        """Take keys, each listed once for every document that holds it."""
        keys, counts = np.unique(hashes, return_counts=True)
        a, b = _places(keys, self.bits)
        again = (counts > 1) | (_has(self.once, a) & _has(self.once, b))
        for places in (a, b):
            _put(self.twice, places[again])
            _put(self.once, places)

    def slices(self) -> Iterator[tuple[int, bytes, bytes]]:
        for k in range(0, len(self.once), _SLICE_BYTES):
            part = self.once[k: k + _SLICE_BYTES]
            if part.any():
                twice = self.twice[k: k + _SLICE_BYTES]
                yield k // _SLICE_BYTES, zlib.compress(part, 1), zlib.compress(twice, 1)


_SLICES = pa.schema([("slice", pa.int32()), ("once", pa.binary()), ("twice", pa.binary())])


def _merge(table: pa.Table) -> pa.Table:
    once = twice = None
    for a, b in zip(table["once"], table["twice"]):
        a = np.frombuffer(zlib.decompress(a.as_py()), np.uint8)
        b = np.frombuffer(zlib.decompress(b.as_py()), np.uint8)
        once, twice = (a.copy(), b.copy()) if once is None else (once | a, twice | b | (once & a))
    packed = [zlib.compress(once, 1)], [zlib.compress(twice, 1)]
    return pa.table([pa.array([table["slice"][0].as_py()], pa.int32()), *packed], schema=_SLICES)


class RepeatFilter:
    """The merged filter of keys that may occur in several documents."""

    def __init__(self, broadcast, bits: int):
        self._broadcast = broadcast
        self._bits = bits

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """True for each key that may be repeated."""
        array = np.frombuffer(self._broadcast.value, np.uint8)
        a, b = _places(hashes, self._bits)
        return _has(array, a) & _has(array, b)


def find_repeated(
    docs: DataFrame,
    keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    n_keys: int,
    max_bits: int = MAX_BITS,
) -> RepeatFilter:
    """Build the filter over all rows of ``docs``.

    ``keys_of`` turns a batch into arrays of key hashes in which a key stands
    once for every document that holds it.  ``n_keys`` sizes the filter,
    up to ``max_bits``.
    """
    bits = filter_bits(n_keys, max_bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _Pair(bits)
        for batch in batches:
            for hashes in keys_of(batch):
                pair.add(hashes)
        for k, once, twice in pair.slices():
            yield pa.record_batch([pa.array([k], pa.int32()), [once], [twice]], schema=_SLICES)

    schema = "slice int, once binary, twice binary"
    merged = docs.mapInArrow(count, schema).groupBy("slice").applyInArrow(_merge, schema)
    array = np.zeros(bits // 8, np.uint8)
    for k, twice in merged.select("slice", "twice").toLocalIterator():
        array[k * _SLICE_BYTES: (k + 1) * _SLICE_BYTES] = np.frombuffer(zlib.decompress(twice), np.uint8)
    return RepeatFilter(docs.sparkSession.sparkContext.broadcast(array.tobytes()), bits)


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    """Bytes of all texts, from which callers estimate their number of keys."""
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
