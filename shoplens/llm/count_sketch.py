"""Approximate counts of hashed keys over a whole table, in a fixed amount of memory."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# One byte per cell is broadcast: 4 MB, whatever the size of the data.
CELLS = 1 << 22
_SLICE = 1 << 16
_SCHEMA = pa.schema([("slice", pa.int32()), ("counts", pa.binary())])


def _pack(counts: np.ndarray) -> bytes:
    return zlib.compress(counts.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def _add(table: pa.Table) -> pa.Table:
    total = sum(_unpack(x.as_py()) for x in table["counts"])
    return pa.table([[table["slice"][0].as_py()], [_pack(total)]], schema=_SCHEMA)


class FrequencyLevels:
    """A level for each key that rises with its count; equal keys always get equal levels."""

    def __init__(self, broadcast):
        self._broadcast = broadcast

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        levels = np.frombuffer(self._broadcast.value, np.uint8)
        return levels[(hashes >> np.uint64(20)).astype(np.int64) & (CELLS - 1)]


def count_keys(docs: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> FrequencyLevels:
    """Count all keys of all rows; keys that share a cell are counted together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int64)
        for batch in batches:
            for hashes in keys_of(batch):
                cells, times = np.unique((hashes >> np.uint64(20)).astype(np.int64) & (CELLS - 1), return_counts=True)
                counts[cells] += times
        if counts.any():
            for k in range(0, CELLS, _SLICE):
                yield pa.record_batch([[k // _SLICE], [_pack(counts[k: k + _SLICE])]], schema=_SCHEMA)

    schema = "slice int, counts binary"
    levels = np.zeros(CELLS, np.uint8)
    for k, counts in docs.mapInArrow(count, schema).groupBy("slice").applyInArrow(_add, schema).toLocalIterator():
        # Eight levels for every doubling of the count.
        levels[k * _SLICE: (k + 1) * _SLICE] = np.minimum(255, 8 * np.log2(1 + _unpack(counts)))
    return FrequencyLevels(docs.sparkSession.sparkContext.broadcast(levels.tobytes()))
