"""Words and word runs of many texts at once, as numpy arrays.

Tasks receive texts in Arrow batches.  The UTF-8 bytes of a batch are cut into
words, hashed and combined into word runs (n-grams) by whole-array arithmetic,
so no Python object exists per word.  Separators are ASCII, which no multi-byte
character contains, so bytes can be cut without decoding.

Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLANKS = bytes([0x20, *range(0x09, 0x0E)])

# Texts are handled in groups of about this many bytes; a longer text is a
# group of its own and is hashed in blocks of this size.
GROUP_BYTES = 1 << 20

IS_BLANK = np.zeros(256, dtype=bool)
IS_BLANK[list(BLANKS)] = True
# ASCII characters that are neither digits nor letters.
IS_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32

_RANDOM = np.random.Generator(np.random.PCG64(20_240_611))
_BYTE_CODE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_RUN_BASE = 0xD6E8FEB86659FD93
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each hash, so that any part of it is usable alone."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Texts:
    """Consecutive rows of a batch: their bytes and where each text begins."""

    first_row: int
    data: np.ndarray  # uint8
    offsets: np.ndarray  # int64, one more than texts

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_groups(column: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column in groups of bounded size; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + group_bytes, side="right")) - 1
        last = min(max(last, row + 1), len(column))
        part = offsets[row: last + 1]
        yield Texts(row, data[part[0]: part[-1]], part - part[0])
        row = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span; spans are in order and do not overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        # Spans that begin within one block; a span longer than that extends it.
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + GROUP_BYTES)))
        low, high = int(starts[i]), int(ends[j - 1])
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODE[data[low:high]] * _power(_BASE, high - low), out=sums[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[b] - sums[a]) * _power(_BASE_INVERSE, high - low + 1)[a]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of a group of texts, in order.

    ``bounds[i]:bounds[i + 1]`` are the words of text i; ``row`` is the text of
    each word.
    """

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    row: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def find_words(texts: Texts, separators: np.ndarray = IS_BLANK) -> Words:
    """Runs of bytes that ``separators`` does not mark: by default, all but space and tab to return."""
    inside = ~separators[texts.data]
    n = len(inside)
    edge = np.zeros(n + 1, dtype=bool)
    edge[texts.offsets] = True
    before = np.zeros(n, dtype=bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:n]))
    after = np.zeros(n, dtype=bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    bounds = np.searchsorted(starts, texts.offsets)
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    return Words(starts, ends, bounds, row)


def run_hashes(words: Words, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within one text, and each run's first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    first = np.flatnonzero(words.row[:n] == words.row[length - 1:])
    total = np.zeros(n, dtype=np.uint64)
    factor = 1
    for k in range(length):
        total += hashes[k: k + n] * np.uint64(factor)
        factor = factor * _RUN_BASE % (1 << 64)
    return mix(total[first]), first


def find_lines(texts: Texts) -> Words:
    """Lines, ended by a line feed or the end of the text; an empty text is one empty line."""
    breaks = np.flatnonzero(texts.data == 0x0A)
    rows = np.concatenate([np.arange(len(texts)), np.searchsorted(texts.offsets, breaks, side="right") - 1])
    starts = np.concatenate([texts.offsets[:-1], breaks + 1])
    order = np.lexsort((starts, rows))
    starts, rows = starts[order], rows[order]
    last = np.append(rows[1:] != rows[:-1], True)
    ends = np.where(last, texts.offsets[rows + 1], np.append(starts[1:], 0) - 1)
    return Words(starts, ends, np.searchsorted(rows, np.arange(len(texts) + 1)), rows)


def repeats(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, whether its text has it before, and whether it has it anywhere else."""
    order = np.lexsort((hashes, rows))
    same = (hashes[order][1:] == hashes[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    before, again = np.zeros(len(rows), dtype=bool), np.zeros(len(rows), dtype=bool)
    before[order[1:]] = same
    again[order[1:]] |= same
    again[order[:-1]] |= same
    return before, again
