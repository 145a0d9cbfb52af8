"""Find stretches of words that repeat with a fixed period, and collapse them.

A run that repeats its period three times holds each of its words three times.
A word that is rarer within a segment of the text therefore lies in no run, and
the segment is split there.  In the shorter segments further words become too
rare, so splitting goes on until nothing changes.  Little ordinary text is left
by then; what is left is compared with itself at each possible distance (lag).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from shoplens.llm.words import Texts, Words, find_words, span_hashes, text_groups

# A run has at least this many words and repeats its period at least this often.
MIN_WORDS = 24
MIN_REPEATS = 3

_RUN = ("start", "length", "period")
_RUNS_TYPE = ArrayType(StructType([StructField(name, LongType()) for name in _RUN]))

_BASE = 0x9E3779B97F4A7C15
# Pairs of blocks that are compared at once.
_PAIRS = 1 << 20


def frequent_segments(rows: np.ndarray, words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of one text in which each word occurs often enough for a run.

    ``rows`` is the text of each word, ``words`` its hash.  Every qualifying run
    lies within one of the stretches, and no run goes on beyond its ends.
    """
    kinds = np.unique(words, return_inverse=True)[1]
    at = np.arange(len(words))
    while len(at):
        new = np.ones(len(at), dtype=bool)
        new[1:] = (np.diff(at) != 1) | (np.diff(rows[at]) != 0)
        segment = np.cumsum(new) - 1
        sizes = np.bincount(segment)
        _, which, counts = np.unique(segment * len(words) + kinds[at], return_inverse=True, return_counts=True)
        stay = (counts[which] >= MIN_REPEATS) & (sizes[segment] >= MIN_WORDS)
        split = np.bincount(segment, ~stay) > 0
        first = at[new]
        yield from ((int(first[k]), int(first[k] + sizes[k])) for k in np.flatnonzero(~split))
        at = at[stay & split[segment]]


def _equal_neighbours(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each lag with the places, among its multiples, where two equal blocks of its size meet.

    A run of three periods covers two such blocks at least.  All lags together
    compare about n log n pairs.
    """
    n = len(words)
    powers = np.full(n + 1, _BASE, dtype=np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words * powers[:n], out=sums[1:])
    lags = np.arange(1, n // MIN_REPEATS + 1)
    pairs = n // lags - 1
    for part in np.split(lags, np.flatnonzero(np.diff(np.cumsum(pairs) // _PAIRS)) + 1):
        count = n // part - 1
        lag = np.repeat(part, count)
        start = (np.arange(len(lag)) - np.repeat(np.cumsum(count) - count, count)) * lag
        middle = sums[start + lag]
        equal = (middle - sums[start]) * powers[lag] == sums[start + 2 * lag] - middle
        lag, start = lag[equal], start[equal]
        edges = np.flatnonzero(np.diff(lag)) + 1
        for some in np.split(start, edges) if len(lag) else ():
            yield int(lag[0]), some
            lag = lag[len(some):]


def find_runs(words: np.ndarray) -> np.ndarray:
    """Start, length and least period of every run in ``words``, by start and period.

    A run is as long as its period allows.
    """
    found = np.empty((0, 3), np.int64)

    def shorter_period(lag: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Whether a known run whose period divides ``lag`` covers each stretch."""
        known = found[lag % found[:, 2] == 0]
        known = known[np.argsort(known[:, 0])]
        reach = np.append(-1, np.maximum.accumulate(known[:, 0] + known[:, 1]))
        return reach[np.searchsorted(known[:, 0], starts, side="right")] >= ends

    for lag, starts in _equal_neighbours(words):
        if len(found) and shorter_period(lag, starts, starts + 2 * lag).all():
            continue
        same = np.zeros(len(words) - lag + 2, np.int8)
        same[1:-1] = words[lag:] == words[:-lag]
        turns = np.flatnonzero(np.diff(same))
        start, length = turns[::2], turns[1::2] - turns[::2] + lag
        long = length >= max(MIN_WORDS, MIN_REPEATS * lag)
        start, length = start[long], length[long]
        fresh = ~shorter_period(lag, start, start + length)
        found = np.vstack([found, np.column_stack([start, length, np.full(len(start), lag)])[fresh]])
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _runs_of(texts: Texts, words: Words) -> np.ndarray:
    """Text, start within the group, length and period of every run."""
    hashes = span_hashes(texts.data, words.starts, words.ends)
    found = [np.empty((0, 4), np.int64)]
    for start, end in frequent_segments(words.row, hashes):
        runs = find_runs(hashes[start:end])
        found.append(np.column_stack([np.full(len(runs), words.row[start]), runs + [start, 0, 0]]))
    found = np.vstack(found)
    return found[np.lexsort((found[:, 3], found[:, 1]))]


def _kept_text(texts: Texts, words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    starts, ends, rows = words.starts[keep], words.ends[keep], words.row[keep]
    data = np.append(texts.data, np.uint8(0x20))
    edge = np.zeros(len(data) + 1, np.int8)
    edge[starts] += 1
    edge[ends] -= 1
    inside = np.cumsum(edge[:-1]).astype(bool)
    # The byte after a word becomes its space, but after the last word of a text.
    spaces = ends[:-1][rows[1:] == rows[:-1]]
    data[spaces], inside[spaces] = 0x20, True
    offsets = np.append(0, np.cumsum(inside))[texts.offsets]
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside])]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers).cast(pa.string())


def _collapse(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_groups(batch.column("text")):
            words = find_words(texts)
            runs = _runs_of(texts, words)
            repeated = np.zeros(len(words.row) + 1, np.int64)
            np.add.at(repeated, runs[:, 1] + runs[:, 3], 1)
            np.add.at(repeated, runs[:, 1] + runs[:, 2], -1)
            kept = _kept_text(texts, words, np.cumsum(repeated[:-1]) == 0)
            bounds = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
            fields = [pa.array(x) for x in (runs[:, 1] - words.bounds[runs[:, 0]], runs[:, 2], runs[:, 3])]
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(fields, _RUN))
            own = batch.slice(texts.first_row, len(texts))
            yield pa.record_batch([*(own.column(c) for c in columns), kept, lists], names=[*columns, "text", "runs"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with each run cut to its first period, and the runs in ``runs``.

    Words are what stands between spaces and the controls tab to carriage return.
    A run is a stretch of at least ``MIN_WORDS`` words that repeats its least
    period ``MIN_REPEATS`` times or more and cannot be made longer.  ``runs`` lists
    start, length and period in words, by start and then period.  A word goes if
    any run has it after its first period; the others are joined by one space.

    ``docs`` needs ``text``; other columns are kept, and a column named ``runs``
    is replaced.  Null and empty texts become empty texts without runs.  Rows do
    not depend on each other, so ids may be missing or repeated.
    """
    docs = docs.drop("runs")
    columns = [c for c in docs.columns if c != "text"]
    schema = docs.select(*columns, "text").schema.add("runs", _RUNS_TYPE)
    return docs.mapInArrow(partial(_collapse, columns=columns), schema).select(*docs.columns, "runs")
