"""Pack tokenized documents into training sequences by the sum-of-squares rule.

Each document goes to the open sequence, or starts a new one, so that the sum of
squared counts of open sequences at each fill level stays least.  That keeps all
levels in stock, and most documents find a gap of just their length.  Every task
packs the documents it reads, with no shuffle.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tokens import WordTokenizer
from shoplens.llm.words import text_groups

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1

# A task numbers its sequences within this many.
_SEQUENCES_PER_TASK = 1 << 40

_COLUMNS = (
    ("doc_id", pa.int64()),
    ("start", pa.int64()),
    ("length", pa.int64()),
    ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()),
    ("offset", pa.int64()),
    ("ids", pa.list_(pa.int32())),
)
_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids array<int>"
)

# A piece of a document: its id, first token, token ids and the document's number of tokens.
Piece = tuple[int, int, np.ndarray, int]


class Packer:
    """Open sequences by fill level, and how many each level has."""

    def __init__(self, size: int):
        self.size = size
        self.levels = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)

    def add(self, piece: Piece) -> list[Piece] | None:
        """Place a piece shorter than a sequence; return the sequence it fills, if any."""
        n = len(piece[2])
        # Rise of the sum of squares, by the level that the piece is put on top of.
        rise = 2 * (self.levels[n:] - self.levels[: self.size + 1 - n] + 1)
        rise[-1] = 1 - 2 * self.levels[self.size - n]  # a full sequence leaves the stock
        rise = np.where(self.levels[: self.size + 1 - n] > 0, rise, np.iinfo(np.int64).max)
        rise[0] = 2 * self.levels[n] + 1
        level = int(rise.argmin())
        sequence = []
        if level:
            sequence = self.open[level].pop()
            self.levels[level] -= 1
        sequence.append(piece)
        if level + n == self.size:
            return sequence
        self.open[level + n].append(sequence)
        self.levels[level + n] += 1
        return None

    def finish(self) -> Iterator[list[Piece]]:
        """The open sequences, with pieces of the emptiest cut to fill the fullest.

        What is left at the very end is cut into lengths that are powers of two,
        which need no padding.
        """
        rest = [(level, sequence) for level in sorted(self.open) for sequence in self.open[level]]
        donors = [piece for _, sequence in rest for piece in sequence[::-1]]
        total = sum(len(piece[2]) for piece in donors)
        sizes = [self.size] * (total // self.size) + [1 << k for k in range(self.size.bit_length()) if total % self.size >> k & 1][::-1]
        for size in sizes:
            sequence = []
            while size:
                doc, start, ids, tokens = donors.pop()
                if len(ids) > size:
                    donors.append((doc, start + size, ids[size:], tokens))
                    ids = ids[:size]
                sequence.append((doc, start, ids, tokens))
                size -= len(ids)
            yield sequence


def _pack(batches: Iterator[pa.RecordBatch], tokenizer_path: str, size: int) -> Iterator[pa.RecordBatch]:
    tokenizer = WordTokenizer(tokenizer_path)
    packer = Packer(size)
    number = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
    rows: list[tuple] = []

    def put(sequence: list[Piece]) -> None:
        nonlocal number
        offset = 0
        for doc, start, ids, tokens in sequence:
            rows.append((doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), tokens, number, offset, ids))
            offset += len(ids)
        number += 1

    def batch_of() -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, (_, t) in zip(zip(*rows), _COLUMNS)] if rows else [pa.array([], t) for _, t in _COLUMNS]
        rows.clear()
        return pa.record_batch(columns, names=[name for name, _ in _COLUMNS])

    for batch in batches:
        doc_ids = batch.column(0).to_pylist()
        for texts in text_groups(batch.column(1)):
            for i, ids in enumerate(tokenizer.encode(texts)):
                ids = np.append(ids, np.uint32(END_OF_DOCUMENT))
                doc = doc_ids[texts.first_row + i]
                whole = len(ids) // size * size
                for k in range(0, whole, size):
                    put([(doc, k, ids[k: k + size], len(ids))])
                if whole < len(ids):
                    full = packer.add((doc, whole, ids[whole:], len(ids)))
                    if full:
                        put(full)
            yield batch_of()
    for sequence in packer.finish():
        put(sequence)
        if len(rows) > 1000:
            yield batch_of()
    yield batch_of()


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``size`` tokens.

    ``tokenizer_path`` names a byte-level BPE file that every executor can read.
    A document is its token ids and then ``END_OF_DOCUMENT``; null and empty
    texts are that id alone.  Each token lies in exactly one piece: ``start``
    counts the document's tokens before it, ``doc_tokens`` all of them, and
    ``offset`` the sequence's tokens before it.  ``size`` is a power of two.
    Sequences are full, but for a few at the end of each task whose lengths are
    smaller powers of two.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out, and rows
    with null or repeated ids are packed like any others.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    return docs.mapInArrow(partial(_pack, tokenizer_path=tokenizer_path, size=size), _SCHEMA)
