"""Remove lines that repeat across documents, keeping the first document's.

Two Bloom filters find the lines that may occur in several documents.  Only
those are shuffled, compared as text and given their first document.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.repeat_filter import find_repeated, text_bytes
from shoplens.llm.storage import stored
from shoplens.llm.words import BLANKS, IS_BLANK, LOWER, Texts, find_lines, span_hashes, text_groups

MIN_CHARS = 10

# Expected bytes of text for each line that is long enough; sizes the filters.
_BYTES_PER_LINE = 64

_BLANK_CHARS = BLANKS.decode()
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _line_keys(texts: Texts, min_chars: int):
    """Lower-cased bytes, then text, start, end and hash of every line key of at least ``min_chars``."""
    data = LOWER[texts.data]
    lines = find_lines(texts)
    starts, ends, rows = lines.starts, lines.ends, lines.row
    solid = np.append(np.flatnonzero(~IS_BLANK[data]), len(data))
    first = solid[np.searchsorted(solid, starts)]
    some = first < ends
    starts, ends, rows = first[some], ends[some], rows[some]
    ends = solid[np.searchsorted(solid, ends) - 1] + 1
    inner = np.flatnonzero((data & 0xC0) == 0x80)  # bytes within a character
    chars = ends - starts - (np.searchsorted(inner, ends) - np.searchsorted(inner, starts))
    keep = chars >= min_chars
    starts, ends = starts[keep], ends[keep]
    return data, rows[keep], starts, ends, span_hashes(data, starts, ends)


def _suspected(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per document and line key that other documents may hold too."""

    def keys_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for texts in text_groups(batch.column(1)):
            _, rows, _, _, hashes = _line_keys(texts, min_chars)
            order = np.lexsort((hashes, rows))
            rows, hashes = rows[order], hashes[order]
            new = np.ones(len(rows), dtype=bool)
            new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
            yield hashes[new]

    repeated = find_repeated(docs, keys_of, text_bytes(docs) // _BYTES_PER_LINE)

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in text_groups(batch.column(1)):
                data, rows, starts, ends, hashes = _line_keys(texts, min_chars)
                hit = np.flatnonzero(repeated(hashes))
                keys = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(starts[hit], ends[hit])]
                yield pa.record_batch(
                    [pa.array(ids[rows[hit] + texts.first_row]), pa.array(keys, pa.string())],
                    names=["doc_id", "key"],
                )

    return docs.mapInArrow(lines, "doc_id bigint, key string")


def remove_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with each repeated line left only in the document of smallest id.

    A line's key is the line without blanks (space, tab to carriage return) at
    both ends and with A-Z in lower case.  A key of at least ``min_chars``
    characters that occurs in two documents or more loses all its lines except
    those in the first document.  Other lines keep their order, joined by a
    line feed.

    ``docs`` needs ``doc_id`` (integer) and ``text``; all columns are kept, and
    ``n_lines`` (lines before) and ``n_dropped`` are added, replacing columns of
    these names.  A null or empty text is one empty line and becomes empty text.
    Rows that share an id count as one document; a document without an id takes
    part in no comparison and keeps its lines.
    """
    docs = docs.drop("n_lines", "n_dropped")
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint"), "text")
    lines = stored(_suspected(texts, min_chars), "suspected_lines")
    first = (
        lines.groupBy("key")
        .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .where("first_doc < last_doc")
        .drop("last_doc")
    )
    # Read from a table, both sides of the join are plain shuffles, which
    # adaptive execution splits where one line is very common.
    first = stored(first, "repeated_lines")
    dropped = (
        lines.join(first, "key")
        .where("doc_id > first_doc")
        .groupBy(F.col("doc_id").alias("_dedup_doc"))
        .agg(F.collect_set("key").alias("_dedup_keys"))
    )
    columns = [c for c in docs.columns if c != "text"]
    joined = docs.join(dropped, F.col("doc_id") == F.col("_dedup_doc"), "left").drop("_dedup_doc")
    schema = docs.select(*columns, "text").schema.add("n_lines", "long").add("n_dropped", "long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_lines, n_dropped = [], [], []
            for text, keys in zip(batch.column("text"), batch.column("_dedup_keys")):
                lines = (text.as_py() or "").split("\n")
                n_lines.append(len(lines))
                if keys.is_valid:
                    keys = set(keys.as_py())
                    lines = [x for x in lines if x.strip(_BLANK_CHARS).translate(_TO_LOWER) not in keys]
                n_dropped.append(n_lines[-1] - len(lines))
                kept.append("\n".join(lines))
            yield pa.record_batch(
                [*(batch.column(c) for c in columns), pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                names=[*columns, "text", "n_lines", "n_dropped"],
            )

    return joined.mapInArrow(cut, schema).select(*docs.columns, "n_lines", "n_dropped")
