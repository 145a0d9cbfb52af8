"""Remove long passages that an earlier document already contains.

Runs of ``length`` words are the edges of a de Bruijn graph whose nodes are the
runs one word shorter.  Neighbouring edges that share their least inner word
group (the anchor) form a path.  Where every occurrence of an anchor has the
same words around it, the path does not branch: it is compacted to one row and
found in its other documents by a join on the anchor.  Only paths that branch,
at the ends of shared passages and around changed words, are taken apart into
single edges.  Each path and edge carries its source coordinates (document,
first word, words), and a second hash of the words confirms a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.repeat_filter import find_repeated, text_bytes
from shoplens.llm.storage import stored
from shoplens.llm.words import Texts, find_words, run_hashes, span_hashes, text_groups

LENGTH = 13
_ANCHOR_WORDS = 5

# Expected bytes of text for each path; sizes the filters.
_BYTES_PER_PATH = 24


def _edges(texts: Texts, length: int):
    """Each run's text, first word, hash and anchor, in order."""
    words = find_words(texts)
    hashes = span_hashes(texts.data, words.starts, words.ends)
    edges, first = run_hashes(words, hashes, length)
    if len(first) == 0:
        return first, first, edges, edges
    size = min(_ANCHOR_WORDS, length)
    inner = np.zeros(len(hashes), np.uint64)
    groups, at = run_hashes(words, hashes, size)
    inner[at] = groups
    # Least of the inner groups that lie within each run.
    least, width, span = inner, 1, length - size + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    rows = words.row[first]
    return rows, first - words.bounds[rows], edges, least[first]


def _paths(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Where each path of edges with one anchor begins."""
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
    return np.flatnonzero(new)


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _source(batch: pa.RecordBatch, rows: np.ndarray) -> list[pa.Array]:
    """Id and hash of the texts in the given rows."""
    return [pa.array(batch.column(name).to_numpy(zero_copy_only=False)[rows]) for name in ("doc_id", "text_hash")]


def _anchors_of(batch: pa.RecordBatch, length: int) -> Iterator[np.ndarray]:
    for texts in text_groups(batch.column(1)):
        rows, _, _, anchors = _edges(texts, length)
        begin = _paths(rows, anchors)
        order = np.lexsort((anchors[begin], rows[begin]))
        found = begin[order]
        yield anchors[found[_paths(rows[found], anchors[found])]]


def _path_rows(batches: Iterator[pa.RecordBatch], length: int, repeated) -> Iterator[pa.RecordBatch]:
    names = ["anchor", "content", "doc_id", "text_hash", "start", "length"]
    for batch in batches:
        for texts in text_groups(batch.column(1)):
            rows, start, edges, anchors = _edges(texts, length)
            begin = _paths(rows, anchors)
            n_edges = np.diff(np.append(begin, len(rows)))
            # One hash for each path: its edges, each times an odd number that tells its place.
            sums = np.zeros(len(edges) + 1, np.uint64)
            np.cumsum(edges * (start.astype(np.uint64) * np.uint64(2) + np.uint64(1)), out=sums[1:])
            ends = begin + n_edges
            plain = np.zeros(len(edges) + 1, np.uint64)
            np.cumsum(edges, out=plain[1:])
            total = plain[ends] - plain[begin]
            ordered = sums[ends] - sums[begin] - total * (start[begin].astype(np.uint64) * np.uint64(2))
            content = ordered + n_edges.astype(np.uint64)
            hit = repeated(anchors[begin])
            begin, n_edges, content = begin[hit], n_edges[hit], content[hit]
            yield pa.record_batch(
                [
                    _signed(anchors[begin]),
                    _signed(content),
                    *_source(batch, rows[begin] + texts.first_row),
                    pa.array(start[begin], pa.int32()),
                    pa.array(n_edges + length - 1, pa.int32()),
                ],
                names=names,
            )


def _edge_rows(batches: Iterator[pa.RecordBatch], length: int, branching) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_groups(batch.column(1)):
            rows, start, edges, anchors = _edges(texts, length)
            hit = branching(anchors)
            yield pa.record_batch(
                [_signed(edges[hit]), *_source(batch, rows[hit] + texts.first_row), pa.array(start[hit], pa.int32())],
                names=["edge", "doc_id", "text_hash", "start"],
            )


def _cut(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts_out, n_words, n_removed = [], [], []
        spans = batch.column("_span_list")
        for texts in text_groups(batch.column("text")):
            words = find_words(texts)
            for i in range(len(texts)):
                a, b = words.bounds[i], words.bounds[i + 1]
                keep = np.ones(b - a, dtype=bool)
                packed = spans[texts.first_row + i]
                if packed.is_valid:
                    # Starts add one and ends take one away, so covered words sum to more than zero.
                    packed = packed.values.to_numpy()
                    start, size = packed >> 32, packed & 0xFFFFFFFF
                    depth = np.zeros(b - a + 1, np.int64)
                    np.add.at(depth, np.minimum(start, b - a), 1)
                    np.add.at(depth, np.minimum(start + size, b - a), -1)
                    keep = np.cumsum(depth[:-1]) == 0
                data = texts.data[texts.offsets[i]: texts.offsets[i + 1]].tobytes()
                kept = np.flatnonzero(keep)
                starts = (words.starts[a:b] - texts.offsets[i])[kept].tolist()
                ends = (words.ends[a:b] - texts.offsets[i])[kept].tolist()
                texts_out.append(b" ".join([data[x:y] for x, y in zip(starts, ends)]).decode())
                n_words.append(int(b - a))
                n_removed.append(int(b - a - len(kept)))
        yield pa.record_batch(
            [*(batch.column(c) for c in columns), pa.array(texts_out, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
            names=[*columns, "text", "n_words", "n_removed"],
        )


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` without the words of passages that a document of smaller id contains.

    Words are runs of characters other than space and the controls tab to
    carriage return.  A word goes if any ``length`` consecutive words around it
    also stand in a document with a smaller ``doc_id``; all comparisons use the
    input texts.  The words that stay are joined by one space.

    ``docs`` needs ``doc_id`` (integer) and ``text``; all columns are kept, and
    ``n_words`` and ``n_removed`` are added, replacing columns of these names.
    Null, empty and short texts lose nothing; null becomes empty text.  Rows
    that share an id count as one document, so they lose no passage to each
    other; a document without an id takes part in no comparison.
    """
    docs = docs.drop("n_words", "n_removed")
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint"), "text", F.hash("text").alias("text_hash"))
    repeated = find_repeated(texts, partial(_anchors_of, length=length), text_bytes(texts) // _BYTES_PER_PATH)
    paths = stored(
        texts.mapInArrow(
            partial(_path_rows, length=length, repeated=repeated),
            "anchor bigint, content bigint, doc_id bigint, text_hash int, start int, length int",
        ),
        "repeated_paths",
    )
    groups = stored(
        paths.groupBy("anchor")
        .agg(
            F.min("doc_id").alias("first_doc"),
            F.max("doc_id").alias("last_doc"),
            (F.min("content") != F.max("content")).alias("branches"),
        )
        .where("first_doc < last_doc")
        .drop("last_doc"),
        "path_groups",
    )
    straight = (
        paths.select("anchor", "doc_id", "text_hash", "start", "length")
        .join(groups.where("not branches"), "anchor")
        .where("doc_id > first_doc")
        .select("doc_id", "text_hash", "start", "length")
    )

    # Listed twice, every branching anchor enters the filter of repeated keys.
    forks = groups.where("branches").select("anchor")
    branching = find_repeated(
        forks, lambda batch: iter([np.repeat(batch.column(0).to_numpy().view(np.uint64), 2)]), forks.count()
    )
    edges = stored(
        texts.mapInArrow(
            partial(_edge_rows, length=length, branching=branching), "edge bigint, doc_id bigint, text_hash int, start int"
        ),
        "branching_edges",
    )
    first = stored(
        edges.groupBy("edge")
        .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .where("first_doc < last_doc")
        .drop("last_doc"),
        "edge_sources",
    )
    single = (
        edges.join(first, "edge")
        .where("doc_id > first_doc")
        .select("doc_id", "text_hash", "start", F.lit(length).alias("length"))
    )
    # Rows that share an id are told apart by their text.
    span = F.shiftleft(F.col("start").cast("bigint"), 32) + F.col("length")
    spans = (
        straight.union(single)
        .groupBy(F.col("doc_id").alias("_span_doc"), F.col("text_hash").alias("_span_text"))
        .agg(F.collect_list(span).alias("_span_list"))
    )
    columns = [c for c in docs.columns if c != "text"]
    schema = docs.select(*columns, "text").schema.add("n_words", "long").add("n_removed", "long")
    same_row = (F.col("doc_id") == F.col("_span_doc")) & (F.hash("text") == F.col("_span_text"))
    joined = docs.join(spans, same_row, "left").drop("_span_doc", "_span_text")
    return joined.mapInArrow(partial(_cut, columns=columns), schema).select(*docs.columns, "n_words", "n_removed")
