"""Quality rules for documents: fixed limits and boosted trees over text statistics.

The trees are fitted on labelled documents.  More symbols, repeated lines or
repeated words never raise a document's score, whatever the sample suggests.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplens.llm.sampling import labelled_sample
from shoplens.llm.trees import Trees, fit_trees
from shoplens.llm.words import Texts, find_lines, find_words, repeats, run_hashes, span_hashes, text_groups

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Labelled documents that the trees are fitted on, at most.
TRAINING_ROWS = 20_000

# A document is kept if it is good with at least this probability.
MIN_SCORE = 0.5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.isin(np.arange(256), range(ord("A"), ord("Z") + 1))
_DIGITS = np.isin(np.arange(256), range(ord("0"), ord("9") + 1))
_STOPS = np.isin(np.arange(256), list(b"!?"))

# Shares of symbols, repeated lines and repeated words among the features.
_FALLING = (1, 2, 3)


def text_statistics(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The ``COUNTS`` of each text, and the features of its quality score."""
    data, offsets = texts.data, texts.offsets

    def per_text(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(marked))[offsets])

    words = find_words(texts)
    n_words = words.counts()
    hashes = span_hashes(data, words.starts, words.ends)
    first_byte = (data & 0xC0) != 0x80  # of each character
    characters = np.append(0, np.cumsum(first_byte))
    in_words = np.append(0, np.cumsum(characters[words.ends] - characters[words.starts]))
    word_chars = np.diff(in_words[words.bounds])

    lines = find_lines(texts)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    starts, ends, rows = lines.starts[filled], lines.ends[filled], lines.row[filled]
    before, _ = repeats(rows, span_hashes(data, starts, ends))
    n_dup_lines = np.bincount(rows[before], minlength=len(texts))

    runs, first = run_hashes(words, hashes, 3)
    _, again = repeats(words.row[first], runs)
    covered = np.zeros(len(hashes), dtype=bool)
    for k in range(3):
        covered[first[again] + k] = True
    n_repeat = np.bincount(words.row[covered], minlength=len(texts))

    new, _ = repeats(words.row, hashes)
    symbols = per_text(_SYMBOLS[data])
    counts = np.stack([n_words, word_chars, symbols, n_dup_lines, n_repeat], axis=1)
    some_words, some_chars = np.maximum(n_words, 1), np.maximum(np.diff(offsets), 1)
    features = np.stack(
        [
            n_words,
            symbols / some_words,
            n_dup_lines / np.maximum(np.bincount(rows, minlength=len(texts)), 1),
            n_repeat / some_words,
            word_chars / some_words,
            per_text(_CAPITALS[data]) / some_chars,
            per_text(_DIGITS[data]) / some_chars,
            per_text(_STOPS[data]) / some_words,
            1 - np.bincount(words.row[new], minlength=len(texts)) / some_words,
        ],
        axis=1,
    )
    return counts, features


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        label = batch.column("label")
        for texts in text_groups(batch.column("text")):
            features = text_statistics(texts)[1]
            listed = pa.array(list(features), pa.list_(pa.float64()))
            yield pa.record_batch([listed, label.slice(texts.first_row, len(texts))], names=["features", "label"])


def fit_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Trees:
    """Fit the trees on at most ``training_rows`` documents with a ``quality`` label (1: good)."""
    sample = labelled_sample(docs, labels, "quality", training_rows)
    table = sample.mapInArrow(_features_of, "features array<double>, label int").toPandas()
    x = np.stack(table["features"].to_list()) if len(table) else np.empty((0, 9))
    # Rows arrive in any order; sorted, they give the same trees in every run.
    y = table["label"].to_numpy(dtype=np.float64)
    order = np.lexsort((y, *x.T))
    return fit_trees(x[order], y[order], falling=_FALLING)


def _judge(batches: Iterator[pa.RecordBatch], columns: list[str], trees: Trees) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_groups(batch.column("text")):
            counts, features = text_statistics(texts)
            score = trees.probability(features)
            failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])
            own = batch.slice(texts.first_row, len(texts))
            yield pa.record_batch(
                [
                    *(own.column(c) for c in columns),
                    *(pa.array(c, pa.int64()) for c in counts.T),
                    pa.array(score),
                    pa.array(failed),
                    pa.array(~failed & (score >= MIN_SCORE)),
                ],
                names=[*columns, *COUNTS, "quality_score", "base_failed", "kept"],
            )


def judge_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """``docs`` with the ``COUNTS``, ``quality_score``, ``base_failed`` and ``kept``.

    Words are runs of characters other than space and tab to carriage return.
    ``word_chars`` are the characters in words, ``n_symbols`` those of
    ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier
    line, and ``n_repeat_words`` the words inside runs of three that the text has
    twice or more.  Documents of fewer than ``MIN_WORDS`` words, or with more
    than ``MAX_REPEATED_PERCENT`` of them repeated, fail and are not kept; the
    others are kept if the trees find them good.

    ``docs`` needs ``text``; columns with the added names are replaced.  Null
    and empty texts have no words and fail.
    """
    added = {*COUNTS, "quality_score", "base_failed", "kept"}
    docs = docs.drop(*added)
    schema = docs.select("*").schema
    for c in COUNTS:
        schema = schema.add(c, "long")
    schema = schema.add("quality_score", "double").add("base_failed", "boolean").add("kept", "boolean")
    return docs.mapInArrow(partial(_judge, columns=docs.columns, trees=trees), schema)
