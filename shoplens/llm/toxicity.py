"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight, every term has a short vector; the product of two terms'
vectors is the weight of their meeting in one document.  So words that hurt only
together count, which a sum of weights misses.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplens.llm.sampling import labelled_sample
from shoplens.llm.words import IS_MARK, LOWER, Texts, find_words, repeats, span_hashes, text_groups

# Labelled documents that the machine is fitted on, at most.
TRAINING_ROWS = 20_000
BUCKETS = 1 << 18
_FACTORS = 8
# A term enters the machine once its documents' labels stray this many standard
# deviations from what the terms already in it predict.
_TELLING = 3.0


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of each distinct word in lower case (A-Z only)."""
    data = LOWER[texts.data]
    words = find_words(Texts(texts.first_row, data, texts.offsets), IS_MARK)
    buckets = span_hashes(data, words.starts, words.ends) % np.uint64(BUCKETS)
    before, _ = repeats(words.row, buckets)
    return words.row[~before], buckets[~before].astype(np.int64)


class _Incidence:
    """Which terms each text holds: a sparse matrix of zeros and ones."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, n_rows: int, n_terms: int):
        self._by_row = self._order(rows, terms, n_rows)
        self._by_term = self._order(terms, rows, n_terms)

    @staticmethod
    def _order(keys: np.ndarray, others: np.ndarray, n: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.bincount(keys, minlength=n)
        used = np.flatnonzero(sizes)
        return n, used, (np.cumsum(sizes) - sizes)[used], others[np.argsort(keys, kind="stable")]

    @staticmethod
    def _sum(order: tuple[int, np.ndarray, np.ndarray, np.ndarray], values: np.ndarray) -> np.ndarray:
        n, used, starts, others = order
        out = np.zeros((len(values), n))
        if len(used):
            for k, row in enumerate(values):
                out[k, used] = np.add.reduceat(row[others], starts)
        return out

    def per_row(self, values: np.ndarray) -> np.ndarray:
        """For each row of ``values`` (one number per term), its sums over the terms of each text."""
        return self._sum(self._by_row, values)

    def per_term(self, values: np.ndarray) -> np.ndarray:
        """For each row of ``values`` (one number per text), its sums over the texts with each term."""
        return self._sum(self._by_term, values)


def _log_odds(x: _Incidence, bias, weights: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of each text and the sums of its terms' factors."""
    # A term does not meet itself, so its own square is taken off.
    alone = weights - 0.5 * (factors**2).sum(0)
    sums = x.per_row(np.vstack([alone, factors]))
    return bias + sums[0] + 0.5 * (sums[1:] ** 2).sum(0), sums[1:]


def _probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))


@dataclass
class FactorizationMachine:
    """Weights and factors of the terms in ``buckets``, which ascend; all others weigh nothing."""

    buckets: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def incidence(self, rows: np.ndarray, buckets: np.ndarray, n: int) -> _Incidence:
        terms = np.searchsorted(self.buckets, buckets)
        known = terms < len(self.buckets)
        known[known] = self.buckets[terms[known]] == buckets[known]
        return _Incidence(rows[known], terms[known], n, len(self.buckets))

    def score(self, rows: np.ndarray, buckets: np.ndarray, n: int) -> np.ndarray:
        """Probability that each of ``n`` texts is toxic, from its distinct buckets."""
        return _probability(_log_odds(self.incidence(rows, buckets, n), self.bias, self.weights, self.factors)[0])

    def with_terms(self, buckets: np.ndarray, random: np.random.Generator) -> FactorizationMachine:
        """The machine with further terms, whose factors begin near zero."""
        order = np.argsort(np.concatenate([self.buckets, buckets]), kind="stable")
        factors = np.hstack([self.factors, random.normal(0, 0.05, (_FACTORS, len(buckets)))])
        weights = np.concatenate([self.weights, np.zeros(len(buckets))])
        return FactorizationMachine(
            np.concatenate([self.buckets, buckets])[order], self.bias, weights[order], factors[:, order]
        )


def _descend(machine: FactorizationMachine, x: _Incidence, y: np.ndarray, steps: int, rate: float, decay: float) -> FactorizationMachine:
    """Lower the logistic loss by Adam over all texts at once."""
    values = [np.array(machine.bias), machine.weights, machine.factors]
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for t in range(1, steps + 1):
        raw, sums = _log_odds(x, *values)
        error = (_probability(raw) - y) / len(y)
        single, *paired = x.per_term(np.vstack([error, error * sums]))
        slopes = [error.sum(), single + decay * values[1], np.array(paired) + (decay - single) * values[2]]
        for k, slope in enumerate(slopes):
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.999 * square[k] + 0.001 * slope**2
            values[k] = values[k] - rate * (mean[k] / (1 - 0.9**t)) / (np.sqrt(square[k] / (1 - 0.999**t)) + 1e-8)
    return FactorizationMachine(machine.buckets, float(values[0]), values[1], values[2])


def fit_machine(
    rows: np.ndarray, buckets: np.ndarray, y: np.ndarray, steps: int = 250, rate: float = 0.05, decay: float = 1e-4
) -> FactorizationMachine:
    """Fit a machine to the labels ``y`` of texts with the given distinct buckets.

    All terms compete.  Those whose documents are labelled otherwise than the
    machine predicts enter it, however many they are, and it is fitted again,
    until no term outside it has anything to add.
    """
    start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    machine = FactorizationMachine(np.empty(0, np.int64), start, np.empty(0), np.empty((_FACTORS, 0)))
    random = np.random.default_rng(11)
    while True:
        expected = machine.score(rows, buckets, len(y))
        surprise = np.bincount(buckets, (y - expected)[rows], BUCKETS)
        spread = np.sqrt(np.bincount(buckets, (expected * (1 - expected))[rows], BUCKETS) + 1)
        telling = np.abs(surprise) >= _TELLING * spread
        telling[machine.buckets] = False
        if not telling.any():
            return machine
        machine = machine.with_terms(np.flatnonzero(telling), random)
        machine = _descend(machine, machine.incidence(rows, buckets, len(y)), y, steps, rate, decay)


def _sample_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_groups(batch.column("text")):
            rows, buckets = _terms(texts)
            order = np.lexsort((buckets, rows))
            ends = np.searchsorted(rows[order], np.arange(len(texts) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(buckets[order], pa.int32()))
            yield pa.record_batch([lists, batch.column("label").slice(texts.first_row, len(texts))], names=["terms", "label"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Fit the machine on at most ``training_rows`` documents with a ``toxic`` label (1: toxic)."""
    sample = labelled_sample(docs, labels, "toxic", training_rows).mapInArrow(_sample_terms, "terms array<int>, label int")
    table = sample.toArrow().combine_chunks()
    terms = table["terms"].combine_chunks() if len(table) else pa.array([], pa.list_(pa.int32()))
    sizes = np.diff(terms.offsets.to_numpy()) if len(table) else np.empty(0, np.int64)
    y = table["label"].to_numpy().astype(np.float64)
    return fit_machine(np.repeat(np.arange(len(y)), sizes), terms.flatten().to_numpy().astype(np.int64), y)


def _score(batches: Iterator[pa.RecordBatch], columns: list[str], machine: FactorizationMachine) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_groups(batch.column("text")):
            own = batch.slice(texts.first_row, len(texts))
            score = machine.score(*_terms(texts), len(texts))
            yield pa.record_batch([*(own.column(c) for c in columns), pa.array(score)], names=[*columns, "toxicity"])


def score_toxicity(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """``docs`` with ``toxicity``, the probability that the text is toxic.

    Only ``text`` enters the score.  Null and empty texts have no terms and get
    the score of a text without telling words.  A column of the added name is
    replaced.
    """
    docs = docs.drop("toxicity")
    return docs.mapInArrow(partial(_score, columns=docs.columns, machine=machine), docs.select("*").schema.add("toxicity", "double"))
