"""Find licence notices in documents with a trained classifier.

A logistic regression over hashed word n-grams reads every stretch of a
paragraph that speaks of licences or resembles a passage of a licence, and names
its family, an unknown licence or none.  How sure it must be is set on wordings
that it was not fitted on.  A family also needs a template of its own that fits
the stretch better than those of all others; else the licence counts as unknown.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import IS_MARK, LOWER, Texts, Words, find_words, run_hashes, span_hashes, text_groups

UNKNOWN = "unknown"

# Names and identifiers of licences as authors write them, by family.
NAMES = {
    "agpl": ("GNU Affero General Public License", "GNU AGPL", "AGPL v3", "AGPL-3.0"),
    "apache": ("Apache License", "Apache License, Version 2.0", "Apache 2.0 license", "Apache-2.0"),
    "bsd": ("BSD License", "BSD-style license", "3-Clause BSD License", "BSD 2-Clause License", "BSD-3-Clause", "BSD-2-Clause"),
    "gpl": ("GNU General Public License", "GNU GPL", "GPL v3", "GPL version 2", "GPL-2.0", "GPL-3.0"),
    "lgpl": ("GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL v3", "LGPL-2.1", "LGPL-3.0"),
    "mit": ("MIT License", "MIT", "Expat License"),
    "mpl": ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL 2.0", "MPL-2.0"),
}
# Creative Commons licences are put together from their conditions.
_CONDITIONS = {"nc": "NonCommercial", "sa": "ShareAlike", "nd": "NoDerivatives"}
for _parts in ((), ("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd")):
    _code = "-".join(["by", *_parts])
    _long = "-".join(["Attribution", *(_CONDITIONS[x] for x in _parts)])
    NAMES[f"cc-{_code}"] = (
        f"Creative Commons {_long} 4.0 International License",
        f"Creative Commons {_long} License",
        f"CC {_code.upper()}",
        f"CC {_code.upper()} 4.0",
        f"CC-{_code.upper()}-4.0",
        f"creativecommons.org/licenses/{_code}/4.0",
    )

# Licences of other families, known to be licences only.
OTHER_NAMES = (
    "Eclipse Public License 2.0", "Boost Software License", "zlib License", "Artistic License 2.0", "ISC License", "Open Software License 3.0",
    "European Union Public Licence", "Microsoft Public License", "company's own license", "license of the publisher", "SIL Open Font License",
    "terms of a commercial license", "Python Software Foundation License", "Academic Free License", "WTFPL", "EPL-2.0", "BSL-1.0",
)

# Ways to grant a licence, and to speak of one without granting it.
GRANTS = (
    "Released under the {}",
    "Licensed under the {}",
    "This file is subject to the {}",
    "This work is licensed under the {}, version 3",
    "SPDX-License-Identifier: {}",
    "Distributed under the terms of the {}",
    "available under the terms of the {}",
    "License: {}",
    "Use of this source code is governed by the {}",
    "you may use this file only in accordance with the {}",
    "The code is provided under a {} which can be found in the LICENSE file",
    "To view a copy of this license, visit {}",
    "This project uses the {}",
    "published under {}",
    "The text is covered by the {}",
    "Permission to copy is given under the {}",
    "Licensed under {}",
    "Released under the terms of the {}",
    "This source code is licensed under the {} found in the root directory",
    "The files are licensed to you under the {}",
    "offered under the {}",
)
MENTIONS = (
    *["{}"] * 12,
    "the {} and others",
    "He read the {} and the crowd went home",
    "This chapter compares the {} with other licenses",
    "Many projects have moved from the {} to other terms",
    "she read the {} and wondered who wrote it",
    "The history of the {} began long ago",
    "Lawyers discuss whether the {} holds in court",
    "a talk about the {} and its critics",
    "They did not choose the {} for the new project",
    "What is the difference between the {} and public domain",
    "Critics of the {} say that it is too long",
    "Who wrote the {} and why",
    "The {} was written in a small office",
    "In court the {} was quoted at length",
    "More firms know the {} than the law",
)
NO_NOTICES = (
    "He lost his license to drive after the accident",
    "The general public may apply for a license at the town hall",
    "Read the license before you use the software",
    "a license to drive",
    "The city sells a fishing license to every visitor",
    "Poetic license lets the author change the order of events",
    "Her driving licence was renewed in spring",
    "The bar lost its license and the general public cheered",
    "The restaurant was granted a liquor license",
)

# Passages of licences and standard headers, which need not name the licence.
PASSAGES = {
    "agpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT "
        "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
        "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    ),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
}

# Words around which short notices are looked for, and how many words on either side count.
_NOUNS = ("license", "licence", "licenses", "licences", "spdx")
CUES = (*_NOUNS, "licensed", "licenced", "gpl", "lgpl", "agpl", "cc by", "the mit", "the apache", "the bsd")
_AROUND = 9

# Words that stand in any sentence, whatever it says of licences.
_COMMON = (
    "the of and to in a is that for it as was with be by on not he she his her but at are have from or had an they which you were all we when "
    "there can been has more if will would who so no said about up out before after what some could them other into than then now only its over"
).split()

# Share of a template's n-grams that a stretch must have.
MIN_SHARED = 0.7

# Least words of a licence body's paragraph that tell its family.
_BODY_WORDS = 15

_BUCKETS = 1 << 16
_FAMILIES = tuple(sorted(NAMES))
_NONE = len(_FAMILIES) + 1  # the class after the unknown one


def _passages(family: str) -> list[str]:
    """The family's passages and the paragraphs of its licence bodies, which are files named ``<family>_<version>.txt``."""
    bodies = sorted((Path(__file__).parent / "license_texts").glob(f"{family}_*.txt"))
    paragraphs = [x for body in bodies for x in re.split(r"\n\s*\n", body.read_text("utf-8")) if len(x.split()) >= _BODY_WORDS]
    return list(dict.fromkeys([*PASSAGES.get(family, ()), *paragraphs]))


def _grams(texts: Texts) -> tuple[Words, list[np.ndarray]]:
    """The words, with their paragraph as ``row``, and the hashes of the runs of one to three words that begin at each."""
    data = LOWER[texts.data]
    words = find_words(Texts(0, data, texts.offsets), IS_MARK)
    # A line without words ends a paragraph, as does the end of a text.
    line = np.searchsorted(np.flatnonzero(texts.data == 0x0A), words.starts)
    new = np.zeros(len(line), dtype=np.int64)
    new[1:] = (np.diff(line) > 1) | (np.diff(words.row) > 0)
    words.row = np.cumsum(new)
    hashes = span_hashes(data, words.starts, words.ends)
    grams = []
    for n in (1, 2, 3):
        runs, first = run_hashes(words, hashes, n)
        grams.append(np.zeros(len(hashes), np.uint64))
        grams[-1][first] = runs
    return words, grams


def _stretch(grams: list[np.ndarray], begin: int, end: int) -> np.ndarray:
    """Distinct n-grams of the words from ``begin`` to before ``end``, which are of one paragraph."""
    return np.unique(np.concatenate([g[begin: max(begin, end - n)] for n, g in enumerate(grams)]))


def _grams_of(text: str) -> list[np.ndarray]:
    return _grams(next(text_groups(pa.array([" ".join(text.split())]), 1 << 30)))[1]


def _numbered(stretches: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
    """Stretch and bucket of each n-gram, and the number of stretches."""
    rows = np.repeat(np.arange(len(stretches)), [len(x) for x in stretches])
    return rows, (np.concatenate(stretches) % np.uint64(_BUCKETS)).astype(np.int64), len(stretches)


@dataclass
class Templates:
    """Texts with their families, to be found in other texts."""

    family: np.ndarray
    size: np.ndarray  # words of each
    grams: np.ndarray  # distinct n-grams of all
    owner: np.ndarray  # template of each n-gram
    runs: np.ndarray  # three-word runs, sorted
    origin: np.ndarray  # template of each run
    place: np.ndarray  # first word of each run in its template

    @classmethod
    def of(cls, texts: list[tuple[int, str]]) -> Templates:
        grams = [_grams_of(text) for _, text in texts]
        size = np.array([len(g[0]) for g in grams])
        distinct = [_stretch(g, 0, n) for g, n in zip(grams, size)]
        n_runs = np.maximum(size - 2, 0)
        runs = np.concatenate([g[2][:n] for g, n in zip(grams, n_runs)])
        order = np.argsort(runs, kind="stable")
        return cls(
            np.array([family for family, _ in texts]),
            size,
            np.concatenate(distinct),
            np.repeat(np.arange(len(size)), [len(x) for x in distinct]),
            runs[order],
            np.repeat(np.arange(len(size)), n_runs)[order],
            np.concatenate([np.arange(n) for n in n_runs])[order],
        )

    def shares(self, stretch: np.ndarray) -> np.ndarray:
        """Share of each template's n-grams that the stretch has."""
        found = np.bincount(self.owner[np.isin(self.grams, stretch)], minlength=len(self.size))
        return found / np.bincount(self.owner, minlength=len(self.size))

    def places(self, paragraph: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Templates that a paragraph may hold, and the word at which each would begin."""
        low = np.searchsorted(self.runs, runs)
        at = np.flatnonzero(self.runs[np.minimum(low, len(self.runs) - 1)] == runs)
        low = low[at]
        n = np.searchsorted(self.runs, runs[at], side="right") - low
        entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        word, template = np.repeat(at, n), self.origin[entry]
        # Most n-grams of a template cannot be there without a quarter of its runs.
        _, pair, hits = np.unique(paragraph[word] * len(self.size) + template, return_inverse=True, return_counts=True)
        enough = hits[pair] >= (self.size[template] - 2) / 4
        found = np.unique(np.stack([template, word - self.place[entry]])[:, enough], axis=1)
        return found[0], found[1]


@dataclass
class NoticeModel:
    weights: np.ndarray  # buckets x (families, unknown and none)
    bias: np.ndarray
    least_family: float  # least probability of a family
    least_notice: float  # and of being a notice at all
    names: Templates
    passages: Templates
    cues: np.ndarray  # hashes of one or two words

    def classify(self, stretches: list[np.ndarray], closest: np.ndarray) -> np.ndarray:
        """Class of each stretch, given the family of its closest template (-1: none fits)."""
        odds = _odds(*_numbered(stretches), self.weights, self.bias)
        family = odds[:, : len(_FAMILIES)].argmax(1)
        sure = (odds[np.arange(len(odds)), family] >= self.least_family) & (family == closest)
        return np.where(1 - odds[:, _NONE] < self.least_notice, _NONE, np.where(sure, family, len(_FAMILIES)))

    def closest_name(self, stretch: np.ndarray) -> int | None:
        """Family of the longest name in the stretch, -1 for some other licence, and None if it names none."""
        fits = np.where(self.names.shares(stretch) == 1, self.names.size, 0)
        if fits.max():
            return int(self.names.family[fits.argmax()])
        return -1 if np.isin(self.cues[: len(_NOUNS)], stretch).any() else None

    def notices(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The text and the class of each notice."""
        words, grams = _grams(texts)
        spans, stretches, closest = [], [], []
        if len(words.row):
            for template, start in zip(*self.passages.places(words.row, grams[2])):
                size = self.passages.size[template]
                # The middle of the stretch tells the paragraph; a start may lie before it.
                inside = words.row[min(max(start + size // 2, 0), len(words.row) - 1)]
                first, last = np.searchsorted(words.row, [inside, inside + 1])
                slack = size // 5
                own = _stretch(grams, max(start - slack, first), min(start + size + slack, last))
                shared = np.isin(self.passages.grams[self.passages.owner == template], own).mean()
                if shared >= MIN_SHARED:
                    spans.append((-shared * size, max(start, first), min(start + size, last)))
                    stretches.append(own)
                    closest.append(self.passages.family[template])
            for at in np.flatnonzero(np.isin(grams[0], self.cues) | np.isin(grams[1], self.cues)):
                first, last = np.searchsorted(words.row, [words.row[at], words.row[at] + 1])
                begin, end = max(at - _AROUND, first), min(at + _AROUND + 1, last)
                own = _stretch(grams, begin, end)
                name = self.closest_name(own)
                if name is not None:
                    spans.append((0, begin, end))
                    stretches.append(own)
                    closest.append(name)
        out = []
        if spans:
            taken = np.zeros(len(words.row), dtype=bool)
            kinds = self.classify(stretches, np.array(closest))
            # Where stretches overlap, passages go first and unknown licences last.
            for (_, begin, end), kind in sorted(zip(spans, kinds), key=lambda x: (x[1] >= len(_FAMILIES), x[0])):
                if kind != _NONE and not taken[begin:end].any():
                    taken[begin:end] = True
                    out.append((np.searchsorted(texts.offsets, words.starts[begin], side="right") - 1, kind))
        return np.array([x[0] for x in out], np.int64), np.array([x[1] for x in out], np.int64)


def _odds(rows: np.ndarray, buckets: np.ndarray, n: int, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Probabilities of each class for each stretch; n-grams count by their share of the stretch."""
    size = np.maximum(np.bincount(rows, minlength=n), 1)[:, None]
    sums = np.stack([np.bincount(rows, w[buckets], n) for w in weights.T], axis=1)
    raw = bias + sums / np.sqrt(size)
    raw = np.exp(raw - raw.max(1, keepdims=True))
    return raw / raw.sum(1, keepdims=True)


def _wordings(grants: list[str], mentions: list[str], plain: list[str]) -> list[tuple[int, str]]:
    """Class and text of every sentence made of a name and a way to speak of it."""
    named = [(k, name) for k, family in enumerate(_FAMILIES) for name in NAMES[family]]
    named += [(len(_FAMILIES), name) for name in OTHER_NAMES]
    granted = [(k, way.format(name)) for (k, name), way in product(named, grants)]
    mentioned = [(_NONE, way.format(name)) for (_, name), way in product(named, mentions)]
    # A grant that names nothing is none either.
    plain = [*plain, *(way.format("") for way in grants)]
    return [*granted, *mentioned, *((_NONE, text) for text in plain)]


def _with_neighbours(text: str, random: np.random.Generator) -> np.ndarray:
    """N-grams of the text between up to ``_AROUND`` common and unheard words on either side."""
    draw = lambda: random.choice(_COMMON) if random.random() < 0.5 else f"x{random.integers(1 << 40)}"
    before, after = ([draw() for _ in range(random.integers(0, _AROUND))] for _ in range(2))
    grams = _grams_of(" ".join([*before, text, *after]))
    return _stretch(grams, 0, len(grams[0]))


def _fit(stretches: list[np.ndarray], y: list[int], steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias of the regression."""
    at, buckets, n = _numbered(stretches)
    n_classes = _NONE + 1
    target = np.eye(n_classes)[y]
    # Each class weighs the same, however many stretches it has.
    weight = (1 / np.bincount(y, minlength=n_classes)[y])[:, None]
    share = 1 / np.sqrt(np.maximum(np.bincount(at, minlength=n), 1))[at]
    weights, bias = np.zeros((_BUCKETS, n_classes)), np.zeros(n_classes)
    for _ in range(steps):
        error = (_odds(at, buckets, n, weights, bias) - target) * weight
        weights -= 40 * np.stack([np.bincount(buckets, e[at] * share, _BUCKETS) for e in error.T], axis=1)
        bias -= error.sum(0)
    return weights, bias


def _limit(wrong: np.ndarray) -> float:
    """What one in twenty wrong answers reaches."""
    return float(np.quantile(wrong, 0.95)) if len(wrong) else 0.5


def fit_notices(steps: int = 100) -> NoticeModel:
    """Fit the model on two thirds of the wordings, and set its limits on the others."""
    random = np.random.default_rng(5)
    ways = (GRANTS, MENTIONS, NO_NOTICES)
    fitted = _wordings(*([x for i, x in enumerate(w) if i % 3 != 2] for w in ways))
    unseen = _wordings(*(list(w[2::3]) for w in ways))
    passages = [(k, text) for k, family in enumerate(_FAMILIES) for text in _passages(family)]
    stretches, y = [], []
    for k, text in fitted:
        stretches.append(_with_neighbours(text, random))
        y.append(k)
    for k, text in passages:
        words = np.array(text.split())
        for label, variation in ((k, words), (k, words[random.random(len(words)) < 0.9]), (_NONE, random.permutation(words))):
            stretches.append(_with_neighbours(" ".join(variation), random))
            y.append(label)
    weights, bias = _fit(stretches, y, steps)
    odds = _odds(*_numbered([_with_neighbours(text, random) for _, text in unseen]), weights, bias)
    y = np.array([k for k, _ in unseen])
    family = odds[:, : len(_FAMILIES)]
    least_family = _limit(family.max(1)[(family.argmax(1) != y) & (y != _NONE)])
    least_notice = _limit(1 - odds[y == _NONE, _NONE])
    named = [(k, name) for k, family in enumerate(_FAMILIES) for name in NAMES[family]]
    cues = np.array([_grams_of(cue)[cue.count(" ")][0] for cue in CUES])
    return NoticeModel(weights, bias, least_family, least_notice, Templates.of(named), Templates.of(passages), cues)


def _scan(batches: Iterator[pa.RecordBatch], model: NoticeModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_groups(batch.column(1)):
            found: list[set[str]] = [set() for _ in range(len(texts))]
            notices = np.zeros(len(texts), np.int64)
            for row, kind in zip(*model.notices(texts)):
                found[row].add((*_FAMILIES, UNKNOWN)[kind])
                notices[row] += 1
            yield pa.record_batch(
                [batch.column(0).slice(texts.first_row, len(texts)), pa.array(notices), pa.array([sorted(x) for x in found], pa.list_(pa.string()))],
                names=["doc_id", "n_notices", "licenses"],
            )


def find_licenses(docs: DataFrame, model: NoticeModel) -> DataFrame:
    """``doc_id``, ``n_notices`` and ``licenses`` (distinct families, sorted) of every document.

    Lines up to one without words are a paragraph, which may hold several
    notices; each matched paragraph of a licence body counts as one.  A licence
    of no known family is ``unknown``.  Null and empty texts have no notices;
    rows with null or repeated ids are scanned like any others.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    return docs.mapInArrow(partial(_scan, model=model), "doc_id bigint, n_notices bigint, licenses array<string>")
