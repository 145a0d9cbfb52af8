"""Clustering, periodic runs and token counts against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import os
import random

import pytest
from tokenizers import Tokenizer

from shoplens.llm.bit_planes import cluster_vectors
from shoplens.llm.jobs import periodic_run_digests
from shoplens.llm.periodic_runs import collapse_runs
from shoplens.llm.token_counts import TokenCounter, load_tokenizer, token_counter, whole_tokens


def plain_clusters(vectors: list[tuple], k: int, rounds: int) -> dict:
    points = {i: [math.floor(1024 * x) for x in v] for i, v in vectors}
    first = sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    centroids = [points[i] for i in first]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p: min((far(p, c), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        own = [[] for _ in centroids]
        for p in points.values():
            own[nearest(p)[1]].append(p)
        centroids = [[sum(x) // len(ps) for x in zip(*ps)] if ps else c for ps, c in zip(own, centroids)]
    found = {i: nearest(p) for i, p in points.items()}
    inertia = [sum(d for d, c in found.values() if c == k) for k in range(len(centroids))]
    return {i: (c, d, inertia[c], sum(inertia), centroids[c]) for i, (d, c) in found.items()}


def test_vectors_join_the_nearest_centroid(spark):
    draw = random.Random(5)
    # Made-up vectors in a few heaps, with copies, and one far away that leaves most planes empty.
    heaps = [[draw.uniform(-1, 1) for _ in range(64)] for _ in range(5)]
    vectors = [(i, [x + draw.gauss(0, 0.2) for x in draw.choice(heaps)]) for i in range(400)]
    vectors += [(i, vectors[i % 3][1]) for i in range(400, 450)] + [(450, [900.0] * 64)]
    broken = [(500, None), (501, []), (502, [1.0] * 63), (503, [None] * 64), (504, [float("nan")] * 64), (505, [float("-inf")] + [0.0] * 63)]
    schema = "vec_id long, embedding array<double>, cluster string, distance int"
    table = spark.createDataFrame([(i, v, "x", 0) for i, v in vectors + broken], schema)
    for k, rounds in ((8, 4), (3, 0)):
        got = {r[0]: tuple(r)[1:] for r in cluster_vectors(table, k, rounds).collect()}
        assert got == plain_clusters(vectors, k, rounds)
    few = cluster_vectors(table.where("vec_id < 2"), 8, 2).collect()
    assert {r["vec_id"]: r["distance"] for r in few} == {0: 0, 1: 0}
    unnamed = spark.createDataFrame([(None, vectors[0][1])] * 3, "vec_id long, embedding array<double>")
    assert [r["distance"] for r in cluster_vectors(unnamed).collect()] == [0] * 3
    assert cluster_vectors(table.where("vec_id >= 500")).collect() == cluster_vectors(table.limit(0)).collect() == []
    with pytest.raises(ValueError, match="too far apart"):
        cluster_vectors(spark.createDataFrame([(1, [1e9] * 64), (2, [0.0] * 64)], "vec_id long, embedding array<double>"))


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            run = words[start: end + period]
            shorter = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(24, 3 * period) and not shorter:
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs_are_found_and_collapsed(spark):
    draw = random.Random(7)
    texts = [None, "", " \n", "one", "na " * 23, "na " * 24, "na " * 30_000, "x" * 200_000]
    for _ in range(300):
        words = []
        for _ in range(draw.randint(1, 5)):
            block = draw.choices("abcdefgh"[: draw.randint(1, 8)], k=draw.randint(1, 12))
            words += (block * 60)[: draw.randint(1, 60)] + ["end"] * draw.randint(0, 1)
        texts.append("\t".join(words))
    rows = [(i % 200 if i else None, text, "own") for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    want = []
    for i, text, _ in rows:
        words = (text or "").split()
        runs = [(0, len(words), 1)] if len(words) == 30_000 else plain_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        want.append((i, " ".join(w for k, w in enumerate(words) if k not in gone), runs))
    got = [(r["doc_id"], r["text"], [tuple(x) for x in r["runs"]]) for r in collapse_runs(table).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert collapse_runs(table.limit(0)).collect() == []


def test_the_run_with_most_periods_is_reported(spark):
    # Made-up text: ten periods of three words, then thirteen of two.
    text = "a b c " * 10 + "stop " + "d e " * 13
    row = periodic_run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert tuple(row[0]) == (1, 2, 31, 26, 2, 13_000, digest("0,30,3\n31,26,2\n"), digest("a b c stop d e"))
    assert tuple(row[1]) == (2, 0, None, None, None, None, digest(""), digest(""))


def test_token_counts_equal_those_of_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    draw = random.Random(9)
    # Made-up texts of pieces that meet in unusual ways.
    pieces = ["don't", "'s", " 's", "''ll", "IT'S", " ", "  ", "\n", "\r\n\t", " ", "naïve", "日本語", "12.5", "!?", "<|endoftext|>",
              "<|endoftext", "\U0001f600", "՘", "�", "the", " the", " wordlike", "x" * 50, "\x1c", "\u0085", "é", "٣"]
    texts = [None, "", "word " * 5_000, "x" * 30_000] + ["".join(draw.choices(pieces, k=draw.randint(1, 30))) for _ in range(3_000)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = dict(table.select("doc_id", token_counter(path)(table.text)).collect())
    assert got == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert table.limit(0).select(token_counter(path)(table.text)).collect() == []


def test_long_texts_are_counted_in_blocks(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = load_tokenizer(path)
    counter = TokenCounter(tokenizer, whole_tokens(tokenizer))
    text = "One  or two\n words, and it's 3 o'clock  \n\n here. " * 40
    monkeypatch.setattr("shoplens.llm.token_counts._BLOCK_CHARS", 17)
    assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)
