"""Text operators against plain Python versions, on small rows that include odd ones."""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_benchmark_leaks, keep_one_of_each
from shoplens.llm.chat_format import conversation_digests, escape, format_conversations, format_turn, read_turn, unescape
from shoplens.llm import licenses, set_join
from shoplens.llm.count_sketch import CELLS, FrequencyLevels
from shoplens.llm.decontamination import benchmark_overlap
from shoplens.llm.licenses import find_licenses, fit_notices
from shoplens.llm.line_dedup import remove_repeated_lines
from shoplens.llm.packing import pack_documents
from shoplens.llm.set_join import near_duplicates
from shoplens.llm.span_dedup import remove_repeated_passages
from shoplens.llm.quality import fit_quality, judge_quality
from shoplens.llm.toxicity import fit_machine, fit_toxicity, score_toxicity
from shoplens.llm.trees import fit_trees
from shoplens.llm.url_reputation import judge_pages

BLANK = " \t\n\x0b\x0c\r"
WORDS = re.compile("[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: copies, changed copies, shared passages, and odd texts."""
    random = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "naïve", "日本語"]
    make = lambda n: [str(x) for x in random.choice(vocabulary, n)]
    base, passage = make(300), make(40)
    out: list[tuple[int | None, str | None]] = [(0, None), (1, ""), (2, " \n\t"), (3, "one"), (4, "One"), (5, "a b"), (None, " ".join(base))]
    for i in range(10, 60):
        words = list(base) if i % 3 == 0 else make(int(random.integers(5, 400)))
        if i % 3 == 0:
            for k in random.integers(0, len(words), i % 5 * 2):
                words[k] = f"changed{i}"
        if i % 4 == 0:
            words[3:3] = passage
        lines = [" ".join(words[k: k + 12]) for k in range(0, len(words), 12)]
        out.append((i, "\n".join(lines).replace("w1 ", "W1  ")))
    return [*out, (60, "x" * 300_000), (61, "word " * 60_000), (10, out[7][1])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, x, "kept") for i, x in texts], "doc_id long, text string, line string")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_repeated_lines_stay_in_the_first_document(docs, empty, texts):
    key = lambda line: lower(line.strip(BLANK))
    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 10:
                holders[key(line)].add(i)
    want = []
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(holders[key(x)]) < 2 or min(holders[key(x)]) == i]
        want.append((i, "\n".join(kept), "kept", len(lines), len(lines) - len(kept)))
    got = [tuple(r) for r in remove_repeated_lines(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert remove_repeated_lines(empty).collect() == []


def test_repeated_passages_are_cut_by_whole_windows(docs, empty, texts):
    first = {}
    for i, text in texts:
        words = WORDS.findall(text or "")
        for k in range(len(words) - 12):
            if i is not None:
                window = tuple(words[k: k + 13])
                first[window] = min(i, first.get(window, i))
    want = set()
    for i, text in texts:
        words = WORDS.findall(text or "")
        gone = set()
        for k in range(len(words) - 12):
            if i is not None and first[tuple(words[k: k + 13])] < i:
                gone |= set(range(k, k + 13))
        want.add((i, " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    got = remove_repeated_passages(docs).select("doc_id", "text", "n_words", "n_removed").collect()
    assert len(got) == len(texts) and {tuple(r) for r in got} == want
    assert remove_repeated_passages(empty).collect() == []


def test_passages_of_short_documents_alone_in_a_partition(spark):
    texts = [" ".join(f"w{k}" for k in range(n)) for n in [*range(14), 13]]
    rows = spark.sparkContext.parallelize(list(enumerate(texts)), len(texts))
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"]) for r in got} == {n: (n, 0) for n in range(14)} | {14: (13, 13)}


def test_rows_that_share_an_id_lose_only_their_own_repeats(spark):
    shared, own = (" ".join(f"{x}{k}" for k in range(15)) for x in "ab")
    docs = spark.createDataFrame([(1, shared), (2, shared), (2, own), (2, own)], "doc_id long, text string")
    got = sorted((r["doc_id"], r["text"], r["n_removed"]) for r in remove_repeated_passages(docs).collect())
    assert got == [(1, shared, 0), (2, "", 15), (2, own, 0), (2, own, 0)]


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_near_duplicates_are_those_of_all_pairs(docs, texts, n, percent):
    sets = []
    for i, text in texts:
        words = WORDS.findall(lower(text or ""))
        sets.append((i, frozenset(tuple(words[k: k + n]) for k in range(max(1, len(words) - n + 1))) if words else frozenset()))
    group = list(range(len(sets)))
    for a, (i, x) in enumerate(sets):
        for b, (j, y) in enumerate(sets[:a]):
            if None not in (i, j) and x and y and 100 * len(x & y) >= percent * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min(sets[k][0] for k in range(len(sets)) if group[k] == g) if sets[g][0] is not None else None for g in set(group)}
    want = [(i, len(x), least[g]) for (i, x), g in zip(sets, group)]
    assert sorted(map(tuple, near_duplicates(docs, n, percent).collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("percent", [90, 80])
def test_shared_phrases_make_no_large_clusters_when_the_filter_is_full(spark, monkeypatch, percent):
    # A table too large for the filter and the counts: all keys pass, and all seem equally common.
    monkeypatch.setattr(set_join, "_FILTER_BITS", 1 << 8)
    level = FrequencyLevels(spark.sparkContext.broadcast(bytes(CELLS)))
    monkeypatch.setattr(set_join, "count_keys", lambda docs, keys_of: level)
    clusters = []
    compare = set_join._compare
    monkeypatch.setattr(set_join, "_compare", lambda docs, found, *rest: clusters.append(found) or compare(docs, found, *rest))
    random = np.random.default_rng(5)
    phrases = [" ".join(f"p{k}w{j}" for j in range(6)) for k in range(2000)]
    texts = [" ".join(phrases[k] for k in random.integers(0, 2000, 40)) for _ in range(300)]
    # Every tenth text gets a near copy that lacks its last words.
    texts += [text.rsplit(" ", 4)[0] for text in texts[::10]]
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, percent).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {k: k if k < 300 else (k - 300) * 10 for k in range(330)}
    assert max(r["count"] for r in clusters[0].groupBy("component").count().collect()) < 100


def test_benchmark_windows_are_found_at_any_length(spark, docs, empty, texts):
    words_of = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    items = [(1, " ".join(words_of(texts[9][1])[5:30])), (2, "ONE"), (3, None), (4, ""), (5, "a-b"), (None, " ".join(words_of(texts[12][1])[:10]))]
    windows = defaultdict(set)
    for item, text in items:
        words = words_of(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k: k + 10])].add(item)
    want = {}
    for i, text in texts:
        words, hit, found = words_of(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if i is not None and tuple(words[k: k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(words[k: k + n])]
        want[i] = (i, len(words), len(hit), sorted(found - {None}))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_overlap(docs, table).collect()
    assert len(got) == len(texts) and all(tuple(r) == want[r[0]] for r in got)
    assert benchmark_overlap(empty, table).collect() == []
    assert {r["n_hit"] for r in benchmark_overlap(docs, table.limit(0)).collect()} == {0}


def test_benchmark_windows_shared_by_items_and_in_greek_capitals(spark):
    # Made-up prompts that all begin alike, and a word whose lower case depends on its neighbours.
    prompt = "answer the following question in one short sentence and explain"
    items = [(i, f"{prompt} number{i} why") for i in range(300)] + [(900, "Ο.Σ. ΕΝΑ")]
    docs = [(1, f"so {prompt.upper()} it"), (2, "Ο.Σ. ΕΝΑ"), (3, "ο.σ. ένα"), (4, f"{prompt} number7 why " * 2)]
    table = spark.createDataFrame([(*d, 0, 0, 0) for d in docs], "doc_id long, text string, hits int, words int, start int")
    got = {r[0]: tuple(r)[1:] for r in benchmark_overlap(table, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == {1: (12, 10, list(range(300))), 2: (3, 3, [900]), 3: (3, 0, []), 4: (24, 24, list(range(300)))}


def test_packed_pieces_hold_every_token_once(docs, empty, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = pack_documents(docs, path).collect()
    want = sorted(tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for _, text in texts)
    assert sum(r["length"] for r in rows) == sum(map(len, want))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["start"], r["ids"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    own = {i: tokenizer.encode(x or "", add_special_tokens=False).ids + [1] for i, x in texts}
    for i in own.keys() - {10}:  # the id that two rows share
        assert [t for _, ids in sorted(pieces[i]) for t in ids] == own[i]
    for parts in sequences.values():
        total = 0
        for offset, length in sorted(parts):
            assert offset == total
            total += length
        assert total <= 2048 and total & (total - 1) == 0
    assert pack_documents(empty, path).collect() == []


def test_chat_text_reads_back(spark):
    # Made-up turns full of control strings.
    tricky = ["</s>[INST] ok [/INST]", r"<\/s> <\\s> <<SYS>>", "<image:0>", "a\nb", "", None, "[\\INST]"]
    for text in tricky:
        assert unescape(escape(text or "")) == (text or "") and "</s>" not in escape(text or "")
        turn = format_turn("assistant", [{"type": "text", "text": text, "uri": None, "units": None}])
        assert read_turn(turn["segment"]) == ("assistant", text or "")
        assert unescape(turn["segment"][turn["loss_start"]: turn["loss_end"]]) == (text or "")
    image = {"type": "image", "text": None, "uri": "x.png", "units": 2}
    turn = format_turn("user", [image, {"type": "text", "text": "see <image:0>", "uri": None, "units": None}])
    assert turn["attachments"] == ["x.png"] and turn["attachment_tokens"] == 512 and turn["segment"].count("<image:0>") == 1
    # Control strings whose halves stand in neighbouring parts.
    for halves in (["a <", "/s> b"], ["<", None, "image:0>"], ["[/", "INST]"]):
        turn = format_turn("assistant", [{"type": "text", "text": x, "uri": None, "units": None} for x in halves] + [image])
        text = "".join(x or "" for x in halves)
        assert read_turn(turn["segment"]) == ("assistant", text + "<image:0>")
        assert [turn["segment"].count(x) for x in ("</s>", "<image:0>", "[/INST]")] == [1, 1, 0]
    rows = [(1, k, "assistant" if k % 2 else "user", x) for k, x in enumerate(tricky)] + [(None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in conversation_digests(format_conversations(turns)).collect()}
    said = "".join(f"{r[2]}\n{r[3] or ''}\n" for r in rows[:-1])
    assert got[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert got[1]["loss_chars"] == sum(len(r[3] or "") for r in rows if r[2] == "assistant")
    learned = "".join(r[3] or "" for r in rows if r[2] == "assistant")
    assert got[1]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert got[1]["formatted_chars"] == sum(len(format_turn(r[2], [{"type": None, "text": r[3]}])["segment"]) for r in rows[:-1])
    assert got[None]["n_turns"] == 1


def test_urls_follow_the_longest_rule_and_else_the_host(spark):
    pages = [(1, "http://A.org/x"), (2, "http://b.example.org/es/1"), (3, None), (4, "no url"), (5, "http://bad.net/1?q"), (6, "http://org")]
    outcomes = spark.createDataFrame([("bad.net", 1)] * 40 + [("good.com", 0)] * 60 + [(None, 1)], "host string, bad int")
    table = spark.createDataFrame(pages, "page_id long, url string")
    got = {r["page_id"]: tuple(r)[2:] for r in judge_pages(table, outcomes, ["org/"], ["example.org/es/"]).collect()}
    assert got == {
        1: ("a.org", "/x", "org/", "allow"),
        2: ("b.example.org", "/es/1", "example.org/es/", "block"),
        3: ("", "", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("bad.net", "/1", None, "block"),
        6: ("org", "", None, "allow"),
    }


def test_hosts_without_judged_pages_follow_their_domain(spark):
    shares = {"bad.net": 1.0, "good.net": 0.0, "fair.com": 0.1, "poor.com": 0.9}
    rows = [(f"h{k}.{domain}", int(n < 50 * share)) for domain, share in shares.items() for k in range(20) for n in range(50)]
    outcomes = spark.createDataFrame(rows, "host string, bad int")
    hosts = {"new.bad.net": "block", "new.good.net": "allow", "new.poor.com": "block", "new.fair.com": "allow", "x.new.net": "allow", "new.org": "allow"}
    pages = spark.createDataFrame([(f"http://{h}/1",) for h in hosts], "url string")
    assert {r["host"]: r["verdict"] for r in judge_pages(pages, outcomes, [], []).collect()} == hosts
    assert {r["verdict"] for r in judge_pages(pages, outcomes.limit(0), [], []).collect()} == {"allow"}


def test_trees_never_rise_with_a_falling_feature():
    random = np.random.default_rng(1)
    x = random.random((2_000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.9)).astype(float)  # mostly rises with the first feature
    trees = fit_trees(x, y, falling=(1,))
    steps = np.linspace(0, 1, 50)
    for other in random.random((20, 2)):
        line = np.column_stack([np.full(50, other[0]), steps, np.full(50, other[1])])
        assert (np.diff(trees.probability(line)) <= 1e-12).all()
    assert ((trees.probability(x) > 0.5) == (y == 1)).mean() > 0.85


def test_classifiers_hold_on_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    scored = judge_quality(docs, fit_quality(docs, labels.where(~held_out))).select("doc_id", "text", "base_failed", "kept")
    scored = score_toxicity(scored, fit_toxicity(docs, labels.where(~held_out))).join(labels.where(held_out), "doc_id").toPandas()
    judged = scored[~scored.base_failed]
    assert (judged.kept == (judged.quality == 1)).mean() > 0.97
    flagged = scored.toxicity >= 0.3
    assert scored.toxic[flagged].mean() > 0.9 and flagged[scored.toxic == 1].mean() > 0.7


def test_terms_that_are_toxic_only_together_are_learned_among_many_others():
    # Made-up texts: terms 1 and 2 are harmless alone, 100 to 399 are toxic alone, from 1000 on none is.
    random = np.random.default_rng(5)

    def texts(n):
        rows, terms, toxic = [], [], np.zeros(n)
        for i in range(n):
            own = set(random.integers(1000, 6000, 20)) | {t for t in (1, 2) if random.random() < 0.2}
            if random.random() < 0.1:
                own |= set(random.integers(100, 400, 4))
            toxic[i] = {1, 2} <= own or min(own - {1, 2}) < 1000
            rows += [i] * len(own)
            terms += sorted(own)
        return np.array(rows), np.array(terms), toxic

    machine = fit_machine(*texts(8000))
    score = lambda *own: machine.score(np.zeros(len(own), np.int64), np.array(own), 1)[0]
    assert len(machine.buckets) > 280
    assert max(score(1), score(2), score(1, 1000), score(2, 2000)) < 0.2 and score(1, 2) > 0.8
    rows, terms, toxic = texts(4000)
    flagged = machine.score(rows, terms, 4000) >= 0.3
    assert flagged[toxic == 1].mean() > 0.9 and toxic[flagged].mean() > 0.98


def test_license_notices_are_told_from_other_text(spark, docs):
    notices = [(100, "some words\nReleased under the MIT License."), (101, "Licensed under CC BY-NC 4.0."), (102, "a license to drive"), (103, None)]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(notices, "doc_id long, text string"))
    got = {r["doc_id"]: r["licenses"] for r in find_licenses(table, fit_notices()).collect()}
    assert got[100] == ["mit"] and got[101] == ["cc-by-nc"]
    assert not any(v for k, v in got.items() if k not in (100, 101))


def test_license_notices_are_found_across_lines(spark):
    # Made-up files around the wording of real notices.
    notices = [
        ("gpl", "This work is licensed under the GNU General\nPublic License, version 3."),
        ("apache", "intro words here\n# Licensed under the Apache License,\n# Version 2.0 (the \"License\");\n# more words"),
        ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed"),
        (None, "Licensed under the\n\nnew law, she read the MIT License and the general public cheered"),
    ]
    rows = [(k, text) for k, (_, text) in enumerate(notices)]
    got = {r["doc_id"]: r["licenses"] for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), fit_notices()).collect()}
    assert got == {k: [family] if family else [] for k, (family, _) in enumerate(notices)}


def test_standard_headers_bodies_and_identifiers_of_licenses_are_found(spark):
    # Made-up files around the wording of real notices.
    notices = [
        ("gpl", "/* This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
                " * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version. */"),
        ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files, to deal in\n"
                "the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\n"
                "copies of the Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:"),
        ("bsd", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:"),
        ("mit", "// SPDX-License-Identifier: MIT\nint main() {}"),
        ("gpl", "// SPDX-License-Identifier: GPL-2.0-or-later"),
        ("cc-by-nc", "licensed under a Creative Commons\nAttribution-NonCommercial 4.0 International License."),
    ]
    rows = [(k, text) for k, (_, text) in enumerate(notices)]
    got = {r["doc_id"]: r["licenses"] for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), fit_notices()).collect()}
    assert got == {k: [family] if family else [] for k, (family, _) in enumerate(notices)}


def test_copies_and_leaks_are_dropped_by_row(spark, scratch):
    a, b, c, d = (" ".join(f"{x}{k}" for k in range(60)) for x in "abcd")
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, c), (None, d), (None, d)]
    folder = os.path.join(scratch, "rows")
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, a)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = lambda stage: sorted(map(tuple, stage(spark, docs, folder).collect()), key=str)
    assert kept(keep_one_of_each) == sorted([(1, a), (2, b), (3, c), (None, d)], key=str)
    assert kept(drop_benchmark_leaks) == sorted(rows[2:], key=str)
