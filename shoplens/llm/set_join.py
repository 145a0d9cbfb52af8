"""Jaccard join of word n-gram sets, answering similar sets from one another.

Every set is cut into parts by a hash of its elements.  Two sets that are similar
enough differ in few elements, so in few parts, and share one of their rarest
parts.  Other documents seldom share a part even where they share phrases, so
the candidates stay few however large the table is.  The index lists of parts are
cut into blocks by set size, and a set skips all blocks but those where its size
could match.  Documents that meet in a block are gathered into clusters, and only
members of one cluster are compared.  Within a cluster one set is the pivot and
every other set is kept as its difference from the pivot.  The overlap of two sets then follows from their
overlaps with the pivot and from the few elements in which both differ from it,
found in index lists.  The lists are ordered by set size, so the part that holds
sets too small to match is skipped by position, as are sets that are linked
already.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.count_sketch import FrequencyLevels, count_keys
from shoplens.llm.repeat_filter import RepeatFilter, find_repeated, text_bytes
from shoplens.llm.storage import stored
from shoplens.llm.words import LOWER, Texts, find_words, mix, run_hashes, span_hashes, text_groups

# Elements of the sets that one task compares at a time.  A larger cluster is
# cut into blocks, and every pair of blocks is a task of its own.
BLOCK_ELEMENTS = 1_500_000

# Expected bytes of text for each part, and the most bits (64 MB) of the filter
# that tells repeated parts from those of one document.
_BYTES_PER_PART = 14
_FILTER_BITS = 1 << 29

# Below this similarity sets differ in too many elements for parts of several,
# and every element is a part.
_LEAST_PERCENT = 75

# A part of one element counts as if 2**8 times as many documents had it.
_SINGLE_LEVELS = 64
_GROUP_CODE = np.uint64(0x9E3779B97F4A7C15)


def _sets(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each distinct element: lower-cased runs of ``n`` words.

    A shorter text is one element, the run of all its words.
    """
    texts = Texts(texts.first_row, LOWER[texts.data], texts.offsets)
    words = find_words(texts)
    hashes = span_hashes(texts.data, words.starts, words.ends)
    runs, first = run_hashes(words, hashes, n)
    rows, counts = words.row[first], words.counts()
    for length in range(1, n):
        short = np.flatnonzero(counts == length)
        if len(short):
            whole = np.full(len(short), length, np.uint64)
            for k in range(length):
                whole = mix(whole + hashes[words.bounds[short] + k])
            runs, rows = np.concatenate([runs, whole]), np.concatenate([rows, short])
    order = np.lexsort((runs, rows))
    runs, rows = runs[order], rows[order]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:] != runs[:-1]) | (rows[1:] != rows[:-1])
    return rows[new], runs[new]


def _row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _signatures(runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each set, equal only for equal sets."""
    return mix(_row_sums(mix(runs ^ np.uint64(0x5851F42D4C957F2D)), bounds) + np.diff(bounds).astype(np.uint64))


def _groups(sizes: np.ndarray) -> np.ndarray:
    """The least k for which each size is at most 2**k."""
    return np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)


def _differences(sizes: np.ndarray, percent: int) -> np.ndarray:
    """The most elements that only one of two sets has, one of the given size and the other similar to it."""
    return (100 - percent) * (sizes + 100 * sizes // percent) // (100 + percent)


def _parts(rows: np.ndarray, runs: np.ndarray, sizes: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Owner, hash and number of elements of each part, and how many of its rarest parts each set has to show.

    How many parts a set is cut into depends on its size to the next power of
    two, so that similar sets are cut alike.  Where a larger set that is similar
    may belong to the next group, the smaller one is cut for that group as well.
    """
    if percent < _LEAST_PERCENT:
        yield rows, runs, np.ones(len(runs), np.int64), sizes - (percent * sizes + 99) // 100 + 1
        return
    differences = _differences(sizes, percent)
    own, last = _groups(sizes), _groups(100 * sizes // percent)
    for group in (own, own + 1):
        cut = (sizes > 0) & (group <= last)
        counts = np.where(cut, 8 + _differences(1 << group, percent) * 13 // 10, 0)
        ends = np.cumsum(counts)
        inside = cut[rows]
        owner, elements = rows[inside], runs[inside]
        places = (ends - counts)[owner] + (elements % counts[owner].astype(np.uint64)).astype(np.int64)
        sums = np.zeros(counts.sum(), np.uint64)
        np.add.at(sums, places, mix(elements ^ _GROUP_CODE))
        held = np.bincount(places, minlength=len(sums))
        filled = held > 0
        owners = np.repeat(np.arange(len(sizes)), counts)[filled]
        codes = group.astype(np.uint64) * _GROUP_CODE
        # Similar sets may agree in nothing but empty parts if few are filled; one more part stands for these.
        sparse = np.flatnonzero(cut & (np.bincount(owners, minlength=len(sizes)) <= differences))
        owners = np.concatenate([owners, sparse])
        hashes = mix(np.concatenate([sums[filled], np.ones(len(sparse), np.uint64)]) + codes[owners])
        yield owners, hashes, np.concatenate([held[filled], np.ones(len(sparse), np.int64)]), differences + 1


def _keys_of(batch: pa.RecordBatch, n: int, percent: int, repeated: RepeatFilter | None = None) -> Iterator[np.ndarray]:
    for texts in text_groups(batch.column(1)):
        rows, runs = _sets(texts, n)
        for _, parts, *_ in _parts(rows, runs, np.bincount(rows, minlength=len(texts)), percent):
            yield parts[repeated(parts)] if repeated else parts


def _describe(
    batches: Iterator[pa.RecordBatch], n: int, percent: int, repeated: RepeatFilter, levels: FrequencyLevels
) -> Iterator[pa.RecordBatch]:
    """Each document's signature, set size and rarest parts, one of which any match shares.

    Parts that no other document has come first in the order, and are left out.
    """
    for batch in batches:
        for texts in text_groups(batch.column(1)):
            rows, runs = _sets(texts, n)
            bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
            sizes = np.diff(bounds)
            owners, shown = [], []
            for owner, parts, held, needed in _parts(rows, runs, sizes, percent):
                known = repeated(parts)
                # Single elements are shared by chance most often, so larger parts are preferred unless they are common.
                commonness = levels(parts) + _SINGLE_LEVELS // held + 1
                order = np.lexsort((parts, np.where(known, commonness, 0), owner))
                owner, parts, known = owner[order], parts[order], known[order]
                place = np.arange(len(parts)) - np.searchsorted(owner, owner)
                keep = (place < needed[owner]) & known
                owners.append(owner[keep])
                shown.append(parts[keep])
            owners, shown = np.concatenate(owners), np.concatenate(shown)
            order = np.argsort(owners, kind="stable")
            ends = np.searchsorted(owners[order], np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.record_batch(
                [
                    batch.column(0).slice(texts.first_row, len(texts)),
                    pa.array(_signatures(runs, bounds).view(np.int64), mask=sizes == 0),
                    pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(shown[order].view(np.int64))),
                ],
                names=["doc_id", "signature", "n_shingles", "rarest"],
            )


def _elements(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """The whole set of each chosen document, as packed hashes."""
    for batch in batches:
        wanted = batch.column("signature").to_numpy()
        chosen, elements = [], []
        for texts in text_groups(batch.column("text")):
            rows, runs = _sets(texts, n)
            bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
            found = _signatures(runs, bounds).view(np.int64)
            # Of rows that share an id, only those with the chosen set count.
            for i in np.flatnonzero(found == wanted[texts.first_row: texts.first_row + len(texts)]):
                chosen.append(texts.first_row + int(i))
                elements.append(runs[bounds[i]: bounds[i + 1]].tobytes())
        rest = batch.select(["signature", "cluster", "blocks"]).take(pa.array(chosen, pa.int64()))
        yield pa.record_batch(
            [*rest.columns, pa.array(elements, pa.binary())], names=["signature", "cluster", "blocks", "elements"]
        )


def link_sets(sets: list[np.ndarray], blocks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect the same sets as all pairs of at least ``percent`` similarity do.

    ``sets`` are sorted arrays of distinct elements in order of size.  Where
    ``blocks`` has two values, only pairs across the two are compared.
    """
    n = len(sets)
    sizes = np.array([len(x) for x in sets])
    pivot = sets[n // 2]
    extra = [np.setdiff1d(x, pivot, assume_unique=True) for x in sets]
    lacking = [np.setdiff1d(pivot, x, assume_unique=True) for x in sets]
    n_lacking = np.array([len(x) for x in lacking])
    differences = [np.concatenate(x) for x in zip(extra, lacking)]
    owner = np.repeat(np.arange(n), [len(x) for x in differences])
    _, element = np.unique(np.concatenate(differences), return_inverse=True)
    # Index lists, one after another; within a list, sets stand in order of size.
    index = np.sort(element * n + owner)
    holders = index % n
    bounds = np.append(0, np.cumsum([len(x) for x in differences]))
    smallest = np.searchsorted(sizes, (percent * sizes + 99) // 100)
    across = blocks.min() != blocks.max()
    group = np.arange(n)
    links = []
    for y in range(1, n):
        low = smallest[y]
        open_sets = group[low:y] != group[y]
        if across:
            open_sets &= blocks[low:y] != blocks[y]
        if not open_sets.any():
            continue
        lists = element[bounds[y]: bounds[y + 1]] * n
        begin, end = np.searchsorted(index, lists + low), np.searchsorted(index, lists + y)
        lengths = end - begin
        at = np.repeat(begin - np.append(0, np.cumsum(lengths)[:-1]), lengths) + np.arange(lengths.sum())
        both = np.bincount(holders[at] - low, minlength=y - low)
        overlap = len(pivot) - n_lacking[y] - n_lacking[low:y] + both
        linked = open_sets & ((100 + percent) * overlap >= percent * (sizes[y] + sizes[low:y]))
        for z in np.flatnonzero(linked) + low:
            if group[z] != group[y]:
                links.append((int(z), y))
                group[group == group[z]] = group[y]
    return links


def _link(table: pa.Table, percent: int) -> pa.Table:
    signatures = table["signature"].to_numpy()
    clusters = table["cluster"].to_numpy()
    blocks = table["block"].to_numpy()
    sets = [np.frombuffer(x.as_py(), np.uint64) for x in table["elements"]]
    order = np.lexsort((signatures, [len(x) for x in sets], clusters))
    cuts = np.flatnonzero(np.diff(clusters[order])) + 1
    a, b = [], []
    for members in np.split(order, cuts):
        for x, y in link_sets([sets[i] for i in members], blocks[members], percent):
            a.append(signatures[members[x]])
            b.append(signatures[members[y]])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _compare(docs: DataFrame, clusters: DataFrame, sources: DataFrame, n: int, percent: int) -> DataFrame:
    """Links between the members of each cluster."""
    members = stored(
        clusters.select(F.col("node").alias("signature"), F.col("component").alias("cluster")).join(sources, "signature"),
        "cluster_members",
    )
    sizes = members.groupBy("cluster").agg(F.sum("n_shingles").alias("elements"))
    sizes = stored(
        sizes.select("cluster", "elements", F.ceil(F.col("elements") / BLOCK_ELEMENTS).cast("int").alias("blocks")),
        "cluster_sizes",
    )
    total = sizes.agg(F.sum("elements")).first()[0] or 0
    tasks = 1 + total // BLOCK_ELEMENTS * 4
    chosen = members.join(sizes, "cluster").select(F.col("first_doc").alias("_chosen_doc"), "signature", "cluster", "blocks")
    sets = (
        docs.join(chosen, F.col("doc_id") == F.col("_chosen_doc"))
        .select("signature", "cluster", "blocks", "text")
        .mapInArrow(partial(_elements, n=n), "signature bigint, cluster bigint, blocks int, elements binary")
    )
    block = F.pmod("signature", "blocks").cast("int")
    small = F.col("blocks") == 1
    return (
        sets.withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("unit", F.when(small, F.pmod("cluster", F.lit(tasks))).otherwise(F.col("cluster")))
        .withColumn("low", F.when(small, -1).otherwise(F.least("block", "other")))
        .withColumn("high", F.greatest("block", "other"))
        .groupBy("unit", "low", "high")
        .applyInArrow(lambda table: _link(table, percent), "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    A document's set holds its distinct runs of ``n`` words in lower case (A-Z
    only); a shorter text is one run.  Documents whose sets share at least
    ``percent`` in a hundred of their union are linked, and ``component_id`` is
    the least id that links lead to.  The result is exact, up to collisions of
    64-bit hashes.

    ``docs`` needs ``doc_id`` (integer) and ``text``.  Null, empty and blank
    texts have an empty set and are linked with nothing, as are documents
    without an id.  Rows that share an id stay separate rows.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    keys_of = partial(_keys_of, n=n, percent=percent)
    repeated = find_repeated(docs, keys_of, text_bytes(docs) // _BYTES_PER_PART, _FILTER_BITS)
    levels = count_keys(docs, partial(keys_of, repeated=repeated))
    described = stored(
        docs.mapInArrow(
            partial(_describe, n=n, percent=percent, repeated=repeated, levels=levels),
            "doc_id bigint, signature bigint, n_shingles bigint, rarest array<bigint>",
        ),
        "described_sets",
    )
    comparable = F.col("signature").isNotNull() & F.col("doc_id").isNotNull()
    sets = described.where(comparable)
    sources = stored(
        sets.groupBy("signature").agg(F.min("doc_id").alias("first_doc"), F.max("n_shingles").alias("n_shingles")),
        "distinct_sets",
    )
    # Lists of one holder join nothing, and most are; the rest are cut into blocks
    # by set size, so wide that sets similar enough are in one block or adjacent ones.
    holders = sets.select(F.explode("rarest").alias("part"), "signature", "n_shingles")
    shared = (
        holders.groupBy("part")
        .agg(F.min("signature").alias("least"), F.max("signature").alias("most"))
        .where("least < most")
        .select("part")
    )
    width = max(math.log(100 / percent), 1e-9) * (1 + 1e-9)
    block = F.floor(F.log("n_shingles") / F.lit(width)).cast("int")
    lists = stored(
        holders.join(stored(shared, "shared_parts"), "part").select(
            "part", "signature", F.explode(F.array(block, block + 1)).alias("block")
        ),
        "index_lists",
    )
    heads = (
        lists.groupBy("part", "block")
        .agg(F.min("signature").alias("head"), F.max("signature").alias("last"))
        .where("head < last")
        .drop("last")
    )
    near = lists.join(stored(heads, "list_heads"), ["part", "block"]).select(
        F.col("signature").alias("a"), F.col("head").alias("b")
    )
    links = _compare(docs, connected_components(near), sources, n, percent)
    linked = connected_components(links).withColumnRenamed("node", "signature").join(sources, "signature")
    linked = stored(linked.select("signature", "component", "first_doc"), "linked_sets")
    least = stored(linked.groupBy("component").agg(F.min("first_doc").alias("component_id")), "component_names")
    named = linked.join(least, "component").select("signature", "component_id")
    answers = stored(
        sources.join(named, "signature", "left").select("signature", F.coalesce("component_id", "first_doc").alias("component_id")),
        "answers",
    )
    columns = ["doc_id", "n_shingles", "component_id"]
    alone = described.where(~comparable).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return sets.join(answers, "signature").select(columns).union(alone)
