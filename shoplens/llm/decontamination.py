"""Find training documents that contain passages of benchmark items, by winnowing.

A window of ``WINDOW`` words is represented by the least hash of the word groups
inside it, so neighbouring windows mostly share one fingerprint and equal
windows always do.  Fingerprints of documents and items are joined first; each
hit is then extended to the windows it stands for, which are compared as text.
Every shared window is found.  All work is done by Spark's own functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

WINDOW = 10
_GROUP = 4

# ASCII characters that separate words: all but digits and letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Words with A-Z in lower case and all else unchanged; null and blank texts have none."""
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(folded, F.lit("")), _SEPARATORS), "")


def _runs(words: Column, length: int) -> Column:
    """A hash of each run of ``length`` words, in order."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - (length - 1), F.lit(0)))
    return F.transform(starts, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, length))))


def _with_fingerprints(df: DataFrame, lengths: list[int]) -> DataFrame:
    """Add column ``fingerprints_<length>``: one hash for each window of that many ``words``."""
    df = df.withColumn("groups", _runs(F.col("words"), _GROUP)) if WINDOW in lengths else df
    for length in lengths:
        if length == WINDOW:
            inner = WINDOW - _GROUP
            groups = F.col("groups")
            starts = F.slice(groups, 1, F.greatest(F.size(groups) - inner, F.lit(0)))
            prints = F.transform(starts, lambda g, i: F.least(g, *(F.get(groups, i + k) for k in range(1, inner + 1))))
        else:
            prints = _runs(F.col("words"), length)
        df = df.withColumn(f"fingerprints_{length}", prints)
    return df


def _windows(df: DataFrame, lengths: list[int], wanted, *columns: str) -> DataFrame:
    """``columns``, ``start``, ``length`` and ``window`` (text) of the windows that ``wanted`` picks."""
    out = None
    for length in lengths:
        numbered = F.transform(
            F.col(f"fingerprints_{length}"), lambda f, i: F.struct(f.alias("fingerprint"), i.alias("start"))
        )
        found = df.select(*columns, "words", F.explode(F.filter(numbered, wanted(length))).alias("at"))
        text = F.array_join(F.slice("words", F.col("at.start") + 1, length), " ")
        found = found.select(*columns, "at.fingerprint", "at.start", F.lit(length).alias("length"), text.alias("window"))
        out = found if out is None else out.union(found)
    return out


def _covered(spans: Column) -> Column:
    """How many words the sorted spans (start, end) cover together."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))

    def add(done: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(span["start"], done["reach"]), F.lit(0))
        return F.struct((done["n"] + new).alias("n"), F.greatest(done["reach"], span["end"]).alias("reach"))

    return F.reduce(spans, start, add, lambda done: done["n"])


def benchmark_overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` and ``item_ids``.

    Words are runs of ASCII digits and letters (A-Z equal a-z) and of all other
    characters beyond ASCII.  An item's windows are its runs of ``WINDOW`` words,
    or all its words if it has fewer.  ``n_hit`` counts the document's words
    inside any occurrence of a window, and ``item_ids`` lists, in ascending
    order, the items with such windows.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are left out.  Null and empty texts have no words and
    match nothing.  An item without an id marks words but is not listed.  Rows of
    ``docs`` that share an id get the hits of all of them; a document without an
    id has none.
    """
    docs = docs.select("doc_id", "text")
    items = items.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = items.withColumn("item_length", F.least(F.size("words"), F.lit(WINDOW)))
    # At most WINDOW different lengths.
    lengths = sorted(r[0] for r in items.select("item_length").distinct().collect())
    counted = docs.select("doc_id", F.size(_words(F.col("text"))).cast("bigint").alias("n_words"))
    if not lengths:
        return counted.select(
            "*", F.lit(0).cast("bigint").alias("n_hit"), F.array().cast("array<bigint>").alias("item_ids")
        )
    windows = stored(
        _windows(
            _with_fingerprints(items, lengths), lengths, lambda length: lambda x: F.col("item_length") == length, "item_id"
        ),
        "item_windows",
    )

    known = docs.where(F.col("doc_id").isNotNull()).select("doc_id", _words(F.col("text")).alias("words"))
    all_prints = F.array_distinct(F.concat(*(F.col(f"fingerprints_{n}") for n in lengths)))
    hits = (
        _with_fingerprints(known, lengths)
        .select("doc_id", F.explode(all_prints).alias("fingerprint"))
        .join(windows.select("fingerprint").distinct(), "fingerprint", "left_semi")
        .groupBy(F.col("doc_id").alias("hit_doc"))
        .agg(F.collect_set("fingerprint").alias("hits"))
    )
    near = known.join(stored(hits, "fingerprint_hits"), F.col("doc_id") == F.col("hit_doc"))
    found = _windows(
        _with_fingerprints(near, lengths),
        lengths,
        lambda length: lambda x: F.array_contains("hits", x["fingerprint"]),
        "doc_id",
    )
    found = stored(
        found.join(windows.select("length", "window").distinct(), ["length", "window"], "left_semi")
        .groupBy("doc_id", "length", "window")
        .agg(F.collect_set("start").alias("starts")),
        "shared_windows",
    )
    # Words are marked without the items, as many of them may share a window.
    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))))
    marked = found.select("doc_id", "length", F.explode("starts").alias("start")).groupBy(F.col("doc_id").alias("hit_doc"))
    marked = marked.agg(_covered(spans).cast("bigint").alias("n_hit"))
    listed = (
        found.select("doc_id", "length", "window")
        .join(windows.select("item_id", "length", "window").distinct(), ["length", "window"])
        .groupBy(F.col("doc_id").alias("listed_doc"))
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    none = F.array().cast(listed.schema["item_ids"].dataType)
    return (
        counted.join(marked, F.col("doc_id") == F.col("hit_doc"), "left")
        .join(listed, F.col("doc_id") == F.col("listed_doc"), "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
            F.coalesce("item_ids", none).alias("item_ids"),
        )
    )
