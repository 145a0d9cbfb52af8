"""The corpus jobs over a folder of tables, each a function of (spark, data_dir).

Every job applies its operator to the whole table with production settings and
returns digests of the operator's output, which are small enough to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.bit_planes import cluster_vectors
from shoplens.llm.chat_format import conversation_digests, format_conversations
from shoplens.llm.decontamination import benchmark_overlap
from shoplens.llm.licenses import find_licenses, fit_notices
from shoplens.llm.line_dedup import remove_repeated_lines
from shoplens.llm.packing import pack_documents
from shoplens.llm.periodic_runs import collapse_runs
from shoplens.llm.quality import COUNTS, fit_quality, judge_quality
from shoplens.llm.set_join import near_duplicates
from shoplens.llm.span_dedup import remove_repeated_passages
from shoplens.llm.token_counts import token_counter
from shoplens.llm.toxicity import fit_toxicity, score_toxicity
from shoplens.llm.url_reputation import judge_pages, with_host_and_path

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")

# Longest document, in tokens, that is used whole.
TOKEN_LIMIT = 512

# A document is called toxic from this score on.
TOXIC_SCORE = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _sha256(text) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and dropped, and a digest of what is left, for each document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256"))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words before and removed, and a digest of what is left, for each document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set size and group of every document; groups share 90% of their three-word runs."""
    return near_duplicates(_table(spark, data_dir, "documents"), n=3, percent=90)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page.

    A page shows the document whose number its path ends in; the quality labels
    of these documents are the outcomes from which hosts get their reputation.
    """
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    shown = F.regexp_extract("path", r"^/[^/]*/([0-9]+)", 1).try_cast("bigint")
    labels = _table(spark, data_dir, "labels").select(F.col("doc_id").alias("shown"), (1 - F.col("quality")).alias("bad"))
    outcomes = with_host_and_path(pages).select("host", shown.alias("shown")).join(labels, "shown")
    verdicts = judge_pages(pages, outcomes, ALLOWED_URLS, BLOCKED_URLS)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and benchmark items that every document shares with the benchmark."""
    docs, items = (_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    listed = F.array_join(F.array_sort(F.transform("item_ids", lambda x: x.cast("string"))), ",")
    return benchmark_overlap(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _sha256(listed).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to keep."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    trees = fit_quality(docs, _table(spark, data_dir, "labels"))
    return judge_quality(docs, trees).select("doc_id", *COUNTS, "base_failed", "kept", "quality_score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out of the fit to measure it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    machine = fit_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, machine).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(_table(spark, data_dir, "documents"), path).drop("ids")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families that the notices in every document name."""
    docs = _table(spark, data_dir, "documents")
    return find_licenses(docs, fit_notices())


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of all conversations, read back from their formatted text."""
    return conversation_digests(format_conversations(turns))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and squared distance of every usable embedding, with a digest of the cluster's centroid."""
    clustered = cluster_vectors(_table(spark, data_dir, "embeddings"))
    listed = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return clustered.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", _sha256(listed).alias("centroid_sha256")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``TOKEN_LIMIT`` tokens."""
    count = token_counter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    counted = _table(spark, data_dir, "documents").select(
        "doc_id", n_bytes.alias("n_bytes"), count(F.col("text")).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, the one with most periods, and digests of all runs and of the collapsed text."""

    def more_periods(best: Column, run: Column) -> Column:
        # Runs come by start and period, so the first of equals stays.
        longer = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(longer, run).otherwise(best)

    runs = F.col("runs")
    top = F.reduce(runs, F.get(runs, F.lit(0)), more_periods)
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("top", top)
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        _sha256(F.array_join(lines, "")).alias("runs_sha256"),
        _sha256("text").alias("collapsed_sha256"),
    )
