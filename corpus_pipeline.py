"""Clean a corpus of documents and pack it into training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data_dir), where
``docs`` is what the step before it kept, read from Parquet files, and returns the next documents; the
last returns packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.decontamination import benchmark_overlap
from shoplens.llm.line_dedup import remove_repeated_lines
from shoplens.llm.packing import pack_documents
from shoplens.llm.quality import fit_quality, judge_quality
from shoplens.llm.set_join import near_duplicates
from shoplens.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    trees = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judge_quality(docs, trees).where("kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave lines that several documents share only in the first of them."""
    return _with_length(remove_repeated_lines(docs), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that of least id; rows without an id come last."""
    rows = _with_row(docs)
    groups = near_duplicates(_by_row(rows)).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows that contain a passage of a benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    rows = _with_row(docs)
    leaks = benchmark_overlap(_by_row(rows), items).where("n_hit > 0").select(F.col("doc_id").alias("_row"))
    return rows.join(leaks, "_row", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _with_row(docs: DataFrame) -> DataFrame:
    """Add ``_row``, a key made of the row's place in its file, which every scan finds again."""
    return docs.withColumn("_row", F.xxhash64("_metadata.file_path", "_metadata.row_index"))


def _by_row(rows: DataFrame) -> DataFrame:
    """The texts with the row's key as id, as ids may be missing or repeated."""
    return rows.select(F.col("_row").alias("doc_id"), "text")


def _with_length(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars``, if it is one of them, counted anew."""
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.length("text").cast(kind))
    return changed.select(docs.columns)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, each written before the next begins."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
