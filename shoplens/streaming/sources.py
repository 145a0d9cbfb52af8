"""Streaming sources: folders where the shop's export drops new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.schemas import INVOICE_LINE_SCHEMA, LOOKUP_REQUEST_SCHEMA

# Files of one micro-batch, so that a backlog is worked off in bounded steps.
FILES_PER_BATCH = 500


def _parquet_stream(spark: SparkSession, folder: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def invoice_line_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Invoice lines (nine columns) from Parquet files arriving in ``folder``.

    Files are taken in arrival order; ``max_files_per_trigger`` bounds a
    micro-batch.
    """
    return _parquet_stream(spark, folder, INVOICE_LINE_SCHEMA, max_files_per_trigger)


def lookup_request_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Typed customer lookups from Parquet files arriving in ``folder``."""
    return _parquet_stream(spark, folder, LOOKUP_REQUEST_SCHEMA, max_files_per_trigger)
