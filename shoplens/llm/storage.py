"""Intermediate results on storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.session import scratch_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the checkpoint folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that
    did it.
    """
    folder = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
