"""Loading the invoice CSV into the raw lines table exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.cleaning import drop_anonymous
from shoplens.schemas import RAW_COLUMNS, RAW_LINE_SCHEMA
from shoplens.sources.csv_files import read_transactions_csv
from shoplens.sources.tables import append_table, create_table, path_exists, store_new_table, table_has_rows


def create_raw_table(spark: SparkSession, path: str) -> bool:
    """Declare the empty, typed eight-column raw lines table unless it exists."""
    return create_table(spark, path, RAW_LINE_SCHEMA)


def load_raw_lines(spark: SparkSession, csv_path: str, raw_table: str) -> tuple[DataFrame, bool]:
    """Append the CSV's lines with a customer id to the raw table, once.

    When the raw table already holds rows nothing changes, so running twice
    gives the same rows as running once.  A failing existence check raises
    instead of loading.  Returns the raw table's rows and whether it loaded.
    """
    if table_has_rows(spark, raw_table):
        return spark.read.parquet(raw_table).select(*RAW_COLUMNS), False
    lines = drop_anonymous(read_transactions_csv(spark, csv_path))
    if path_exists(spark, raw_table):
        append_table(lines, raw_table)
    else:
        store_new_table(lines, raw_table)
    return spark.read.parquet(raw_table).select(*RAW_COLUMNS), True
