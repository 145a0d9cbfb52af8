"""Reading the shop's tables from a data folder and writing result tables.

A data folder holds one Parquet table per name (``invoice_lines.parquet``,
``scored_customers.parquet``, ``lookup_requests.parquet``, ``products.parquet``).  Result tables are
Parquet folders replaced whole on every run, like the derived tables of the
original database.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.schemas import INVOICE_LINE_SCHEMA, LOOKUP_REQUEST_SCHEMA, PRODUCT_SCHEMA, SCORED_EXPORT_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice lines with the arrival hour (nine columns)."""
    return _read(spark, table_path(data_dir, "invoice_lines"), INVOICE_LINE_SCHEMA)


def read_scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored customers as an earlier segmentation run exported them."""
    return _read(spark, table_path(data_dir, "scored_customers"), SCORED_EXPORT_SCHEMA)


def read_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids typed into the dashboard."""
    return _read(spark, table_path(data_dir, "lookup_requests"), LOOKUP_REQUEST_SCHEMA)


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product list with one category, or none, for each stock code."""
    return _read(spark, table_path(data_dir, "products"), PRODUCT_SCHEMA)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan a whole result table."""
    return spark.read.parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored rows.

    The write is one Spark job; its output becomes visible only when the job
    commits, so a failed run leaves no half-written table behind a success
    marker.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path``, creating it when absent."""
    df.write.mode("append").parquet(path)


def table_has_rows(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one row, with or without a success marker.

    A missing folder and a folder without data files are empty.  Any other
    failure of the check (a corrupt table, a permission problem) propagates, so
    a caller never loads twice because the check failed.
    """
    if not path_exists(spark, path):
        return False
    try:
        return not spark.read.parquet(path).isEmpty()
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return False
        raise


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def store_new_table(df: DataFrame, path: str) -> None:
    """Write a table that appears at ``path`` complete or not at all.

    The rows go to a folder beside it, which is renamed when the write is done;
    an interrupted run leaves ``path`` absent.
    """
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}-loading-{uuid.uuid4().hex[:12]}"
    df.write.parquet(staging)
    source, target = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (staging, path))
    if not source.getFileSystem(spark._jsc.hadoopConfiguration()).rename(source, target):
        raise OSError(f"{staging} could not be renamed to {path}")


def table_preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of a table, unchanged, for a quick look."""
    return df.limit(n)


def create_table(spark: SparkSession, path: str, schema) -> bool:
    """Declare an empty table with ``schema`` at ``path`` unless one exists.

    Returns True when the table was created.
    """
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path):
        return False
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return True


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Scan a whole database table over JDBC.

    With ``partition_column`` and its bounds the scan is split into
    ``num_partitions`` range queries that run in parallel; without them a
    single task reads the table.
    """
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def write_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: dict[str, str] | None = None,
    batch_size: int = 5000,
) -> None:
    """Append to (``mode="append"``) or replace (``"overwrite"``) a database
    table over JDBC, inserting ``batch_size`` rows per round trip from every
    task."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)
