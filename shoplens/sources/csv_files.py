"""CSV sources and sinks: the shop's invoice export and the scored-customer export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.timestamps import us_date_time
from shoplens.schemas import RAW_COLUMNS, RAW_LINE_SCHEMA, SCORED_EXPORT_SCHEMA

# Field texts the shop's tools write for a missing value.
NULL_TOKENS = ("NA", "N/A", "NULL", "nan")

# Invoice dates are read as ISO text ('2023-01-06 09:05:00') or in the US
# spreadsheet form ('1/6/2023 9:05'), both without a zone.


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def _header_width(spark: SparkSession, path: str, encoding: str) -> int:
    """Number of fields in the header line (only the first line is read)."""
    first = spark.read.options(encoding=encoding, escape='"', quote='"').csv(path)
    return len(first.columns)


def _as_null(text):
    cleaned = F.when(text == "", F.lit(None)).otherwise(text)
    return F.when(cleaned.isin(*NULL_TOKENS), F.lit(None)).otherwise(cleaned)


def _parse_date(text):
    parsed = F.coalesce(text.try_cast("timestamp_ntz"), us_date_time(text))
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unreadable invoice date: "), text)),
    ).otherwise(parsed)


def read_transactions_csv(
    spark: SparkSession, path: str, encoding: str = "ISO-8859-1", multi_line: bool | None = None
) -> DataFrame:
    """Raw invoice lines from the shop's CSV export.

    Columns are named by position and the header's names are ignored.  Every
    field is read as text, missing-value tokens become null, then quantity,
    date and price are cast; unit_price keeps the value written.  A missing
    file, a header without eight fields and a malformed line all fail the job.
    Quoted fields may hold line breaks.  Spark can't split such a file across
    tasks, so the file is searched for them first; ``multi_line`` answers the
    question beforehand.
    """
    if not _path_exists(spark, path):
        raise FileNotFoundError(f"invoice file not found: {path}")
    width = _header_width(spark, path, encoding)
    if width != len(RAW_COLUMNS):
        raise ValueError(f"{path}: the header has {width} fields, expected {len(RAW_COLUMNS)}")
    if multi_line is None:
        quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
        multi_line = not spark.read.text(path).where(quotes % 2 == 1).isEmpty()
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])
    text = (
        spark.read.schema(text_schema)
        .options(
            header=True,
            encoding=encoding,
            escape='"',
            quote='"',
            mode="FAILFAST",
            multiLine=multi_line,
            enforceSchema=True,
            # Otherwise a line with too many or too few fields passes when not all are read.
            columnPruning=False,
        )
        .csv(path)
    )
    cols = {c: _as_null(F.col(c)) for c in RAW_COLUMNS}
    typed = {
        "quantity": cols["quantity"].cast("int"),
        "invoice_date": _parse_date(cols["invoice_date"]),
        "unit_price": cols["unit_price"].cast("double"),
    }
    return text.select(
        *[typed.get(f.name, cols[f.name]).cast(f.dataType).alias(f.name) for f in RAW_LINE_SCHEMA.fields]
    )


def export_scored_csv(scored: DataFrame, path: str, single_file: bool = False) -> None:
    """Write scored customers as CSV with a header line and no row index.

    The target folder is replaced, and missing parent folders are created.
    Money is written from the exact two-decimal value.  Spark writes a folder
    of part files; ``single_file`` funnels the rows through one task and is
    only for small exports.
    """
    out = scored.select(
        *[
            (F.col(f.name).cast("decimal(18,2)") if f.name == "monetary" else F.col(f.name)).alias(
                f.name
            )
            for f in SCORED_EXPORT_SCHEMA.fields
        ]
    )
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(
        header=True,
        encoding="UTF-8",
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(path)


def read_scored_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the scored-customer export back with its nine typed columns,
    matching columns by header name (their order in the file does not
    matter).  A missing export is an error that names the path."""
    if not _path_exists(spark, path):
        raise FileNotFoundError(
            f"scored customer export not found at {path}; run the segmentation first"
        )
    text = spark.read.options(header=True, mode="FAILFAST", escape='"').csv(path)
    missing = [f.name for f in SCORED_EXPORT_SCHEMA.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"{path}: the export lacks the columns {', '.join(missing)}")
    return text.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCORED_EXPORT_SCHEMA.fields]
    )
