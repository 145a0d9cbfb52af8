"""Cleaning raw invoice lines into distinct valid purchase lines.

Order matters: the rules see the raw values (a price of 0.001 passes the
"price above zero" rule), then the values are cast (that price becomes 0.00),
and only then are duplicates removed over the cast columns, so lines that
differ only in description, in the case of it, or in arrival time collapse.
Returns and cancellations are dropped, not netted against purchases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.ids import customer_number, is_blank
from shoplens.functions.numeric import ratio_half_up
from shoplens.schemas import CLEAN_COLUMNS


def drop_anonymous(raw: DataFrame) -> DataFrame:
    """Drop lines without a customer id, as the loader does."""
    return raw.where(F.col("customer_id").isNotNull())


def failed_rules(raw: DataFrame) -> dict[str, Column]:
    """One boolean column per cleaning rule, true when a raw line breaks it."""
    return {
        "missing_customer": is_blank(F.col("customer_id")),
        "missing_stock_code": F.col("stock_code").isNull(),
        "missing_invoice": F.col("invoice_no").isNull(),
        "bad_quantity": F.coalesce(~(F.col("quantity") > 0), F.lit(True)),
        "bad_price": F.coalesce(~(F.col("unit_price") > 0), F.lit(True)),
        # Only upper-case C marks a cancellation; a lower-case c line stays.
        "cancelled": F.coalesce(F.col("invoice_no").startswith("C"), F.lit(False)),
    }


def is_valid_line(raw: DataFrame | None = None) -> Column:
    """True for a raw line that passes every cleaning rule."""
    rules = failed_rules(raw)
    failed = F.lit(False)
    for rule in rules.values():
        failed = failed | rule
    return ~failed


def filter_valid_lines(raw: DataFrame) -> DataFrame:
    """Keep purchase lines: a customer, stock code and invoice, quantity and
    price above zero, and an invoice that is not an upper-case C cancellation."""
    return raw.where(is_valid_line(raw))


def normalize_types(raw: DataFrame) -> DataFrame:
    """Project the seven clean columns with firm types.

    The customer number is read from text such as ``' 20386.0 '``; a text that
    is not a number fails the job.  The price is rounded to cents half away
    from zero from its shortest decimal form.  Description and arrival time are
    dropped; texts keep their case and spaces.
    """
    return raw.select(
        customer_number(F.col("customer_id")).alias("customer_id"),
        F.col("invoice_no"),
        F.col("stock_code"),
        F.col("quantity").cast("int").alias("quantity"),
        F.col("invoice_date").cast("timestamp_ntz").alias("invoice_date"),
        F.col("unit_price").cast("decimal(10,2)").alias("unit_price"),
        F.col("country"),
    )


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Distinct valid purchase lines with firm types (the clean lines).

    Duplicates are removed map-side first and then across the cluster, hashed
    on all seven columns, so even a group of copies or a customer holding a
    large share of the lines spreads over every shuffle partition.  Later
    per-customer and per-invoice steps aggregate map-side before they shuffle.
    """
    return normalize_types(filter_valid_lines(raw)).distinct().select(*CLEAN_COLUMNS)


def is_returned_line(raw: DataFrame | None = None) -> Column:
    """True for a raw line of returned goods: its quantity is below zero, and it
    passes the other rules, whether or not its invoice is a cancellation."""
    failed = F.col("quantity") >= 0
    for name, rule in failed_rules(raw).items():
        if name not in ("bad_quantity", "cancelled"):
            failed = failed | rule
    return F.coalesce(~failed, F.lit(False))


def line_amount(clean: DataFrame | None = None) -> Column:
    """Exact spend of a clean line: quantity times unit price, in decimals."""
    return F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """How many raw lines fail each rule, how many duplicates were removed and
    how many clean lines remain, also as shares of the raw lines.

    A line failing several rules counts under each rule but once under
    ``failed_any``; ``failed_any + duplicate_surplus + clean_lines`` equals
    ``raw_lines``.  The rule counts come from one pass over the raw lines; the
    clean count needs the de-duplicating shuffle.
    """
    rules = failed_rules(raw)
    any_failed = F.lit(False)
    for rule in rules.values():
        any_failed = any_failed | rule
    counts = raw.agg(
        F.count(F.lit(1)).alias("raw_lines"),
        *[F.count_if(rule).alias(name) for name, rule in rules.items()],
        F.count_if(any_failed).alias("failed_any"),
    )
    clean_count = clean_transactions(raw).agg(F.count(F.lit(1))).scalar()
    both = counts.withColumn("clean_lines", clean_count).withColumn(
        "duplicate_surplus",
        F.col("raw_lines") - F.col("failed_any") - F.col("clean_lines"),
    )
    checks = ["raw_lines", *rules.keys(), "failed_any", "duplicate_surplus", "clean_lines"]
    stacked = both.select(
        F.col("raw_lines").alias("_raw"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("check"), F.col(name).cast("bigint").alias("lines"))
                    for name in checks
                ]
            )
        ).alias("c"),
    )
    pct = F.when(F.col("_raw") == 0, F.lit(0).cast("decimal(4,1)")).otherwise(
        ratio_half_up(F.col("c.lines"), F.col("_raw"), 1, precision=4, factor=100)
    )
    return stacked.select(
        F.col("c.check").alias("check"),
        F.col("c.lines").alias("lines"),
        pct.alias("pct_of_raw"),
    )


# DuckDB statement of the clean lines over a view ``invoice_lines``; the tests
# compare clean_transactions with it.  Prices go through their shortest text
# form before the cast, as Spark's double-to-decimal cast does.
CLEAN_LINES_SQL = """
SELECT DISTINCT
    CAST(round(CAST(trim(customer_id) AS DECIMAL(38,18)), 0) AS BIGINT) AS customer_id,
    invoice_no,
    stock_code,
    CAST(quantity AS INTEGER) AS quantity,
    invoice_date,
    CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2)) AS unit_price,
    country
FROM invoice_lines
WHERE customer_id IS NOT NULL AND trim(customer_id) <> ''
  AND stock_code IS NOT NULL AND invoice_no IS NOT NULL
  AND quantity > 0 AND unit_price > 0
  AND NOT starts_with(invoice_no, 'C')
"""

# Counts of raw lines failing each rule, over a view ``invoice_lines``.
CLEANING_AUDIT_SQL = f"""
WITH flags AS (
    SELECT customer_id IS NULL OR trim(customer_id) = '' AS missing_customer,
           stock_code IS NULL AS missing_stock_code,
           invoice_no IS NULL AS missing_invoice,
           coalesce(NOT quantity > 0, true) AS bad_quantity,
           coalesce(NOT unit_price > 0, true) AS bad_price,
           coalesce(starts_with(invoice_no, 'C'), false) AS cancelled
    FROM invoice_lines
), c AS (
    SELECT count(*) AS raw_lines,
           count(*) FILTER (WHERE missing_customer) AS missing_customer,
           count(*) FILTER (WHERE missing_stock_code) AS missing_stock_code,
           count(*) FILTER (WHERE missing_invoice) AS missing_invoice,
           count(*) FILTER (WHERE bad_quantity) AS bad_quantity,
           count(*) FILTER (WHERE bad_price) AS bad_price,
           count(*) FILTER (WHERE cancelled) AS cancelled,
           count(*) FILTER (WHERE missing_customer OR missing_stock_code OR missing_invoice
                            OR bad_quantity OR bad_price OR cancelled) AS failed_any,
           (SELECT count(*) FROM ({CLEAN_LINES_SQL})) AS clean_lines
    FROM flags
), u AS (
    SELECT raw_lines AS r, unnest([
        {{'check': 'raw_lines', 'lines': raw_lines}},
        {{'check': 'missing_customer', 'lines': missing_customer}},
        {{'check': 'missing_stock_code', 'lines': missing_stock_code}},
        {{'check': 'missing_invoice', 'lines': missing_invoice}},
        {{'check': 'bad_quantity', 'lines': bad_quantity}},
        {{'check': 'bad_price', 'lines': bad_price}},
        {{'check': 'cancelled', 'lines': cancelled}},
        {{'check': 'failed_any', 'lines': failed_any}},
        {{'check': 'duplicate_surplus', 'lines': raw_lines - failed_any - clean_lines}},
        {{'check': 'clean_lines', 'lines': clean_lines}}
    ]) AS x
    FROM c
)
SELECT x['check'] AS "check", CAST(x['lines'] AS BIGINT) AS lines,
       CAST(CASE WHEN r = 0 THEN 0
                 ELSE (2 * 1000 * CAST(x['lines'] AS HUGEINT) + r) // (2 * r) / 10 END AS DECIMAL(4,1))
           AS pct_of_raw
FROM u
"""
