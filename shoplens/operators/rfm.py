"""Recency, frequency and monetary metrics per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.timestamps import MICROS_PER_DAY, wall_clock_micros
from shoplens.operators.cleaning import is_returned_line, is_valid_line, line_amount, normalize_types
from shoplens.session import ensure_checkpoint_dir


def invoice_totals(clean: DataFrame) -> DataFrame:
    """One row per customer and invoice: latest line time and spend.

    Reducing lines to invoices first makes the per-customer step cheap even for
    a wholesale customer holding a large share of all lines: both steps use
    partial (map-side) aggregation, and the second shuffles at most one row per
    invoice and partition.
    """
    return clean.groupBy("customer_id", "invoice_no").agg(
        F.max("invoice_date").alias("last_date"),
        F.sum(line_amount()).alias("amount"),
    )


def customer_orders(clean: DataFrame) -> DataFrame:
    """Per customer: latest purchase time, distinct invoices and total spend.

    Null dates are ignored by the latest time, which is null only when every
    line of the customer has no date.  Spend is exact, in cents.
    """
    return orders_of_invoices(invoice_totals(clean))


def orders_of_invoices(totals: DataFrame) -> DataFrame:
    """The summary of :func:`customer_orders` from one row per customer and invoice."""
    return totals.groupBy("customer_id").agg(
        F.max("last_date").alias("last_purchase_date"),
        F.count(F.lit(1)).cast("bigint").alias("frequency"),
        F.sum("amount").cast("decimal(18,2)").alias("monetary"),
    )


def reference_date(clean: DataFrame) -> DataFrame:
    """The latest purchase time among the clean lines (one row, ``max_date``).

    Recency is measured against this date, not today, so an old extract gives
    the same answer whenever it is analysed.
    """
    return clean.agg(F.max("invoice_date").alias("max_date"))


def rfm_from_orders(orders: DataFrame) -> DataFrame:
    """Customer metrics from the per-customer order summary.

    The reference date is the latest purchase over all customers, taken from
    the summary itself rather than by a second scan of the lines, as an
    uncorrelated scalar subquery: it runs once and its value is inlined.
    """
    bought = wall_clock_micros(F.col("last_purchase_date"))
    latest = orders.agg(F.max(bought)).scalar()
    recency = F.floor((latest - bought) / F.lit(MICROS_PER_DAY))
    return orders.select(
        "customer_id",
        recency.cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def rfm_table(clean: DataFrame) -> DataFrame:
    """One recency, frequency and monetary row per customer of the clean lines.

    Recency counts whole 24-hour periods from the customer's last purchase to
    the reference date, rounded down: 2020-01-01 18:00 to 2020-03-02 09:00 is
    60 days.  The latest buyer has 0.
    """
    spark = clean.sparkSession
    ensure_checkpoint_dir(spark)
    # The order summary is read twice (for the reference date and for the
    # rows); a reliable checkpoint computes it once from the lines, keeps a
    # copy on shared storage that survives a lost executor, and cuts the
    # lineage back to the raw lines.
    orders = customer_orders(clean).checkpoint(eager=True)
    return rfm_from_orders(orders)


def net_customer_spend(raw: DataFrame) -> DataFrame:
    """Each customer's spend on purchases, the value they returned, and the difference.

    Purchases are the clean lines; returns are cleaned by the same rules, so a
    redelivered return counts once too.  Both come from one scan and one
    de-duplication.  A return counts even if its purchase is not in the data, so
    the net spend can be negative.
    """
    lines = normalize_types(raw.where(is_valid_line() | is_returned_line())).distinct()
    spent = F.sum(F.greatest(line_amount(), F.lit(0))).cast("decimal(18,2)")
    returned = F.sum(F.greatest(-line_amount(), F.lit(0))).cast("decimal(18,2)")
    both = lines.groupBy("customer_id").agg(spent.alias("gross_spend"), returned.alias("returned_value"))
    return both.withColumn("net_spend", (F.col("gross_spend") - F.col("returned_value")).cast("decimal(18,2)"))


def latest_customer_country(clean: DataFrame) -> DataFrame:
    """Each customer's country: the country of their latest clean line.

    A line without a date counts as later than every dated line; among equally
    late lines the least country text wins, a null country last.  Lines are
    first reduced to the latest time per customer and country, a hash
    aggregate over a number; only those few rows are compared by text.
    """
    # Smaller is later; an undated line sorts before every dated one.
    lateness = F.when(F.col("invoice_date").isNull(), F.lit(-(2**62))).otherwise(
        -wall_clock_micros(F.col("invoice_date"))
    )
    countries = clean.groupBy("customer_id", "country").agg(F.min(lateness).alias("_lateness"))
    key = F.struct("_lateness", F.col("country").isNull().alias("_missing"), "country")
    return countries.groupBy("customer_id").agg(F.min(key).alias("_pick")).select(
        "customer_id", F.col("_pick.country").alias("country")
    )


# DuckDB statements over a view ``clean`` of the clean lines.
CUSTOMER_ORDERS_SQL = """
SELECT customer_id,
       max(invoice_date) AS last_purchase_date,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency,
       CAST(sum(quantity * unit_price) AS DECIMAL(18,2)) AS monetary
FROM clean
GROUP BY customer_id
"""

REFERENCE_DATE_SQL = "SELECT max(invoice_date) AS max_date FROM clean"

RFM_TABLE_SQL = f"""
WITH o AS ({CUSTOMER_ORDERS_SQL}), r AS ({REFERENCE_DATE_SQL})
SELECT customer_id,
       CAST(date_sub('day', last_purchase_date, r.max_date) AS INTEGER) AS recency_days,
       frequency,
       monetary
FROM o CROSS JOIN r
"""

# Over a view ``invoice_lines``.
NET_CUSTOMER_SPEND_SQL = """
WITH lines AS (
    SELECT DISTINCT CAST(round(CAST(trim(customer_id) AS DECIMAL(38,18)), 0) AS BIGINT) AS customer_id,
           invoice_no, stock_code, quantity, invoice_date, CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2)) AS unit_price, country
    FROM invoice_lines
    WHERE trim(customer_id) <> '' AND stock_code IS NOT NULL AND invoice_no IS NOT NULL AND unit_price > 0
      AND (quantity < 0 OR quantity > 0 AND NOT starts_with(invoice_no, 'C'))
), s AS (
    SELECT customer_id, coalesce(sum(quantity * unit_price) FILTER (WHERE quantity > 0), 0) AS gross,
           coalesce(-sum(quantity * unit_price) FILTER (WHERE quantity < 0), 0) AS returned
    FROM lines GROUP BY customer_id
)
SELECT customer_id, CAST(gross AS DECIMAL(18,2)) AS gross_spend, CAST(returned AS DECIMAL(18,2)) AS returned_value,
       CAST(gross - returned AS DECIMAL(18,2)) AS net_spend
FROM s
"""

LATEST_CUSTOMER_COUNTRY_SQL = """
SELECT customer_id, country
FROM (
    SELECT customer_id, country,
           row_number() OVER (PARTITION BY customer_id
                              ORDER BY invoice_date DESC NULLS FIRST, country ASC NULLS LAST) AS rn
    FROM clean
)
WHERE rn = 1
"""
