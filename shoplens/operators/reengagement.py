"""Alerts for customers who stay away longer than the churn trigger.

Purchases of a customer that lie closer together than the trigger never raise
an alert between them.  So time is cut into periods as long as the trigger, and
only the first and last purchase of each customer and period matter.  These few
rows merge in any order, so a stream stores no more than them, and a wholesale
customer needs no more of them than anyone else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.timestamps import MICROS_PER_DAY, wall_clock_micros
from shoplens.operators.reports import RECENCY_PERCENTILES_SQL, recency_percentiles


def churn_trigger_days(scored: DataFrame) -> int | None:
    """Median recency of the At Risk customers in whole days; None without such customers."""
    row = recency_percentiles(scored).where("segment_label = 'At Risk'").first()
    return row["median_days"] if row else None


def purchase_periods(lines: DataFrame, days: int) -> DataFrame:
    """First and last purchase of each customer in every period of ``days`` days.

    Lines may repeat and come in any order; those without a date do not count.
    """
    bought = wall_clock_micros(F.col("invoice_date"))
    period = bought - F.pmod(bought, F.lit(max(days * MICROS_PER_DAY, 1)))
    return (
        lines.where(F.col("invoice_date").isNotNull())
        .groupBy("customer_id", period.alias("period"))
        .agg(F.min("invoice_date").alias("first_date"), F.max("invoice_date").alias("last_date"))
    )


def merge_periods(periods: DataFrame) -> DataFrame:
    """One row per customer and period from the outputs of :func:`purchase_periods` over parts of the lines."""
    return periods.groupBy("customer_id", "period").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")
    )


def _later(date: Column, days: int) -> Column:
    return date + F.make_dt_interval(F.lit(days))


def silence_alerts(periods: DataFrame, days: int) -> DataFrame:
    """One row for each purchase that no other followed within ``days`` times 24 hours.

    ``periods`` is the output of :func:`purchase_periods` for the same ``days``.
    An alert is due once any customer has bought at or after ``alert_at``; until
    then the customer may still return in time.
    """
    latest = periods.agg(F.max("last_date")).scalar()
    ordered = Window.partitionBy("customer_id").orderBy("period")
    alerts = periods.select(
        "customer_id",
        F.col("last_date").alias("last_purchase_date"),
        _later(F.col("last_date"), days).alias("alert_at"),
        F.lead("first_date").over(ordered).alias("next_purchase_date"),
    )
    quiet = F.col("next_purchase_date").isNull() | (F.col("next_purchase_date") > F.col("alert_at"))
    return alerts.where(quiet & (F.col("alert_at") <= latest))


# Alerts over the views ``clean`` and ``scored_customers``.
REENGAGEMENT_ALERTS_SQL = f"""
WITH p AS (
    SELECT customer_id, invoice_date, invoice_date + to_days(median_days) AS alert_at,
           lead(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS next_purchase_date
    FROM (SELECT DISTINCT customer_id, invoice_date FROM clean WHERE invoice_date IS NOT NULL)
    CROSS JOIN (SELECT median_days FROM ({RECENCY_PERCENTILES_SQL}) WHERE segment_label = 'At Risk')
)
SELECT customer_id, invoice_date AS last_purchase_date, alert_at, next_purchase_date
FROM p
WHERE (next_purchase_date IS NULL OR next_purchase_date > alert_at)
  AND alert_at <= (SELECT max(invoice_date) FROM clean)
"""
