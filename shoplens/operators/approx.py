"""Approximate reports for very many customers.

They trade exactness of a count or a quantile for bounded state: HyperLogLog++
sketches for distinct counts and Greenwald-Khanna summaries for quantiles.
Both merge map-side, so no task ever holds a group's raw values.  Revenue
stays exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numeric import cents, money, ratio_half_up
from shoplens.operators.cleaning import line_amount

# Relative standard deviation of the distinct-count sketches: 1% keeps the
# estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01

# Quantile summary accuracy: rank error at most 1/ACCURACY of the group.
QUANTILE_ACCURACY = 10_000


def approx_recency_percentiles(scored: DataFrame) -> DataFrame:
    """Recency quartiles per label, each an actual recency of the label with
    rank error far below 1% of the label's customers.  No interpolation."""
    q = F.percentile_approx(F.col("recency_days"), [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    per_label = scored.groupBy("segment_label").agg(q.alias("_q"))
    return per_label.select(
        "segment_label",
        F.col("_q")[0].cast("int").alias("p25_days"),
        F.col("_q")[1].cast("int").alias("median_days"),
        F.col("_q")[2].cast("int").alias("p75_days"),
    )


def approx_monthly_active_customers(clean: DataFrame) -> DataFrame:
    """Monthly distinct customers and invoices as sketch estimates, exact revenue."""
    out = clean.groupBy(F.trunc(F.col("invoice_date"), "month").alias("month")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("active_customers"),
        F.approx_count_distinct("invoice_no", DISTINCT_RSD).cast("double").alias("orders"),
        F.sum(line_amount()).cast("decimal(20,2)").alias("revenue"),
    )
    return out.orderBy(F.col("month").asc_nulls_last())


def approx_country_customers(clean: DataFrame) -> DataFrame:
    """Estimated distinct customers and exact revenue for every country."""
    out = clean.groupBy("country").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("customers"),
        F.sum(cents(line_amount())).alias("_cents"),
    )
    return out.select(
        "country",
        "customers",
        ratio_half_up(F.col("_cents"), F.lit(100), 0, 20).alias("revenue"),
    ).orderBy(F.col("revenue").desc(), F.col("country").asc_nulls_last())


def approx_revenue_deciles(scored: DataFrame) -> DataFrame:
    """Approximate spend thresholds of each customer tenth, without a global sort.

    The threshold of tenth d is the spend at ascending quantile 1 - d/10, read
    from one quantile summary.  The count and revenue share at or above each
    threshold are then exact, from one more pass with nine conditional sums.
    """
    spend = scored.select(money(F.col("monetary")).alias("monetary"))
    probs = [round(1 - d / 10, 1) for d in range(1, 10)]
    cuts = spend.agg(
        F.percentile_approx(F.col("monetary").cast("double"), probs, QUANTILE_ACCURACY)
    ).scalar()
    sums = []
    for d in range(1, 10):
        at_or_above = F.col("monetary").cast("double") >= cuts[d - 1]
        sums += [
            F.count_if(at_or_above).alias(f"c{d}"),
            F.sum(F.when(at_or_above, cents(F.col("monetary")))).alias(f"s{d}"),
        ]
    totals = spend.agg(*sums, F.sum(cents(F.col("monetary"))).alias("_all")).withColumn("_t", cuts)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(d).alias("decile"),
                    F.col("_t")[d - 1].alias("spend_threshold"),
                    F.col(f"c{d}").alias("n"),
                    F.coalesce(F.col(f"s{d}"), F.lit(0)).alias("s"),
                )
                for d in range(1, 10)
            ]
        )
    )
    out = totals.select(rows.alias("r"), "_all")
    return out.select(
        F.col("r.decile").cast("int").alias("decile"),
        F.col("r.spend_threshold").cast("double").alias("spend_threshold"),
        F.col("r.n").cast("bigint").alias("customers_at_or_above"),
        (F.col("r.s").cast("double") * F.lit(100.0) / F.col("_all").cast("double")).alias(
            "pct_of_revenue_at_or_above"
        ),
    ).orderBy("decile")
