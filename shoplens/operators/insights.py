"""Segment insight reports: per-label summaries, rankings and monthly trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import duck_sql as _sql
from shoplens.functions.joins import salted_key_join
from shoplens.functions.numeric import cents, money, ratio_half_up
from shoplens.functions.ranking import with_positions
from shoplens.functions.timestamps import MICROS_PER_DAY, wall_clock_micros
from shoplens.operators.cleaning import line_amount
from shoplens.operators.rfm import latest_customer_country


def _all() -> Window:
    """The whole result as one window; used only on grouped, bounded rows."""
    return Window.partitionBy()


def _spend(df: DataFrame) -> DataFrame:
    return df.withColumn("monetary", money(F.col("monetary")))


def _label_sums(scored: DataFrame, *labels: str) -> DataFrame:
    base = _spend(scored)
    if labels:
        base = base.where(F.col("segment_label").isin(*labels))
    return base.groupBy("segment_label").agg(
        F.count(F.lit(1)).cast("bigint").alias("_count"),
        F.sum(F.col("recency_days").cast("long")).alias("_rec"),
        F.sum(F.col("frequency")).alias("_freq"),
        F.sum(cents(F.col("monetary"))).alias("_cents"),
    )


def segment_summary(scored: DataFrame) -> DataFrame:
    """Customer count, mean recency, frequency and spend, and revenue per label."""
    sums = _label_sums(scored)
    return sums.select(
        "segment_label",
        F.col("_count").alias("customer_count"),
        ratio_half_up(F.col("_rec"), F.col("_count"), 1, 10).alias("avg_recency_days"),
        ratio_half_up(F.col("_freq"), F.col("_count"), 1, 10).alias("avg_frequency"),
        ratio_half_up(F.col("_cents"), F.col("_count") * 100, 2, 20).alias("avg_monetary"),
        ratio_half_up(F.col("_cents"), F.lit(100), 2, 20).alias("total_revenue"),
    ).orderBy(F.col("total_revenue").desc(), F.col("segment_label").asc_nulls_last())


def segment_contribution(scored: DataFrame) -> DataFrame:
    """Each label's share of all revenue and of all customers, in percent to
    two decimals.  One scan; the totals are windows over the label rows."""
    sums = _label_sums(scored)
    return sums.select(
        "segment_label",
        F.col("_count").alias("customer_count"),
        ratio_half_up(F.col("_cents"), F.lit(100), 2, 20).alias("segment_revenue"),
        ratio_half_up(F.col("_cents"), F.sum("_cents").over(_all()), 2, 5, 100).alias(
            "pct_of_total_revenue"
        ),
        ratio_half_up(F.col("_count"), F.sum("_count").over(_all()), 2, 5, 100).alias(
            "pct_of_customers"
        ),
    ).orderBy(F.col("segment_revenue").desc(), F.col("segment_label").asc_nulls_last())


def top_customers_per_segment(scored: DataFrame, n: int = 10) -> DataFrame:
    """Customers ranked ``n`` or better by spend within their label.

    Ties share a rank, so a label can return more than ``n`` rows.  Spark
    applies the rank limit inside each task before the shuffle
    (``WindowGroupLimit``), so even a label holding most customers moves only
    its leading rows.
    """
    by_label = Window.partitionBy("segment_label").orderBy(F.col("monetary").desc())
    ranked = scored.withColumn("rank_in_segment", F.rank().over(by_label))
    return ranked.where(F.col("rank_in_segment") <= n).select(
        "customer_id",
        "segment_label",
        F.col("monetary").cast("double").alias("monetary"),
        "frequency",
        "recency_days",
        F.col("rank_in_segment").cast("int").alias("rank_in_segment"),
    ).orderBy("segment_label", "rank_in_segment", "customer_id")


def rf_score_matrix(scored: DataFrame) -> DataFrame:
    """Customers and mean spend per (R_score, F_score) cell; empty cells give no row."""
    cells = _spend(scored).groupBy("R_score", "F_score").agg(
        F.count(F.lit(1)).cast("bigint").alias("customer_count"),
        F.sum(cents(F.col("monetary"))).alias("_cents"),
    )
    return cells.select(
        F.col("R_score").cast("int").alias("R_score"),
        F.col("F_score").cast("int").alias("F_score"),
        "customer_count",
        ratio_half_up(F.col("_cents"), F.col("customer_count") * 100, 2, 20).alias("avg_monetary"),
    ).orderBy(F.col("R_score").desc(), F.col("F_score").desc())


def country_segments(scored: DataFrame, clean: DataFrame) -> DataFrame:
    """Customers and revenue per country and label, each customer placed in the
    country of their latest clean line with their whole spend.

    Both join sides hold one row per customer, so the equi-join is balanced;
    customers without clean lines drop out.
    """
    placed = latest_customer_country(clean).join(
        _spend(scored).select("customer_id", "segment_label", "monetary"), "customer_id"
    )
    out = placed.groupBy("country", "segment_label").agg(
        F.count(F.lit(1)).cast("bigint").alias("customer_count"),
        F.sum("monetary").cast("decimal(20,2)").alias("segment_revenue"),
    )
    return out.orderBy(
        F.col("country").asc_nulls_last(), F.col("segment_revenue").desc(), "segment_label"
    )


def high_value_at_risk(scored: DataFrame, label: str = "At Risk", n: int = 50) -> DataFrame:
    """Up to ``n`` customers with the label whose spend is strictly above the
    mean spend of all customers, highest first.

    "Above the mean" is tested exactly as spend x count > total spend, in
    cents; the total and the count are scalar subqueries computed once.
    """
    spend = _spend(scored)
    total = spend.agg(F.sum(cents(F.col("monetary")))).scalar()
    count = spend.agg(F.count(F.lit(1))).scalar()
    above = spend.where(
        (F.col("segment_label") == F.lit(label)) & (cents(F.col("monetary")) * count > total)
    )
    return (
        above.orderBy(F.col("monetary").desc(), F.col("customer_id").asc())
        .limit(n)
        .select(
            "customer_id",
            "recency_days",
            "frequency",
            F.col("monetary").cast("double").alias("monetary"),
            "segment_label",
        )
    )


def compare_segments(
    scored: DataFrame, labels: tuple[str, ...] = ("Champions", "Lost / Churned")
) -> DataFrame:
    """Count and mean metrics of the listed labels, side by side."""
    sums = _label_sums(scored, *labels)
    return sums.select(
        "segment_label",
        F.col("_count").alias("customers"),
        ratio_half_up(F.col("_rec"), F.col("_count"), 1, 10).alias("avg_recency"),
        ratio_half_up(F.col("_freq"), F.col("_count"), 1, 10).alias("avg_frequency"),
        ratio_half_up(F.col("_cents"), F.col("_count") * 100, 2, 20).alias("avg_monetary"),
    )


def _month(ts: str = "invoice_date"):
    return F.trunc(F.col(ts), "month")


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Distinct customers, distinct invoices and revenue per calendar month.

    Lines are first reduced to (month, invoice, customer) with map-side sums;
    the two distinct counts then run over that much smaller table.  Undated
    lines form one row with a null month.
    """
    return revenue_of_months(month_invoices(clean))


def month_invoices(clean: DataFrame) -> DataFrame:
    """Spend per month, invoice and customer."""
    return clean.groupBy(_month().alias("month"), "invoice_no", "customer_id").agg(F.sum(line_amount()).alias("_amount"))


def revenue_of_months(per_invoice: DataFrame) -> DataFrame:
    """Monthly figures from rows of :func:`month_invoices`, whose spend may be split over several rows."""
    out = per_invoice.groupBy("month").agg(
        F.count_distinct("customer_id").cast("bigint").alias("active_customers"),
        F.count_distinct("invoice_no").cast("bigint").alias("orders"),
        F.sum("_amount").cast("decimal(20,2)").alias("revenue"),
    )
    return out.orderBy(F.col("month").asc_nulls_last())


def monthly_revenue_by_segment(clean: DataFrame, scored: DataFrame) -> DataFrame:
    """Monthly active customers, orders and revenue per segment label.

    Lines are reduced to (month, invoice, customer) before the join with the
    one-row-per-customer labels, so a customer with a huge share of lines
    brings invoices, not lines, into the join, and the join is salted by
    invoice so even those spread over many tasks.  Lines of customers without
    a label drop out.
    """
    per_invoice = clean.groupBy(
        _month().alias("month"), "invoice_no", "customer_id"
    ).agg(F.sum(line_amount()).alias("_amount"))
    labels = scored.select("customer_id", "segment_label")
    labelled = salted_key_join(per_invoice, labels, "customer_id", "invoice_no")
    out = labelled.groupBy("month", "segment_label").agg(
        F.count_distinct("customer_id").cast("bigint").alias("active_customers"),
        F.count_distinct("invoice_no").cast("bigint").alias("orders"),
        F.sum("_amount").cast("decimal(20,2)").alias("revenue"),
    )
    return out.orderBy(F.col("month").asc_nulls_last(), "segment_label")


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Customers of each first-purchase month still buying in each later month.

    A customer's cohort is the calendar month of their first dated clean
    line.  One row per cohort and month in which some of its customers bought:
    ``months_since_first`` (0 for the cohort month), the active customers, the
    cohort's size and the active share in percent, rounded half away from zero
    to one decimal.  Undated lines count for nothing.

    Lines are reduced to (customer, month) pairs map-side first, so the join
    that attaches each customer's cohort has at most one row per customer and
    month on either side.
    """
    months = (
        clean.where(F.col("invoice_date").isNotNull())
        .select("customer_id", _month().alias("month"))
        .distinct()
    )
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    active = months.join(first, "customer_id").groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("active_customers")
    )
    by_cohort = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))).over(by_cohort)
    out = active.withColumn("cohort_size", size.cast("bigint"))
    return out.select(
        "cohort_month",
        F.col("month").alias("activity_month"),
        F.months_between(F.col("month"), F.col("cohort_month")).cast("int").alias("months_since_first"),
        "active_customers",
        "cohort_size",
        ratio_half_up(F.col("active_customers"), F.col("cohort_size"), 1, 4, 100).alias("retention_pct"),
    ).orderBy("cohort_month", "activity_month")


def invoice_gaps(clean: DataFrame) -> DataFrame:
    """Days between each customer's consecutive invoices (``customer_id``, ``gap_days``).

    An invoice's time is its earliest dated line; invoices are ordered by time,
    then number.  Consecutive invoices are found without a per-customer window
    (one customer may hold a large share of all invoices): every invoice gets
    its position in the global order (customer, time, number), computed by the
    distributed ranking, and is joined to the invoice one position earlier.
    The join key is unique, so the join is balanced whatever the skew.  Gaps
    are whole 24-hour periods.
    """
    invoices = (
        clean.where(F.col("invoice_date").isNotNull())
        .groupBy("customer_id", "invoice_no")
        .agg(F.min("invoice_date").alias("t"))
    )
    ordered = with_positions(
        invoices, [F.col("customer_id").asc(), F.col("t").asc(), F.col("invoice_no").asc()], position="_pos"
    )
    earlier = ordered.select(
        F.col("customer_id").alias("_prev_customer"),
        F.col("t").alias("_prev_t"),
        (F.col("_pos") + F.lit(1)).alias("_pos"),
    )
    pairs = ordered.join(earlier, "_pos").where(F.col("customer_id") == F.col("_prev_customer"))
    apart = wall_clock_micros(F.col("t")) - wall_clock_micros(F.col("_prev_t"))
    return pairs.select("customer_id", F.floor(apart / F.lit(MICROS_PER_DAY)).cast("int").alias("gap_days"))


def repeat_purchase_gaps(clean: DataFrame, scored: DataFrame) -> DataFrame:
    """Distribution of days between consecutive invoices per segment label.

    One row per label with gaps: how many gaps, their mean (one decimal) and
    exact interpolated quartiles rounded half away from zero, which time
    win-back contacts against each segment's usual rhythm.  Gaps are reduced
    to a per-customer histogram before the join with the labels, and the
    quartiles are weighted by it, so no task ever holds one customer's gaps.
    """
    histogram = invoice_gaps(clean).groupBy("customer_id", "gap_days").agg(
        F.count(F.lit(1)).alias("_n")
    )
    labelled = histogram.join(scored.select("customer_id", "segment_label"), "customer_id")
    quart = F.percentile(F.col("gap_days"), [0.25, 0.5, 0.75], F.col("_n"))
    per_label = labelled.groupBy("segment_label").agg(
        F.sum("_n").cast("bigint").alias("gaps"),
        F.sum(F.col("gap_days").cast("long") * F.col("_n")).alias("_total"),
        quart.alias("_q"),
    )
    return per_label.select(
        "segment_label",
        "gaps",
        ratio_half_up(F.col("_total"), F.col("gaps"), 1, 10).alias("avg_gap_days"),
        *[
            F.round(F.col("_q")[i], 0).cast("int").alias(name)
            for i, name in enumerate(("p25_gap_days", "median_gap_days", "p75_gap_days"))
        ],
    ).orderBy("median_gap_days", "segment_label")


def rule_cluster_crosstab(rule_segments: DataFrame, scored: DataFrame) -> DataFrame:
    """Customers per pair of today's rule label and the exported label.

    Only customers present in both inputs count.
    """
    pairs = rule_segments.select(
        "customer_id", F.col("sql_segment_label").alias("rule_label")
    ).join(scored.select("customer_id", F.col("segment_label").alias("export_label")), "customer_id")
    return pairs.groupBy("rule_label", "export_label").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers")
    )


# DuckDB statements of the insights, over views ``scored_customers`` and
# ``clean``; the tests compare the operators with them.
_M = "CAST(monetary AS DECIMAL(18,2))"

_LABEL_SUMS = f"""
    SELECT segment_label, count(*) AS n, sum(recency_days) AS r, sum(frequency) AS f,
           sum({_sql.cents(_M)}) AS c
    FROM scored_customers
"""

SEGMENT_SUMMARY_SQL = f"""
WITH g AS ({_LABEL_SUMS} GROUP BY segment_label)
SELECT segment_label, CAST(n AS BIGINT) AS customer_count,
       {_sql.ratio('r', 'n', 1, 10)} AS avg_recency_days,
       {_sql.ratio('f', 'n', 1, 10)} AS avg_frequency,
       {_sql.ratio('c', 'n * 100', 2, 20)} AS avg_monetary,
       {_sql.ratio('c', '100', 2, 20)} AS total_revenue
FROM g ORDER BY total_revenue DESC
"""

SEGMENT_CONTRIBUTION_SQL = f"""
WITH g AS ({_LABEL_SUMS} GROUP BY segment_label)
SELECT segment_label, CAST(n AS BIGINT) AS customer_count,
       {_sql.ratio('c', '100', 2, 20)} AS segment_revenue,
       {_sql.ratio('c', 'sum(c) OVER ()', 2, 5, 100)} AS pct_of_total_revenue,
       {_sql.ratio('n', 'sum(n) OVER ()', 2, 5, 100)} AS pct_of_customers
FROM g ORDER BY segment_revenue DESC
"""

TOP_CUSTOMERS_PER_SEGMENT_SQL = """
SELECT customer_id, segment_label, CAST(monetary AS DOUBLE) AS monetary, frequency, recency_days,
       CAST(rank_in_segment AS INTEGER) AS rank_in_segment
FROM (
    SELECT *, rank() OVER (PARTITION BY segment_label ORDER BY monetary DESC) AS rank_in_segment
    FROM scored_customers
)
WHERE rank_in_segment <= 10
ORDER BY segment_label, rank_in_segment
"""

RF_SCORE_MATRIX_SQL = f"""
SELECT CAST(R_score AS INTEGER) AS R_score, CAST(F_score AS INTEGER) AS F_score,
       CAST(count(*) AS BIGINT) AS customer_count,
       {_sql.ratio(f'sum({_sql.cents(_M)})', 'count(*) * 100', 2, 20)} AS avg_monetary
FROM scored_customers GROUP BY R_score, F_score ORDER BY R_score DESC, F_score DESC
"""

COUNTRY_SEGMENTS_SQL = """
WITH latest AS (
    SELECT customer_id, country FROM (
        SELECT customer_id, country,
               row_number() OVER (PARTITION BY customer_id
                                  ORDER BY invoice_date DESC NULLS FIRST, country ASC NULLS LAST) AS rn
        FROM clean)
    WHERE rn = 1
)
SELECT l.country, s.segment_label, CAST(count(*) AS BIGINT) AS customer_count,
       CAST(sum(CAST(s.monetary AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS segment_revenue
FROM latest l JOIN scored_customers s USING (customer_id)
GROUP BY l.country, s.segment_label
ORDER BY l.country NULLS LAST, segment_revenue DESC
"""

HIGH_VALUE_AT_RISK_SQL = f"""
WITH t AS (SELECT sum({_sql.cents(_M)}) AS total, count(*) AS n FROM scored_customers)
SELECT customer_id, recency_days, frequency, CAST(monetary AS DOUBLE) AS monetary, segment_label
FROM scored_customers, t
WHERE segment_label = 'At Risk' AND {_sql.cents(_M)} * t.n > t.total
ORDER BY monetary DESC, customer_id ASC LIMIT 50
"""

COMPARE_SEGMENTS_SQL = f"""
WITH g AS ({_LABEL_SUMS} WHERE segment_label IN ('Champions', 'Lost / Churned') GROUP BY segment_label)
SELECT segment_label, CAST(n AS BIGINT) AS customers,
       {_sql.ratio('r', 'n', 1, 10)} AS avg_recency,
       {_sql.ratio('f', 'n', 1, 10)} AS avg_frequency,
       {_sql.ratio('c', 'n * 100', 2, 20)} AS avg_monetary
FROM g
"""

MONTHLY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS orders,
       CAST(sum(quantity * unit_price) AS DECIMAL(20,2)) AS revenue
FROM clean GROUP BY 1 ORDER BY 1 NULLS LAST
"""

MONTHLY_REVENUE_BY_SEGMENT_SQL = """
SELECT CAST(date_trunc('month', c.invoice_date) AS DATE) AS month, s.segment_label,
       CAST(count(DISTINCT c.customer_id) AS BIGINT) AS active_customers,
       CAST(count(DISTINCT c.invoice_no) AS BIGINT) AS orders,
       CAST(sum(c.quantity * c.unit_price) AS DECIMAL(20,2)) AS revenue
FROM clean c JOIN scored_customers s USING (customer_id)
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2
"""

COHORT_RETENTION_SQL = f"""
WITH m AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month
    FROM clean WHERE invoice_date IS NOT NULL
), f AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY customer_id),
a AS (
    SELECT f.cohort_month, m.month, count(*) AS n
    FROM m JOIN f USING (customer_id) GROUP BY 1, 2
), s AS (SELECT cohort_month, n AS size FROM a WHERE month = cohort_month)
SELECT a.cohort_month, a.month AS activity_month,
       CAST(date_diff('month', a.cohort_month, a.month) AS INTEGER) AS months_since_first,
       CAST(a.n AS BIGINT) AS active_customers, CAST(s.size AS BIGINT) AS cohort_size,
       {_sql.ratio('a.n', 's.size', 1, 4, 100)} AS retention_pct
FROM a JOIN s USING (cohort_month)
ORDER BY 1, 2
"""

REPEAT_PURCHASE_GAPS_SQL = f"""
WITH inv AS (
    SELECT customer_id, invoice_no, min(invoice_date) AS t
    FROM clean WHERE invoice_date IS NOT NULL GROUP BY 1, 2
), g AS (
    SELECT customer_id,
           date_sub('day', lag(t) OVER (PARTITION BY customer_id ORDER BY t, invoice_no), t) AS gap
    FROM inv
), l AS (
    SELECT s.segment_label, g.gap FROM g JOIN scored_customers s USING (customer_id)
    WHERE g.gap IS NOT NULL
)
SELECT segment_label, CAST(count(*) AS BIGINT) AS gaps,
       {_sql.ratio('sum(gap)', 'count(*)', 1, 10)} AS avg_gap_days,
       CAST(round(quantile_cont(gap, 0.25)) AS INTEGER) AS p25_gap_days,
       CAST(round(quantile_cont(gap, 0.5)) AS INTEGER) AS median_gap_days,
       CAST(round(quantile_cont(gap, 0.75)) AS INTEGER) AS p75_gap_days
FROM l GROUP BY segment_label ORDER BY median_gap_days, segment_label
"""
