"""Rule segments as they stood at every month end, and what came of them.

Each customer has one row for every month from their first purchase on, made
from running totals of their active months.  All months are scored together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import duck_sql as _sql
from shoplens.functions.numeric import cents, ratio_half_up
from shoplens.functions.ranking import tile_cuts, tile_of
from shoplens.functions.timestamps import MICROS_PER_DAY, wall_clock_micros
from shoplens.operators.cleaning import line_amount
from shoplens.operators.scoring import rule_label
from shoplens.session import ensure_checkpoint_dir

WINBACK_DAYS = 90


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def _first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def _active_months(clean: DataFrame) -> DataFrame:
    """Latest purchase, spend and new invoices of each customer in each month they bought in."""
    invoices = clean.groupBy("customer_id", "invoice_no", _month_number(F.col("invoice_date")).alias("month")).agg(
        F.max(wall_clock_micros(F.col("invoice_date"))).alias("last"), F.sum(line_amount()).alias("amount")
    )
    # An invoice whose lines fall in several months is new in the first of them.
    earlier = F.lag("month").over(Window.partitionBy("customer_id", "invoice_no").orderBy("month"))
    return (
        invoices.withColumn("is_new", earlier.isNull())
        .groupBy("customer_id", "month")
        .agg(F.max("last").alias("last"), F.sum("amount").alias("amount"), F.count_if("is_new").alias("invoices"))
    )


def month_end_metrics(clean: DataFrame) -> DataFrame:
    """Recency, frequency and spend of every customer as of each month end.

    ``month`` counts months from year 0.  Recency runs from the latest purchase of
    any customer by then.  Lines without a date belong to no month.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    active = _active_months(clean.where(F.col("invoice_date").isNotNull())).checkpoint(eager=True)
    so_far = Window.partitionBy("customer_id").orderBy("month")
    next_month = F.lead("month").over(so_far)
    final = active.agg(F.max("month")).scalar()
    standing = active.select(
        "customer_id",
        F.max("last").over(so_far).alias("last"),
        F.sum("invoices").over(so_far).alias("frequency"),
        F.sum("amount").over(so_far).cast("decimal(18,2)").alias("monetary"),
        F.sequence(F.col("month"), F.coalesce(next_month - 1, final)).alias("months"),
    ).select("customer_id", "last", "frequency", "monetary", F.explode("months").alias("month"))
    # One row for each month.
    latest = standing.groupBy("month").agg(F.max("last").alias("latest"))
    recency = F.floor((F.col("latest") - F.col("last")) / F.lit(MICROS_PER_DAY)).cast("int")
    return standing.join(F.broadcast(latest), "month").select(
        "customer_id", "month", recency.alias("recency_days"), "frequency", "monetary"
    )


def month_end_segments(clean: DataFrame) -> DataFrame:
    """Rule label of every customer at each month end: ``customer_id``, ``month`` and ``label``."""
    metrics = month_end_metrics(clean).checkpoint(eager=True)
    # Tile 1 holds the customers who have been away longest.
    scores = {"r": -F.col("recency_days"), "f": F.col("frequency"), "m": cents(F.col("monetary"))}
    cuts = tile_cuts(metrics, "month", "customer_id", scores, 5)
    tiles = [tile_of(F.col(name), value, F.col("customer_id")) for name, value in scores.items()]
    return metrics.join(F.broadcast(cuts), "month").select("customer_id", "month", rule_label(*tiles).alias("label"))


def monthly_segment_moves(clean: DataFrame) -> DataFrame:
    """How many customers went from each label to each label between month ends.

    ``previous_label`` is null in the month of a customer's first purchase.  A
    month's rows depend only on lines dated by its end.
    """
    before = F.lag("label").over(Window.partitionBy("customer_id").orderBy("month"))
    moves = month_end_segments(clean).withColumn("previous_label", before)
    return (
        moves.groupBy("month", "previous_label", "label")
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
        .select(_first_day(F.col("month")).alias("month"), "previous_label", "label", "customers")
    )


def observed_winback_rates(clean: DataFrame, label: str = "At Risk", days: int = WINBACK_DAYS) -> DataFrame:
    """Of the customers with ``label`` at each month end, how many bought again within ``days``, and for how much.

    A window begins with the next month and lasts ``days`` times 24 hours.  Months
    whose window reaches beyond the latest purchase are left out; months in which
    nobody had the label are not.
    """
    dated = clean.where(F.col("invoice_date").isNotNull()).withColumn("at", wall_clock_micros(F.col("invoice_date")))
    start = F.unix_date(_first_day(F.col("month") + 1)).cast("bigint") * MICROS_PER_DAY
    end = start + days * MICROS_PER_DAY
    # Months are at least 28 days long, so a purchase lies in the windows of few months.
    own = _month_number(F.col("invoice_date"))
    spend = (
        dated.groupBy("customer_id", "invoice_date", "at")
        .agg(F.sum(line_amount()).alias("amount"))
        .select("customer_id", "at", "amount", F.explode(F.sequence(own - days // 28 - 1, own - 1)).alias("month"))
        .where(F.col("at") < end)
        .groupBy("customer_id", "month")
        .agg(F.sum("amount").alias("amount"))
        .withColumn("label", F.lit(label))
    )
    latest = dated.agg(F.max("at")).scalar()
    segments = month_end_segments(clean).where(end <= latest)
    at_risk = F.count_if(F.col("label") == label)
    returned = F.count("amount")
    return (
        segments.join(spend, ["customer_id", "month", "label"], "left")
        .groupBy("month")
        .agg(at_risk.alias("n"), returned.alias("back"), F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue"))
        .select(
            _first_day(F.col("month")).alias("month"),
            F.col("n").cast("bigint").alias("at_risk_customers"),
            F.col("back").cast("bigint").alias("returned_customers"),
            F.when(F.col("n") > 0, ratio_half_up(F.col("back"), F.greatest("n", F.lit(1)), 1, 4, 100)).alias("return_pct"),
            F.col("revenue").cast("decimal(20,2)").alias("recovered_revenue"),
        )
    )


# DuckDB statements over a view ``clean`` of the clean lines.
_MONTH_END_SEGMENTS_SQL = """
    SELECT month, customer_id,
           CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
                WHEN r >= 3 AND f >= 3 THEN 'Loyal Customers'
                WHEN r <= 2 AND f >= 3 THEN 'At Risk'
                ELSE 'Lost / Churned' END AS label
    FROM (
        SELECT month, customer_id,
               ntile(5) OVER (PARTITION BY month ORDER BY days DESC, customer_id) AS r,
               ntile(5) OVER (PARTITION BY month ORDER BY frequency, customer_id) AS f,
               ntile(5) OVER (PARTITION BY month ORDER BY monetary, customer_id) AS m
        FROM (
            SELECT month, customer_id, count(DISTINCT invoice_no) AS frequency, sum(quantity * unit_price) AS monetary,
                   date_sub('day', max(invoice_date), max(max(invoice_date)) OVER (PARTITION BY month)) AS days
            FROM months JOIN clean ON invoice_date < month + INTERVAL 1 MONTH
            GROUP BY month, customer_id
        )
    )
"""

_MONTHS_SQL = """
    SELECT CAST(unnest(generate_series(date_trunc('month', min(invoice_date)), max(invoice_date), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM clean
"""

MONTHLY_SEGMENT_MOVES_SQL = f"""
WITH months AS ({_MONTHS_SQL}), s AS ({_MONTH_END_SEGMENTS_SQL})
SELECT s.month, p.label AS previous_label, s.label, CAST(count(*) AS BIGINT) AS customers
FROM s LEFT JOIN s AS p ON p.customer_id = s.customer_id AND p.month = s.month - INTERVAL 1 MONTH
GROUP BY ALL
"""

OBSERVED_WINBACK_RATES_SQL = f"""
WITH months AS ({_MONTHS_SQL}), s AS ({_MONTH_END_SEGMENTS_SQL}),
risk AS (
    SELECT month, customer_id, month + INTERVAL 1 MONTH AS start FROM s WHERE label = 'At Risk'
), back AS (
    SELECT month, customer_id, sum(quantity * unit_price) AS amount
    FROM risk JOIN clean USING (customer_id)
    WHERE invoice_date >= start AND invoice_date < start + to_days(90)
    GROUP BY ALL
), g AS (
    SELECT month, count(risk.customer_id) AS n, count(amount) AS b, coalesce(sum(amount), 0) AS revenue
    FROM months LEFT JOIN risk USING (month) LEFT JOIN back USING (month, customer_id)
    GROUP BY month
)
SELECT month, CAST(n AS BIGINT) AS at_risk_customers, CAST(b AS BIGINT) AS returned_customers,
       CASE WHEN n > 0 THEN {_sql.ratio('b', 'greatest(n, 1)', 1, 4, 100)} END AS return_pct,
       CAST(revenue AS DECIMAL(20,2)) AS recovered_revenue
FROM g
WHERE month + INTERVAL 1 MONTH + to_days(90) <= (SELECT max(invoice_date) FROM clean)
"""
