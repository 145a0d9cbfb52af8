"""The seven business reports over scored customers and clean lines.

Reports take any labelled customer table (``customer_id``, ``recency_days``,
``frequency``, ``monetary``, ``segment_label``), so they do not depend on how
the labels were made.  Money is summed exactly in decimals and every share is
rounded half away from zero from exact sums.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import duck_sql as _sql
from shoplens.functions.numeric import cents, money, ratio_half_up, round_money
from shoplens.functions.ranking import tile_of_position, with_positions
from shoplens.operators.cleaning import line_amount


def _all() -> Window:
    """The whole result as one window; used only on grouped, bounded rows."""
    return Window.partitionBy()


def _spend(df: DataFrame) -> DataFrame:
    """Customers with ``monetary`` as exact two-decimal money."""
    return df.withColumn("monetary", money(F.col("monetary")))


def revenue_deciles(scored: DataFrame, tiles: int = 10) -> DataFrame:
    """Revenue of each tenth of customers, top spenders first, with running shares.

    Customers are ordered by spend descending, equal spends by id, and cut into
    ``min(tiles, n)`` runs of sizes differing by at most one, larger runs
    first.  The windows over the result run on at most ``tiles`` rows.
    """
    ranked = with_positions(
        _spend(scored).select("customer_id", "monetary"),
        [F.col("monetary").desc(), F.col("customer_id").asc()],
        position="_pos",
        total="_n",
    )
    per_tile = ranked.groupBy(
        tile_of_position(F.col("_pos"), F.col("_n"), tiles).alias("decile")
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum(cents(F.col("monetary"))).alias("_cents"),
    )
    running = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("_cents").over(_all())
    return per_tile.select(
        "decile",
        "customers",
        ratio_half_up(F.col("_cents"), F.lit(100), 0, precision=20).alias("revenue"),
        ratio_half_up(F.col("_cents"), total, 1, precision=4, factor=100).alias("pct_of_revenue"),
        ratio_half_up(F.sum("_cents").over(running), total, 1, precision=4, factor=100).alias(
            "cumulative_pct_of_revenue"
        ),
    ).orderBy("decile")


def segment_breakdown(scored: DataFrame) -> DataFrame:
    """Size, shares of customers and revenue, and mean behaviour per label."""
    per_label = _spend(scored).groupBy("segment_label").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum(cents(F.col("monetary"))).alias("_cents"),
        F.sum(F.col("recency_days").cast("long")).alias("_rec"),
        F.sum(F.col("frequency")).alias("_freq"),
    )
    total_revenue = ratio_half_up(F.col("_cents"), F.lit(100), 0, precision=20)
    out = per_label.select(
        "segment_label",
        "customers",
        ratio_half_up(F.col("customers"), F.sum("customers").over(_all()), 1, 4, 100).alias(
            "pct_of_customers"
        ),
        total_revenue.alias("total_revenue"),
        ratio_half_up(F.col("_cents"), F.sum("_cents").over(_all()), 1, 4, 100).alias("pct_of_revenue"),
        ratio_half_up(F.col("_rec"), F.col("customers"), 0, 10).alias("avg_recency_days"),
        ratio_half_up(F.col("_freq"), F.col("customers"), 1, 10).alias("avg_orders"),
        ratio_half_up(F.col("_cents"), F.col("customers") * 100, 0, 20).alias("avg_spend"),
    )
    return out.orderBy(F.col("total_revenue").desc(), F.col("segment_label").asc_nulls_last())


def winback_value(
    scored: DataFrame, label: str = "At Risk", rates: tuple[float, float] = (0.15, 0.20)
) -> DataFrame:
    """Revenue held by one label, its share of all revenue, and two recovery
    scenarios.  Always one row; all zeros when nobody has the label."""
    spend = cents(F.col("monetary"))
    is_label = F.col("segment_label") == F.lit(label)
    totals = _spend(scored).agg(
        F.count_if(is_label).cast("bigint").alias("at_risk_customers"),
        F.coalesce(F.sum(F.when(is_label, spend)), F.lit(0).cast("decimal(38,0)")).alias("_s"),
        F.coalesce(F.sum(spend), F.lit(0).cast("decimal(38,0)")).alias("_t"),
    )
    # Shares of a cent in whole hundredths of a percent.
    low, high = (round(Decimal(str(rate)) * 10_000) for rate in rates)
    none = F.col("at_risk_customers") == 0
    zero0 = F.lit(0).cast("decimal(20,0)")
    return totals.select(
        "at_risk_customers",
        ratio_half_up(F.col("_s"), F.lit(100), 0, 20).alias("historical_revenue"),
        F.when(none, F.lit(0).cast("decimal(4,1)"))
        .otherwise(ratio_half_up(F.col("_s"), F.col("_t"), 1, 4, 100))
        .alias("pct_of_total_revenue"),
        F.when(none, zero0).otherwise(ratio_half_up(F.col("_s") * low, F.lit(1_000_000), 0, 20)).alias(
            "recovery_at_15pct"
        ),
        F.when(none, zero0).otherwise(ratio_half_up(F.col("_s") * high, F.lit(1_000_000), 0, 20)).alias(
            "recovery_at_20pct"
        ),
    )


def recency_percentiles(scored: DataFrame) -> DataFrame:
    """Exact interpolated recency quartiles per label, with least and greatest.

    ``percentile`` keeps a count per distinct value and merges map-side, so its
    state is bounded by the number of distinct day counts, not by customers.
    """
    quart = F.percentile(F.col("recency_days"), [0.25, 0.5, 0.75])
    per_label = scored.groupBy("segment_label").agg(
        F.min("recency_days").alias("min_days"),
        quart.alias("_q"),
        F.max("recency_days").alias("max_days"),
    )
    def pick(i: int):
        return F.round(F.col("_q")[i], 0).cast("int")
    return per_label.select(
        "segment_label",
        F.col("min_days").cast("int").alias("min_days"),
        pick(0).alias("p25_days"),
        pick(1).alias("median_days"),
        pick(2).alias("p75_days"),
        F.col("max_days").cast("int").alias("max_days"),
    ).orderBy("median_days", "segment_label")


FREQUENCY_BUCKETS = (
    "1 order (one-time)",
    "2-4 orders",
    "5-9 orders",
    "10+ orders (likely wholesale)",
)


def frequency_bucket(freq) -> F.Column:
    """Order-count bucket of a customer's frequency."""
    return (
        F.when(freq == 1, F.lit(FREQUENCY_BUCKETS[0]))
        .when(freq.between(2, 4), F.lit(FREQUENCY_BUCKETS[1]))
        .when(freq.between(5, 9), F.lit(FREQUENCY_BUCKETS[2]))
        .otherwise(F.lit(FREQUENCY_BUCKETS[3]))
    )


def frequency_buckets(scored: DataFrame) -> DataFrame:
    """Customers and revenue shares by order-count bucket; empty buckets give
    no row.  Ordered by each bucket's least frequency."""
    per_bucket = _spend(scored).groupBy(frequency_bucket(F.col("frequency")).alias("frequency_bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum(cents(F.col("monetary"))).alias("_cents"),
        F.min("frequency").alias("_least"),
    )
    return per_bucket.select(
        "frequency_bucket",
        "customers",
        ratio_half_up(F.col("customers"), F.sum("customers").over(_all()), 1, 4, 100).alias(
            "pct_of_customers"
        ),
        ratio_half_up(F.col("_cents"), F.sum("_cents").over(_all()), 1, 4, 100).alias("pct_of_revenue"),
        "_least",
    ).orderBy("_least").drop("_least")


def top_countries(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with most revenue on their clean lines.

    Countries are exact text and null is a group.  Customers are counted per
    country, so a customer who bought in two countries counts in both.  Lines
    are first reduced to (country, customer) with map-side aggregation, which
    keeps a dominant country or customer from overloading one task.  Shares are
    taken over all countries before the limit.
    """
    per_pair = clean.groupBy("country", "customer_id").agg(F.sum(line_amount()).alias("_amount"))
    per_country = per_pair.groupBy("country").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum(cents(F.col("_amount"))).alias("_cents"),
    )
    out = per_country.select(
        "country",
        "customers",
        ratio_half_up(F.col("_cents"), F.lit(100), 0, 20).alias("revenue"),
        ratio_half_up(F.col("_cents"), F.sum("_cents").over(_all()), 1, 4, 100).alias("pct_of_revenue"),
    )
    return out.orderBy(F.col("revenue").desc(), F.col("country").asc_nulls_last()).limit(n)


def winback_list(scored: DataFrame, label: str = "At Risk", n: int = 50) -> DataFrame:
    """Call list: the ``n`` highest spenders with the label, by unrounded spend.

    Sort plus limit runs as a distributed top-k (each task keeps its best ``n``).
    """
    top = (
        _spend(scored)
        .where(F.col("segment_label") == F.lit(label))
        .orderBy(F.col("monetary").desc(), F.col("customer_id").asc())
        .limit(n)
    )
    return top.select(
        "customer_id",
        F.col("recency_days").cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        round_money(F.col("monetary"), 0, 20).alias("lifetime_spend"),
    )


# DuckDB statements of the reports, over views ``scored_customers`` and
# ``clean``; the tests compare the operators with them.
_M = "CAST(monetary AS DECIMAL(18,2))"

REVENUE_DECILES_SQL = f"""
WITH ranked AS (
    SELECT customer_id, {_M} AS m,
           ntile(10) OVER (ORDER BY monetary DESC, customer_id ASC) AS decile
    FROM scored_customers
), g AS (
    SELECT decile, count(*) AS customers, sum({_sql.cents('m')}) AS c
    FROM ranked GROUP BY decile
), w AS (
    SELECT *, sum(c) OVER () AS t,
           sum(c) OVER (ORDER BY decile ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM g
)
SELECT CAST(decile AS INTEGER) AS decile, CAST(customers AS BIGINT) AS customers,
       {_sql.ratio('c', '100', 0, 20)} AS revenue,
       {_sql.ratio('c', 't', 1, 4, 100)} AS pct_of_revenue,
       {_sql.ratio('run', 't', 1, 4, 100)} AS cumulative_pct_of_revenue
FROM w ORDER BY decile
"""

SEGMENT_BREAKDOWN_SQL = f"""
WITH g AS (
    SELECT segment_label, count(*) AS n, sum({_sql.cents(_M)}) AS c,
           sum(recency_days) AS r, sum(frequency) AS f
    FROM scored_customers GROUP BY segment_label
)
SELECT segment_label, CAST(n AS BIGINT) AS customers,
       {_sql.ratio('n', 'sum(n) OVER ()', 1, 4, 100)} AS pct_of_customers,
       {_sql.ratio('c', '100', 0, 20)} AS total_revenue,
       {_sql.ratio('c', 'sum(c) OVER ()', 1, 4, 100)} AS pct_of_revenue,
       {_sql.ratio('r', 'n', 0, 10)} AS avg_recency_days,
       {_sql.ratio('f', 'n', 1, 10)} AS avg_orders,
       {_sql.ratio('c', 'n * 100', 0, 20)} AS avg_spend
FROM g ORDER BY total_revenue DESC
"""

WINBACK_VALUE_SQL = f"""
WITH t AS (
    SELECT count(*) FILTER (WHERE segment_label = 'At Risk') AS n,
           coalesce(sum({_sql.cents(_M)}) FILTER (WHERE segment_label = 'At Risk'), 0) AS s,
           coalesce(sum({_sql.cents(_M)}), 0) AS total
    FROM scored_customers
)
SELECT CAST(n AS BIGINT) AS at_risk_customers,
       {_sql.ratio('s', '100', 0, 20)} AS historical_revenue,
       CASE WHEN n = 0 THEN CAST(0 AS DECIMAL(4,1)) ELSE {_sql.ratio('s', 'total', 1, 4, 100)} END
           AS pct_of_total_revenue,
       {_sql.ratio('s * 15', '10000', 0, 20)} AS recovery_at_15pct,
       {_sql.ratio('s * 20', '10000', 0, 20)} AS recovery_at_20pct
FROM t
"""

RECENCY_PERCENTILES_SQL = """
SELECT segment_label,
       CAST(min(recency_days) AS INTEGER) AS min_days,
       CAST(round(quantile_cont(recency_days, 0.25)) AS INTEGER) AS p25_days,
       CAST(round(quantile_cont(recency_days, 0.5)) AS INTEGER) AS median_days,
       CAST(round(quantile_cont(recency_days, 0.75)) AS INTEGER) AS p75_days,
       CAST(max(recency_days) AS INTEGER) AS max_days
FROM scored_customers GROUP BY segment_label ORDER BY median_days
"""

FREQUENCY_BUCKETS_SQL = f"""
WITH g AS (
    SELECT CASE WHEN frequency = 1 THEN '1 order (one-time)'
                WHEN frequency BETWEEN 2 AND 4 THEN '2-4 orders'
                WHEN frequency BETWEEN 5 AND 9 THEN '5-9 orders'
                ELSE '10+ orders (likely wholesale)' END AS frequency_bucket,
           count(*) AS n, sum({_sql.cents(_M)}) AS c, min(frequency) AS least
    FROM scored_customers GROUP BY 1
)
SELECT frequency_bucket, CAST(n AS BIGINT) AS customers,
       {_sql.ratio('n', 'sum(n) OVER ()', 1, 4, 100)} AS pct_of_customers,
       {_sql.ratio('c', 'sum(c) OVER ()', 1, 4, 100)} AS pct_of_revenue
FROM g ORDER BY least
"""

TOP_COUNTRIES_SQL = f"""
WITH g AS (
    SELECT country, count(DISTINCT customer_id) AS n,
           sum({_sql.cents('quantity * unit_price')}) AS c
    FROM clean GROUP BY country
), r AS (
    SELECT country, CAST(n AS BIGINT) AS customers,
           {_sql.ratio('c', '100', 0, 20)} AS revenue,
           {_sql.ratio('c', 'sum(c) OVER ()', 1, 4, 100)} AS pct_of_revenue
    FROM g
)
SELECT * FROM r ORDER BY revenue DESC, country ASC NULLS LAST LIMIT 10
"""

WINBACK_LIST_SQL = f"""
SELECT customer_id, CAST(recency_days AS INTEGER) AS recency_days,
       CAST(frequency AS BIGINT) AS frequency,
       CAST(round({_M}, 0) AS DECIMAL(20,0)) AS lifetime_spend
FROM scored_customers WHERE segment_label = 'At Risk'
ORDER BY monetary DESC, customer_id ASC LIMIT 50
"""
