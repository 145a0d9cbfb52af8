"""Scoring customers 1 to 5 on recency, frequency and spend.

Two scorings exist and they disagree on purpose:

* quintile scores (``R_score``, ``F_score``, ``M_score``) cut unique ranks at
  their quintiles, as the clustering step uses them;
* tile scores (``r_score``, ``f_score``, ``m_score``) cut the order into five
  equal tiles, as SQL ``NTILE(5)`` does, and feed the rule labels.

Spark resolves column names without case, so the two sets never share a
DataFrame under their own names.

Every ranking is global over all customers and is computed with the
distributed ranking of :mod:`shoplens.functions.ranking`; ties are broken by
``customer_id`` so every rank is unique and repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.ranking import quintile_of_rank, tile_of_position, with_positions

RULE_LABELS = ("Champions", "Loyal Customers", "At Risk", "Lost / Churned")


def _require_recency(rfm: DataFrame) -> DataFrame:
    return rfm.withColumn(
        "recency_days",
        F.when(
            F.col("recency_days").isNull(),
            F.raise_error(F.lit("a customer has no purchase date, so no recency")),
        ).otherwise(F.col("recency_days")),
    )


def _ranked(df: DataFrame, metric: str, ascending: bool, out: str) -> DataFrame:
    order: list[Column] = [
        F.col(metric).asc() if ascending else F.col(metric).desc_nulls_first(),
        F.col("customer_id").asc(),
    ]
    return with_positions(df, order, position=out, total="_n_" + out)


def rfm_quintile_scores(rfm: DataFrame) -> DataFrame:
    """Add ``R_score``, ``F_score``, ``M_score`` from quintiles of unique ranks.

    Each metric is ranked 1..n ascending, equal values by ``customer_id``.  F and
    M are the quintile bucket of the rank; R is 6 minus it, so the most recent
    customers score 5.  Equal metric values can get different scores.  Fails
    on a null recency or when there is only one customer.
    """
    df = _require_recency(rfm)
    for metric, name in (("recency_days", "_rr"), ("frequency", "_fr"), ("monetary", "_mr")):
        df = _ranked(df, metric, True, name)
    return df.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        (F.lit(6) - quintile_of_rank(F.col("_rr"), F.col("_n__rr"))).cast("int").alias("R_score"),
        quintile_of_rank(F.col("_fr"), F.col("_n__fr")).alias("F_score"),
        quintile_of_rank(F.col("_mr"), F.col("_n__mr")).alias("M_score"),
    )


def rfm_ntile_scores(rfm: DataFrame) -> DataFrame:
    """Add ``r_score``, ``f_score``, ``m_score``: five equal tiles per metric.

    Recency is ordered descending with null first, so the least recent
    customers get tile 1; frequency and spend ascending.  Equal values are
    ordered by ``customer_id``.  For frequencies 1..7 the tiles are
    1,1,2,2,3,4,5.
    """
    df = rfm
    for metric, asc, name in (
        ("recency_days", False, "_rt"),
        ("frequency", True, "_ft"),
        ("monetary", True, "_mt"),
    ):
        df = _ranked(df, metric, asc, name)
    return df.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        tile_of_position(F.col("_rt"), F.col("_n__rt"), 5).alias("r_score"),
        tile_of_position(F.col("_ft"), F.col("_n__ft"), 5).alias("f_score"),
        tile_of_position(F.col("_mt"), F.col("_n__mt"), 5).alias("m_score"),
    )


def rule_label(r: Column, f: Column, m: Column) -> Column:
    """Rule label of a customer's tile scores; the first rule that holds wins."""
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), F.lit("Champions"))
        .when((r >= 3) & (f >= 3), F.lit("Loyal Customers"))
        .when((r <= 2) & (f >= 3), F.lit("At Risk"))
        .otherwise(F.lit("Lost / Churned"))
    )


def rfm_rule_segments(tiles: DataFrame) -> DataFrame:
    """Add ``rfm_total`` (3-15) and the rule label ``sql_segment_label``.

    ``tiles`` is the output of :func:`rfm_ntile_scores`.  (4,4,4) is
    Champions, (4,4,3) Loyal Customers, (2,3,1) At Risk, (5,2,5) Lost / Churned.
    """
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return tiles.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        (r + f + m).cast("int").alias("rfm_total"),
        rule_label(r, f, m).alias("sql_segment_label"),
    )


def score_method_crosstab(rfm: DataFrame) -> DataFrame:
    """How often each quintile score meets each tile score, per metric.

    Both scorings come from one set of rankings: frequency and spend are
    ranked ascending with ties by id for both, so their positions are shared;
    recency needs its ascending and its descending order.  For each metric
    the counts add up to the number of customers.
    """
    df = _require_recency(rfm)
    df = _ranked(df, "recency_days", True, "_r_up")
    df = _ranked(df, "recency_days", False, "_r_down")
    df = _ranked(df, "frequency", True, "_f_up")
    df = _ranked(df, "monetary", True, "_m_up")

    def pair(metric: str, quintile, tile):
        return F.struct(F.lit(metric).alias("metric"), quintile.alias("q"), tile.alias("t"))

    pairs = df.select(
        F.explode(
            F.array(
                pair(
                    "recency",
                    F.lit(6) - quintile_of_rank(F.col("_r_up"), F.col("_n__r_up")),
                    tile_of_position(F.col("_r_down"), F.col("_n__r_down"), 5),
                ),
                pair(
                    "frequency",
                    quintile_of_rank(F.col("_f_up"), F.col("_n__f_up")),
                    tile_of_position(F.col("_f_up"), F.col("_n__f_up"), 5),
                ),
                pair(
                    "monetary",
                    quintile_of_rank(F.col("_m_up"), F.col("_n__m_up")),
                    tile_of_position(F.col("_m_up"), F.col("_n__m_up"), 5),
                ),
            )
        ).alias("p")
    )
    return pairs.groupBy(
        F.col("p.metric").alias("metric"),
        F.col("p.q").cast("int").alias("quintile_score"),
        F.col("p.t").cast("int").alias("tile_score"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("customers"))


# DuckDB statements of the scorings over a view ``rfm`` of customer metrics;
# the tests compare the operators with them.
def _quintile_sql(metric: str) -> str:
    rank = f"row_number() OVER (ORDER BY {metric} ASC, customer_id ASC)"
    n = "count(*) OVER ()"
    return f"greatest(1, (5 * ({rank} - 1) + {n} - 2) // ({n} - 1))"


RFM_QUINTILE_SCORES_SQL = f"""
SELECT customer_id, recency_days, frequency, monetary,
       CAST(6 - {_quintile_sql('recency_days')} AS INTEGER) AS R_score,
       CAST({_quintile_sql('frequency')} AS INTEGER) AS F_score,
       CAST({_quintile_sql('monetary')} AS INTEGER) AS M_score
FROM rfm
"""

RFM_NTILE_SCORES_SQL = """
SELECT customer_id, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC NULLS FIRST, customer_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency ASC, customer_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary ASC, customer_id) AS INTEGER) AS m_score
FROM rfm
"""

RFM_RULE_SEGMENTS_SQL = f"""
SELECT *, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total,
       CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
            WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal Customers'
            WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
            ELSE 'Lost / Churned' END AS sql_segment_label
FROM ({RFM_NTILE_SCORES_SQL})
"""

SCORE_METHOD_CROSSTAB_SQL = f"""
WITH q AS ({RFM_QUINTILE_SCORES_SQL}), t AS ({RFM_NTILE_SCORES_SQL}),
p AS (
    SELECT 'recency' AS metric, q.R_score AS qs, t.r_score AS ts FROM q JOIN t USING (customer_id)
    UNION ALL
    SELECT 'frequency', q.F_score, t.f_score FROM q JOIN t USING (customer_id)
    UNION ALL
    SELECT 'monetary', q.M_score, t.m_score FROM q JOIN t USING (customer_id)
)
SELECT metric, CAST(qs AS INTEGER) AS quintile_score, CAST(ts AS INTEGER) AS tile_score,
       CAST(count(*) AS BIGINT) AS customers
FROM p GROUP BY metric, qs, ts
"""

RULE_CLUSTER_CROSSTAB_SQL = f"""
SELECT r.sql_segment_label AS rule_label, s.segment_label AS export_label,
       CAST(count(*) AS BIGINT) AS customers
FROM ({RFM_RULE_SEGMENTS_SQL}) r JOIN scored_customers s USING (customer_id)
GROUP BY 1, 2
"""
