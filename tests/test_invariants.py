"""Properties that hold whatever the data: no duplicate clean lines, spend is
conserved from lines to customers, the latest buyer has recency 0, running
shares end at 100, and results do not depend on the number of partitions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.operators import cleaning, insights, reports, rfm, scoring
from shoplens.operators.cleaning import line_amount
from shoplens.sources.tables import read_invoice_lines, read_scored_customers
from tests.conftest import data_dir, normalise, rows_of


def test_clean_lines_are_distinct_and_spend_is_conserved(spark):
    clean = cleaning.clean_transactions(read_invoice_lines(spark, data_dir("odd"))).cache()
    assert clean.count() == clean.distinct().count()
    line_total = clean.agg(F.sum(line_amount())).first()[0]
    metrics = rfm.rfm_table(clean).cache()
    assert metrics.agg(F.sum("monetary")).first()[0] == line_total
    assert metrics.agg(F.min("recency_days")).first()[0] == 0
    monthly = insights.monthly_revenue(clean).agg(F.sum("revenue")).first()[0]
    assert monthly == line_total


def test_running_share_ends_at_100(spark):
    scored = read_scored_customers(spark, data_dir("odd"))
    rows = rows_of(reports.revenue_deciles(scored))
    assert rows[-1][4] == Decimal("100.0")
    assert sum(r[1] for r in rows) == scored.count()


def test_results_do_not_depend_on_partition_count(spark):
    lines = read_invoice_lines(spark, data_dir("sf0.01"))
    scored = read_scored_customers(spark, data_dir("sf0.01"))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            metrics = rfm.rfm_table(cleaning.clean_transactions(lines))
            results.append(
                (
                    normalise(rows_of(scoring.rfm_quintile_scores(metrics))),
                    normalise(rows_of(scoring.rfm_ntile_scores(metrics))),
                    normalise(rows_of(reports.revenue_deciles(scored))),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]
