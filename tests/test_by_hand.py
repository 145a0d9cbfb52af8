"""Figures worked out by hand for five made-up customers and six invoice lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from shoplens.operators import clustering, insights, reports, rfm, scoring
from shoplens.schemas import CLEAN_LINE_SCHEMA, SCORED_EXPORT_SCHEMA
from tests.conftest import rows_of
from tests.handmade import scored_rows, ts

CHAMPIONS, LOST, AT_RISK = "Champions", "Lost / Churned", "At Risk"


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        (1, 10, 4, 100.0, 5, 4, 4, 0, CHAMPIONS),
        (2, 15, 5, 50.5, 5, 5, 4, 0, CHAMPIONS),
        (3, 300, 1, 20.25, 1, 1, 1, 1, LOST),
        (4, 200, 2, 29.25, 1, 1, 2, 1, LOST),
        (5, 100, 3, 300.0, 2, 3, 5, 2, AT_RISK),
    ]
    return spark.createDataFrame(rows, SCORED_EXPORT_SCHEMA)


@pytest.fixture(scope="module")
def clean(spark):
    rows = [
        (1, "1", "A", 2, ts("2024-01-05 10:00"), D("5.00"), "France"),
        (1, "2", "A", 1, ts("2024-02-01 10:00"), D("5.00"), "UK"),
        (2, "3", "A", 1, ts("2024-01-09 10:00"), D("3.00"), "UK"),
        (3, "4", "A", 1, ts("2024-01-20 10:00"), D("1.00"), None),
        (3, "4", "B", 3, ts("2024-01-20 10:00"), D("1.00"), None),
        (99, "5", "A", 1, ts("2024-01-02 10:00"), D("9.00"), "UK"),
    ]
    names = ["customer_id", "invoice_no", "stock_code", "quantity", "invoice_date", "unit_price", "country"]
    records = [dict(zip(names, row)) for row in rows]
    return spark.createDataFrame([tuple(r[f] for f in CLEAN_LINE_SCHEMA.names) for r in records], CLEAN_LINE_SCHEMA)


def test_segment_reports(scored):
    assert rows_of(insights.segment_summary(scored)) == [
        (AT_RISK, 1, D("100.0"), D("3.0"), D("300.00"), D("300.00")),
        (CHAMPIONS, 2, D("12.5"), D("4.5"), D("75.25"), D("150.50")),
        (LOST, 2, D("250.0"), D("1.5"), D("24.75"), D("49.50")),
    ]
    assert rows_of(insights.segment_contribution(scored)) == [
        (AT_RISK, 1, D("300.00"), D("60.00"), D("20.00")),
        (CHAMPIONS, 2, D("150.50"), D("30.10"), D("40.00")),
        (LOST, 2, D("49.50"), D("9.90"), D("40.00")),
    ]
    assert rows_of(reports.segment_breakdown(scored)) == [
        (AT_RISK, 1, D("20.0"), D(300), D("60.0"), D(100), D("3.0"), D(300)),
        (CHAMPIONS, 2, D("40.0"), D(151), D("30.1"), D(13), D("4.5"), D(75)),
        (LOST, 2, D("40.0"), D(50), D("9.9"), D(250), D("1.5"), D(25)),
    ]
    assert sorted(rows_of(insights.compare_segments(scored))) == [
        (CHAMPIONS, 2, D("12.5"), D("4.5"), D("75.25")),
        (LOST, 2, D("250.0"), D("1.5"), D("24.75")),
    ]


def test_winback(spark, scored):
    assert rows_of(reports.winback_value(scored)) == [(1, D(300), D("60.0"), D(45), D(60))]
    calls = scored_rows(spark, [(9, 80, 2, 10.5, AT_RISK), (8, 70, 1, 10.5, AT_RISK), (7, 60, 1, 99.49, AT_RISK), (6, 1, 1, 500, LOST)])
    assert rows_of(reports.winback_list(calls)) == [(7, 60, 1, D(99)), (8, 70, 1, D(11)), (9, 80, 2, D(11))]


def test_countries_and_months_per_segment(scored, clean):
    assert sorted(rows_of(insights.country_segments(scored, clean)), key=str) == [
        ("UK", CHAMPIONS, 2, D("150.50")), (None, LOST, 1, D("20.25")),
    ]
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert rows_of(insights.monthly_revenue_by_segment(clean, scored)) == [
        (january, CHAMPIONS, 2, 2, D("13.00")), (january, LOST, 1, 1, D("4.00")), (february, CHAMPIONS, 1, 1, D("5.00")),
    ]


def test_crosstabs(spark, scored):
    rules = spark.createDataFrame([(1, CHAMPIONS), (2, LOST), (3, LOST), (77, LOST)], "customer_id bigint, sql_segment_label string")
    assert sorted(rows_of(insights.rule_cluster_crosstab(rules, scored))) == [
        (CHAMPIONS, CHAMPIONS, 1), (LOST, CHAMPIONS, 1), (LOST, LOST, 1),
    ]
    # Of seven ranks, quintiles hold 2, 1, 1, 1, 2 customers and tiles 2, 2, 1, 1, 1.
    seven = spark.createDataFrame(
        [(i, 10 * (8 - i), i, D(i)) for i in range(1, 8)],
        "customer_id bigint, recency_days int, frequency bigint, monetary decimal(18,2)",
    )
    pairs = [(1, 1, 2), (2, 2, 1), (3, 2, 1), (4, 3, 1), (5, 4, 1), (5, 5, 1)]
    assert sorted(rows_of(scoring.score_method_crosstab(seven))) == [
        (metric, *pair) for metric in ("frequency", "monetary", "recency") for pair in pairs
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_recency_counts_whole_days_in_every_zone(spark, zone):
    # New York put its clocks forward between these two times.
    orders = spark.createDataFrame(
        [(1, ts("2020-03-08 02:30"), 1, D("1.00")), (2, ts("2020-03-09 03:00"), 1, D("1.00"))],
        "customer_id bigint, last_purchase_date timestamp_ntz, frequency bigint, monetary decimal(18,2)",
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert dict(rows_of(rfm.rfm_from_orders(orders).select("customer_id", "recency_days"))) == {1: 1, 2: 0}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_silhouette_keeps_a_cluster_of_one_customer(spark):
    # 19,999 customers stand in pairs one apart, and one stands far away.
    points = spark.range(20000).selectExpr(
        "id AS customer_id", "CAST(id = 7 AS INT) AS segment", "IF(id = 7, 1000D, CAST(id % 2 AS DOUBLE)) AS recency_feature",
        "0D AS frequency_feature", "0D AS monetary_feature",
    )
    assert clustering.silhouette_score(points).first()[0] == pytest.approx(0.9995, abs=1e-3)
