"""Reports, insights and dashboard figures against DuckDB and boundary cases."""

from __future__ import annotations

from decimal import Decimal

import pytest

from shoplens.functions.duck_sql import with_clean
from shoplens.operators import approx, cleaning, insights, reports
from shoplens.sources.tables import read_invoice_lines, read_scored_customers
from tests.conftest import assert_same_rows, data_dir, duck, rows_of
from tests.handmade import scored_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_line_reports_match_duckdb(spark, sf):
    con = duck(sf)
    clean = cleaning.clean_transactions(read_invoice_lines(spark, data_dir(sf))).cache()
    scored = read_scored_customers(spark, data_dir(sf))
    clean_sql = cleaning.CLEAN_LINES_SQL
    assert_same_rows(reports.top_countries(clean), con, with_clean(reports.TOP_COUNTRIES_SQL, clean_sql))
    assert_same_rows(insights.monthly_revenue(clean), con, with_clean(insights.MONTHLY_REVENUE_SQL, clean_sql))
    assert_same_rows(
        insights.monthly_revenue_by_segment(clean, scored), con,
        with_clean(insights.MONTHLY_REVENUE_BY_SEGMENT_SQL, clean_sql),
    )
    assert_same_rows(
        insights.country_segments(scored, clean), con, with_clean(insights.COUNTRY_SEGMENTS_SQL, clean_sql)
    )
    assert_same_rows(insights.cohort_retention(clean), con, with_clean(insights.COHORT_RETENTION_SQL, clean_sql))
    assert_same_rows(
        insights.repeat_purchase_gaps(clean, scored), con,
        with_clean(insights.REPEAT_PURCHASE_GAPS_SQL, clean_sql),
    )


def test_nobody_at_risk(spark):
    scored = scored_rows(spark, [(1, 5, 2, 10.0, "Champions"), (2, 9, 1, 5.0, "Lost / Churned")])
    assert rows_of(reports.winback_value(scored)) == [
        (0, Decimal("0"), Decimal("0.0"), Decimal("0"), Decimal("0"))
    ]
    assert rows_of(reports.winback_list(scored)) == []
    assert rows_of(insights.high_value_at_risk(scored)) == []


def test_recency_quartiles_interpolate(spark):
    scored = scored_rows(spark, [(i, r, 1, 1.0, "At Risk") for i, r in enumerate([1, 2, 4, 11])])
    assert rows_of(reports.recency_percentiles(scored)) == [("At Risk", 1, 2, 3, 6, 11)]


def test_frequency_bucket_sizes(spark):
    scored = scored_rows(spark, [(i, 1, f, 1.0, "x") for i, f in enumerate([1, 2, 4, 5, 9, 10])])
    got = [(r[0], r[1]) for r in rows_of(reports.frequency_buckets(scored))]
    assert got == [
        ("1 order (one-time)", 1),
        ("2-4 orders", 2),
        ("5-9 orders", 2),
        ("10+ orders (likely wholesale)", 1),
    ]


def test_ties_share_a_rank(spark):
    spends = [100, 90, 80, 70, 60, 50, 40, 30, 20, 10, 10, 5]
    scored = scored_rows(spark, [(i, 1, 1, m, "Champions") for i, m in enumerate(spends)])
    got = rows_of(insights.top_customers_per_segment(scored))
    assert len(got) == 11
    assert sorted(r[5] for r in got)[-2:] == [10, 10]


def test_mean_spender_is_not_above_mean(spark):
    scored = scored_rows(spark, [(1, 1, 1, 10.0, "At Risk"), (2, 1, 1, 20.0, "At Risk"), (3, 1, 1, 30.0, "x")])
    got = [r[0] for r in rows_of(insights.high_value_at_risk(scored))]
    assert got == []


def test_approximate_reports_within_bounds(spark):
    sf = data_dir("sf0.01")
    clean = cleaning.clean_transactions(read_invoice_lines(spark, sf)).cache()
    exact = {r[0]: r for r in rows_of(insights.monthly_revenue(clean))}
    for month, customers, orders, revenue in rows_of(approx.approx_monthly_active_customers(clean)):
        assert abs(customers - exact[month][1]) <= 0.05 * exact[month][1]
        assert abs(orders - exact[month][2]) <= 0.05 * exact[month][2]
        assert revenue == exact[month][3]
    scored = read_scored_customers(spark, sf).cache()
    rows = rows_of(approx.approx_revenue_deciles(scored))
    thresholds = [r[1] for r in rows]
    assert thresholds == sorted(thresholds, reverse=True)
    spends = sorted((r[3] for r in rows_of(scored)), reverse=True)
    n = len(spends)
    for decile, threshold, count, _ in rows:
        assert count == sum(1 for m in spends if m >= threshold)
        positions = [i + 1 for i, m in enumerate(spends) if m == threshold]
        assert any(abs(p - decile * n / 10) <= 0.01 * n + 1 for p in positions)


def test_cohort_retention_by_hand(spark):
    from tests.handmade import handmade_lines

    clean = cleaning.clean_transactions(handmade_lines(spark))
    got = [tuple(r) for r in rows_of(insights.cohort_retention(clean))]
    import datetime as dt

    assert got == [
        (dt.date(2020, 1, 1), dt.date(2020, 1, 1), 0, 1, 1, Decimal("100.0")),
        (dt.date(2020, 2, 1), dt.date(2020, 2, 1), 0, 1, 1, Decimal("100.0")),
        (dt.date(2020, 2, 1), dt.date(2020, 3, 1), 1, 1, 1, Decimal("100.0")),
        (dt.date(2020, 3, 1), dt.date(2020, 3, 1), 0, 1, 1, Decimal("100.0")),
    ]


def test_invoice_gaps_by_hand(spark):
    from tests.handmade import handmade_lines

    rows = [
        ("1", "A", "x", 1, "2020-01-01 10:00", 1.0, "7", "UK"),
        ("2", "A", "x", 1, "2020-01-03 09:00", 1.0, "7", "UK"),
        ("3", "A", "x", 1, "2020-01-03 09:00", 1.0, "7", "UK"),
        ("4", "A", "x", 1, "2020-02-03 12:00", 1.0, "7", "UK"),
        ("5", "A", "x", 1, "2020-01-02 10:00", 1.0, "8", "UK"),
        ("6", "A", "x", 1, None, 1.0, "8", "UK"),
    ]
    clean = cleaning.clean_transactions(handmade_lines(spark, rows))
    got = sorted(rows_of(insights.invoice_gaps(clean)))
    assert got == [(7, 0), (7, 1), (7, 31)]


def test_approximate_quartiles_and_country_counts(spark):
    sf = data_dir("sf0.01")
    scored = read_scored_customers(spark, sf).cache()
    by_label = {}
    for label, recency in ((r[8], r[1]) for r in rows_of(scored)):
        by_label.setdefault(label, []).append(recency)
    for label, p25, p50, p75 in rows_of(approx.approx_recency_percentiles(scored)):
        values = by_label[label]
        m = len(values)
        for p, v in ((0.25, p25), (0.5, p50), (0.75, p75)):
            assert v in values
            assert sum(1 for x in values if x < v) <= p * m + 0.01 * m
            assert sum(1 for x in values if x <= v) >= p * m - 0.01 * m
    clean = cleaning.clean_transactions(read_invoice_lines(spark, sf)).cache()
    exact = {}
    for country, customer in ((r[6], r[0]) for r in rows_of(clean)):
        exact.setdefault(country, set()).add(customer)
    rows = rows_of(approx.approx_country_customers(clean))
    assert {r[0] for r in rows} == set(exact)
    for country, customers, _ in rows:
        assert abs(customers - len(exact[country])) <= 0.05 * len(exact[country])


def test_preview_rows_come_from_the_table(spark):
    from collections import Counter

    from shoplens.sources.tables import table_preview

    lines = read_invoice_lines(spark, data_dir("sf0.001"))
    preview = Counter(rows_of(table_preview(lines)))
    assert sum(preview.values()) == 10
    table = Counter(rows_of(lines))
    assert all(table[row] >= k for row, k in preview.items())
