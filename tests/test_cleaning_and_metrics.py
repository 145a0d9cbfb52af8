"""Cleaning, customer metrics and scores on hand-worked lines and on the
sf0.01 tables against DuckDB."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shoplens.functions.duck_sql import with_clean
from shoplens.operators import cleaning, insights, reports, rfm, scoring
from shoplens.sources.tables import read_invoice_lines, read_scored_customers
from tests.conftest import assert_same_rows, data_dir, duck, rows_of
from tests.handmade import handmade_lines


@pytest.fixture(scope="module")
def clean(spark):
    return cleaning.clean_transactions(handmade_lines(spark)).cache()


def test_five_lines_survive(clean):
    rows = sorted(rows_of(clean), key=lambda r: (r[0], r[1], r[2]))
    assert len(rows) == 5
    assert ("c1009" in [r[1] for r in rows]) and all(not r[1].startswith("C") for r in rows)
    sub_cent = [r for r in rows if r[1] == "c1009"][0]
    assert sub_cent[5] == Decimal("0.00")


def test_rfm_and_quintiles(clean):
    metrics = rfm.rfm_table(clean)
    got = {r[0]: r[1:] for r in rows_of(metrics)}
    assert got == {
        1: (60, 1, Decimal("12.50")),
        2: (0, 2, Decimal("45.00")),
        3: (0, 1, Decimal("0.00")),
    }
    scores = {r[0]: r[4:] for r in rows_of(scoring.rfm_quintile_scores(metrics))}
    assert scores == {1: (1, 1, 3), 2: (5, 5, 5), 3: (3, 3, 1)}


def test_reference_date_ignores_dropped_lines(clean):
    assert rows_of(rfm.reference_date(clean)) == [(dt.datetime(2020, 3, 2, 9, 0),)]


def test_top_countries_rounds_half_up(clean):
    got = rows_of(reports.top_countries(clean))
    assert got == [
        ("UK", 2, Decimal("33"), Decimal("56.5")),
        ("France", 1, Decimal("25"), Decimal("43.5")),
        ("Spain", 1, Decimal("0"), Decimal("0.0")),
    ]


def test_monthly_revenue(clean):
    got = rows_of(insights.monthly_revenue(clean))
    assert got == [
        (dt.date(2020, 1, 1), 1, 1, Decimal("12.50")),
        (dt.date(2020, 2, 1), 1, 1, Decimal("20.00")),
        (dt.date(2020, 3, 1), 2, 2, Decimal("25.00")),
    ]


def test_latest_country_prefers_undated_then_least_country(spark):
    rows = [
        ("1", "A", "x", 1, "2020-01-01 10:00", 1.0, "7", "Spain"),
        ("2", "A", "x", 1, None, 1.0, "7", None),
        ("3", "A", "x", 1, None, 1.0, "7", "Italy"),
        ("4", "A", "x", 1, "2020-01-02 10:00", 1.0, "8", None),
        ("5", "A", "x", 1, "2020-01-02 10:00", 1.0, "8", "Malta"),
    ]
    clean = cleaning.clean_transactions(handmade_lines(spark, rows))
    got = dict(rows_of(rfm.latest_customer_country(clean)))
    assert got == {7: "Italy", 8: "Malta"}


def test_blank_customer_is_missing_and_bad_number_fails(spark):
    rows = [
        ("1", "A", "x", 1, "2020-01-01 10:00", 1.0, "   ", "UK"),
        ("2", "A", "x", 1, "2020-01-01 10:00", 1.0, " 20386.0 ", "UK"),
    ]
    clean = cleaning.clean_transactions(handmade_lines(spark, rows))
    assert [r[0] for r in rows_of(clean)] == [20386]
    bad = [("3", "A", "x", 1, "2020-01-01 10:00", 1.0, "abc", "UK")]
    with pytest.raises(Exception):
        cleaning.clean_transactions(handmade_lines(spark, bad)).collect()


def test_quintile_and_tile_boundaries(spark):
    rfm_rows = spark.createDataFrame(
        [(i, 0, i, Decimal(i)) for i in range(1, 8)],
        "customer_id bigint, recency_days int, frequency bigint, monetary decimal(18,2)",
    )
    quint = sorted(rows_of(scoring.rfm_quintile_scores(rfm_rows)))
    assert [r[5] for r in quint] == [1, 1, 2, 3, 4, 5, 5]
    tiles = sorted(rows_of(scoring.rfm_ntile_scores(rfm_rows)))
    assert [r[5] for r in tiles] == [1, 1, 2, 2, 3, 4, 5]
    one = rfm_rows.where("customer_id = 1")
    with pytest.raises(Exception):
        scoring.rfm_quintile_scores(one).collect()


def test_rule_labels(spark):
    tiles = spark.createDataFrame(
        [(1, 0, 1, Decimal(1), 4, 4, 4), (2, 0, 1, Decimal(1), 4, 4, 3),
         (3, 0, 1, Decimal(1), 2, 3, 1), (4, 0, 1, Decimal(1), 5, 2, 5)],
        "customer_id bigint, recency_days int, frequency bigint, monetary decimal(18,2), "
        "r_score int, f_score int, m_score int",
    )
    got = {r[0]: (r[7], r[8]) for r in rows_of(scoring.rfm_rule_segments(tiles))}
    assert got == {
        1: (12, "Champions"),
        2: (11, "Loyal Customers"),
        3: (6, "At Risk"),
        4: (12, "Lost / Churned"),
    }


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_clean_lines_and_metrics_match_duckdb(spark, sf):
    con = duck(sf)
    lines = read_invoice_lines(spark, data_dir(sf))
    clean = cleaning.clean_transactions(lines).cache()
    assert_same_rows(clean, con, cleaning.CLEAN_LINES_SQL)
    assert_same_rows(rfm.customer_orders(clean), con, with_clean(rfm.CUSTOMER_ORDERS_SQL, cleaning.CLEAN_LINES_SQL))
    assert_same_rows(rfm.rfm_table(clean), con, with_clean(rfm.RFM_TABLE_SQL, cleaning.CLEAN_LINES_SQL))
    assert_same_rows(
        rfm.latest_customer_country(clean), con,
        with_clean(rfm.LATEST_CUSTOMER_COUNTRY_SQL, cleaning.CLEAN_LINES_SQL),
    )
    assert_same_rows(cleaning.cleaning_audit(lines), con, cleaning.CLEANING_AUDIT_SQL)
    assert_same_rows(rfm.reference_date(clean), con, with_clean(rfm.REFERENCE_DATE_SQL, cleaning.CLEAN_LINES_SQL))


def test_audit_adds_up(spark):
    audit = dict((r[0], r[1]) for r in rows_of(cleaning.cleaning_audit(read_invoice_lines(spark, data_dir("sf0.01")))))
    assert audit["failed_any"] + audit["duplicate_surplus"] + audit["clean_lines"] == audit["raw_lines"]


def test_scores_match_duckdb(spark):
    con = duck("sf0.01")
    metrics = rfm.rfm_table(cleaning.clean_transactions(read_invoice_lines(spark, data_dir("sf0.01")))).cache()
    con.execute(f"CREATE VIEW clean AS {cleaning.CLEAN_LINES_SQL}")
    con.execute(f"CREATE VIEW rfm AS {rfm.RFM_TABLE_SQL}")
    assert_same_rows(scoring.rfm_quintile_scores(metrics), con, scoring.RFM_QUINTILE_SCORES_SQL)
    assert_same_rows(scoring.rfm_ntile_scores(metrics), con, scoring.RFM_NTILE_SCORES_SQL)
    assert_same_rows(
        scoring.rfm_rule_segments(scoring.rfm_ntile_scores(metrics)), con, scoring.RFM_RULE_SEGMENTS_SQL
    )
    assert_same_rows(scoring.score_method_crosstab(metrics), con, scoring.SCORE_METHOD_CROSSTAB_SQL)
    scored = read_scored_customers(spark, data_dir("sf0.01"))
    rules = scoring.rfm_rule_segments(scoring.rfm_ntile_scores(metrics))
    assert_same_rows(insights.rule_cluster_crosstab(rules, scored), con, scoring.RULE_CLUSTER_CROSSTAB_SQL)


def test_results_ignore_the_session_time_zone(spark, scratch):
    import os

    from shoplens.sources.csv_files import read_transactions_csv

    # Made-up lines around a daylight-saving change in New York (2020-03-08).
    rows = [
        ("1", "A", "x", 1, "2020-03-08 02:30", 1.0, "7", "Spain"),
        ("2", "A", "x", 1, "2020-03-08 03:10", 1.0, "7", "Italy"),
        ("3", "A", "x", 1, "2020-03-07 12:00", 1.0, "8", "Malta"),
        ("4", "A", "x", 1, "2020-03-09 12:00", 1.0, "8", "Malta"),
    ]
    path = os.path.join(scratch, "dst.csv")
    with open(path, "w", encoding="latin-1") as fh:
        fh.write("a,b,c,d,e,f,g,h\n1,A,x,1,3/8/2020 2:30,1.0,7,UK\n")
    previous = spark.conf.get("spark.sql.session.timeZone")
    outcomes = []
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            clean = cleaning.clean_transactions(handmade_lines(spark, rows))
            outcomes.append(
                (
                    sorted(rows_of(rfm.latest_customer_country(clean))),
                    sorted(rows_of(rfm.rfm_table(clean))),
                    rows_of(read_transactions_csv(spark, path).select("invoice_date")),
                )
            )
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert outcomes[0] == outcomes[1]
    assert outcomes[0][0] == [(7, "Italy"), (8, "Malta")]
    assert outcomes[0][2] == [(dt.datetime(2020, 3, 8, 2, 30),)]
