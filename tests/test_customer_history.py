"""Month-end segments, win-back rates, alerts, offers, returns and forecasts."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter
from decimal import Decimal as D
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shoplens.functions.duck_sql import with_clean
from shoplens.operators import cleaning, forecasts, history, products, reengagement, rfm
from shoplens.plans.pipeline import label_moves
from shoplens.schemas import CLEAN_LINE_SCHEMA, PRODUCT_SCHEMA
from shoplens.sources.csv_files import read_transactions_csv
from shoplens.sources.tables import read_invoice_lines, read_products, read_scored_customers
from shoplens.streaming import jobs as streams
from shoplens.streaming.sources import invoice_line_stream
from shoplens.streaming.state_tables import read_state
from tests.conftest import assert_same_rows, data_dir, duck, normalise, rows_of
from tests.handmade import handmade_lines, scored_rows, ts

LOST = "Lost / Churned"


def clean_lines(spark, purchases):
    """Clean lines from (customer_id, invoice_no, stock_code, day, price) tuples."""
    rows = [(c, i, s, 1, ts(f"{day} 12:00"), D(price), "UK") for c, i, s, day, price in purchases]
    return spark.createDataFrame(rows, CLEAN_LINE_SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    folder = data_dir("odd")
    return cleaning.clean_transactions(read_invoice_lines(spark, folder)).cache(), read_scored_customers(spark, folder)


def test_new_reports_match_duckdb(spark, odd):
    clean, scored = odd
    listed = read_products(spark, data_dir("odd"))
    con = duck("odd")
    for got, sql in [
        (history.monthly_segment_moves(clean), history.MONTHLY_SEGMENT_MOVES_SQL),
        (history.observed_winback_rates(clean), history.OBSERVED_WINBACK_RATES_SQL),
        (products.cross_sell_offers(clean, scored, listed), products.CROSS_SELL_OFFERS_SQL),
        (products.category_revenue_by_segment(clean, scored, listed), products.CATEGORY_REVENUE_BY_SEGMENT_SQL),
    ]:
        assert_same_rows(got, con, with_clean(sql, cleaning.CLEAN_LINES_SQL))
    assert_same_rows(rfm.net_customer_spend(read_invoice_lines(spark, data_dir("odd"))), con, rfm.NET_CUSTOMER_SPEND_SQL)


def test_a_month_depends_on_earlier_lines_only(spark):
    lines = clean_lines(spark, [(1, "1", "A", "2024-01-31", "5"), (2, "2", "A", "2024-03-01", "5"), (1, "3", "A", "2024-04-02", "9")])
    january, february, march = (dt.date(2024, m, 1) for m in (1, 2, 3))
    first = [(january, None, LOST, 1), (february, LOST, LOST, 1), (march, LOST, LOST, 1), (march, None, LOST, 1)]
    moves = normalise(rows_of(history.monthly_segment_moves(lines)))
    assert [r for r in moves if r[0] <= march] == normalise(first)
    assert normalise(rows_of(history.monthly_segment_moves(lines.where("month(invoice_date) < 4")))) == normalise(first)


def test_months_without_customers_at_risk_have_no_rate(spark):
    lines = clean_lines(spark, [(1, "1", "A", "2024-01-05", "5"), (1, "2", "A", "2024-05-20", "5")])
    assert rows_of(history.observed_winback_rates(lines).orderBy("month")) == [(dt.date(2024, 1, 1), 0, 0, None, D(0))]


def test_silence_raises_alerts_until_the_next_purchase(spark):
    days = ["2024-01-01", "2024-01-05", "2024-01-15", "2024-01-26", "2024-02-20"]
    lines = clean_lines(spark, [(1, str(i), "A", day, "5") for i, day in enumerate(days)] + [(2, "9", "A", "2024-02-12", "5")])
    at = lambda day: ts(f"{day} 12:00")
    want = [
        (1, at("2024-01-15"), at("2024-01-25"), at("2024-01-26")),
        (1, at("2024-01-26"), at("2024-02-05"), at("2024-02-20")),
    ]
    assert sorted(rows_of(reengagement.silence_alerts(reengagement.purchase_periods(lines, 10), 10))) == want


def test_alert_stream_withdraws_alerts_and_survives_a_restart(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = read_invoice_lines(spark, data_dir("sf0.001")).withColumn("part", F.pmod(F.xxhash64("invoice_no"), F.lit(3)))
    scored = scored_rows(spark, [(1, 20, 1, 1, "At Risk"), (2, 40, 1, 1, "At Risk")])
    alerts = []
    # Lines come in no order of time, so each batch disproves some alerts of the one before.
    for part in range(3):
        lines.where(F.coalesce("part", F.lit(0)) == part).drop("part").write.parquet(f"{work}/in/arrival={part}")
        source = invoice_line_stream(spark, f"{work}/in", 1)
        streams.stream_reengagement_alerts(source, scored, work + "/alerts", work + "/checkpoint").awaitTermination()
        alerts.append(normalise(rows_of(read_state(spark, work + "/alerts"))))
    clean = cleaning.clean_transactions(lines)
    want = normalise(rows_of(reengagement.silence_alerts(reengagement.purchase_periods(clean, 30), 30)))
    assert alerts[2] == want and want and set(alerts[0]) - set(want)


def test_alert_stream_stores_a_few_rows_instead_of_streaming_state(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    handmade_lines(spark).coalesce(1).write.parquet(f"{work}/in")
    scored = scored_rows(spark, [(1, 30, 1, 1, "At Risk")])
    query = streams.stream_reengagement_alerts(invoice_line_stream(spark, f"{work}/in"), scored, work + "/alerts", work + "/checkpoint")
    query.awaitTermination()
    assert query.lastProgress.stateOperators == []
    periods = spark.read.parquet(work + "/alerts/periods")
    assert periods.count() == periods.select("customer_id", "period").distinct().count() > 0
    assert rows_of(read_state(spark, work + "/alerts")) == [(1, ts("2020-01-01 18:00"), ts("2020-01-31 18:00"), None)]


def test_pairs_of_large_orders_are_counted_in_parts(spark, monkeypatch):
    monkeypatch.setattr(products, "_PRODUCTS_PER_TASK", 4)
    orders = {f"o{i}": [f"p{k}" for k in range(30) if k % (i + 1) == 0] for i in range(5)}
    baskets = spark.createDataFrame([(o, p) for o, ps in orders.items() for p in ps], "invoice_no string, stock_code string")
    want = Counter(pair for ps in orders.values() for pair in combinations(sorted(ps), 2))
    got = {(a, b): n for a, b, n in rows_of(products.order_pairs(baskets, 2))}
    assert got == {pair: n for pair, n in want.items() if n >= 2}


def test_offers_name_the_product_that_predicts_them_best(spark):
    # Five orders hold A, B and C, and one more holds A alone; customer 7 bought A and B.
    orders = [(100 + i, f"o{i}", code, "2024-01-01", "5") for i in range(5) for code in "ABC"]
    lines = clean_lines(spark, [*orders, (200, "o9", "A", "2024-01-02", "5"), (7, "x", "A", "2024-01-03", "5"), (7, "y", "B", "2024-01-03", "5")])
    scored = scored_rows(spark, [(7, 1, 1, 1, "Potential Loyalists"), (200, 1, 1, 1, LOST)])
    listed = spark.createDataFrame([("A", "x"), ("B", "x"), ("C", None)], PRODUCT_SCHEMA)
    assert rows_of(products.cross_sell_offers(lines, scored, listed)) == [(7, 1, "C", "B", pytest.approx(5 / 6))]


def test_a_product_brings_no_more_candidates_than_offers(spark):
    # Every product is ordered with all others; customer 1 owns many of them, customer 2 one.
    partners = products.product_partners(
        spark.createDataFrame([(f"o{i}", k) for i in range(5) for k in range(40)], "invoice_no string, stock_code int")
    )
    owned = spark.createDataFrame([(1, list(range(20))), (2, [3])], "customer_id bigint, codes array<int>")
    got = Counter((c, a) for c, a, _, _ in rows_of(products.best_partners(owned, partners)))
    assert got == {**{(1, a): products.OFFERS for a in range(20)}, (2, 3): products.OFFERS}


def test_returns_count_once_and_moves_include_strangers(spark):
    rows = [
        ("1", "A", "mug", 2, "2020-01-01 18:00", 5.0, "1.0", "UK"),
        ("C2", "A", "mug", -3, "2020-01-02 18:00", 5.0, "1.0", "UK"),
        ("C2", "A", "MUG", -3, "2020-01-02 18:00", 5.0, "1", "UK"),
        ("3", "A", "mug", -1, "2020-01-02 18:00", 2.0, "2", "UK"),
        ("C4", "A", "mug", 1, "2020-01-02 18:00", 2.0, "2", "UK"),
    ]
    assert sorted(rows_of(rfm.net_customer_spend(handmade_lines(spark, rows)))) == [(1, 10, 15, -5), (2, 0, 2, -2)]
    before = scored_rows(spark, [(1, 1, 1, 1, "a"), (2, 1, 1, 1, "a"), (3, 1, 1, 1, "b")])
    now = scored_rows(spark, [(1, 1, 1, 1, "b"), (2, 1, 1, 1, "a"), (4, 1, 1, 1, "a")])
    assert set(rows_of(label_moves(before, now))) == {("a", "a", 1, 2), ("a", "b", 1, 2), ("b", None, 1, 1), (None, "a", 1, 1)}


def test_forecasts_hold_in_hindsight_and_learn_nothing_from_later_lines(spark):
    clean = cleaning.clean_transactions(read_invoice_lines(spark, data_dir("sf0.1"))).cache()
    latest = clean.agg(F.max("invoice_date")).first()[0]
    churn = forecasts.churn_probability(clean).where("churned IS NOT NULL").toPandas()
    quiet = clean.where(F.col("invoice_date") <= latest - dt.timedelta(90)).groupBy("customer_id").agg(F.max("invoice_date").alias("last"))
    churn = churn.merge(quiet.toPandas(), on="customer_id")

    def right_order(score):
        """Share of pairs of a churned and a returned customer in which the churned one has the higher score."""
        rank, gone = score.rank(), churn.churned.astype(bool)
        return (rank[gone].sum() - gone.sum() * (gone.sum() + 1) / 2) / (gone.sum() * (~gone).sum())

    assert abs(churn.churn_probability.mean() - churn.churned.mean()) < 0.1
    assert right_order(churn.churn_probability) > right_order(-churn["last"].astype("int64")) - 0.05

    value = forecasts.customer_lifetime_value(clean).where("actual_spend IS NOT NULL").toPandas()
    actual, tenth = value.actual_spend.astype(float), len(value) // 10
    assert 0.5 < value.expected_spend.sum() / actual.sum() < 2
    past = clean.where(F.col("invoice_date") <= latest - dt.timedelta(180)).groupBy("customer_id").agg(F.sum(cleaning.line_amount()).alias("past"))
    past = value.merge(past.toPandas(), on="customer_id").past.astype(float)
    assert actual[value.expected_spend.nlargest(tenth).index].sum() > 0.95 * actual[past.nlargest(tenth).index].sum()

    for forecast, column in ((forecasts.churn_probability, "churned"), (forecasts.customer_lifetime_value, "actual_spend")):
        days = 90 if column == "churned" else 180
        kept = clean.where(F.col("invoice_date") <= latest - dt.timedelta(days)).union(clean.where(F.col("invoice_date") == latest))
        pick = lambda lines: normalise(rows_of(forecast(lines).where(f"{column} IS NOT NULL").drop(column)))
        assert pick(kept) == pick(clean)


def test_forecasts_of_a_short_history(spark):
    lines = clean_lines(spark, [(1, "1", "A", "2024-01-05", "90")])
    assert rows_of(forecasts.churn_probability(lines)) == [(1, ts("2024-01-05 12:00"), 0.5, None)]
    assert rows_of(forecasts.customer_lifetime_value(lines)) == [(1, ts("2024-01-05 12:00"), 180.0, None)]
    assert rows_of(forecasts.churn_probability(lines.limit(0))) == []
