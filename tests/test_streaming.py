"""Streaming jobs: restarts neither lose nor repeat, and the final tables
equal the batch results."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from shoplens.operators import cleaning, insights, rfm, scoring
from shoplens.sources.tables import read_invoice_lines
from shoplens.streaming import jobs as streams
from shoplens.streaming.sources import invoice_line_stream
from shoplens.streaming.state_tables import read_state, write_missing_rows
from tests.conftest import data_dir, normalise, rows_of


def _arrivals(spark, folder: str, parts: int = 6) -> list:
    """Split the sf0.001 lines by arrival time into ``parts`` slices."""
    lines = read_invoice_lines(spark, data_dir("sf0.001"))
    bounds = lines.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) / parts
    slices = []
    for i in range(parts):
        start, end = lo + step * i, lo + step * (i + 1)
        cond = (F.col("ingested_at") >= F.lit(start)) & (
            (F.col("ingested_at") < F.lit(end)) if i < parts - 1 else F.lit(True)
        )
        slices.append(lines.where(cond))
    return slices


def _drop(slices, folder, which):
    for i in which:
        slices[i].write.mode("overwrite").parquet(os.path.join(folder, f"arrival={i:03d}"))


def test_clean_stream_survives_restart(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "in")
    slices = _arrivals(spark, src)
    _drop(slices, src, range(3))
    for _ in range(2):
        streams.stream_clean_lines(
            invoice_line_stream(spark, src, 1), work + "/clean", work + "/ck"
        ).awaitTermination()
        _drop(slices, src, range(3, 6))
    got = normalise(rows_of(spark.read.parquet(work + "/clean")))
    want = normalise(rows_of(cleaning.clean_transactions(read_invoice_lines(spark, data_dir("sf0.001")))))
    assert got == want


def test_clean_stream_without_its_checkpoint_appends_nothing_twice(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    slices = _arrivals(spark, work)
    _drop(slices, work + "/in", range(6))
    for attempt in range(2):
        streams.stream_clean_lines(
            invoice_line_stream(spark, work + "/in", 4), work + "/clean", f"{work}/checkpoint{attempt}"
        ).awaitTermination()
    stored = spark.read.parquet(work + "/clean")
    assert stored.count() == stored.distinct().count() > 0


def test_monthly_stream_derives_figures_from_sums_by_invoice(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    slices = _arrivals(spark, work)
    _drop(slices, work + "/in", range(6))
    streams.stream_monthly_revenue(
        invoice_line_stream(spark, work + "/in", 4), work + "/monthly", work + "/checkpoint"
    ).awaitTermination()
    lines = spark.read.parquet(work + "/monthly/clean_lines")
    sums = spark.read.parquet(work + "/monthly/invoices")
    invoices = lines.select(F.trunc("invoice_date", "month"), "invoice_no", "customer_id", "batch").distinct()
    assert sums.count() == invoices.count() < lines.count()


def test_rows_are_compared_whole_where_keys_are_shared(spark):
    schema = "invoice_no string, country string"
    stored = spark.createDataFrame([("1", None), ("1", "UK"), ("2", "UK")], schema)
    rows = spark.createDataFrame([("1", None), ("1", "FR"), ("2", None), ("3", "UK"), ("3", "UK")], schema)
    written = []
    write_missing_rows(rows, stored, "invoice_no", lambda new: written.extend(rows_of(new)))
    assert normalise(written) == normalise([("1", "FR"), ("2", None), ("3", "UK")])


def test_monthly_and_summary_streams_equal_batch(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "in")
    slices = _arrivals(spark, src)
    _drop(slices, src, range(2))
    for _ in range(2):
        streams.stream_monthly_revenue(
            invoice_line_stream(spark, src, 1), work + "/monthly", work + "/ck_m"
        ).awaitTermination()
        streams.stream_rule_segments(
            invoice_line_stream(spark, src, 2), work + "/summary", work + "/labels", work + "/ck_r"
        ).awaitTermination()
        _drop(slices, src, range(2, 6))
    clean = cleaning.clean_transactions(read_invoice_lines(spark, data_dir("sf0.001")))
    assert normalise(rows_of(read_state(spark, work + "/monthly"))) == normalise(
        rows_of(insights.monthly_revenue(clean))
    )
    assert normalise(rows_of(read_state(spark, work + "/summary"))) == normalise(
        rows_of(rfm.customer_orders(clean))
    )
    want = scoring.rfm_rule_segments(scoring.rfm_ntile_scores(rfm.rfm_table(clean)))
    assert normalise(rows_of(read_state(spark, work + "/labels"))) == normalise(rows_of(want))
