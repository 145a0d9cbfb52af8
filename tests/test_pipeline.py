"""End-to-end jobs: incremental merge, segmentation run and refresh."""

from __future__ import annotations

import tempfile
from collections import defaultdict

import pytest

from shoplens.operators import cleaning, rfm
from shoplens.plans import pipeline
from shoplens.schemas import RAW_COLUMNS
from shoplens.sources.tables import read_invoice_lines, read_scored_customers
from tests.conftest import data_dir, normalise, rows_of


@pytest.mark.parametrize("cutoff", ["2023-06-01 00:00:00", "2024-06-01 00:00:00", "2030-01-01 00:00:00"])
def test_incremental_merge_equals_full_summary(spark, cutoff):
    lines = read_invoice_lines(spark, data_dir("sf0.001"))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    merged = pipeline.incremental_rfm_merge(lines, cutoff, work + "/summary", work + "/clean")
    want = rfm.customer_orders(cleaning.clean_transactions(lines))
    assert normalise(rows_of(merged)) == normalise(rows_of(want))


def _write_csv(spark, folder: str) -> str:
    path = folder + "/invoices.csv"
    (
        read_invoice_lines(spark, data_dir("sf0.001"))
        .select(*RAW_COLUMNS)
        .coalesce(1)
        .write.options(
            header=True, encoding="ISO-8859-1", timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        )
        .csv(path)
    )
    return path


def test_refresh_runs_once_and_labels_follow_clusters(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = _write_csv(spark, work)
    scored = pipeline.refresh_segments(spark, path, work + "/store", work + "/export", n_init=2)
    rows = rows_of(scored)
    metrics = rfm.rfm_table(cleaning.clean_transactions(read_invoice_lines(spark, data_dir("sf0.001"))))
    assert sorted(r[0] for r in rows) == sorted(r[0] for r in rows_of(metrics))
    by_segment = defaultdict(set)
    for r in rows:
        by_segment[r[7]].add(r[8])
    assert 3 <= len(by_segment) <= 6
    assert all(len(v) == 1 for v in by_segment.values())
    again = pipeline.refresh_segments(spark, path, work + "/store", work + "/export", n_init=2)
    assert normalise(rows_of(again.select(*scored.columns))) == normalise(rows)
    exported = spark.read.option("header", True).csv(work + "/export")
    assert exported.count() == len(rows)


def test_report_refresh_stores_seven_reports(spark):
    sf = data_dir("sf0.001")
    clean = cleaning.clean_transactions(read_invoice_lines(spark, sf))
    out = pipeline.report_refresh(
        read_scored_customers(spark, sf), clean, tempfile.mkdtemp(prefix="run-", dir="/tmp")
    )
    assert sorted(r[0] for r in rows_of(out)) == sorted(pipeline.BUSINESS_REPORTS)
