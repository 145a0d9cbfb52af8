"""CSV sources and sinks, the raw table load and table replacement."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from shoplens.plans import jobs
from shoplens.schemas import RAW_LINE_SCHEMA
from shoplens.sources import csv_files
from shoplens.sources.raw_lines import load_raw_lines
from shoplens.sources.tables import read_scored_customers, table_has_rows
from tests.conftest import data_dir, rows_of
from tests.handmade import scored_rows

# Made-up invoice file: a one-byte Latin-1 accent, doubled quotes, a quoted
# comma, NA as customer, an empty country and a sub-cent price.
INVOICE_CSV = (
    "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\r\n"
    '500,10A,CAF\xc9 MUG,2,2023-01-05 10:30:00,1.25,20386.0,France\r\n'
    '501,10B,"SIGN ""HOME"", SWEET",1,1/6/2023 9:05,0.005,NA,\r\n'
    "502,10C, spaced ,3,2023-01-07 08:00:00,2.5, 20386.0 ,United Kingdom \r\n"
)


def _write(folder: str, name: str, text: str, encoding: str = "latin-1") -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(text.encode(encoding))
    return path


def test_reads_latin1_csv_by_position(spark, scratch):
    path = _write(scratch, "invoices.csv", INVOICE_CSV)
    rows = sorted(rows_of(csv_files.read_transactions_csv(spark, path)))
    assert rows[0][2] == "CAFÉ MUG" and rows[0][6] == "20386.0"
    assert rows[1][2] == 'SIGN "HOME", SWEET'
    assert rows[1][5] == 0.005 and rows[1][6] is None and rows[1][7] is None
    assert rows[1][4].isoformat() == "2023-01-06T09:05:00"
    assert rows[2][2] == " spaced " and rows[2][7] == "United Kingdom "


def test_csv_errors(spark, scratch):
    with pytest.raises(FileNotFoundError):
        csv_files.read_transactions_csv(spark, os.path.join(scratch, "absent.csv"))
    seven = _write(scratch, "seven.csv", "a,b,c,d,e,f,g\n1,2,3,4,2023-01-01 00:00:00,6,7\n")
    with pytest.raises(ValueError):
        csv_files.read_transactions_csv(spark, seven)
    ragged = _write(scratch, "ragged.csv", "a,b,c,d,e,f,g,h\n1,2,3,4,2023-01-01 00:00:00,6,7,8,9\n")
    with pytest.raises(Exception):
        csv_files.read_transactions_csv(spark, ragged).collect()
    with pytest.raises(Exception):
        csv_files.read_transactions_csv(spark, ragged).count()


def test_raw_load_happens_once(spark, scratch):
    path = _write(scratch, "load.csv", INVOICE_CSV)
    table = os.path.join(scratch, "raw_lines")
    first, loaded = load_raw_lines(spark, path, table)
    assert loaded and first.count() == 2
    second, loaded_again = load_raw_lines(spark, path, table)
    assert not loaded_again and second.count() == 2
    assert table_has_rows(spark, table)


def test_rows_without_a_success_marker_are_not_loaded_again(spark, scratch):
    path = _write(scratch, "unmarked.csv", INVOICE_CSV)
    table = os.path.join(scratch, "unmarked_lines")
    lines = spark.createDataFrame([("1", "A", "mug", 1, None, 1.0, "7.0", "UK")], RAW_LINE_SCHEMA)
    lines.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(table)
    assert "_SUCCESS" not in os.listdir(table)
    rows, loaded = load_raw_lines(spark, path, table)
    assert not loaded and rows.count() == 1


def test_a_job_replaces_its_table_on_the_next_run(spark):
    first = jobs.clean_transactions(spark, data_dir("sf0.001"))
    folders, rows = {os.path.dirname(f) for f in first.inputFiles()}, first.count()
    second = jobs.clean_transactions(spark, data_dir("sf0.001"))
    assert {os.path.dirname(f) for f in second.inputFiles()} == folders and second.count() == rows


def test_export_keeps_spaces_around_labels(spark, scratch):
    scored = scored_rows(spark, [(1, 1, 1, 1, " At Risk ")])
    target = os.path.join(scratch, "spaced")
    csv_files.export_scored_csv(scored, target)
    assert rows_of(csv_files.read_scored_csv(spark, target)) == rows_of(scored)


def test_scored_export_round_trip(spark, scratch):
    scored = read_scored_customers(spark, data_dir("sf0.01"))
    target = os.path.join(scratch, "deep", "folders", "rfm_scored")
    csv_files.export_scored_csv(scored, target)
    csv_files.export_scored_csv(scored, target)
    back = csv_files.read_scored_csv(spark, target)
    assert sorted(rows_of(back)) == sorted(rows_of(scored))
    with pytest.raises(FileNotFoundError, match="run the segmentation first"):
        csv_files.read_scored_csv(spark, os.path.join(scratch, "nothing"))
    assert Decimal(str(rows_of(back)[0][3])).as_tuple().exponent >= -2


def test_create_raw_table_declares_empty_typed_table(spark, scratch):
    from shoplens.schemas import RAW_LINE_SCHEMA
    from shoplens.sources.raw_lines import create_raw_table

    path = os.path.join(scratch, "declared_raw")
    assert create_raw_table(spark, path)
    assert not create_raw_table(spark, path)
    table = spark.read.parquet(path)
    assert table.count() == 0
    assert [f.name for f in table.schema.fields] == [f.name for f in RAW_LINE_SCHEMA.fields]
    assert not table_has_rows(spark, path)


def test_scored_export_matches_columns_by_name(spark, scratch):
    folder = os.path.join(scratch, "reordered")
    os.makedirs(folder)
    _write(
        folder,
        "part-0.csv",
        "segment_label,customer_id,recency_days,frequency,monetary,R_score,F_score,M_score,segment\n"
        "At Risk,20386,12,3,45.5,2,3,4,1\n",
        encoding="utf-8",
    )
    rows = rows_of(csv_files.read_scored_csv(spark, folder))
    assert rows == [(20386, 12, 3, 45.5, 2, 3, 4, 1, "At Risk")]
