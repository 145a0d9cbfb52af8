"""Small invoice tables built inside the tests.

All rows are made up for the tests; they mirror the kinds of dirt the shop's
export carries: copies, returns, cancellations, anonymous sales, missing codes
and a sub-cent price.
"""

from __future__ import annotations

import datetime as dt

from shoplens.schemas import INVOICE_LINE_SCHEMA, SCORED_EXPORT_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


ARRIVED = ts("2020-03-10 00:00")

# invoice_no, stock_code, description, quantity, invoice_date, unit_price,
# customer_id, country
HANDMADE_LINES = [
    ("1001", "A", "mug", 2, "2020-01-01 18:00", 5.00, "1.0", "UK"),
    ("1001", "A", "blue mug", 2, "2020-01-01 18:00", 5.00, "1.0", "UK"),
    ("1001", "B", "tray", 1, "2020-01-01 18:00", 2.50, "1.0", "UK"),
    ("1002", "A", "mug", 4, "2020-02-10 12:00", 5.00, "2.0", "UK"),
    ("1003", "B", "tray", 10, "2020-03-02 09:00", 2.50, "2.0", "France"),
    ("C1004", "A", "mug", 1, "2020-03-05 10:00", 5.00, "2.0", "France"),
    ("1005", "A", "mug", -1, "2020-03-06 10:00", 5.00, "1.0", "UK"),
    ("1006", "B", "tray", 1, "2020-03-07 10:00", 0.0, "1.0", "UK"),
    ("1007", "A", "mug", 3, "2020-03-08 10:00", 5.00, None, "UK"),
    ("1008", None, "mug", 1, "2020-03-09 10:00", 5.00, "3.0", "Spain"),
    (None, "A", "mug", 1, "2020-03-09 10:00", 5.00, "3.0", "Spain"),
    ("c1009", "Z", "pad", 1, "2020-03-01 10:00", 0.001, "3.0", "Spain"),
]


def handmade_lines(spark, rows=HANDMADE_LINES):
    data = [
        (inv, code, desc, qty, ts(date) if date else None, price, cust, country, ARRIVED)
        for inv, code, desc, qty, date, price, cust, country in rows
    ]
    return spark.createDataFrame(data, INVOICE_LINE_SCHEMA)


def scored_rows(spark, rows):
    """Scored customers from (customer_id, recency, frequency, monetary, label)
    tuples; scores and segment are filled with fixed values."""
    data = [(c, r, f, float(m), 3, 3, 3, 0, label) for c, r, f, m, label in rows]
    return spark.createDataFrame(data, SCORED_EXPORT_SCHEMA)
