"""Explicit schemas of every table the library reads or writes.

Types are fixed here once; the library never infers a schema from data.
"""

from pyspark.sql import types as T

# The eight columns of the shop's invoice file, named by position.
RAW_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]

RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

# Raw lines as the hourly export delivers them: the eight columns plus the
# hour at which the line arrived.
INVOICE_LINE_SCHEMA = T.StructType(
    RAW_LINE_SCHEMA.fields + [T.StructField("ingested_at", T.TimestampNTZType())]
)

CLEAN_COLUMNS = [
    "customer_id",
    "invoice_no",
    "stock_code",
    "quantity",
    "invoice_date",
    "unit_price",
    "country",
]

CLEAN_LINE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("country", T.StringType()),
    ]
)

CUSTOMER_ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("last_purchase_date", T.TimestampNTZType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DecimalType(18, 2)),
    ]
)

RFM_COLUMNS = ["customer_id", "recency_days", "frequency", "monetary"]

SCORED_COLUMNS = RFM_COLUMNS + [
    "R_score",
    "F_score",
    "M_score",
    "segment",
    "segment_label",
]

# The scored-customer export as the dashboard reads it: money as a double.
SCORED_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("recency_days", T.IntegerType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DoubleType()),
        T.StructField("R_score", T.IntegerType()),
        T.StructField("F_score", T.IntegerType()),
        T.StructField("M_score", T.IntegerType()),
        T.StructField("segment", T.IntegerType()),
        T.StructField("segment_label", T.StringType()),
    ]
)

LOOKUP_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("input", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("stock_code", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)
