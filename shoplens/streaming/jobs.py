"""Streaming jobs: clean lines, monthly revenue, customer summaries, rule
labels and lookups, kept current as files arrive.

Exactly-once rests on the sinks: they are either Spark's file sink (its commit
log makes appends exactly-once) or ``foreachBatch`` writes into tables that a
replayed batch leaves the same (see :mod:`shoplens.streaming.state_tables`).

A line redelivered days or months later, in any batch and across restarts, counts
once: each batch is compared with the stored lines of the invoices it shares with
them.  That costs far less than a look into streaming state for every line.

Monthly figures and customer summaries count distinct customers and invoices, so
they can't be summed over batches.  Their streams store the distinct clean lines
beside the table, and the sums of each batch by invoice, from which the figures
are derived after each batch.  Alerts are derived in the same way from the first
and last purchases of each batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators.cleaning import filter_valid_lines, normalize_types
from shoplens.operators.dashboard import lookup_customers
from shoplens.operators.insights import month_invoices, revenue_of_months
from shoplens.operators.reengagement import churn_trigger_days, merge_periods, purchase_periods, silence_alerts
from shoplens.operators.rfm import invoice_totals, orders_of_invoices, rfm_from_orders
from shoplens.operators.scoring import rfm_ntile_scores, rfm_rule_segments
from shoplens.schemas import CLEAN_COLUMNS, CLEAN_LINE_SCHEMA
from shoplens.sources.tables import append_table, create_table
from shoplens.streaming.state_tables import (
    read_state,
    store_batch,
    store_new_rows,
    upsert_state,
    write_missing_rows,
    write_state,
)


def clean_line_candidates(lines: DataFrame) -> DataFrame:
    """Valid, typed lines of a stream, before de-duplication."""
    return normalize_types(filter_valid_lines(lines)).select(*CLEAN_COLUMNS)


def _add_invoices(
    batch: DataFrame, table_root: str, batch_id: int, sums: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Store a batch's new clean lines and their ``sums`` beside the table at ``table_root``.

    Returns the sums of this batch and those of all batches so far.  An invoice
    whose lines came in several batches has a row for each.
    """
    root = table_root.rstrip("/")
    new = store_new_rows(batch, f"{root}/clean_lines", batch_id, "invoice_no")
    return store_batch(sums(new), f"{root}/invoices", batch_id)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_clean_lines(
    lines: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each new distinct clean line to the clean lines table once.

    Late lines are kept.  Stopping and restarting with the same checkpoint
    resumes where the stream stopped.  An interrupted batch runs again and
    appends only those of its lines that the table lacks.
    """
    create_table(lines.sparkSession, table_path, CLEAN_LINE_SCHEMA)

    def append(batch: DataFrame, batch_id: int) -> None:
        stored = batch.sparkSession.read.schema(CLEAN_LINE_SCHEMA).parquet(table_path)
        write_missing_rows(batch, stored, "invoice_no", lambda new: append_table(new, table_path))

    writer = (
        clean_line_candidates(lines)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(append)
    )
    return _run(writer, available_now)


def stream_monthly_revenue(
    lines: DataFrame, table_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the monthly revenue table current; a late line updates its own month."""
    def refresh(batch: DataFrame, batch_id: int) -> None:
        _, invoices = _add_invoices(batch, table_root, batch_id, month_invoices)
        write_state(revenue_of_months(invoices), table_root, batch_id)

    writer = (
        clean_line_candidates(lines)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(refresh)
    )
    return _run(writer, available_now)


def _upsert_summary(batch: DataFrame, table_root: str, batch_id: int) -> None:
    """Bring the order summary of every customer with new lines up to date."""
    new, known = _add_invoices(batch, table_root, batch_id, invoice_totals)
    touched = known.join(new.select("customer_id").distinct(), "customer_id", "left_semi")
    whole = touched.groupBy("customer_id", "invoice_no").agg(
        F.max("last_date").alias("last_date"), F.sum("amount").alias("amount")
    )
    upsert_state(orders_of_invoices(whole), table_root, batch_id, ["customer_id"])


def stream_customer_rfm_upsert(
    lines: DataFrame, table_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Upsert the customers each batch touched into the order summary table."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        _upsert_summary(batch, table_root, batch_id)

    writer = (
        clean_line_candidates(lines)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
    )
    return _run(writer, available_now)


def stream_rule_segments(
    lines: DataFrame,
    summary_root: str,
    labels_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a rule-labelled customer table current.

    Each batch upserts the touched customers into the order summary, then
    relabels every customer from the whole summary: tile scores are relative
    to all customers and recency to the latest purchase, so any customer's
    label may change.
    """
    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _upsert_summary(batch, summary_root, batch_id)
        summary = read_state(spark, summary_root)
        if summary is None:
            return
        labelled = rfm_rule_segments(rfm_ntile_scores(rfm_from_orders(summary)))
        write_state(labelled, labels_root, batch_id)

    writer = (
        clean_line_candidates(lines)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(refresh)
    )
    return _run(writer, available_now)


def stream_reengagement_alerts(
    lines: DataFrame, scored: DataFrame, alerts_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep a table of alerts for customers who stay away longer than the churn trigger.

    The trigger is the median recency of the At Risk customers in ``scored``,
    which must stay the same for one checkpoint.  Every batch replaces the
    table, as time passes for all customers alike, so a late line changes or
    withdraws the alerts it disproves.  Stored beside the table are the first and
    last purchase of each customer in every period as long as the trigger, batch
    by batch; repeated lines change nothing in them, so none has to be remembered.
    """
    days = churn_trigger_days(scored)
    if days is None:
        lines, days = lines.where(F.lit(False)), 0

    def refresh(batch: DataFrame, batch_id: int) -> None:
        _, periods = store_batch(purchase_periods(batch, days), f"{alerts_root.rstrip('/')}/periods", batch_id)
        write_state(silence_alerts(merge_periods(periods), days), alerts_root, batch_id)

    writer = (
        clean_line_candidates(lines)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(refresh)
    )
    return _run(writer, available_now)


def stream_lookup_customers(
    requests: DataFrame,
    scored: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Answer lookups as they are typed, appending answers exactly once.

    ``scored`` is a fixed table joined to every micro-batch by customer id;
    a micro-batch is bounded by the trigger, so its hottest customer is too.
    """
    writer = (
        lookup_customers(requests, scored, salt_buckets=None)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", table_path)
        .outputMode("append")
    )
    return _run(writer, available_now)
