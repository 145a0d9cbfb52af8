"""The segmentation run and the jobs around it.

Table layout of one run (all Parquet folders under a store folder):

    raw_lines/         the loaded invoice lines with a customer id
    clean_lines/       distinct valid purchase lines
    customer_metrics/  one RFM row per customer
    scored_customers/  metrics, scores, cluster and label per customer
    reports/<name>/    the business reports of the last refresh
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators import clustering, labels, reports, scoring
from shoplens.operators.cleaning import clean_transactions, line_amount
from shoplens.operators.rfm import customer_orders, rfm_table
from shoplens.session import ensure_checkpoint_dir, scratch_folder
from shoplens.sources.csv_files import export_scored_csv
from shoplens.sources.raw_lines import load_raw_lines
from shoplens.sources.tables import replace_table, table_has_rows

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Store:
    """Locations of a run's tables under one folder."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def raw(self) -> str:
        return self.path("raw_lines")

    @property
    def clean(self) -> str:
        return self.path("clean_lines")

    @property
    def metrics(self) -> str:
        return self.path("customer_metrics")

    @property
    def scored(self) -> str:
        return self.path("scored_customers")


def score_and_cluster(rfm: DataFrame, **sweep_options) -> tuple[DataFrame, list[clustering.KChoice]]:
    """Quintile scores, the chosen clustering and cluster names for every customer.

    Labels come from the exact mean scores of each cluster; two clusters may
    share a label.  The names table has one row per cluster and is broadcast.
    """
    quint = scoring.rfm_quintile_scores(rfm)
    featured = clustering.with_features(quint)
    results = clustering.sweep_k(featured.select("customer_id", *clustering.FEATURES), **sweep_options)
    best = next(r for r in results if r.chosen)
    clustered = featured.select(*quint.columns, best.model.assign().alias("segment"))
    names = labels.name_segments(labels.cluster_profile(clustered)).select(
        "segment", F.col("label").alias("segment_label")
    )
    scored = clustered.join(F.broadcast(names), "segment").select(
        "customer_id", "recency_days", "frequency", "monetary",
        "R_score", "F_score", "M_score", "segment", "segment_label",
    )
    return scored, results


def segment_customers(
    rfm: DataFrame, scored_table: str, export_path: str, **sweep_options
) -> DataFrame:
    """Score, cluster and name all customers; store them as a table, then
    write the CSV export from what was stored.

    Prints the silhouette and smallest share of each k tried and the profile
    of every named cluster, so that a person can review the names, and warns
    when two clusters share a label or none is named At Risk.
    """
    spark = rfm.sparkSession
    scored, results = score_and_cluster(rfm, **sweep_options)
    clustering.choice_table(spark, results).show()
    stored = replace_table(scored, scored_table)
    # One row per cluster, a bound set by k.
    profile = labels.named_profile(stored)
    profile = spark.createDataFrame(profile.orderBy("segment").collect(), profile.schema)
    profile.show(truncate=False)
    labels.label_checks(profile)
    export_scored_csv(stored, export_path)
    return stored


def label_moves(before: DataFrame, now: DataFrame) -> DataFrame:
    """How many customers went from each label of ``before`` to each label of ``now``.

    Both have one row per customer with ``segment_label``.  A customer missing
    from one of them has null for its label.
    """
    before = before.select("customer_id", F.col("segment_label").alias("earlier_label"))
    pairs = before.join(now.select("customer_id", F.col("segment_label").alias("current_label")), "customer_id", "full")
    moves = pairs.groupBy("earlier_label", "current_label").agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    # At most one row for each pair of labels.
    return moves.withColumn("earlier_customers", F.sum("customers").over(Window.partitionBy("earlier_label")))


def segment_migration(
    rfm: DataFrame, earlier: DataFrame, scored_table: str, export_path: str, **sweep_options
) -> DataFrame:
    """Segment the customers anew, store them, and count the moves from their labels in ``earlier``.

    The earlier labels are copied first, so ``earlier`` may be the very table
    that this run replaces.
    """
    ensure_checkpoint_dir(rfm.sparkSession)
    before = earlier.select("customer_id", "segment_label").checkpoint(eager=True)
    return label_moves(before, segment_customers(rfm, scored_table, export_path, **sweep_options))


def refresh_segments(
    spark: SparkSession, csv_path: str, store_root: str, export_path: str, **sweep_options
) -> DataFrame:
    """Raw invoice file to named customer segments.

    Skipped when the scored table already has rows.  Otherwise the raw table
    is loaded once (a second load adds nothing), the clean lines and customer
    metrics are replaced, and the customers are segmented.  A run that stopped
    before the scored table was committed is redone by the next run.
    """
    store = Store(store_root)
    if table_has_rows(spark, store.scored):
        log.info("scored customers already exist at %s; nothing to do", store.scored)
        return spark.read.parquet(store.scored)
    raw, _ = load_raw_lines(spark, csv_path, store.raw)
    clean = replace_table(clean_transactions(raw), store.clean)
    metrics = replace_table(rfm_table(clean), store.metrics)
    return segment_customers(metrics, store.scored, export_path, **sweep_options)


BUSINESS_REPORTS = (
    "revenue_deciles",
    "segment_breakdown",
    "winback_value",
    "recency_percentiles",
    "frequency_buckets",
    "top_countries",
    "winback_list",
)


def business_reports(scored: DataFrame, clean: DataFrame) -> dict[str, DataFrame]:
    """The seven business reports over one labelled customer table."""
    return {
        "revenue_deciles": reports.revenue_deciles(scored),
        "segment_breakdown": reports.segment_breakdown(scored),
        "winback_value": reports.winback_value(scored),
        "recency_percentiles": reports.recency_percentiles(scored),
        "frequency_buckets": reports.frequency_buckets(scored),
        "top_countries": reports.top_countries(clean),
        "winback_list": reports.winback_list(scored),
    }


def report_refresh(scored: DataFrame, clean: DataFrame, reports_root: str) -> DataFrame:
    """Re-run the business reports and store each as a table.

    Returns one row per report with its table location and row count, counted
    from the stored table.
    """
    spark = scored.sparkSession
    rows = []
    for name, report in business_reports(scored, clean).items():
        path = f"{reports_root.rstrip('/')}/{name}"
        stored = replace_table(report.coalesce(1), path)
        rows.append((name, path, stored.count()))
    return spark.createDataFrame(rows, "report string, table_path string, row_count bigint")


def stage_row_counts(lines: DataFrame, store_root: str, export_path: str, **sweep_options) -> DataFrame:
    """Rows after each stage of a segmentation run, counted from the tables written.

    raw: lines with a customer id; clean: clean lines; rfm: customers;
    scored: the scored table segment_customers stores.  A bad column mapping
    or an over-eager filter shows as a sudden drop.
    """
    spark = lines.sparkSession
    store = Store(store_root)
    raw = replace_table(
        lines.where(F.col("customer_id").isNotNull() & (F.trim(F.col("customer_id")) != "")),
        store.raw,
    )
    clean = replace_table(clean_transactions(raw), store.clean)
    metrics = replace_table(rfm_table(clean), store.metrics)
    scored = segment_customers(metrics, store.scored, export_path, **sweep_options)
    counts = [
        ("raw", raw.count()),
        ("clean", clean.count()),
        ("rfm", metrics.count()),
        ("scored", scored.count()),
    ]
    return spark.createDataFrame(counts, "stage string, row_count bigint")


def _same_line(left: str, right: str, columns: list[str]):
    """Null-safe equality of all columns between two aliased frames."""
    cond = None
    for c in columns:
        term = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = term if cond is None else cond & term
    return cond


def incremental_rfm_merge(
    lines: DataFrame, cutoff: str, summary_table: str, clean_table: str | None = None
) -> DataFrame:
    """Build the customer order summary from lines that arrived before
    ``cutoff``, then merge the later lines into it by customer.

    Later lines equal after cleaning to an earlier clean line are not counted
    again, and an invoice already counted for a customer does not raise its
    frequency.  New customers are inserted and known ones updated, so the
    merged table equals the summary over all lines whatever the cutoff.  The
    merged rows are checkpointed before they replace the summary, so the
    replace never reads the table it overwrites.

    The clean lines before the cutoff are stored once, in ``clean_table`` if
    given.  Only lines of an invoice that later lines name can repeat them, so
    the history is first reduced to these invoices.  Their table is stored
    too: its size is known when the join is planned, and while it is small it
    is broadcast and the history is not shuffled.
    """
    spark = lines.sparkSession
    work = scratch_folder(spark, "merge")
    at = F.lit(cutoff).cast("timestamp_ntz")
    early = F.col("ingested_at") < at
    before = replace_table(clean_transactions(lines.where(early)), clean_table or f"{work}/clean_lines")
    after = replace_table(clean_transactions(lines.where(~early)), f"{work}/later_lines")
    summary = replace_table(customer_orders(before), summary_table)

    cols = after.columns
    invoices = replace_table(after.select("invoice_no").distinct(), f"{work}/later_invoices")
    known = replace_table(
        before.join(invoices, "invoice_no", "left_semi").select(*cols), f"{work}/lines_of_later_invoices"
    )
    new_lines = after.alias("a").join(known.alias("b"), _same_line("a", "b", cols), "left_anti")
    old_pairs = known.select("customer_id", "invoice_no").distinct()
    new_pairs = (
        new_lines.select("customer_id", "invoice_no")
        .distinct()
        .join(old_pairs, ["customer_id", "invoice_no"], "left_anti")
    )
    delta_lines = new_lines.groupBy("customer_id").agg(
        F.max("invoice_date").alias("_last"), F.sum(line_amount()).alias("_amount")
    )
    delta_pairs = new_pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_new_invoices"))
    delta = delta_lines.join(delta_pairs, "customer_id", "full")
    merged = summary.join(delta, "customer_id", "full").select(
        "customer_id",
        F.greatest(F.col("last_purchase_date"), F.col("_last")).alias("last_purchase_date"),
        (F.coalesce(F.col("frequency"), F.lit(0)) + F.coalesce(F.col("_new_invoices"), F.lit(0)))
        .cast("bigint")
        .alias("frequency"),
        (
            F.coalesce(F.col("monetary"), F.lit(0).cast("decimal(18,2)"))
            + F.coalesce(F.col("_amount"), F.lit(0).cast("decimal(18,2)"))
        )
        .cast("decimal(18,2)")
        .alias("monetary"),
    )
    return replace_table(merged.checkpoint(eager=True), summary_table)
