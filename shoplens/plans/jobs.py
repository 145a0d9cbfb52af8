"""Runnable jobs over a data folder of the shop's tables.

Each job takes a Spark session and a folder holding ``invoice_lines``,
``scored_customers``, ``lookup_requests`` and ``products`` (Parquet) and returns the job's
result as a DataFrame.  The clean lines, the customer metrics and the scored
customers are tables that a later run over the same data folder replaces; they
and all working tables stand under the session's shared checkpoint folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import (
    approx,
    cleaning,
    clustering,
    dashboard,
    forecasts,
    history,
    insights,
    labels,
    products,
    reports,
    rfm,
    scoring,
)
from shoplens.plans import pipeline
from shoplens.session import result_folder, scratch_folder
from shoplens.sources import csv_files
from shoplens.sources.tables import (
    read_invoice_lines,
    read_lookup_requests,
    read_products,
    read_scored_customers,
    replace_table,
    table_preview as preview,
)

# Restarts per k-means fit, as the original segmentation runs it.
N_INIT = 10


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_transactions(read_invoice_lines(spark, data_dir))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_scored_customers(spark, data_dir)


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_table(_clean(spark, data_dir))


# Cleaning and metrics -----------------------------------------------------


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the clean lines table from the invoice lines; return its rows."""
    return replace_table(_clean(spark, data_dir), result_folder(spark, data_dir, "clean_lines"))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(read_invoice_lines(spark, data_dir))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview(read_invoice_lines(spark, data_dir), 10)


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.customer_orders(_clean(spark, data_dir))


def reference_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.reference_date(_clean(spark, data_dir))


def build_rfm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the customer metrics table; return its rows."""
    return replace_table(_metrics(spark, data_dir), result_folder(spark, data_dir, "customer_metrics"))


def net_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.net_customer_spend(read_invoice_lines(spark, data_dir))


def latest_customer_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.latest_customer_country(_clean(spark, data_dir))


def incremental_rfm_merge(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-06-01 00:00:00"
) -> DataFrame:
    work = scratch_folder(spark, "incremental")
    return pipeline.incremental_rfm_merge(
        read_invoice_lines(spark, data_dir), cutoff, work + "/customer_orders", work + "/clean_lines"
    )


# Scores ----------------------------------------------------------------------


def rfm_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.rfm_quintile_scores(_metrics(spark, data_dir))


def rfm_ntile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.rfm_ntile_scores(_metrics(spark, data_dir))


def rfm_rule_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.rfm_rule_segments(scoring.rfm_ntile_scores(_metrics(spark, data_dir)))


def score_method_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_method_crosstab(_metrics(spark, data_dir))


def monthly_segment_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.monthly_segment_moves(_clean(spark, data_dir))


def observed_winback_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.observed_winback_rates(_clean(spark, data_dir))


def churn_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.churn_probability(_clean(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.customer_lifetime_value(_clean(spark, data_dir))


def rule_cluster_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = scoring.rfm_rule_segments(scoring.rfm_ntile_scores(_metrics(spark, data_dir)))
    return insights.rule_cluster_crosstab(rules, _scored(spark, data_dir))


# Clustering and labels -----------------------------------------------------------


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.rfm_features(_scored(spark, data_dir))


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    features = clustering.rfm_features(_scored(spark, data_dir))
    return clustering.kmeans_fit(features, k=k, seed=42, n_init=N_INIT)


def smallest_cluster_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.smallest_cluster_share(_scored(spark, data_dir))


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored(spark, data_dir)
    features = clustering.with_features(scored).select(
        "customer_id", "segment", *clustering.FEATURES
    )
    return clustering.silhouette_score(features)


def choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    features = clustering.rfm_features(_scored(spark, data_dir))
    return clustering.choose_k(features, n_init=N_INIT)


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.cluster_customers(_metrics(spark, data_dir), n_init=N_INIT)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.cluster_profile(_scored(spark, data_dir))


def name_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.name_segments(labels.cluster_profile(_scored(spark, data_dir)))


def label_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.label_customers(_scored(spark, data_dir))


def label_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.label_checks(labels.name_segments(labels.cluster_profile(_scored(spark, data_dir))))


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, cluster and name the customers of the invoice lines; store the
    table and its CSV export; return the stored rows."""
    store = pipeline.Store(result_folder(spark, data_dir, "segmentation"))
    metrics = replace_table(_metrics(spark, data_dir), store.metrics)
    return pipeline.segment_customers(
        metrics, store.scored, store.path("export/rfm_scored"), n_init=N_INIT
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the customers anew and count their moves from the labels of the earlier export."""
    store = pipeline.Store(result_folder(spark, data_dir, "segmentation"))
    metrics = replace_table(_metrics(spark, data_dir), store.metrics)
    return pipeline.segment_migration(
        metrics, _scored(spark, data_dir), store.scored, store.path("export/rfm_scored"), n_init=N_INIT
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    store = pipeline.Store(scratch_folder(spark, "segmentation"))
    return pipeline.stage_row_counts(
        read_invoice_lines(spark, data_dir), store.root, store.path("export/rfm_scored"), n_init=N_INIT
    )


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.report_refresh(
        _scored(spark, data_dir), _clean(spark, data_dir), result_folder(spark, data_dir, "reports")
    )


def export_scored_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scored customers as CSV and return the export read back."""
    path = scratch_folder(spark, "export") + "/dashboard/rfm_scored"
    csv_files.export_scored_csv(_scored(spark, data_dir), path)
    return csv_files.read_scored_csv(spark, path)


# Reports -----------------------------------------------------------------------


def revenue_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_deciles(_scored(spark, data_dir))


def segment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_breakdown(_scored(spark, data_dir))


def winback_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.winback_value(_scored(spark, data_dir))


def recency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recency_percentiles(_scored(spark, data_dir))


def frequency_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.frequency_buckets(_scored(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_countries(_clean(spark, data_dir))


def winback_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.winback_list(_scored(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.segment_summary(_scored(spark, data_dir))


def segment_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.segment_contribution(_scored(spark, data_dir))


def top_customers_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.top_customers_per_segment(_scored(spark, data_dir))


def rf_score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.rf_score_matrix(_scored(spark, data_dir))


def country_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.country_segments(_scored(spark, data_dir), _clean(spark, data_dir))


def high_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.high_value_at_risk(_scored(spark, data_dir))


def compare_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.compare_segments(_scored(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.monthly_revenue(_clean(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.cohort_retention(_clean(spark, data_dir))


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.repeat_purchase_gaps(_clean(spark, data_dir), _scored(spark, data_dir))


def monthly_revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.monthly_revenue_by_segment(_clean(spark, data_dir), _scored(spark, data_dir))


def cross_sell_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    # Repeated lines don't change who bought what, so they need not be removed.
    lines = cleaning.normalize_types(cleaning.filter_valid_lines(read_invoice_lines(spark, data_dir)))
    return products.cross_sell_offers(lines, _scored(spark, data_dir), read_products(spark, data_dir))


def category_revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.category_revenue_by_segment(
        _clean(spark, data_dir), _scored(spark, data_dir), read_products(spark, data_dir)
    )


# Dashboard -----------------------------------------------------------------------


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.headline_kpis(_scored(spark, data_dir))


def top_customer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.top_customer_share(_scored(spark, data_dir))


def customers_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.customers_per_segment(_scored(spark, data_dir))


def revenue_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.revenue_per_segment(_scored(spark, data_dir))


def segment_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.segment_averages(_scored(spark, data_dir))


def lookup_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.lookup_customers(read_lookup_requests(spark, data_dir), _scored(spark, data_dir))


# Approximate reports ---------------------------------------------------------------


def approx_recency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_recency_percentiles(_scored(spark, data_dir))


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_monthly_active_customers(_clean(spark, data_dir))


def approx_country_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_country_customers(_clean(spark, data_dir))


def approx_revenue_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_revenue_deciles(_scored(spark, data_dir))
