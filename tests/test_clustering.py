"""Features, k-means, silhouettes, the choice of k and cluster names."""

from __future__ import annotations

import random
import warnings

import pytest
from pyspark.sql import functions as F

from shoplens.operators import clustering
from shoplens.sources.tables import read_scored_customers
from tests.conftest import assert_same_rows, data_dir, duck, rows_of


def test_features_match_duckdb(spark):
    scored = read_scored_customers(spark, data_dir("sf0.01"))
    assert_same_rows(clustering.rfm_features(scored), duck("sf0.01"), clustering.RFM_FEATURES_SQL)


def test_constant_metric_gives_zero(spark):
    rfm = spark.createDataFrame(
        [(i, 5, i, float(i)) for i in range(1, 6)],
        "customer_id bigint, recency_days int, frequency bigint, monetary double",
    )
    assert {r[1] for r in rows_of(clustering.rfm_features(rfm))} == {0.0}


def test_silhouette_of_two_pairs_on_a_line(spark):
    pts = spark.createDataFrame(
        [(1, 0, 0.0), (2, 0, 1.0), (3, 1, 4.0), (4, 1, 5.0)],
        "customer_id bigint, segment int, recency_feature double",
    ).withColumns({"frequency_feature": F.lit(0.0), "monetary_feature": F.lit(0.0)})
    got = rows_of(clustering.silhouette_score(pts))[0][0]
    assert abs(got - 0.746032) < 1e-6


def test_choice_rule():
    def choices(rows):
        return [clustering.KChoice(k, s, share, None) for k, s, share in rows]

    rows = [(3, 0.4, 0.2), (4, 0.5, 0.02), (5, 0.6, 0.019), (6, 0.5, 0.05)]
    assert clustering.pick_k(choices(rows)).k == 4
    rows = [(k, s, 0.01) for k, s, _ in rows]
    assert clustering.pick_k(choices(rows)).k == 5
    tie = [(3, 0.5, 0.2), (4, 0.5, 0.2)]
    assert clustering.pick_k(choices(tie)).k == 3


def _planted(spark):
    rng = random.Random(7)
    centres = [(1.0, 1.0, 1.0), (60.0, 1.0, 1.0), (1.0, 60.0, 1.0), (1.0, 1.0, 60.0)]
    rows, truth = [], {}
    cid = 0
    for g, (a, b, c) in enumerate(centres):
        for _ in range(50):
            cid += 1
            rows.append((cid, a + rng.random(), b + rng.random(), c + rng.random()))
            truth[cid] = g
    df = spark.createDataFrame(rows, "customer_id bigint, recency_feature double, frequency_feature double, monetary_feature double")
    return df, truth


def _same_partition(assign: dict, truth: dict) -> bool:
    pairs = {}
    for cid, seg in assign.items():
        pairs.setdefault(seg, set()).add(truth[cid])
    return all(len(v) == 1 for v in pairs.values()) and len(pairs) == len(set(truth.values()))


def test_planted_clusters_are_recovered_and_k_is_four(spark):
    features, truth = _planted(spark)
    assigned = dict(rows_of(clustering.kmeans_fit(features, k=4, n_init=3)))
    assert _same_partition(assigned, truth)
    results = clustering.sweep_k(features, n_init=3)
    assert next(r for r in results if r.chosen).k == 4


def test_kmeans_assignment_is_stable(spark):
    scored = read_scored_customers(spark, data_dir("sf0.01"))
    features = clustering.rfm_features(scored).cache()
    assigned = clustering.kmeans_fit(features, k=4, n_init=2)
    pts = features.join(assigned, "customer_id").collect()
    means = {}
    for r in pts:
        acc = means.setdefault(r["segment"], [0.0, 0.0, 0.0, 0])
        for i, f in enumerate(clustering.FEATURES):
            acc[i] += r[f]
        acc[3] += 1
    centres = {s: [a[i] / a[3] for i in range(3)] for s, a in means.items()}
    assert len(centres) == 4
    for r in pts:
        x = [r[f] for f in clustering.FEATURES]
        d = {s: sum((x[i] - c[i]) ** 2 for i in range(3)) ** 0.5 for s, c in centres.items()}
        assert d[r["segment"]] <= min(d.values()) * (1 + 1e-6) + 1e-9


def test_cluster_customers_laws(spark):
    from shoplens.operators import cleaning, rfm
    from shoplens.sources.tables import read_invoice_lines

    metrics = rfm.rfm_table(cleaning.clean_transactions(read_invoice_lines(spark, data_dir("sf0.001"))))
    clustered = clustering.cluster_customers(metrics, n_init=2).cache()
    rows = rows_of(clustered)
    assert len(rows) == metrics.count()
    segments = {r[4] for r in rows}
    assert 3 <= len(segments) <= 6 and segments == set(range(len(segments)))
    features = clustering.rfm_features(metrics).join(clustered.select("customer_id", "segment"), "customer_id").collect()
    sums = {}
    for r in features:
        acc = sums.setdefault(r["segment"], [0.0, 0.0, 0.0, 0])
        for i, f in enumerate(clustering.FEATURES):
            acc[i] += r[f]
        acc[3] += 1
    centres = {s: [a[i] / a[3] for i in range(3)] for s, a in sums.items()}
    for r in features:
        x = [r[f] for f in clustering.FEATURES]
        d = {s: sum((x[i] - c[i]) ** 2 for i in range(3)) ** 0.5 for s, c in centres.items()}
        assert d[r["segment"]] <= min(d.values()) * (1 + 1e-6) + 1e-9
