"""Clustering customers by k-means on standardised log RFM features.

Each step is a Spark job over the customer table:

* features are three column expressions after one aggregate of means and
  deviations;
* k-means starts several times from a bounded sample, and one pass over the
  customers moves the centres of all restarts of all k together;
* the restart with the least within-cluster squared distance goes on until
  every customer is nearest to the mean of its own cluster;
* the silhouette is computed on a bounded sample of every cluster: its points
  are broadcast and each task scores its share of them with NumPy.

Only centres (k x 3 numbers), per-k scores and the bounded samples ever reach
the driver.  Sums of features are exact, so neither the order nor the
partitioning of the customers changes a result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ("recency_feature", "frequency_feature", "monetary_feature")
METRICS = ("recency_days", "frequency", "monetary")
DEFAULT_KS = (3, 4, 5, 6)
MIN_CLUSTER_SHARE = 0.02

# Customers whose clusters the restarts begin with, about.
START_SAMPLE = 10_000

# Features enter sums as whole multiples of 2**-32, which add up exactly.
_UNIT = 2.0**32

# Centres rest when none moves by more than this share of the distance between
# centres.  Then no customer is nearer to another mean by a millionth.
_REST = 2e-7
# Restarts are compared once none of them moves by more than this share.
_ROUGH = 1e-3

# Customers that a silhouette sample takes from a small cluster at least.
LEAST_OF_CLUSTER = 30


def with_features(rfm: DataFrame) -> DataFrame:
    """Add the three standardised log features to every customer row.

    Each raw metric (never a score) is clipped below at 0, passed through
    log(1 + x) and standardised with the mean and population deviation over
    all customers.  A metric equal for every customer gives 0.  A null metric
    fails the job instead of silently becoming 0.
    """
    logs = {}
    for metric, feature in zip(METRICS, FEATURES):
        value = F.col(metric).cast("double")
        checked = F.when(
            value.isNull(), F.raise_error(F.lit(f"{metric} is null; features need every metric"))
        ).otherwise(value)
        logs[feature] = F.log1p(F.greatest(checked, F.lit(0.0)))
    logged = rfm.withColumns({"_l_" + name: expr for name, expr in logs.items()})
    # Means, deviations and constancy are scalar subqueries over all
    # customers; Spark merges them into one aggregate that runs once.
    scaled = {}
    for name in FEATURES:
        value = F.col("_l_" + name)
        mean = logged.agg(F.avg(value)).scalar()
        sd = logged.agg(F.stddev_pop(value)).scalar()
        constant = logged.agg(F.max(value) == F.min(value)).scalar()
        scaled[name] = F.when(constant, F.lit(0.0)).otherwise((value - mean) / sd)
    return logged.withColumns(scaled).drop(*["_l_" + name for name in FEATURES])


def rfm_features(rfm: DataFrame) -> DataFrame:
    """One row per customer: ``customer_id`` and the three features."""
    return with_features(rfm).select("customer_id", *FEATURES)


def nearest_centre(centres: list[list[float]]) -> Column:
    """Index of the nearest centre by Euclidean distance; ties go to the lower index.

    The least of (squared distance, index) pairs keeps the expression linear
    in the number of centres.
    """
    if len(centres) == 1:
        return F.lit(0)
    pairs = []
    for j, c in enumerate(centres):
        dist = sum(((F.col(f) - F.lit(float(c[i]))) ** 2 for i, f in enumerate(FEATURES)), F.lit(0.0))
        pairs.append(F.struct(dist.alias("d"), F.lit(j).alias("j")))
    return F.least(*pairs).getField("j").cast("int")


@dataclass
class Clustering:
    """A fitted clustering: k, its centres (numbered by first feature), its cost."""

    k: int
    centres: list[list[float]]
    cost: float

    def assign(self) -> Column:
        return nearest_centre(self.centres)


def _cluster_sums(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Customers, feature sums (in units) and squared distance of each centre's cluster."""
    apart = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    nearest = apart.argmin(axis=1)
    whole = np.rint(points * _UNIT).astype(np.int64)
    out = np.zeros((len(centres), 5), dtype=object)
    for j in range(len(centres)):
        own = nearest == j
        out[j] = [int(own.sum()), *(int(x) for x in whole[own].sum(axis=0)), float(apart[own, j].sum())]
    return out


def _restart_sums(batches: Iterator[pa.RecordBatch], restarts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = np.column_stack([batch.column(f).to_numpy(zero_copy_only=False) for f in FEATURES])
        rows = [(i, j, *x) for i, centres in restarts.items() for j, x in enumerate(_cluster_sums(points, centres))]
        yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["restart", "cluster", "n", "x", "y", "z", "cost"])


def _all_sums(features: DataFrame, restarts: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """:func:`_cluster_sums` of every restart over all customers, in one pass."""
    sums = features.select(*FEATURES).mapInArrow(
        partial(_restart_sums, restarts=restarts),
        "restart long, cluster long, n long, x long, y long, z long, cost double",
    )
    totals = [F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in "xyz"]
    # One row for each centre.
    rows = sums.groupBy("restart", "cluster").agg(F.sum("n").alias("n"), *totals, F.sum("cost").alias("cost")).collect()
    out = {i: np.zeros((len(centres), 5), dtype=object) for i, centres in restarts.items()}
    for r in rows:
        out[r["restart"]][r["cluster"]] = [r["n"], int(r["x"]), int(r["y"]), int(r["z"]), r["cost"]]
    return out


def _moved(centres: np.ndarray, sums: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """The means of the clusters; a centre without customers goes to the sampled customer farthest from all centres."""
    moved = centres.copy()
    for j, (n, *totals, _) in enumerate(sums):
        if n:
            moved[j] = [t / n / _UNIT for t in totals]
    for j in np.flatnonzero(sums[:, 0] == 0):
        apart = ((sample[:, None, :] - moved[None, :, :]) ** 2).sum(axis=2).min(axis=1)
        if apart.max() > 0:
            moved[j] = sample[apart.argmax()]
    return moved


def _shift(before: np.ndarray, after: np.ndarray) -> float:
    """The farthest way of a centre as a share of the least distance between two centres."""
    gaps = np.sqrt(((after[:, None, :] - after[None, :, :]) ** 2).sum(axis=2))
    gaps = gaps[gaps > 0]
    return float(np.sqrt(((after - before) ** 2).sum(axis=1)).max() / (gaps.min() if len(gaps) else 1.0))


def _start(sample: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Clusters of the sample, begun from customers drawn far apart."""
    random = np.random.default_rng(seed)
    centres = sample[[random.integers(len(sample))]]
    while len(centres) < k:
        apart = ((sample[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).min(axis=1)
        weights = apart / apart.sum() if apart.sum() > 0 else None
        centres = np.vstack([centres, sample[random.choice(len(sample), p=weights)]])
    while True:
        before, centres = centres, _moved(centres, _cluster_sums(sample, centres), sample)
        if _shift(before, centres) <= _ROUGH:
            return centres


def _settle(
    features: DataFrame, restarts: dict[int, np.ndarray], sample: np.ndarray, tolerance: float
) -> dict[int, tuple[float, np.ndarray]]:
    """Move the centres of all restarts until they rest; returns their cost and centres that have customers."""
    done = {}
    while restarts:
        sums = _all_sums(features, restarts)
        moving = {}
        for i, centres in restarts.items():
            moved = _moved(centres, sums[i], sample)
            if _shift(centres, moved) <= tolerance:
                done[i] = (float(sums[i][:, 4].sum()), moved[sums[i][:, 0] > 0])
            else:
                moving[i] = moved
        restarts = moving
    return done


def _first_customers(features: DataFrame, size: int, seed: int) -> np.ndarray:
    """Features of about ``size`` customers, drawn by a seeded hash of their id; of all, if there are fewer."""
    customers = features.count()
    if customers == 0:
        raise ValueError("k-means needs customers")
    place = F.xxhash64("customer_id", F.lit(seed))
    share = min(size / customers, 1)
    drawn = features.where(place <= int((2 * share - 1) * (2**63 - 1))) if share < 1 else features
    rows = drawn.select("customer_id", *FEATURES).toPandas().sort_values(["customer_id", *FEATURES])
    return rows[list(FEATURES)].to_numpy(dtype=float)


def _best_fits(features: DataFrame, ks: tuple[int, ...], seed: int, n_init: int) -> dict[int, Clustering]:
    """For every k, the best of ``n_init`` seeded restarts, moved until it rests."""
    features = features.select("customer_id", *FEATURES).persist()
    try:
        sample = _first_customers(features, START_SAMPLE, seed)
        restarts = {k * n_init + i: _start(sample, k, seed + i) for k in ks for i in range(n_init)}
        compared = _settle(features, restarts, sample, _ROUGH)
        best = {k: min((compared[k * n_init + i] for i in range(n_init)), key=lambda run: run[0]) for k in ks}
        fits = _settle(features, {k: centres for k, (_, centres) in best.items()}, sample, _REST)
    finally:
        features.unpersist()
    return {k: Clustering(len(centres), sorted(map(list, centres)), cost) for k, (cost, centres) in fits.items()}


def fit_kmeans(features: DataFrame, k: int = 4, seed: int = 42, n_init: int = 10) -> Clustering:
    """Euclidean k-means, best of ``n_init`` seeded restarts (seeds seed..seed+n_init-1).

    Every customer is nearest to the mean of its own cluster.  Clusters are
    numbered by the order of their centres; there are fewer than ``k`` only if
    the customers have fewer distinct features.
    """
    return _best_fits(features, (k,), seed, n_init)[k]


def kmeans_fit(features: DataFrame, k: int = 4, seed: int = 42, n_init: int = 10) -> DataFrame:
    """Cluster number 0..k-1 of every customer (``customer_id``, ``segment``)."""
    model = fit_kmeans(features, k=k, seed=seed, n_init=n_init)
    return features.select("customer_id", model.assign().alias("segment"))


def smallest_cluster_share(assigned: DataFrame) -> DataFrame:
    """Customers in the smallest present cluster over all customers (one row)."""
    sizes = assigned.groupBy("segment").agg(F.count(F.lit(1)).alias("_n"))
    return sizes.agg((F.min("_n") / F.sum("_n")).cast("double").alias("smallest_share"))


def _silhouettes_of(points: np.ndarray, clusters: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Silhouettes of some rows among all points; 0 for a point alone in its cluster."""
    _, member = np.unique(clusters, return_inverse=True)
    sizes = np.bincount(member)
    distances = np.sqrt(((points[rows][:, None, :] - points[None, :, :]) ** 2).sum(axis=2))
    sums = np.stack([distances[:, member == j].sum(axis=1) for j in range(len(sizes))], axis=1)
    at, own = np.arange(len(rows)), member[rows]
    inside = sums[at, own] / np.maximum(sizes[own] - 1, 1)
    means = sums / sizes
    means[at, own] = np.inf
    outside = means.min(axis=1)
    largest = np.maximum(inside, outside)
    scores = np.divide(outside - inside, largest, out=np.zeros(len(rows)), where=largest > 0)
    return np.where(sizes[own] > 1, scores, 0.0)


def _silhouette_sample(labelled: DataFrame, sizes: dict[tuple[int, int], int], sample_size: int, seed: int) -> DataFrame:
    """Customers of every cluster of every labelling, first by a seeded hash of their id.

    A cluster's part of the sample follows its size, but has
    ``LEAST_OF_CLUSTER`` customers at least, or all that there are.
    """
    totals = Counter()
    for (labelling, _), n in sizes.items():
        totals[labelling] += n
    parts = []
    for (labelling, cluster), n in sizes.items():
        share = max(LEAST_OF_CLUSTER, -(-sample_size * n // totals[labelling]))
        parts.append((labelling, cluster, n if totals[labelling] <= sample_size else min(n, share)))
    quota = labelled.sparkSession.createDataFrame(parts, "labelling int, cluster int, quota long")
    order = Window.partitionBy("labelling", "cluster").orderBy(F.xxhash64("customer_id", F.lit(seed)), "customer_id")
    # The fixed limit lets each task drop all but its first rows before the shuffle.
    first = labelled.withColumn("place", F.row_number().over(order)).where(F.col("place") <= max(p[2] for p in parts))
    return first.join(F.broadcast(quota), ["labelling", "cluster"]).where("place <= quota")


def silhouettes(
    features: DataFrame, labelings: dict[str, Column], sample_size: int = 3000, seed: int = 42
) -> dict[str, float]:
    """Mean Euclidean silhouette of several clusterings of the same customers.

    ``labelings`` maps a name to a column expression giving each customer's
    cluster.  Each clustering is scored on about ``sample_size`` customers
    (all when there are no more), some from every cluster, and a cluster's mean
    counts by the cluster's size among all customers.  The bounded samples are
    broadcast, and each task scores its share of them.  Fewer than two clusters
    fail.
    """
    spark = features.sparkSession
    pairs = [F.struct(F.lit(i).alias("labelling"), c.cast("int").alias("cluster")) for i, c in enumerate(labelings.values())]
    labelled = features.select("customer_id", *FEATURES, F.inline(F.array(*pairs)))
    # One row per cluster, a bound set by k.
    sizes = {(r[0], r[1]): r[2] for r in labelled.groupBy("labelling", "cluster").count().collect()}
    if not sizes:
        raise ValueError("a silhouette needs customers")
    if min(Counter(labelling for labelling, _ in sizes).values()) < 2:
        raise ValueError("a silhouette needs at least two clusters")
    sample = _silhouette_sample(labelled, sizes, sample_size, seed).toPandas()
    samples = {
        int(i): (rows[list(FEATURES)].to_numpy(dtype=float), rows["cluster"].to_numpy())
        for i, rows in sample.groupby("labelling")
    }
    shared = spark.sparkContext.broadcast(samples)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for labelling, rows in batch.groupby("labelling")["place"]:
                points, clusters = shared.value[labelling]
                place = rows.to_numpy()
                yield pd.DataFrame(
                    {"labelling": labelling, "cluster": clusters[place], "score": _silhouettes_of(points, clusters, place)}
                )

    places = [
        spark.range(len(clusters), numPartitions=1 + len(clusters) // 500).select(F.lit(i).alias("labelling"), F.col("id").alias("place"))
        for i, (_, clusters) in samples.items()
    ]
    scored = reduce(DataFrame.union, places).mapInPandas(score, "labelling int, cluster int, score double")
    sums = Counter()
    for labelling, cluster, mean in scored.groupBy("labelling", "cluster").agg(F.avg("score")).collect():
        sums[labelling] += mean * sizes[labelling, cluster]
    shared.unpersist()
    customers = sum(n for (labelling, _), n in sizes.items() if labelling == 0)
    return {name: sums[i] / customers for i, name in enumerate(labelings)}


def silhouette_score(assigned_features: DataFrame, sample_size: int = 3000, seed: int = 42) -> DataFrame:
    """Mean Euclidean silhouette (one row, ``silhouette``) over a bounded sample.

    ``assigned_features`` has ``customer_id``, ``segment`` and the three
    features.  For a customer, a is the mean distance to the rest of its
    cluster and b the least mean distance to another cluster; s = (b - a) /
    max(a, b), and 0 for a customer alone in its cluster.
    """
    value = silhouettes(assigned_features, {"segment": F.col("segment")}, sample_size, seed)["segment"]
    return assigned_features.sparkSession.createDataFrame([(value,)], "silhouette double")


@dataclass
class KChoice:
    k: int
    silhouette: float
    smallest_share: float
    model: Clustering
    chosen: bool = False


def sweep_k(
    features: DataFrame,
    ks: tuple[int, ...] = DEFAULT_KS,
    min_share: float = MIN_CLUSTER_SHARE,
    seed: int = 42,
    n_init: int = 10,
    sample_size: int = 3000,
) -> list[KChoice]:
    """Fit every k, score it, and mark the chosen one.

    A clustering whose smallest cluster holds under ``min_share`` of the
    customers is rejected, unless every k is rejected, in which case all count.
    The best silhouette wins; a tie goes to the smaller k.  Cluster sizes of
    every k come from one aggregate, and the silhouettes from one pass over
    the shared sample.
    """
    features = features.persist()
    try:
        models = _best_fits(features, tuple(ks), seed, n_init)
        size_cols = []
        for k, model in models.items():
            seg = model.assign()
            size_cols += [F.count_if(seg == j).alias(f"n{k}_{j}") for j in range(model.k)]
        sizes = features.agg(F.count(F.lit(1)).alias("_all"), *size_cols).first()
        sils = silhouettes(
            features, {f"k{k}": m.assign() for k, m in models.items()}, sample_size, seed
        )
    finally:
        features.unpersist()
    results = []
    for k, model in models.items():
        counts = [sizes[f"n{k}_{j}"] for j in range(model.k)]
        present = [c for c in counts if c > 0]
        share = min(present) / sizes["_all"] if present else 0.0
        results.append(KChoice(k, sils[f"k{k}"], float(share), model))
    pick_k(results, min_share)
    return results


def pick_k(results: list[KChoice], min_share: float = MIN_CLUSTER_SHARE) -> KChoice:
    """Mark and return the chosen k (see :func:`sweep_k`)."""
    best = max(results, key=lambda r: (r.smallest_share >= min_share, r.silhouette, -r.k))
    for r in results:
        r.chosen = r is best
    return best


def choice_table(spark, results: list[KChoice]) -> DataFrame:
    """The per-k scores as a DataFrame (one row per k tried)."""
    schema = "k int, silhouette double, smallest_share double, chosen boolean"
    return spark.createDataFrame(
        [(r.k, r.silhouette, r.smallest_share, r.chosen) for r in results], schema
    )


def choose_k(features: DataFrame, ks: tuple[int, ...] = DEFAULT_KS, **kwargs) -> DataFrame:
    """Scores of every k tried and which one is chosen."""
    return choice_table(features.sparkSession, sweep_k(features, ks, **kwargs))


def cluster_customers(rfm: DataFrame, ks: tuple[int, ...] = DEFAULT_KS, **kwargs) -> DataFrame:
    """Customer metrics plus ``segment`` from the k that :func:`sweep_k` chooses.

    The winning clustering of the sweep is reused, not fitted again.  Fails on
    a null recency.
    """
    featured = with_features(rfm)
    results = sweep_k(featured.select("customer_id", *FEATURES), ks, **kwargs)
    best = next(r for r in results if r.chosen)
    return featured.select(*rfm.columns, best.model.assign().alias("segment"))


# DuckDB statements over a view ``scored_customers``; the tests compare the
# operators with them.
def _feature_sql(metric: str) -> str:
    x = f"ln(1 + greatest(CAST({metric} AS DOUBLE), 0))"
    return (
        f"CASE WHEN max({x}) OVER () = min({x}) OVER () THEN 0.0 "
        f"ELSE ({x} - avg({x}) OVER ()) / stddev_pop({x}) OVER () END"
    )


RFM_FEATURES_SQL = f"""
SELECT customer_id,
       {_feature_sql('recency_days')} AS recency_feature,
       {_feature_sql('frequency')} AS frequency_feature,
       {_feature_sql('monetary')} AS monetary_feature
FROM scored_customers
"""

SMALLEST_CLUSTER_SHARE_SQL = """
SELECT CAST(min(n) AS DOUBLE) / sum(n) AS smallest_share
FROM (SELECT segment, count(*) AS n FROM scored_customers GROUP BY segment)
"""
