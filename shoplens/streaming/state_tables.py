"""Keyed tables that a streaming job replaces or updates once per micro-batch.

Without a transactional table format, an update must never read the files it
overwrites.  Each table therefore has two slots; batch b writes slot b mod 2
from the newest slot written by an earlier batch.  Every row carries the id of
the batch that wrote its slot, so a reader takes the slot with the highest id.
A batch that is replayed after a failure reads the same earlier slot and
rewrites the same slot, so replays are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplens.sources.tables import path_exists, table_has_rows

BATCH_COLUMN = "_batch_id"

# As many keys at most are sent to every task; more are shuffled.
_BROADCAST_KEYS = 1_000_000


def _slot(root: str, slot: int) -> str:
    return f"{root.rstrip('/')}/slot={slot}"


def _slot_batch(spark: SparkSession, root: str, slot: int) -> int | None:
    path = _slot(root, slot)
    if not table_has_rows(spark, path):
        return None
    return spark.read.parquet(path).agg(F.max(BATCH_COLUMN)).first()[0]


def read_state(spark: SparkSession, root: str, before_batch: int | None = None) -> DataFrame | None:
    """The newest slot written by a batch earlier than ``before_batch`` (any
    batch when None), without the batch column; None when there is none."""
    best = None
    for slot in (0, 1):
        written = _slot_batch(spark, root, slot)
        if written is None or (before_batch is not None and written >= before_batch):
            continue
        if best is None or written > best[1]:
            best = (slot, written)
    if best is None:
        return None
    return spark.read.parquet(_slot(root, best[0])).drop(BATCH_COLUMN)


def write_state(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace slot ``batch_id mod 2`` with ``df``, stamped with the batch id.

    ``df`` may read the slot of the batch before, which is the other one.
    """
    stamped = df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
    stamped.write.mode("overwrite").parquet(_slot(root, batch_id % 2))


def upsert_state(changed: DataFrame, root: str, batch_id: int, keys: list[str]) -> None:
    """Insert or replace the rows of ``changed`` by ``keys`` in a slotted table."""
    spark = changed.sparkSession
    previous = read_state(spark, root, before_batch=batch_id)
    if previous is None:
        write_state(changed, root, batch_id)
        return
    # The batch is read twice; without the cache its stateful steps would run twice.
    changed = changed.persist()
    try:
        kept = previous.join(changed.select(*keys), [previous[k].eqNullSafe(changed[k]) for k in keys], "left_anti")
        write_state(kept.unionByName(changed), root, batch_id)
    finally:
        changed.unpersist()


def store_batch(rows: DataFrame, root: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Store the rows of a batch; return them and the rows of all batches so far.

    Every batch has a folder of its own, which a replayed batch replaces.
    """
    rows.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={batch_id}")
    stored = rows.sparkSession.read.schema(_with_batch(rows)).parquet(root)
    return stored.where(F.col("batch") == batch_id).drop("batch"), stored.where(F.col("batch") <= batch_id).drop("batch")


def store_new_rows(rows: DataFrame, root: str, batch_id: int, key: str) -> DataFrame:
    """Store the distinct rows that no earlier batch had, and return them.

    A replayed batch is compared with the same earlier batches.  For ``key`` see
    :func:`write_missing_rows`.
    """
    spark = rows.sparkSession
    earlier = None
    if path_exists(spark, root):
        earlier = spark.read.schema(_with_batch(rows)).parquet(root).where(F.col("batch") < batch_id)
    stored = []
    write_missing_rows(rows, earlier, key, lambda new: stored.extend(store_batch(new, root, batch_id)))
    return stored[0]


def _with_batch(rows: DataFrame) -> StructType:
    return StructType([*rows.schema.fields, StructField("batch", LongType())])


def write_missing_rows(rows: DataFrame, stored: DataFrame | None, key: str, write: Callable[[DataFrame], None]) -> None:
    """Call ``write`` with the distinct ``rows`` that are not among ``stored``.

    Equal rows have equal keys, so only rows whose ``key`` is on both sides are
    compared whole; the others, mostly nearly all, need no shuffle of what is
    stored.  ``key`` must not be null.
    """
    if stored is None:
        write(rows.distinct())
        return
    # Read four times; without the cache its steps would run as often.
    rows = rows.distinct().persist()
    shared = rows.select(key).distinct().join(stored.select(key).distinct(), key, "left_semi").persist()
    try:
        keys = F.broadcast(shared) if shared.count() <= _BROADCAST_KEYS else shared
        known = stored.select(*rows.columns).join(keys, key, "left_semi")
        compared = rows.join(keys, key, "left_semi").subtract(known)
        write(rows.join(keys, key, "left_anti").unionByName(compared).select(*rows.columns))
    finally:
        shared.unpersist()
        rows.unpersist()
