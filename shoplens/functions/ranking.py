"""Global ranks without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task.  Ranking
every customer that way does not scale, so positions are computed in three
distributed steps:

1. range-partition the rows on the full sort key and sort each partition;
2. number rows inside each partition (``monotonically_increasing_id`` carries
   the partition index in its upper bits and the row index in its lower bits);
3. add, per partition, the number of rows of all earlier partitions.  The
   per-partition counts are one row per partition, so the offsets table has a
   proven size bound and is broadcast.

The numbered rows are checkpointed to the cluster's checkpoint folder between
steps 2 and 3.  Range boundaries come from sampling, so without a stable copy
the counting pass and the numbering pass could see different boundaries; the
checkpoint also cuts the lineage, so a lost executor does not re-sample.

The sort key must be a total order (end it with a unique column) for positions
to be deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir

_LOCAL_BITS = 33


def with_positions(
    df: DataFrame,
    order: Sequence[Column],
    position: str = "position",
    total: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based position of each row in ``order`` (and optionally n).

    ``order`` is a list of sort expressions, for example
    ``[F.col("monetary").desc(), F.col("customer_id").asc()]``.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # Without an explicit count, adaptive execution may merge neighbouring
    # range partitions; merged partitions stay in range order, so positions
    # remain correct and small inputs do not pay for empty tasks.
    if num_partitions:
        ranged = df.repartitionByRange(num_partitions, *order)
    else:
        ranged = df.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order)
    numbered = ranged.withColumn("_rk_rowid", F.monotonically_increasing_id()).checkpoint(eager=True)

    partition = F.shiftright(F.col("_rk_rowid"), _LOCAL_BITS)
    local = F.col("_rk_rowid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = numbered.groupBy(partition.alias("_rk_part")).agg(F.count(F.lit(1)).alias("_rk_rows"))
    before = Window.orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_rk_part",
        F.coalesce(F.sum("_rk_rows").over(before), F.lit(0)).alias("_rk_offset"),
        F.sum("_rk_rows").over(Window.partitionBy()).alias("_rk_n"),
    )
    out = numbered.withColumn("_rk_part", partition).join(F.broadcast(offsets), "_rk_part")
    out = out.withColumn(position, F.col("_rk_offset") + local + F.lit(1))
    if total:
        out = out.withColumn(total, F.col("_rk_n"))
    return out.drop(*[c for c in ("_rk_rowid", "_rk_part", "_rk_offset", "_rk_n") if c != total])


def tile_of_position(position: Column, n: Column, tiles: int) -> Column:
    """Tile 1..min(tiles, n) of a 1-based position, as SQL ``NTILE`` numbers it.

    The order is cut into runs whose sizes differ by at most one, larger runs
    first.  With q = n div tiles and e = n mod tiles, the first e runs hold q + 1
    rows and the rest q.
    """
    q = F.floor(n / F.lit(tiles)).cast("long")
    e = F.pmod(n, F.lit(tiles)).cast("long")
    r = position - F.lit(1)
    big = e * (q + F.lit(1))
    return F.when(
        position <= big, F.floor(r / (q + F.lit(1))) + F.lit(1)
    ).otherwise(F.floor((r - e) / q) + F.lit(1)).cast("int")


def quintile_of_rank(rank: Column, n: Column) -> Column:
    """Bucket 1..5 of a unique rank 1..n cut at the quintiles of the ranks.

    The edges are 1 + i(n-1)/5, closed on the right, so the bucket is the least
    i with r <= 1 + i(n-1)/5.  For n = 7 the ranks give 1,1,2,3,4,5,5.  n = 1
    has no usable edges and fails.
    """
    guarded_n = F.when(
        n <= F.lit(1), F.raise_error(F.lit("quintile scores need at least two customers"))
    ).otherwise(n)
    ceil = F.floor((F.lit(5) * (rank - F.lit(1)) + guarded_n - F.lit(2)) / (guarded_n - F.lit(1)))
    return F.greatest(F.lit(1), ceil).cast("int")


def tile_cuts(df: DataFrame, group: str, key: str, metrics: dict[str, Column], tiles: int) -> DataFrame:
    """Where the tiles of several metrics end, for every value of ``group`` at once.

    Rows of a group are ordered by a metric (a whole number, never null) and then
    by ``key``, which is unique within the group.  Returns one row per group with
    an array per metric: the (metric, key) pairs of the last row of each tile but
    the last.  See :func:`tile_of` for their use.

    All groups and metrics share one distributed sort of narrow rows.  Only the
    rows at the cuts leave it, so the result is bounded by the number of groups
    and can be broadcast.
    """
    ensure_checkpoint_dir(df.sparkSession)
    values = [F.struct(F.lit(name).alias("metric"), value.cast("bigint").alias("value")) for name, value in metrics.items()]
    rows = df.select(F.col(group).alias("group"), F.col(key).alias("key"), F.inline(F.array(*values)))
    order = ["metric", "group", "value", "key"]
    numbered = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # The rows of one group in one partition are consecutive.
    parts = numbered.groupBy("metric", "group", F.shiftright("row", _LOCAL_BITS).alias("part")).agg(
        F.min("row").alias("first"), F.count(F.lit(1)).alias("size")
    )
    same = Window.partitionBy("metric", "group")
    before = same.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "first", "size", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"), F.sum("size").over(same).alias("n")
    )
    # The first n mod tiles tiles have one row more than the others.
    ends = parts.select("*", F.explode(F.sequence(F.lit(1), F.lit(tiles - 1))).alias("tile")).withColumn(
        "end", F.expr(f"tile * (n div {tiles}) + least(tile, n % {tiles})")
    )
    ends = ends.where("before < end AND end <= before + size").select((F.expr("first + end - before - 1")).alias("row"), "tile")
    cuts = numbered.join(F.broadcast(ends), "row")
    cut = F.struct("value", "key")
    return cuts.groupBy(F.col("group").alias(group)).agg(
        *(F.array_sort(F.collect_list(F.when(F.col("metric") == name, cut))).alias(name) for name in metrics)
    )


def tile_of(cuts: Column, value: Column, key: Column) -> Column:
    """Tile 1.. of a row, given where the tiles of its group end."""
    own = F.struct(value.cast("bigint").alias("value"), key.alias("key"))
    return F.size(F.filter(cuts, lambda end: end < own)) + 1
