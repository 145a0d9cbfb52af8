"""The distributed ranking equals a single-window row_number and SQL NTILE."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.functions.ranking import quintile_of_rank, tile_of_position, with_positions
from tests.conftest import rows_of


@pytest.mark.parametrize("parts", [1, 3, 8, 17])
def test_positions_equal_row_number_on_ties(spark, parts):
    # Heavily tied metric: 5 distinct values over 2,003 rows.
    df = spark.range(2003).select(F.col("id").alias("customer_id"), (F.col("id") % 5).alias("m"))
    order = [F.col("m").desc(), F.col("customer_id").asc()]
    got = with_positions(df, order, position="pos", total="n", num_partitions=parts)
    want = df.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    got_rows = sorted((r["customer_id"], r["pos"], r["n"]) for r in got.collect())
    want_rows = sorted((r["customer_id"], r["pos"], 2003) for r in want.collect())
    assert got_rows == want_rows


def test_tiles_equal_ntile(spark):
    for tiles in (5, 10):
        for n in range(1, 60):
            df = spark.range(1, n + 1).select(F.col("id").alias("pos"), F.lit(n).cast("long").alias("n"))
            got = [r[0] for r in rows_of(df.orderBy("pos").select(tile_of_position(F.col("pos"), F.col("n"), tiles)))]
            want = [
                r[0]
                for r in rows_of(df.select(F.ntile(tiles).over(Window.orderBy("pos"))))
            ]
            assert got == want, (tiles, n)


def test_quintile_of_rank_for_seven(spark):
    df = spark.range(1, 8).select(F.col("id").alias("r"))
    got = [r[0] for r in rows_of(df.orderBy("r").select(quintile_of_rank(F.col("r"), F.lit(7))))]
    assert got == [1, 1, 2, 3, 4, 5, 5]


def test_positions_with_adaptive_partition_sizing(spark):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        df = spark.range(5001).select(F.col("id").alias("customer_id"), (F.col("id") % 7).alias("m"))
        order = [F.col("m").asc(), F.col("customer_id").desc()]
        got = sorted((r["customer_id"], r["pos"]) for r in with_positions(df, order, position="pos").collect())
        want = sorted(
            (r["customer_id"], r["pos"])
            for r in df.withColumn("pos", F.row_number().over(Window.orderBy(*order))).collect()
        )
        assert got == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
