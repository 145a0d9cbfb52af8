"""Connected components of a graph held in a DataFrame, by randomised contraction.

In each round every node joins its least neighbour, and the graph shrinks to the
nodes that others joined.  Every second round draws a new order, so the number of
rounds grows with the logarithm of the graph whatever its shape; the others keep
the order of the ids, in which a star around its least node ends at once.  No step gathers a component in one place.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

_RANDOM_SEED = 7


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``edges`` (columns ``a`` and ``b``, bigint).

    A component is named by one of its nodes.  Node ids should be hashes:
    reordering flips random bits of them.  Loops and repeated edges change
    nothing; a node that has only a loop does not appear.
    """
    random = np.random.default_rng(_RANDOM_SEED)
    edges = stored(edges.where("a != b").select("a", "b").distinct(), "edges")
    steps = []
    while not edges.isEmpty():
        flip = F.lit(int(random.integers(-(1 << 63), (1 << 63) - 1)) if len(steps) % 2 else 0).cast("bigint")
        both = edges.union(edges.select("b", "a"))
        least = F.least(F.min(F.col("b").bitwiseXOR(flip)), F.col("a").bitwiseXOR(flip))
        joined = stored(both.groupBy("a").agg(least.bitwiseXOR(flip).alias("joins")), "joined_nodes")
        steps.append(joined)
        edges = (
            edges.join(joined, "a")
            .select(F.col("joins").alias("x"), "b")
            .join(joined.withColumnRenamed("a", "b"), "b")
            .select(F.col("x").alias("a"), F.col("joins").alias("b"))
        )
        edges = stored(edges.where("a != b").distinct(), "edges")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    out = steps.pop().select(F.col("a").alias("node"), F.col("joins").alias("component"))
    for joined in reversed(steps):
        later = out.select(F.col("node").alias("joins"), "component")
        out = stored(
            joined.join(later, "joins", "left").select(
                F.col("a").alias("node"), F.coalesce("component", "joins").alias("component")
            ),
            "components",
        )
    return out
