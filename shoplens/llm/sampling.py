"""Bounded samples of labelled documents, on which the classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents, the same ones in every run.

    Documents are drawn by a hash of their id, whatever their order.  Null
    labels are left out, and a document with several labels counts once each.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    chosen = known.select(F.col("doc_id").alias("_labelled"), F.col(label).cast("int").alias("_label"))
    place = F.xxhash64("_labelled", F.lit("sample"))
    # A limit alone would send that many rows of every partition to one task, so
    # most of the others are shut out by their hash first.
    share = (rows + 10 * rows**0.5 + 100) / max(chosen.count(), 1)
    if share < 1:
        chosen = chosen.where(place < int((2 * share - 1) * 2**63))
    chosen = chosen.orderBy(place, "_labelled", "_label").limit(rows)
    # At most ``rows`` ids are broadcast.
    return docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled")).select("text", F.col("_label").alias("label"))
