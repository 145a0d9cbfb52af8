"""shoplens: customer analytics for retail invoice lines on Apache Spark.

The library turns raw invoice lines into clean purchase lines, reduces them to
one Recency / Frequency / Monetary (RFM) row per customer, scores and clusters
the customers, names the clusters by behaviour and reports on them.

Every operator is a function from DataFrame(s) to DataFrame, so they compose
with ``df.transform``.  All heavy work stays in Spark jobs; only
summaries of bounded size (cluster centres, per-partition counts, a silhouette
sample of at most a few thousand points) ever reach the driver.
"""

__version__ = "0.1.0"
