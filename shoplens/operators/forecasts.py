"""What customers will do next, judged by what customers like them did before.

The past is cut at several dates.  At each cut customers are grouped by how long
ago and how often they had bought, and what followed tells how such customers
go on.  A forecast for a date uses only cuts whose whole aftermath lies before
it, so forecasts for a past date can be compared with what happened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numeric import cents
from shoplens.functions.timestamps import MICROS_PER_DAY, wall_clock_micros
from shoplens.operators.cleaning import line_amount
from shoplens.session import ensure_checkpoint_dir

CHURN_DAYS = 90
VALUE_DAYS = 180

# Cuts from which a forecast learns, and the days between them.
_CUTS = 2
_CUT_DAYS = 90

# A group's own past counts as much as that of the wider group once it has this many customers.
_PRIOR_CUSTOMERS = 10


def _learned_cuts(offset: int, days: int) -> list[int]:
    return [offset + days + i * _CUT_DAYS for i in range(_CUTS)]


def customers_at_cuts(clean: DataFrame, days: int, offsets: list[int]) -> DataFrame:
    """Customers as they stood ``offset`` days before the latest purchase of all, and the ``days`` that followed.

    One row for each offset and customer who had bought by then: days since the
    first and last purchase, number of purchases, spend so far and spend in the
    following days (in cents; null without a purchase).
    """
    dated = clean.where(F.col("invoice_date").isNotNull()).withColumn("at", wall_clock_micros(F.col("invoice_date")))
    cut = dated.agg(F.max("at")).scalar() - F.col("offset") * F.lit(MICROS_PER_DAY)
    purchases = dated.groupBy("customer_id", "at").agg(F.sum(cents(line_amount())).cast("bigint").alias("spend"))
    before = F.col("at") <= F.col("cut")
    after = ~before & (F.col("at") <= F.col("cut") + F.lit(days * MICROS_PER_DAY))
    return (
        purchases.select("*", F.explode(F.array(*map(F.lit, offsets))).alias("offset"))
        .withColumn("cut", cut)
        .groupBy("customer_id", "offset", "cut")
        .agg(
            F.min("at").alias("first"),
            F.max(F.when(before, F.col("at"))).alias("last"),
            F.count_if(before).alias("purchases"),
            F.sum(F.when(before, F.col("spend"))).alias("spend"),
            F.sum(F.when(after, F.col("spend"))).alias("next_spend"),
        )
        .where("purchases > 0")
        .select(
            "customer_id",
            "offset",
            ((F.col("cut") - F.col("first")) / F.lit(MICROS_PER_DAY)).alias("known_days"),
            ((F.col("cut") - F.col("last")) / F.lit(MICROS_PER_DAY)).alias("quiet_days"),
            "purchases",
            "spend",
            "next_spend",
        )
    )


def _expected_share(customers: DataFrame, days: int, outcome: Column, base: Column, unknown: float) -> DataFrame:
    """The customers now and ``days`` ago with ``share``: the sum of ``outcome`` over that of ``base`` among their like.

    Customers are alike if they were quiet for about as long and bought about as
    often.  Small groups lean on all that were quiet as long, and these on
    everyone; ``unknown`` is the share if there is nothing to learn from.
    """
    alike = {"quiet": F.floor(2 * F.log2(F.col("quiet_days") + 1)), "often": F.floor(F.log2("purchases"))}
    customers = customers.withColumns(alike)
    wanted = customers.where(F.col("offset").isin(0, days))
    serves = F.array(*(F.when(F.col("offset").isin(_learned_cuts(o, days)), F.lit(o)) for o in (0, days)))
    learned = customers.select("quiet", "often", outcome.alias("outcome"), base.alias("base"), F.explode(F.array_compact(serves)).alias("offset"))
    # A group that only occurs among the wanted customers has sums of zero.
    groups = (
        learned.unionByName(wanted.select("quiet", "often", "offset"), allowMissingColumns=True)
        .groupBy("offset", "quiet", "often")
        .agg(
            F.coalesce(F.sum("outcome"), F.lit(0)).alias("outcome"),
            F.coalesce(F.sum("base"), F.lit(0)).alias("base"),
            F.count("base").alias("n"),
        )
    )
    everyone, wider = Window.partitionBy("offset"), Window.partitionBy("offset", "quiet")
    overall = F.coalesce(F.try_divide(F.sum("outcome").over(everyone), F.sum("base").over(everyone)), F.lit(unknown))
    typical = F.coalesce(F.try_divide(F.sum("base").over(everyone), F.sum("n").over(everyone)), F.lit(0))
    groups = groups.select("*", overall.alias("overall"), (F.greatest(typical, F.lit(1)) * _PRIOR_CUSTOMERS).alias("prior"))
    leaning = lambda outcome, base, on: (outcome + F.col("prior") * on) / (base + F.col("prior"))
    groups = groups.withColumn(
        "wider", leaning(F.sum("outcome").over(wider), F.sum("base").over(wider), F.col("overall"))
    ).select("offset", "quiet", "often", leaning(F.col("outcome"), F.col("base"), F.col("wider")).alias("share"))
    # Both numbers are logarithms, so there are few groups.
    return wanted.join(F.broadcast(groups), ["offset", "quiet", "often"])


def _customers(clean: DataFrame, days: int) -> DataFrame:
    ensure_checkpoint_dir(clean.sparkSession)
    offsets = sorted({0, days, *_learned_cuts(0, days), *_learned_cuts(days, days)})
    return customers_at_cuts(clean, days, offsets).checkpoint(eager=True)


def _as_of(clean: DataFrame) -> Column:
    return clean.agg(F.max("invoice_date")).scalar() - F.make_dt_interval(F.col("offset"))


def churn_probability(clean: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Each customer's probability of not buying in the next ``days`` days, now and ``days`` days ago.

    ``churned`` tells what happened after the earlier date; it is null for now,
    which is the latest purchase of all.
    """
    churned = F.col("next_spend").isNull()
    judged = _expected_share(_customers(clean, days), days, churned.cast("int"), F.lit(1), 0.5)
    return judged.select(
        "customer_id",
        _as_of(clean).alias("as_of"),
        F.col("share").cast("double").alias("churn_probability"),
        F.when(F.col("offset") > 0, churned).alias("churned"),
    )


def customer_lifetime_value(clean: DataFrame, days: int = VALUE_DAYS) -> DataFrame:
    """What each customer will spend in the next ``days`` days, expected now and ``days`` days ago.

    Customers are expected to keep up the share of their usual spend that their
    like kept up.  So one rule serves the many who never return and the few who
    spend most.  ``actual_spend`` is what followed the earlier date; it is null for now.
    """
    # One order alone says little about a customer's pace, so nobody counts as newer than half the time forecast.
    usual = F.round(F.col("spend") * days / F.greatest("known_days", F.lit(days / 2))).cast("bigint")
    spent = F.coalesce("next_spend", F.lit(0))
    judged = _expected_share(_customers(clean, days), days, spent, usual, 1.0)
    return judged.select(
        "customer_id",
        _as_of(clean).alias("as_of"),
        (F.col("share") * usual / 100).cast("double").alias("expected_spend"),
        F.when(F.col("offset") > 0, (spent / F.lit(100).cast("decimal(3,0)")).cast("decimal(18,2)")).alias("actual_spend"),
    )
