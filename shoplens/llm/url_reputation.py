"""Allow or block pages by fixed rules and by the reputation of their host.

Where no rule fits, the share of bad pages of a host decides.  Few hosts have
many judged pages, so each share is drawn towards that of the registered domain,
the domain's towards that of its suffix, and the suffix's towards that of all
pages, by beta priors whose weight is estimated from how much the shares differ.
A host is blocked only when even a low estimate of its share is high.  Hosts
without judged pages are judged by what is known of their domain and suffix.
All work is done by Spark's own functions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

# A host is blocked when its share of bad pages is above BAD_SHARE with about
# 95% certainty: the mean of the posterior less BOUND standard deviations.
BAD_SHARE = 0.5
BOUND = 1.645

# Least and most judged pages that a prior may weigh.
_PRIOR_RANGE = (1.0, 200.0)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``, empty where ``url`` has no ``://`` or is null."""
    url = F.coalesce("url", F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return pages.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1),
        }
    )


def _fits(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    below = (F.col("host") == host) | F.col("host").endswith("." + host)
    return below & F.col("path").startswith(slash + path)


def _share(df: DataFrame, level: str, prior: Column, prior_variance: Column) -> DataFrame:
    """Add ``mean`` and ``variance`` of each group's posterior; ``prior`` is the mean before any page is seen.

    The prior's weight is the one at which groups would differ as much as they
    do.  The less a group's own pages weigh, the more of the prior's variance it
    takes over.
    """
    share, n = F.col("bad") / F.col("judged"), F.col("judged")
    spread = df.where("judged > 0").agg(
        F.avg(F.pow(share - prior, 2)).alias("seen"),
        F.avg(prior * (1 - prior) / n).alias("chance"),
        F.avg(prior * (1 - prior)).alias("most"),
    )
    excess = F.greatest(F.col("seen") - F.col("chance"), F.lit(1e-9))
    low, high = map(F.lit, _PRIOR_RANGE)
    # One row: Spark turns the join into a broadcast of a single number.
    weight = spread.select(F.coalesce(F.least(high, F.greatest(low, F.col("most") / excess - 1)), low).alias("prior_weight"))
    total = n + F.col("prior_weight")
    mean = (F.col("bad") + prior * F.col("prior_weight")) / total
    return df.join(F.broadcast(weight)).select(
        level,
        *(c for c in ("domain", "suffix") if c in df.columns and c != level),
        "judged",
        mean.alias(f"{level}_mean"),
        (mean * (1 - mean) / (total + 1) + F.pow(F.col("prior_weight") / total, 2) * prior_variance).alias(f"{level}_variance"),
    )


def host_reputation(outcomes: DataFrame, hosts: DataFrame) -> DataFrame:
    """``host``, ``judged`` (pages), ``bad_share`` and its low estimate ``at_least`` for each host of both tables.

    ``outcomes`` has ``host`` and ``bad`` (0 or 1) for every judged page; rows
    with a null are left out.  A ``host`` of ``hosts`` without judged pages has
    the share of its registered domain, or else of its suffix or of all pages.
    The registered domain is taken to be the last two labels of a host and the
    suffix the last one.
    """
    parts = F.split("host", r"\.")
    judged = outcomes.where(F.col("bad").isNotNull()).select("host", F.col("bad").cast("bigint"))
    unjudged = hosts.select("host", F.lit(None).cast("bigint").alias("bad"))
    hosts = (
        judged.union(unjudged)
        .where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("bad").alias("judged"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .withColumn("domain", F.concat_ws(".", F.slice(parts, -F.least(F.size(parts), F.lit(2)), 2)))
        .withColumn("suffix", F.element_at(parts, -1))
    )
    hosts = stored(hosts, "host_outcomes")
    sums = F.sum("judged").alias("judged"), F.sum("bad").alias("bad")
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    overall = suffixes.agg(F.try_divide(F.sum("bad"), F.sum("judged")).alias("overall"))
    suffixes = _share(stored(suffixes.join(F.broadcast(overall)), "suffix_outcomes"), "suffix", F.col("overall"), F.lit(0.0))
    domains = stored(domains.join(suffixes.drop("judged"), "suffix"), "domain_outcomes")
    domains = _share(domains, "domain", F.col("suffix_mean"), F.col("suffix_variance"))
    hosts = stored(hosts.join(domains.drop("judged", "suffix"), "domain"), "host_priors")
    hosts = _share(hosts, "host", F.col("domain_mean"), F.col("domain_variance"))
    mean = F.col("host_mean")
    return hosts.select("host", "judged", mean.alias("bad_share"), (mean - BOUND * F.sqrt("host_variance")).alias("at_least"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, allow: Sequence[str], block: Sequence[str]) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    A rule such as ``example.org/en/`` fits pages of its host and all subdomains
    whose path starts with the rule's; the longest fitting rule decides.  Other
    pages follow the reputation of their host, whether or not it has judged
    pages; pages whose url is null or has no host are allowed.  Columns of
    ``pages`` with the added names are replaced.
    """
    pages = with_host_and_path(pages)
    rules = sorted([(r, "allow") for r in allow] + [(r, "block") for r in block], key=lambda r: -len(r[0]))
    fitting = [F.when(_fits(r), F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict"))) for r, v in rules]
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    bad = host_reputation(outcomes, pages).where((F.col("at_least") > BAD_SHARE) & (F.col("host") != "")).select(F.col("host").alias("_bad_host"))
    # Read from a table, both sides of the join are plain shuffles, which
    # adaptive execution splits where one host has very many pages.
    bad = stored(bad, "bad_hosts")
    columns = [c for c in pages.columns if c not in ("rule", "verdict")]
    by_host = F.when(F.col("_bad_host").isNotNull(), "block").otherwise("allow")
    return (
        pages.select(*columns, F.coalesce(*fitting, none).alias("_fitting"))
        .join(bad, F.col("host") == F.col("_bad_host"), "left")
        .select(*columns, F.col("_fitting.rule").alias("rule"), F.coalesce("_fitting.verdict", by_host).alias("verdict"))
    )
