"""URL filter by the reputation of hosts, shrunk towards their domain and suffix.

Few pages are labelled, and most hosts have few labels. A host's share of good
pages therefore starts from that of its registered domain, which starts from
that of its suffix, which starts from that of all pages. Each step is a
beta-binomial prior whose strength is estimated from how much the groups differ.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Public suffixes of two parts under which names are registered.
TWO_PART_SUFFIXES = ["ac.uk", "co.jp", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.au", "org.uk"]


class Rule(NamedTuple):
    """``host`` covers its subdomains; ``path`` is a prefix and starts with a slash."""

    verdict: str
    host: str
    path: str = "/"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z as a-z, and path; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, pattern, 2)


def matching_rule(rules: list[Rule]) -> Column:
    """The longest of ``rules`` that fits ``host`` and ``path``, as struct(rule, verdict); null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        under = (F.col("host") == r.host) | F.col("host").endswith("." + r.host)
        fits = under & F.col("path").startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _strength(groups: DataFrame) -> tuple[float, float]:
    """Mean share of good pages, and the prior's weight in pages, from the groups' (good, n)."""
    # One row: sums over all groups give the moment estimate of how alike the pages of a group are.
    t = groups.where("n > 0").agg(
        F.count("*").alias("k"), F.sum("n").alias("n"), F.sum("good").alias("good"),
        F.sum(F.col("n") * F.col("n")).alias("nn"), F.sum(F.col("good") * F.col("good") / F.col("n")).alias("gg"),
    ).first()
    if not t.k:
        return 0.5, 2.0
    mean = t.good / t.n
    spread, free = mean * (1 - mean), t.n - t.nn / t.n - (t.k - 1)
    if spread == 0 or free <= 0:
        return mean, 10.0
    alike = (t.gg - t.n * mean * mean - (t.k - 1) * spread) / (free * spread)
    alike = min(max(alike, 0.001), 0.5)
    return mean, (1 - alike) / alike


def host_reputation(pages: DataFrame, z: float = 1.645) -> DataFrame:
    """(host, good, labelled, reputation, upper): the posterior share of good pages and its upper bound.

    ``pages`` has ``host`` and ``good`` (true, false, or null where unlabelled).
    Every non-null host gets a row, labelled or not.
    """
    hosts = pages.where("host is not null").groupBy("host").agg(
        F.coalesce(F.sum(F.col("good").cast("bigint")), F.lit(0)).alias("good"), F.count("good").alias("n")
    )
    two = F.substring_index("host", ".", -2)
    suffix = F.when(two.isin(TWO_PART_SUFFIXES), two).otherwise(F.substring_index("host", ".", -1))
    domain = F.when(two.isin(TWO_PART_SUFFIXES), F.substring_index("host", ".", -3)).otherwise(two)
    hosts = hosts.withColumns({"suffix": suffix, "domain": domain})
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    suffixes = domains.groupBy("suffix").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))

    def shrunk(prior: Column | float, strength: float) -> Column:
        return (F.col("good") + strength * prior) / (F.col("n") + strength)

    mean, strength = _strength(suffixes)
    suffixes = suffixes.select("suffix", shrunk(F.lit(mean), strength).alias("suffix_mean"))
    _, strength = _strength(domains)
    domains = domains.join(suffixes, "suffix").select("domain", shrunk(F.col("suffix_mean"), strength).alias("domain_mean"))
    _, strength = _strength(hosts)
    found = hosts.join(domains, "domain").withColumn("reputation", shrunk(F.col("domain_mean"), strength))
    deviation = F.sqrt(F.col("reputation") * (1 - F.col("reputation")) / (F.col("n") + strength + 1))
    upper = F.least(F.lit(1.0), F.col("reputation") + z * deviation)
    return found.select("host", "good", F.col("n").alias("labelled"), "reputation", upper.alias("upper"))


def judge_urls(pages: DataFrame, rules: list[Rule], least_good: float = 0.5) -> DataFrame:
    """``pages`` with host, path, rule, verdict, reputation and upper.

    ``pages`` has ``url`` and ``good``. The longest rule that fits decides.
    Otherwise a page is blocked when even the upper bound of its host's share of
    good pages is below ``least_good``. A url that is null or has no ``://`` has
    an empty host and path; all such pages share that host. Existing columns with
    the new names are replaced.
    """
    new = ["host", "path", "rule", "verdict", "reputation", "upper"]
    kept = [c for c in pages.columns if c.lower() not in new]
    host, path = url_parts(F.col("url"))
    pages = pages.select(*kept, host.alias("host"), path.alias("path")).withColumn("_rule", matching_rule(rules))
    hosts = host_reputation(pages).select("host", "reputation", "upper")
    verdict = F.coalesce("_rule.verdict", F.when(F.col("upper") < least_good, "block").otherwise("allow"))
    judged = pages.join(hosts, "host", "left")
    return judged.select(*kept, "host", "path", F.col("_rule.rule").alias("rule"), verdict.alias("verdict"), "reputation", "upper")
