"""URL filter: explicit rules first, then the reputation of the page's host.

A host's reputation is its chance of a good page.  Few pages of a host are labelled, so the
counts are shrunk: a beta distribution fitted on all suffixes (``org``) is the prior of each
suffix, whose posterior is the prior of its registered domains (``example.org``), whose
posterior is the prior of their hosts (``www.example.org``).  A page is blocked when even the
upper bound of its host's chance lies below what is asked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# (action, host and path): a rule fits its host and all subdomains, and all paths that start so.
RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/")]

# Suffixes below which anyone can register a name, beside the last label alone.
TWO_PART_SUFFIXES = ["ac.uk", "co.jp", "co.nz", "co.uk", "com.au", "com.br", "gov.uk", "org.uk"]

LEAST_STRENGTH, MOST_STRENGTH = 2.0, 1000.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null URL or one without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def levels(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host.  Shorter names stand for themselves."""
    last_two = F.substring_index(host, ".", -2)
    suffix = F.when(last_two.isin(TWO_PART_SUFFIXES), last_two).otherwise(F.substring_index(host, ".", -1))
    domain = F.when(last_two.isin(TWO_PART_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(last_two)
    return domain, suffix


def apply_rules(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Add ``rule`` and ``action`` of the longest rule that fits (``host``, ``path``), else nulls."""
    best = F.lit(None).cast("struct<size:int,rule:string,action:string>")
    for action, rule in rules:
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(action).alias("action")))
        best = F.greatest(best, found)
    return pages.withColumn("_best", best).select("*", "_best.rule", "_best.action").drop("_best")


def prior_strength(hosts: DataFrame) -> tuple[float, float]:
    """Mean chance of a good page, and how many pages a prior weighs.

    The weight follows from how much hosts differ beyond chance (the intra-class
    correlation of their outcomes): hosts that are all alike call for a strong prior.
    """
    n, good = F.col("n"), F.col("good")
    row = hosts.where(n > 0).agg(
        F.count("*").alias("hosts"), F.sum("n").alias("pages"), F.sum("good").alias("good"),
        F.sum((n * n).cast("double")).alias("squares"), F.sum(good * good / n).alias("between")).first()
    if not row.hosts:
        return 0.5, MOST_STRENGTH
    mean = (row.good + 1) / (row.pages + 2)
    spread = row.between - row.good ** 2 / row.pages
    free = row.pages - row.squares / row.pages - (row.hosts - 1)
    alike = (spread / (mean * (1 - mean)) - (row.hosts - 1)) / free if free > 0 else 0.0
    return mean, min(MOST_STRENGTH, max(LEAST_STRENGTH, 1 / alike - 1 if alike > 0 else MOST_STRENGTH))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """(host, alpha, beta): the posterior of each host's chance of a good page.

    ``outcomes`` has ``host`` and ``good`` (0, 1 or null for an unlabelled page), one row
    for each page.  A host without labels has what its domain and suffix say.
    """
    domain, suffix = levels(F.col("host"))
    hosts = (outcomes.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum(F.col("good").cast("long")), F.lit(0)).alias("good"))
             .withColumns({"domain": domain, "suffix": suffix}))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    mean, strength = prior_strength(hosts)

    def shrunk(prior: Column) -> Column:
        return (F.col("good") + strength * prior) / (F.col("n") + strength)

    top = suffixes.select("suffix", shrunk(F.lit(mean)).alias("suffix_mean"))
    middle = domains.join(top, "suffix").select("domain", shrunk(F.col("suffix_mean")).alias("domain_mean"))
    return hosts.join(middle, "domain").select(
        "host", (F.col("good") + strength * F.col("domain_mean")).alias("alpha"),
        (F.col("n") - F.col("good") + strength * (1 - F.col("domain_mean"))).alias("beta"))


def upper_bound(alpha: Column, beta: Column, deviations: float) -> Column:
    """So many standard deviations above the mean of a beta distribution."""
    total = alpha + beta
    return alpha / total + deviations * F.sqrt(alpha * beta / (total * total * (total + 1)))


def judge(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str]], least: float = 0.7,
          deviations: float = 1.64) -> DataFrame:
    """Judge pages that have ``host`` and ``path``: adds ``rule`` and ``verdict``."""
    bad = (host_reputation(outcomes).where(upper_bound(F.col("alpha"), F.col("beta"), deviations) < least)
           .select(F.col("host"), F.lit(True).alias("_bad")))
    return (apply_rules(pages, rules).join(bad, "host", "left")
            .withColumn("verdict", F.coalesce("action", F.when(F.col("_bad"), "block").otherwise("allow")))
            .drop("_bad", "action"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL.

    Returns page_id, host, path, rule and verdict, one row per input row.  A page's outcome is
    the quality label under its id.  Null URLs have an empty host and path, and are judged as
    one host.
    """
    host, path = url_parts(F.col("url"))
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", host.alias("host"), path.alias("path"))
    labels = (spark.read.parquet(f"{folder}/labels.parquet").where(F.col("doc_id").isNotNull())
              .groupBy(F.col("doc_id").alias("page_id")).agg(F.min("quality").alias("good")))
    outcomes = pages.join(labels, "page_id", "left").select("host", "good")
    return judge(pages, outcomes, RULES).select("page_id", "host", "path", "rule", "verdict")
