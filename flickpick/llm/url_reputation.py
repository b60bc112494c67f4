"""Web addresses judged by rules and by what is known about their hosts.

A host's share of good pages is uncertain when few of its pages are labelled, so it is
shrunk towards its registered domain, that towards its suffix, and that towards all
pages. How strongly follows from the data: the more alike the members of a level are,
the more a member without labels of its own takes over. Only counts by host are joined,
never labelled pages by host.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"://([^/?#]*)([^?#]*)"
MIN_GOOD = 0.5
DEVIATIONS = 2.0


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, where the path starts with path."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


#: Verdicts that no reputation overrides; the longest rule that fits an address wins.
RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))


def judge(pages: DataFrame, outcomes: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "page_id",
          url_column: str = "url", min_good: float = MIN_GOOD, suffixes: tuple[str, ...] = ()) -> DataFrame:
    """(id, host, path, rule, verdict, good_share, upper_bound) for each row of pages.

    outcomes: (id, good) with the labelled pages, good being true or false; null labels
    and ids are ignored. Without a fitting rule a page is blocked when even the upper
    bound of its host's share of good pages (DEVIATIONS standard deviations above the
    posterior mean) is below min_good, so hosts that little is known about stay. Of rules
    of one length the first wins. suffixes lists those of several parts, such as co.uk;
    any other is the host's last part. Addresses that are null or have no :// have an
    empty host and path, and share one reputation.
    """
    url = F.col(url_column)
    read = pages.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, LOWER), F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit("")).alias("path"))
    known = reputation(read, outcomes, suffixes)
    ordered = sorted(rules, key=lambda r: -len(r.name))
    hit = F.coalesce(*[F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")))
                       for r in ordered], F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict")))
    return read.join(known, "host", "left").withColumn("hit", hit).select(
        "id", "host", "path", "hit.rule",
        F.coalesce("hit.verdict", F.when(F.col("upper_bound") < min_good, "block").otherwise("allow")).alias("verdict"),
        "good_share", "upper_bound")


def reputation(read: DataFrame, outcomes: DataFrame, suffixes: tuple[str, ...] = ()) -> DataFrame:
    """(host, good_share, upper_bound) for each host of read (id, host)."""
    labels = outcomes.where("good is not null").groupBy("id").agg(F.avg(F.col("good").cast("int")).alias("good"))
    counts = (read.join(labels, "id", "left").groupBy("host")
              .agg(F.coalesce(F.sum("good"), F.lit(0.0)).alias("good"), F.count("good").alias("n")))
    parts = reduce(lambda other, s: F.when(F.col("host").endswith(f".{s}"), s.count(".") + 1).otherwise(other), suffixes, F.lit(1))
    labelled = F.split("host", r"\.")
    tail = lambda n: F.array_join(F.slice(labelled, F.greatest(F.lit(1), F.size(labelled) - n + 1), n), ".")
    hosts = counts.select("host", tail(parts).alias("suffix"), tail(parts + 1).alias("domain"), "good", "n").cache()
    total = hosts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    above = hosts.select("suffix", "domain", "host", F.lit(((total.good or 0) + 1) / ((total.n or 0) + 2)).alias("mean"), "good", "n")
    for level in ("suffix", "domain"):
        sums = above.groupBy(level).agg(F.first("mean").alias("mean"), F.sum("good").alias("good"), F.sum("n").alias("n"))
        strength = _strength(sums)
        means = sums.select(level, ((F.col("mean") * strength + F.col("good")) / (strength + F.col("n"))).alias("shrunk"))
        above = above.join(means, level).drop("mean").withColumnRenamed("shrunk", "mean")
    strength = _strength(above)
    weight = strength + F.col("n")
    share = (F.col("mean") * strength + F.col("good")) / weight
    return above.select("host", share.alias("good_share"),
                        F.least(F.lit(1.0), share + DEVIATIONS * F.sqrt(share * (1 - share) / (weight + 1))).alias("upper_bound"))


def _strength(groups: DataFrame) -> float:
    """How many labels the prior mean counts as: the beta-binomial's size by moments.

    groups: (mean, good, n). Bounded to 0.5 to 1000 labels, for levels too small to tell.
    """
    spread = F.col("mean") * (1 - F.col("mean"))
    off = F.col("good") - F.col("n") * F.col("mean")
    found = groups.agg(F.sum(off * off - F.col("n") * spread).alias("extra"),
                       F.sum(F.col("n") * (F.col("n") - 1) * spread).alias("pairs")).first()
    alike = found.extra / found.pairs if found.pairs else 0.5
    return min(1000.0, max(0.5, 1 / alike - 1)) if alike > 0 else 1000.0


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's address, with quality labels as outcomes."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    outcomes = labels.select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"))
    return judge(spark.read.parquet(f"{data_dir}/pages.parquet"), outcomes).withColumnRenamed("id", "page_id")
