"""Judges web addresses by explicit rules, and by the reputation of their host elsewhere.

A host's share of good pages is estimated from labelled pages by empirical Bayes. A
host with few labels borrows from its registered domain, which borrows from its
suffix, which borrows from all pages: each level's posterior mean is the mean of the
beta prior one level below. How much a level borrows follows from how widely its
members differ, by the method of moments. An address is blocked only if even the
upper bound of its host's posterior lies below the wanted share.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Suffixes of two labels under which domains are registered; others have one label.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "com.br", "co.in",
                 "co.za", "com.cn", "com.mx", "com.tr", "co.kr")
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Share of good pages that a host must be able to reach, and how many standard deviations its bound lies out.
GOOD_SHARE, DEVIATIONS = 0.5, 1.645


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://`` or for null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase),
            F.regexp_extract(url, pattern, 2))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null without one. A rule names a
    host with its subdomains and the start of a path: ``example.net/en/``. The list
    becomes part of the query, so it should stay within some hundred rules."""
    rule = verdict = F.lit(None).cast("string")
    for said, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, said).otherwise(verdict)
    return rule, verdict


def registered_domain(host: Column) -> tuple[Column, Column]:
    """Suffix and registered domain of a host."""
    last_two = F.substring_index(host, ".", -2)
    long = last_two.isin(*LONG_SUFFIXES)
    return (F.when(long, last_two).otherwise(F.substring_index(host, ".", -1)),
            F.when(long, F.substring_index(host, ".", -3)).otherwise(last_two))


def _shrink(parent: Column, weight: Column) -> tuple[Column, Column]:
    """Parameters of the posterior beta distribution of ``good`` out of ``n`` pages."""
    return F.col("good") + parent * weight, F.col("n") - F.col("good") + (1 - parent) * weight


def _prior_weight(groups: DataFrame, parent: str) -> float:
    """How many pages a prior counts for: by moments, from the spread of the groups'
    shares around their parent's beyond what chance explains."""
    p = F.least(F.greatest(F.col(parent), F.lit(1e-3)), F.lit(1 - 1e-3))
    rate = F.col("good") / F.col("n")
    spread, chance, factor = groups.where("n > 1").agg(
        F.sum(F.col("n") * (rate - p) ** 2), F.sum(p * (1 - p)), F.sum((F.col("n") - 1) * p * (1 - p))).first()
    if not factor:
        return 10.0
    correlation = min(0.5, max(1e-3, (spread - chance) / factor))
    return (1 - correlation) / correlation


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``outcomes(host, good)``, one row per labelled page (good: 1 or 0) -> for each
    host, domain and suffix ``name`` with its ``level``, and the ``mean`` and
    ``upper`` bound of its share of good pages. Rows without an outcome don't count."""
    suffix, domain = registered_domain(F.col("host"))
    hosts = outcomes.where("good IS NOT NULL").groupBy("host").agg(
        F.sum(F.col("good").cast("double")).alias("good"), F.count(F.lit(1)).cast("double").alias("n"))
    hosts = hosts.select(suffix.alias("suffix"), domain.alias("domain"), "host", "good", "n").persist()
    good, n = hosts.agg(F.sum("good"), F.sum("n")).first()
    above = hosts.sparkSession.createDataFrame([((good or 0.0) + 1, (n or 0.0) + 2)], "good double, n double").select(
        F.lit("").alias("everything"), (F.col("good") / F.col("n")).alias("mean_above"))
    parent, levels = "everything", []
    for level in ("suffix", "domain", "host"):
        groups = hosts.withColumn("everything", F.lit("")).groupBy(level, parent).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
        groups = groups.join(above, parent)
        a, b = _shrink(F.col("mean_above"), F.lit(_prior_weight(groups, "mean_above")))
        mean = a / (a + b)
        levels.append(groups.select(F.lit(level).alias("level"), F.col(level).alias("name"), mean.alias("mean"), F.least(F.lit(1.0),
            mean + DEVIATIONS * F.sqrt(mean * (1 - mean) / (a + b + 1))).alias("upper")))
        above = groups.select(level, mean.alias("mean_above"))
        parent = level
    return levels[0].unionAll(levels[1]).unionAll(levels[2])


def judge_addresses(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES, *, id_col: str = "page_id",
                    url_col: str = "url", good_share: float = GOOD_SHARE) -> DataFrame:
    """For each row of ``pages``: id, ``host``, ``path``, the ``rule`` that fits, and the
    ``verdict``: the rule's, or else ``block`` if the ``upper`` bound of the host's
    share of good pages is below ``good_share``. ``outcomes(url, good)`` are labelled
    pages. A host without labels takes the bound of its domain, then of its suffix;
    one that has none at all is allowed."""
    host, path = address_parts(F.col(url_col))
    parts = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    known = host_reputation(outcomes.select(address_parts(F.col("url"))[0].alias("host"), "good"))
    # Pages are many and hosts few: each host's bound is settled once, then joined to the pages.
    hosts = parts.select("host").distinct()
    suffix, domain = registered_domain(F.col("host"))
    hosts = hosts.select("host", suffix.alias("suffix"), domain.alias("domain"))
    for level in ("host", "domain", "suffix"):
        hosts = hosts.join(known.where(F.col("level") == level).select(
            F.col("name").alias(level), F.col("upper").alias(f"{level}_upper")), level, "left")
    hosts = hosts.select("host", F.coalesce("host_upper", "domain_upper", "suffix_upper").alias("upper"))
    rule, said = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(said, F.when(F.col("upper") < good_share, "block").otherwise("allow"))
    return parts.join(hosts, "host").select(id_col, "host", "path", rule.alias("rule"), verdict.alias("verdict"), "upper")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judges every address of ``pages``. The number in an address names the document
    that the page shows; the quality label of that document is the page's outcome."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    number = F.regexp_extract(address_parts(F.col("url"))[1], r"/(\d{1,18})(?:\.html|/)?$", 1)
    shown = pages.select("url", F.try_to_number(number, F.lit("9" * 18)).cast("long").alias("doc_id"))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality").distinct()
    return judge_addresses(pages, shown.join(labels, "doc_id").select("url", F.col("quality").alias("good")))
