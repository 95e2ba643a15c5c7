"""URL filter by curated rules and, where none fits, by the reputation of the host.

Reputation is the share of good pages among a host's labelled ones. Hosts have few of those, so each share is shrunk by a
beta-binomial prior that its registered domain gives, the domain's by one that its public suffix gives, and the suffix's by the
mean share of all labelled hosts. How strongly a level shrinks follows from how much its members differ. A page is blocked only if
even the upper bound of its host's posterior share lies below a threshold: the less is known, the less is blocked.

All steps are DataFrame expressions, aggregates and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.llm.tables import SharedTables

#: Verdicts by host and start of the path; a rule holds for the host's subdomains too.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))

#: Public suffixes of more than one label; every other suffix is the last label.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "com.br", "co.jp", "co.in", "com.mx", "com.ar")

#: Least share of good pages, and standard deviations from the posterior's mean to its upper bound.
LEAST_GOOD = 0.5
DEVIATIONS = 1.645

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str | Column) -> Column:
    """What stands after the first :// up to the next /, ?, # or the end, A-Z in lower case; empty for null or no ://."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: str | Column) -> Column:
    """What follows the host up to the next ?, # or the end."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """(length, rule, verdict) of the longest rule that fits, else null. Rules of equal length go by name."""
    fits = []
    for verdict, rule in rules:
        rule_host, slash, rest = rule.partition("/")
        fit = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)
        fits.append(F.when(fit, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length: int, rule: string, verdict: string>")


def public_suffix(host: Column) -> Column:
    last_two = F.substring_index(host, ".", -2)
    return F.when(last_two.isin(*LONG_SUFFIXES), last_two).otherwise(F.substring_index(host, ".", -1))


def registered_domain(host: Column) -> Column:
    last_two = F.substring_index(host, ".", -2)
    return F.when(last_two.isin(*LONG_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(last_two)


def _strength(share: Column) -> Column:
    """Pseudo-pages of the prior for members of a group, from how much more their shares scatter than chance alone makes them.

    Moment estimate over rows with n pages and good ones; 2 to 200, and 2 where a single member can't show any scatter.
    """
    expected = share * (1 - share)
    scatter = F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - share, 2)) / F.sum("n")
    chance = expected * F.count("n") / F.sum("n")
    excess = F.greatest(scatter - chance, F.lit(1e-6))
    return F.when(F.count("n") > 1, F.least(F.greatest(expected / excess - 1, F.lit(2.0)), F.lit(200.0))).otherwise(2.0)


def host_reputation(outcomes: DataFrame, hosts: DataFrame) -> DataFrame:
    """host, share and deviation: mean and standard deviation of each host's posterior share of good pages.

    outcomes has host and good (boolean) for each labelled page; hosts names the hosts to judge, also those without a labelled
    page. Null outcomes count for nothing. Without any labelled page every host gets a share of one half.
    """
    level = lambda df, key: df.groupBy(key).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    host = F.col("host")
    counted = outcomes.where("good is not null").groupBy("host").agg(F.count("good").alias("n"), F.sum(F.col("good").cast("int")).alias("good"))
    # One row for each host with labelled pages, which every level below starts from.
    store = SharedTables(outcomes.sparkSession, "host-outcomes")
    counted = store.save(counted.withColumns({"domain": registered_domain(host), "suffix": public_suffix(host)}))
    # Each host counts once here, so that one very large host doesn't decide for hosts that nothing is known about.
    total = counted.agg(F.count("n").alias("hosts"), F.sum(F.col("good") / F.col("n")).alias("good")).first()
    overall = ((total.good or 0) + 1) / (total.hosts + 2)

    own = F.sum("good") / F.sum("n")
    by_suffix = level(counted, "suffix").withColumn("share", (F.col("good") + 2 * overall) / (F.col("n") + 2))
    domains = counted.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    moments = lambda rows, key: rows.join(rows.groupBy(key).agg(own.alias("mean")), key).groupBy(key, "mean").agg(_strength(F.col("mean")).alias("strength")).drop("mean")
    suffixes = by_suffix.join(moments(domains, "suffix"), "suffix").select("suffix", F.col("share").alias("suffix_share"), F.col("strength").alias("suffix_strength"))
    shrunk = (F.col("good") + F.col("suffix_strength") * F.col("suffix_share")) / (F.col("n") + F.col("suffix_strength"))
    by_domain = domains.join(suffixes, "suffix").join(moments(counted, "domain"), "domain").select("domain", shrunk.alias("domain_share"), F.col("strength").alias("domain_strength"))

    judged = hosts.select("host").distinct().withColumns({"domain": registered_domain(host), "suffix": public_suffix(host)})
    known = judged.join(counted.select("host", "n", "good"), "host", "left").join(by_domain, "domain", "left").join(suffixes, "suffix", "left")
    prior = F.coalesce("domain_share", "suffix_share", F.lit(overall))
    weight = F.coalesce("domain_strength", "suffix_strength", F.lit(2.0))
    a = F.coalesce("good", F.lit(0)) + prior * weight
    pages = F.coalesce("n", F.lit(0)) + weight
    share = a / pages
    return known.select("host", share.alias("share"), F.sqrt(share * (1 - share) / (pages + 1)).alias("deviation"))


def filter_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, least_good: float = LEAST_GOOD, deviations: float = DEVIATIONS) -> DataFrame:
    """pages with host, path, rule, verdict (allow or block), share and deviation added; pages has a url column.

    The longest fitting rule decides and labels its page as good or bad for the host's reputation, which decides all other pages.
    A null url or one without :// has an empty host and path and is judged like any host. Columns with the new names are
    replaced; rows are never dropped.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "share", "deviation")
    split = pages.withColumns({"host": host_of("url"), "path": path_of("url")})
    ruled = split.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    labelled = ruled.select("host", (F.col("rule.verdict") == "allow").alias("good"))
    judged = ruled.join(host_reputation(labelled, labelled), "host")
    trusted = F.col("share") + deviations * F.col("deviation") >= least_good
    verdict = F.coalesce(F.col("rule.verdict"), F.when(trusted, "allow").otherwise("block"))
    return judged.select(*[F.col(f"`{c}`") for c in pages.columns], "host", "path", F.col("rule.rule").alias("rule"), verdict.alias("verdict"), "share", "deviation")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")
