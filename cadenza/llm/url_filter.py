"""URL filter: fixed rules first, then the reputation of the host.

A host's reputation is the share of its pages that turned out bad, estimated
by empirical Bayes: a host with few judged pages is drawn towards its
registered domain, that towards its suffix, and that towards the whole crawl.
How strongly follows from how much the hosts, domains and suffixes differ.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.text import read_table, stored


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
         Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))
#: Second-level labels under which registries sell names, as in ``example.co.uk``.
REGISTRY_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")

#: Words that pages for spam, gambling, medicine and pornography use in their addresses.
SPAM_WORDS = ("ads", "adult", "bet", "bets", "betting", "casino", "escort", "jackpot", "pills", "poker", "porn", "sex", "slots", "spam",
              "viagra", "xxx")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LEVELS = ("suffix", "domain", "host")


def url_host(url: Column) -> Column:
    """Host in lower case: from the first ``://`` to the next ``/``, ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path between the host and the next ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The longest rule that fits as struct ``rule, verdict``; null if none does."""
    choice = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        choice = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(choice)
    return choice


def spam_url(url: Column, words: tuple[str, ...] = SPAM_WORDS) -> Column:
    """True when one of ``words`` stands in the url by itself, between signs or digits."""
    found = F.split(F.lower(F.coalesce(url, F.lit(""))), "[^a-z]+")
    return F.arrays_overlap(found, F.array(*map(F.lit, words)))


def junk_page(html: Column, limit: float = 0.02) -> Column:
    """True when over ``limit`` of a page's characters are signs that prose and markup hardly use."""
    text = F.coalesce(html, F.lit(""))
    return F.length(text) - F.length(F.translate(text, "#*%$", "")) > limit * F.length(text)


def host_reputation(outcomes: DataFrame, deviations: float = 1.645) -> DataFrame:
    """Bad share of every host in ``outcomes`` (``host, bad``): ``host, n, n_bad, bad_share, bad_share_least``.

    ``bad_share`` is the posterior mean, ``bad_share_least`` lies
    ``deviations`` posterior standard deviations below it.  Rows with a null
    are left out.  The empty host is one host of its own.
    """
    labels = F.split("host", r"\.")
    registry = (F.size(labels) > 2) & F.element_at(labels, -2).isin(*REGISTRY_LABELS) & (F.length(F.element_at(labels, -1)) == 2)
    hosts = (outcomes.dropna(subset=["host", "bad"]).groupBy("host")
             .agg(F.count("*").alias("n"), F.sum(F.col("bad").cast("long")).alias("n_bad"))
             .withColumn("keep", F.when(registry, 3).otherwise(2))
             .withColumn("domain", F.array_join(F.slice(labels, F.greatest(F.lit(1), F.size(labels) - F.col("keep") + 1), F.col("keep")), "."))
             .withColumn("suffix", F.expr("substring_index(domain, '.', -(keep - 1))")).drop("keep"))
    hosts = stored(hosts, "host-outcomes")  # each level looks at them several times, at the pages never again
    totals = hosts.agg(F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad")).first()
    if not totals.n:
        return hosts.select("host", "n", "n_bad", F.lit(0.0).alias("bad_share"), F.lit(0.0).alias("bad_share_least"))
    rated = hosts.withColumns({"alpha": F.lit(totals.n_bad + 0.5), "beta": F.lit(totals.n - totals.n_bad + 0.5)})
    for level in _LEVELS:
        groups = rated.groupBy(level).agg(F.sum("n").alias("level_n"), F.sum("n_bad").alias("level_bad"),
                                          F.first("alpha").alias("alpha"), F.first("beta").alias("beta"))
        # What the parent is known by apart from this group's own pages, which count once, below.
        known = F.col("alpha") + F.col("beta") - F.col("level_n")
        groups = groups.select(level, "level_n", "level_bad", known.alias("known"), ((F.col("alpha") - F.col("level_bad")) / known).alias("parent"))
        # A parent can't vouch for more pages than it is known by.
        strength = F.least(F.lit(_prior_strength(groups)), F.col("known"))
        alpha = F.col("level_bad") + strength * F.col("parent")
        beta = F.col("level_n") - F.col("level_bad") + strength * (1 - F.col("parent"))
        rated = rated.drop("alpha", "beta").join(groups.select(level, alpha.alias("alpha"), beta.alias("beta")), level)
    total = F.col("alpha") + F.col("beta")
    share = F.col("alpha") / total
    spread = F.sqrt(F.col("alpha") * F.col("beta") / (total * total * (total + 1)))
    return rated.select("host", "n", "n_bad", share.alias("bad_share"),
                        F.greatest(F.lit(0.0), share - deviations * spread).alias("bad_share_least"))


def _prior_strength(groups: DataFrame) -> float:
    """Pages that a prior counts for, by the method of moments.

    The more the groups' bad counts scatter about what their parents' shares
    predict, beyond binomial noise, the less the parents tell about them.  They
    always count for one page at least.
    """
    variance = F.col("parent") * (1 - F.col("parent"))
    sums = groups.agg(
        F.sum(F.pow(F.col("level_bad") - F.col("level_n") * F.col("parent"), 2) - F.col("level_n") * variance).alias("excess"),
        F.sum(F.col("level_n") * (F.col("level_n") - 1) * variance).alias("scale")).first()
    correlation = min(0.5, max(1e-4, sums.excess / sums.scale)) if sums.scale else 0.5
    return 1 / correlation - 1


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, bad_limit: float = 0.5) -> DataFrame:
    """Judge every row of ``pages`` (``page_id, url, bad``): ``page_id, host, path, rule, verdict``.

    A fitting rule decides; else a page is blocked when the least plausible
    bad share of its host exceeds ``bad_limit``.  One row per input row,
    repeated and null ids included.  A null url, or one without ``://``, has
    an empty host and path; ``bad`` null means that the page was not judged.
    """
    parsed = pages.select("page_id", "bad", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    reputation = host_reputation(parsed.select("host", "bad")).select("host", "bad_share_least")
    match = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("bad_share_least") > bad_limit, "block").otherwise("allow")
    return (parsed.select("page_id", "host", "path", match.alias("match")).join(reputation, "host", "left")
            .select("page_id", "host", "path", F.col("match.rule").alias("rule"),
                    F.coalesce("match.verdict", learned).alias("verdict"), "bad_share_least"))


def page_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Verdict on every page's url; a page counts as bad when its address has a spam word or its text is junk."""
    bad = spam_url(F.col("url")) | junk_page(F.col("html"))
    return filter_urls(read_table(spark, path, "pages").select("page_id", "url", bad.alias("bad")))
