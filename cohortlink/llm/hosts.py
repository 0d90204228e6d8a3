"""Judge pages by their URL: listed rules first, then the reputation of the host.

A host's reputation is the share of bad pages among its labelled ones, shrunk
towards that of its registered domain, which is shrunk towards that of its suffix
(``com``), and that towards the share over all pages.  A host with few labels is
thus judged by its relatives, and one with many by itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlink.session import Scratch

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A host is blocked if its share of bad pages exceeds this even at the lower end of a
# one-sided 95 % interval.
MOST_BAD = 0.5
QUANTILE = 1.645
# Bounds on how many labelled pages a parent's share counts for.
PRIOR_PAGES = (1.0, 10_000.0)


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL, 1), UPPER, LOWER), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def shown_document(url: str) -> Column:
    """Id of the document that a page shows: the number behind the language in its path, else null."""
    return F.regexp_extract(path_of(url), "^/[a-z]+/([0-9]+)", 1).try_cast("long")


def _last_labels(host: Column, n: int) -> Column:
    return F.substring_index(host, ".", -n)


def _prior_pages(children: DataFrame) -> Column:
    """How many pages a parent's share is worth, from how much its children differ.

    ``children`` has ``n, bad`` and ``expected``, the parent's share.  What the
    shares of children vary beyond chance is their true variance; the less there
    is of it, the more the parent knows about a child.
    """
    chance = F.col("expected") * (1 - F.col("expected"))
    seen = F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("expected"), 2))
    beyond = (seen - F.sum(chance)) / F.sum("n")
    low, high = PRIOR_PAGES
    pages = F.sum(F.col("n") * chance) / F.sum("n") / F.greatest(beyond, F.lit(1e-12)) - 1
    return F.coalesce(F.least(F.lit(high), F.greatest(F.lit(low), pages)), F.lit(low))


def _shrunk(children: DataFrame, parents: DataFrame, parent: str) -> DataFrame:
    """Add to ``children`` (``n, bad``) their beta posterior, with the parent's mean as its prior's."""
    known = children.join(parents.select(parent, F.col("mean").alias("expected")), parent)
    prior = known.filter("n > 0").agg(_prior_pages(known).alias("prior"))
    good = F.col("n") - F.col("bad") + F.col("prior") * (1 - F.col("expected"))
    # One number for the whole level.
    return (known.crossJoin(F.broadcast(prior))
            .withColumns({"a": F.col("bad") + F.col("prior") * F.col("expected"), "b": good})
            .withColumn("mean", F.col("a") / (F.col("a") + F.col("b"))).drop("expected", "prior"))


def host_reputation(pages: DataFrame, outcomes: DataFrame, scratch: Scratch) -> DataFrame:
    """The beta posterior of the share of bad pages of every host in ``pages``.

    ``pages`` has ``host``; ``outcomes`` has ``host`` and ``bad`` (true or false)
    of labelled pages.  Labels without a host or an outcome are left out.  Returns
    ``host, n, bad, a, b, mean`` and ``least_bad``, the lower posterior bound.
    """
    labelled = outcomes.filter(F.col("bad").isNotNull() & (F.col("host") != "")).groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("bad").cast("long")).alias("bad"))
    # Each level is read several times: for the level above, its prior and its own shares.
    hosts = scratch.cut(pages.filter("host != ''").select("host").distinct().join(labelled, "host", "full")
                        .fillna(0, ["n", "bad"])
                        .withColumns({"domain": _last_labels(F.col("host"), 2), "suffix": _last_labels(F.col("host"), 1),
                                      "all": F.lit(1)}))
    domains = scratch.cut(hosts.groupBy("domain", "suffix", "all").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")))
    suffixes = scratch.cut(domains.groupBy("suffix", "all").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")))
    everything = suffixes.groupBy("all").agg(((F.sum("bad") + 0.5) / (F.sum("n") + 1)).alias("mean"))
    suffixes = scratch.cut(_shrunk(suffixes, everything, "all"))
    domains = scratch.cut(_shrunk(domains, suffixes, "suffix"))
    a, b, mean = F.col("a"), F.col("b"), F.col("mean")
    bound = mean - QUANTILE * F.sqrt(mean * (1 - mean) / (a + b + 1))
    return _shrunk(hosts, domains, "domain").select("host", "n", "bad", "a", "b", "mean", bound.alias("least_bad"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str, str]],
               most_bad: float = MOST_BAD) -> DataFrame:
    """Allow or block every row of ``pages`` (``page_id, url``).

    ``rules`` are (host, path, verdict).  A rule fits its host and all hosts below
    it, for paths that start with the rule's; the longest that fits decides.  Other
    pages are blocked if their host's reputation (from ``outcomes``: ``url, bad``)
    is surely worse than ``most_bad``.

    Returns ``page_id, host, path, rule`` (the deciding one, else null), ``verdict``
    and ``least_bad``, the lower bound of the host's share of bad pages.  A null URL
    and one without ``://`` have an empty host and path, fit no rule and are
    allowed.  Repeated rows are each judged.  An empty table gives an empty one.
    """
    found = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    with Scratch(pages.sparkSession) as scratch:
        # Written first, so that Spark can split the join for a host with very many pages.
        reputation = scratch.keep(host_reputation(found, outcomes.select(host_of("url").alias("host"), "bad"), scratch)
                                  .select("host", "least_bad"))
    rule = verdict = F.lit(None).cast("string")
    for host, path, decision in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(path))
        rule = F.when(fits, host + path).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    own = F.when(F.col("least_bad") > most_bad, "block").otherwise("allow")
    return found.join(reputation, "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"), "least_bad")
