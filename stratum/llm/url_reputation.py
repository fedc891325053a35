"""Judge URLs by fixed rules and by the reputation of their hosts.

Some pages have a known outcome, good or bad.  Few of them lie on any one host, so a host's rate of bad pages is shrunk
towards that of its registered domain, the domain's towards that of its suffix, and the suffix's towards the overall
rate.  Each level is a beta-binomial prior whose strength is estimated from the data: where hosts of a domain differ no
more than chance would have it, they count as alike.  A host is blocked when even the lower bound of its rate exceeds
the limit, so a host without outcomes is only blocked if its domain or suffix is bad enough.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.saved import saved

#: Largest rate of bad pages that is tolerated, and how sure its excess must be.
BAD_RATE = 0.5
CONFIDENCE = 0.95
#: A prior weighs at least as much as one page, and at most as much as this many.
STRONGEST_PRIOR = 1000.0
#: Labels that, before a country's two letters, belong to the suffix under which domains are registered, as in ``co.uk``.
SHARED_LABELS = ("ac", "co", "com", "edu", "go", "gob", "gov", "gouv", "ltd", "mil", "ne", "net", "or", "org", "plc", "sch")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of a short list of rules, such as ``example.net/en/``, that fits; null if none does.

    A rule fits its own host and all hosts below it, if the path starts with the rule's path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule), rule)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def registered_domain(host: Column, suffixes: Sequence[str] = ()) -> tuple[Column, Column]:
    """The registered domain of a host, and the suffix under which it is registered.

    The suffix is the longest that fits of ``suffixes`` (such as ``blogs.example``, where each name below is a site of its own),
    a shared label with a country's, and the last label.  Ports and user names don't count.  A numeric address is its own
    domain and suffix, and so is a host that is no more than a suffix.
    """
    known = "|".join([*map(re.escape, suffixes), r"(?:\d+\.){3}\d+", rf"(?:{'|'.join(SHARED_LABELS)})\.[a-z]{{2}}", r"[^.]*"])
    name = F.regexp_replace(host, r"^.*@|\.?(?::\d*)?$", "")
    return F.regexp_extract(name, rf"(?:^|\.)((?:[^.]+\.)?(?:{known}))$", 1), F.regexp_extract(name, rf"(?:^|\.)({known})$", 1)


def beta_below(x: float, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Probability that beta-distributed rates lie below ``x``, by the continued fraction of the incomplete beta."""
    a, b = np.asarray(a, dtype=float), np.asarray(b, dtype=float)
    above = x > (a + 1) / (a + b + 2)  # there the other tail converges faster
    a, b, x = np.where(above, b, a), np.where(above, a, b), np.where(above, 1 - x, x)
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    front = np.exp(log_gamma(a + b) - log_gamma(a) - log_gamma(b) + a * np.log(x) + b * np.log1p(-x)) / a
    value = np.ones_like(front)
    for m in range(200 + int(5 * math.sqrt(np.maximum(a, b).max(initial=0))), 0, -1):  # from the innermost fraction outwards
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        value = 1 + even / (1 + odd / value)
    tail = front / (1 - (a + b) * x / (a + 1) / value)
    return np.where(above, 1 - tail, tail)


def _with_posterior(level: DataFrame) -> DataFrame:
    """``rate`` of each row's own pages, shrunk towards ``prior``, and ``strength``, the prior's weight in pages.

    The strength follows from how much more the rates spread around their priors than chance explains.
    """
    expected = F.col("prior") * (1 - F.col("prior"))
    gap = F.col("bad") / F.col("pages") - F.col("prior")
    excess, freedom = level.where("pages > 0 AND prior > 0 AND prior < 1").agg(
        F.sum(F.col("pages") * gap * gap / expected) - F.count("*"), F.sum(F.col("pages") - 1)).first()
    alike = (excess or 0) / freedom if freedom else 0
    strength = min(STRONGEST_PRIOR, max(1.0, 1 / alike - 1)) if alike > 0 else STRONGEST_PRIOR
    return level.withColumns({"strength": F.lit(strength), "rate": (F.col("bad") + strength * F.col("prior")) / (F.col("pages") + strength)})


def host_reputation(pages: DataFrame, suffixes: Sequence[str] = ()) -> DataFrame:
    """For every ``host``: ``pages`` with an outcome, ``bad`` ones, ``rate``, and ``bad_rate_below``.

    ``pages`` has a ``host`` and ``bad`` (boolean, null where unknown) per page.  The last is the probability that the
    host's rate of bad pages lies below ``BAD_RATE``.  ``suffixes`` are those that ``registered_domain`` is to know.
    """
    domain, suffix = registered_domain(F.col("host"), suffixes)
    hosts = saved(pages.groupBy("host").agg(F.count("bad").alias("pages"), F.count_if("bad").alias("bad")).withColumns({
        "domain": domain, "suffix": suffix}), "hosts")
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
    bad, known = hosts.agg(F.sum("bad"), F.sum("pages")).first()
    overall = ((bad or 0) + 0.5) / ((known or 0) + 1)
    suffixes = _with_posterior(suffixes.withColumn("prior", F.lit(overall))).select("suffix", F.col("rate").alias("prior"))
    domains = _with_posterior(domains.join(suffixes, "suffix")).select("domain", F.col("rate").alias("prior"))
    hosts = _with_posterior(hosts.join(domains, "domain"))

    @F.pandas_udf("double")
    def below(bad: pd.Series, good: pd.Series) -> pd.Series:
        return pd.Series(beta_below(BAD_RATE, bad, good))

    strength, prior = F.col("strength"), F.col("prior")
    return hosts.select("host", "pages", "bad", "rate", below(
        F.col("bad") + strength * prior, F.col("pages") - F.col("bad") + strength * (1 - prior)).alias("bad_rate_below"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], *, page_id: str = "page_id", url: str = "url",
               suffixes: Sequence[str] = ()) -> DataFrame:
    """Per page: its id, ``host``, ``path``, the ``rule`` that fits, ``verdict`` and the host's ``rate`` of bad pages.

    ``rules`` maps each rule to ``allow`` or ``block``; where none fits, the host's reputation decides.  ``outcomes`` has
    ``page_id`` and ``bad``; of several outcomes of a page, one bad one makes it bad.  A null URL has an empty host and
    path, and such pages share a reputation.  ``suffixes`` are those under which each name is a site of its own, beyond the
    countries' usual ones.
    """
    parts = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    known = outcomes.groupBy("page_id").agg(F.max("bad").alias("bad"))
    reputation = saved(host_reputation(parts.join(known, "page_id", "left").select("host", "bad"), suffixes), "reputation")
    rule = matching_rule(F.col("host"), F.col("path"), list(rules))
    by_rule = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))[F.col("rule")] if rules else F.lit(None)
    by_host = F.when(F.col("bad_rate_below") <= 1 - CONFIDENCE, "block").otherwise("allow")
    return parts.join(reputation.select("host", "rate", "bad_rate_below"), "host", "left").withColumn("rule", rule).select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"), "rate")
