"""URL filtering by rules and by the reputation of hosts.

Rules name hosts and paths outright.  Every other page is judged by its host:
the share of bad pages is estimated with beta-binomial priors that run from all
pages to the public suffix, the registered domain and the host, so a host with
few pages is drawn towards its domain.  A host is blocked when even the lower
bound of its share of bad pages is high, either by itself or next to all pages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapcast.llm.text import ascii_lower, staged

# Common public suffixes of two labels, used where no full table is given.
LONG_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.uk")

# How far the members of a level may agree with or differ from their parent.
LEAST_SPREAD, MOST_SPREAD = 1e-3, 0.5


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.coalesce(F.when(start > 0, F.substring(url, start + 3, F.length(url))), F.lit(""))
    return ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def first_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Text and verdict of the longest rule that fits, or null.

    A rule fits its host and all subdomains where the path starts with its own.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def domain_and_suffix(host: Column, suffixes: Iterable[str] = LONG_SUFFIXES) -> tuple[Column, Column]:
    """Registered domain and public suffix of a host; the port is left out.

    ``suffixes`` are rules as the public suffix list writes them: ``co.uk``,
    ``*.ck`` for every name below ``ck``, and ``!www.ck`` for an exception.  The
    longest one that fits holds; without one the suffix is the last label.  The
    default knows a few common suffixes only: under any other long suffix,
    unrelated sites count as one domain, so pass the full list for the open web.
    """
    name = F.regexp_replace(host, r":\d*$", "")
    plain, below, exceptions = defaultdict(list), defaultdict(list), defaultdict(list)
    for rule in set(suffixes):
        kind, text = (exceptions, rule[1:]) if rule[0] == "!" else (below, rule[2:]) if rule[:2] == "*." else (plain, rule)
        kind[text.count(".") + 1].append(text)

    def last(labels: int) -> Column:
        return F.substring_index(name, ".", -labels)

    # Later conditions are tried first: longer rules before shorter ones, exceptions before all.
    found = [(last(n).isin(texts), n) for n, texts in plain.items() if n > 1]
    found += [(last(n).isin(texts) & (last(n + 1) != last(n)), n + 1) for n, texts in below.items()]
    found = sorted(found, key=lambda f: f[1]) + [(last(n).isin(texts), n - 1) for n, texts in exceptions.items()]
    domain, suffix = last(2), last(1)
    for fits, labels in found:
        domain, suffix = F.when(fits, last(labels + 1)).otherwise(domain), F.when(fits, last(labels)).otherwise(suffix)
    return domain, suffix


def shrink(members: DataFrame) -> DataFrame:
    """Add ``mean`` and ``strength``, the posterior of each member of one level.

    ``members`` has ``bad`` and ``total`` pages and ``prior``, the share its
    parent expects.  The weight of the prior follows from how much more the
    members differ from it than chance explains.
    """
    chance = F.col("prior") * (1 - F.col("prior"))
    gap = F.col("total") * F.pow(F.col("bad") / F.col("total") - F.col("prior"), 2)
    seen = members.where("total > 0")
    excess, room = seen.agg(F.sum(gap - chance), F.sum((F.col("total") - 1) * chance)).first()
    spread = min(max((excess or 0.0) / room if room else MOST_SPREAD, LEAST_SPREAD), MOST_SPREAD)
    weight = 1 / spread - 1
    strength = F.col("total") + weight
    return members.withColumns(
        {"mean": (F.col("bad") + weight * F.col("prior")) / strength, "strength": strength}
    )


def host_reputation(outcomes: DataFrame, suffixes: Iterable[str] = LONG_SUFFIXES) -> DataFrame:
    """Posterior share of bad pages for each host.

    ``outcomes`` has ``host`` and ``bad`` (0, 1, or null for a page that was not
    judged).  Returns ``host, mean, strength, overall``; the distribution is a
    beta with that mean and ``strength`` pages behind it, and ``overall`` is the
    share of bad pages among all judged ones.  ``suffixes`` is the public suffix
    list (see ``domain_and_suffix``).
    """
    domain, suffix = domain_and_suffix(F.col("host"), suffixes)
    # Every level reads this table again, so the pages behind it are judged once.
    hosts = staged(
        outcomes.groupBy("host")
        .agg(F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"), F.count("bad").alias("total"))
        .withColumns({"domain": domain, "suffix": suffix}),
        "hosts",
    )
    sums = [F.sum("bad").alias("bad"), F.sum("total").alias("total")]
    bad, total = hosts.agg(*sums).first()
    overall = (bad or 0) / total if total else 0.0
    suffixes = shrink(hosts.groupBy("suffix").agg(*sums).withColumn("prior", F.lit(float(overall))))
    above = suffixes.select("suffix", F.col("mean").alias("prior"))
    domains = shrink(hosts.groupBy("suffix", "domain").agg(*sums).join(above, "suffix"))
    above = domains.select("domain", F.col("mean").alias("prior"))
    return shrink(hosts.join(above, "domain")).select("host", "mean", "strength", F.lit(float(overall)).alias("overall"))


def visible_text(html: Column) -> Column:
    """The text of a page without its tags, scripts and styles."""
    return F.regexp_replace(html, r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", "")


def is_junk(html: Column, signs: str = "#%*$", most: float = 0.02) -> Column:
    """1 for a page whose visible text is littered with signs, 0 for others, null without text."""
    visible = visible_text(html)
    length = F.length(visible)
    litter = length - F.length(F.translate(visible, signs, ""))
    return F.when(length > 0, (litter / length > most).cast("int"))


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule],
    most_bad: float = 0.5,
    deviations: float = 1.645,
    most_times: float = 2.0,
    suffixes: Iterable[str] = LONG_SUFFIXES,
) -> DataFrame:
    """Allow or block every row of ``pages`` by its URL.

    ``outcomes`` holds judged pages, ``url`` and ``bad`` (0, 1 or null).  Returns
    ``page_id, host, path, rule, verdict, bad_share``.  Without a rule a page is
    blocked where its host's share of bad pages lies above ``most_bad``, or above
    ``most_times`` the share among all pages, by at least ``deviations`` standard
    deviations.  URLs that are null or have no
    ``://`` share the empty host; hosts without judged pages take their domain's
    share, and hosts missing from ``outcomes`` are allowed.  Repeated rows are
    judged alike.  Other columns are not read.  ``suffixes`` is the public suffix
    list; the default is short (see ``domain_and_suffix``).
    """
    host, path = host_and_path(F.col("url"))
    hosts = host_reputation(outcomes.select(host.alias("host"), "bad"), suffixes)
    spread = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("strength") + 1))
    is_bad = F.col("mean") - deviations * spread > F.least(F.lit(most_bad), most_times * F.col("overall"))
    return (
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumn("found", first_rule(F.col("host"), F.col("path"), rules))
        .join(hosts, "host", "left")
        .select(
            "page_id",
            "host",
            "path",
            "found.rule",
            F.coalesce("found.verdict", F.when(is_bad, "block").otherwise("allow")).alias("verdict"),
            F.col("mean").alias("bad_share"),
        )
    )
