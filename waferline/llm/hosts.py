"""Filter urls by rules and by the reputation of their host.

A host's reputation is the share of its labelled pages that were good.  Few
pages say little, so the share is shrunk towards that of the registered
domain, which is shrunk towards its suffix, and that towards all pages.  How
hard to shrink is learnt from how much siblings differ at each level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEVELS = ("suffix", "domain", "host")


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The path up to ``?`` or ``#``; empty where the url has none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``.

    ``rules`` holds pairs of a verdict and ``host/path``; a rule covers the
    host, its subdomains and every path that starts with its own.
    """
    tests = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        tests.append(F.when(fits, F.struct(F.lit(rule).alias("rule"),
                                           F.lit(verdict).alias("verdict"))))
    return F.coalesce(*tests, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _strength(children: DataFrame, prior: Column) -> DataFrame:
    """One row: the pages that the prior is worth, by the method of moments.

    The spread of the children's shares beyond what chance explains gives the
    correlation within a child; equal children give the strongest prior.
    """
    n, good = F.col("n"), F.col("good")
    inside = prior * (1 - prior)
    sums = children.where("n > 0").agg(
        F.sum(F.when(inside > 0, n * F.pow(good / n - prior, 2) / inside)).alias("spread"),
        F.sum("n").alias("total"), F.sum(n * n).alias("squares"), F.count("*").alias("k"))
    free = F.col("k") - 1
    reach = F.col("total") - F.col("squares") / F.col("total") - free
    within = F.when(reach > 0, (F.col("spread") - free) / reach)
    within = F.least(F.greatest(F.coalesce(within, F.lit(0.0)), F.lit(1e-3)), F.lit(0.5))
    return sums.select((1 / within - 1).alias("strength"))


def host_reputation(outcomes: DataFrame, deviations: float = 1.645) -> DataFrame:
    """Posterior share of good pages of every host.

    ``outcomes`` has ``host`` and ``good``, one row per page: 1, 0 or, for a page
    without a label, null.  A host without any label has the share of its domain.
    Rows with a null host are left out.  Returns ``host``, ``n_labelled``,
    ``reputation`` and ``at_most``, the share that the host stays below with the
    probability that ``deviations`` stands for (0.95).
    """
    parts = F.split("host", r"\.")
    counts = (outcomes.where("host IS NOT NULL").groupBy("host")
              .agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
              .withColumns({"suffix": F.element_at(parts, -1),
                            "domain": F.array_join(F.slice(parts, -F.least(F.size(parts),
                                                                           F.lit(2)), 2), ".")}))
    total = counts.agg(F.coalesce(F.sum("good") / F.nullif(F.sum("n"), F.lit(0)), F.lit(0.5))
                       .alias("prior"))
    known, keys = None, []
    for level in LEVELS:
        keys = [*keys, level]
        own = counts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        if known is None:
            own = own.withColumn("prior", total.scalar())
        else:
            own = own.join(known.select(*keys[:-1], F.col("share").alias("prior")), keys[:-1])
        own = own.withColumn("strength", _strength(own, F.col("prior")).scalar())
        known = own.withColumn("share", (F.col("good") + F.col("strength") * F.col("prior"))
                               / (F.col("n") + F.col("strength")))
    share = F.col("share")
    error = F.sqrt(share * (1 - share) / (F.col("n") + F.col("strength") + 1))
    return known.select("host", F.col("n").alias("n_labelled"), share.alias("reputation"),
                        (share + deviations * error).alias("at_most"))


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str]],
                least_good: float = 0.5, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``reputation`` and ``verdict`` to pages.

    ``outcomes`` is that of ``host_reputation``.  The longest fitting rule decides.
    Without one, a url is blocked if its host's share of good pages is almost
    surely below ``least_good``; hosts not in ``outcomes`` are allowed.  A null url, or one without ``://``, has
    an empty host and path.  Every row is kept, repeated ones too; columns with
    the added names are replaced.
    """
    added = ["host", "path", "rule", "reputation", "at_most", "n_labelled", "verdict"]
    parts = pages.drop(*[c for c in added if c != url]).withColumns(
        {"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    fit = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = parts.join(host_reputation(outcomes), "host", "left").withColumn("fit", fit)
    by_host = F.when(F.col("at_most") < least_good, BLOCK).otherwise(ALLOW)
    return judged.select(*[F.col(c) for c in parts.columns], F.col("fit.rule").alias("rule"),
                         "reputation",
                         F.coalesce(F.col("fit.verdict"), by_host).alias("verdict"))
