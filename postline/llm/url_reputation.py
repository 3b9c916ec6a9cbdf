"""Judge page addresses by curated rules, and by their host's reputation where no rule speaks.

Pages that a rule allows or blocks are labelled outcomes.  Their counts give
every public suffix, registered domain and host a chance of being blocked:
each level's counts are shrunk towards the level above by a beta prior, whose
strength follows from how much the level's members differ (its moments).  A
page is blocked when even a cautious bound of its host's chance is high.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (allow or block, host, start of the path); the longest fitting rule wins.
DEFAULT_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """A struct of the longest fitting rule and its verdict, null if none fits."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        value = F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))
        out = F.when(fits, value).otherwise(out)
    return out


def _shrunk(counts: DataFrame, key: str, parent: str | None, parents: DataFrame | None) -> DataFrame:
    """``key``, its beta parameters ``a`` and ``b`` after its own counts, given its parent's chance.

    The prior's strength is the number of observations whose noise equals the
    spread of the members' rates around their parents, between 1 and 1000.
    """
    own = counts.groupBy(*([key, parent] if parent else [key])).agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    if parents is None:
        total = counts.agg(((F.sum("bad") + 1) / (F.sum("n") + 2)).alias("chance"))
        own = own.crossJoin(F.broadcast(total))  # a single row
    else:
        own = own.join(parents.select(F.col(parents.columns[0]).alias(parent), "chance"), parent)
    p, rate = F.col("chance"), F.col("bad") / F.col("n")
    spread = own.agg(
        F.sum(F.col("n") * (rate - p) ** 2).alias("seen"),
        F.sum(p * (1 - p)).alias("noise"),
        F.sum(F.col("n") * p * (1 - p)).alias("most"),
    )
    excess = F.greatest((F.col("seen") - F.col("noise")) / F.greatest("most", F.lit(1e-9)), F.lit(1e-3))
    strength = spread.select(F.coalesce(F.least(F.greatest(1 / excess - 1, F.lit(1.0)), F.lit(1000.0)), F.lit(1.0)).alias("m"))
    own = own.crossJoin(F.broadcast(strength))  # a single row
    a, b = F.col("bad") + F.col("m") * p, F.col("n") - F.col("bad") + F.col("m") * (1 - p)
    return own.select(key, (a / (a + b)).alias("chance"), a.alias("a"), b.alias("b"))


def judge_urls(
    pages: DataFrame,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    rules: Sequence[tuple[str, str, str]] = DEFAULT_RULES,
    limit: float = 0.5,
    deviations: float = 1.645,
) -> DataFrame:
    """Give every page ``host``, ``path``, ``rule``, ``verdict``, ``chance`` and ``bound``.

    Where no rule fits (``rule`` is null), ``verdict`` is ``block`` if the mean
    chance of the host to be blocked, less ``deviations`` standard deviations
    (``bound``), exceeds ``limit``, else ``allow``.  Hosts without an outcome take the chance of their
    registered domain (last two labels), else of their suffix (last label) and are
    judged by that level's bound; without any outcome in their suffix ``chance``
    and ``bound`` are null and they are allowed.  Null urls and urls without ``://`` have an empty host and
    path and are allowed.  Repeated rows count and come back repeated; other
    columns are not read.
    """
    url = F.col(url_col).cast("string")
    found = pages.select(F.col(id_col), host_of(url).alias("host"), path_of(url).alias("path"))
    found = found.withColumn("fit", _fitting_rule(F.col("host"), F.col("path"), rules))

    counts = found.where("fit is not null and host != ''").groupBy("host").agg(
        F.count_if(F.col("fit.verdict") == "block").alias("bad"), F.count(F.lit(1)).alias("n")
    )
    counts = counts.select(
        "*", F.substring_index("host", ".", -2).alias("domain"), F.substring_index("host", ".", -1).alias("suffix")
    )
    suffixes = _shrunk(counts, "suffix", None, None)
    domains = _shrunk(counts, "domain", "suffix", suffixes)
    hosts = _shrunk(counts, "host", "domain", domains)

    # Hosts are far fewer than pages: judge each once, then look it up for the pages without a rule.
    asked = found.where("fit is null").groupBy("host").count().select(
        "host", F.substring_index("host", ".", -2).alias("domain"), F.substring_index("host", ".", -1).alias("suffix")
    )
    for level, name in ((hosts, "host"), (domains, "domain"), (suffixes, "suffix")):
        asked = asked.join(level.select(name, F.struct("a", "b").alias(f"by_{name}")), name, "left")
    best = F.coalesce("by_host", "by_domain", "by_suffix")
    asked = asked.select("host", best["a"].alias("a"), best["b"].alias("b"))
    a, b = F.col("a"), F.col("b")
    mean = a / (a + b)
    asked = asked.select(
        "host", mean.alias("chance"), (mean - deviations * F.sqrt(mean * (1 - mean) / (a + b + 1))).alias("bound")
    )
    return found.join(asked, "host", "left").select(
        id_col, "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("bound") > limit, "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("fit").isNull(), F.col("chance")).alias("chance"),
        F.when(F.col("fit").isNull(), F.col("bound")).alias("bound"),
    )
