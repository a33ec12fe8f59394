"""Allow and block lists of hosts and paths, applied to URLs.

A URL is expanded into every host suffix joined with every path prefix that a rule
could have. The expressions meet the rules on the first bytes of their digests,
which keeps the join narrow; whole digests confirm a match, and the longest rule
wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = "^(?s)(?:.*?)://([^/?#]*)([^?#]*)"


def url_host(url: str):
    """What lies between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: str):
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _digest(expression):
    return F.sha2(expression, 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has columns host, path (empty or beginning with ``/``) and verdict
    (``allow`` or ``block``). A rule fits its host and all subdomains if the URL's
    path starts with its path. Of fitting rules the longest wins, a block before an
    allow of the same length; without one the verdict is ``default`` and ``rule`` is
    null. A null URL, or one without ``://``, has an empty host and path. Columns of
    ``pages`` named like the new ones are replaced.
    """
    rule = F.concat("host", "path")
    known = rules.select(rule.alias("rule"), F.col("verdict").alias("ruling"), _digest(rule).alias("digest"),
                         F.substring(_digest(rule), 1, 8).alias("short"))
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    labels = F.split("host", "\\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.array_distinct(F.array(*(F.substring("path", 1, n) for n in lengths)).cast("array<string>"))
    urls = (pages.select("url").where("url is not null").distinct()
            .select("url", url_host("url").alias("host"), url_path("url").alias("path")))
    expressions = (urls.select("url", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
                   .select("url", "suffix", F.explode("prefixes").alias("prefix")))
    best = F.max(F.struct(F.length("rule").alias("n"), (F.col("ruling") == "block").alias("blocks"), "rule", "ruling"))
    found = (expressions.select("url", _digest(F.concat("suffix", "prefix")).alias("full"))
             .withColumn("short", F.substring("full", 1, 8))
             .join(known, "short").where(F.col("full") == F.col("digest"))
             .groupBy(F.col("url").alias("_url")).agg(best.alias("_best")))
    return (pages.join(found, F.col("url") == F.col("_url"), "left")
            .withColumns({"host": url_host("url"), "path": url_path("url"), "rule": F.col("_best.rule"),
                          "verdict": F.coalesce("_best.ruling", F.lit(default))}).drop("_url", "_best"))
