"""URL allow and block rules, matched by hashed host and path expressions.

A rule names a host and the start of a path.  Every URL is expanded into the
expressions that could name such a rule: each suffix of its host joined to each
prefix of its path that ends in a slash.  Expressions and rules meet in an equi-join on
a short hash prefix; the full digest and the rest of the rule's path confirm a
match.  Cost is a few rows per URL, however many rules there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hex digits of the digest that the join compares.
SHORT_DIGITS = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def _upto_slash(path: Column, n: Column) -> Column:
    """The path up to and with its n-th slash; empty for n = 0."""
    return F.when(n == 0, F.lit("")).otherwise(F.concat(F.call_function("substring_index", path, F.lit("/"), n), F.lit("/")))


def _digests(expression: Column) -> list[Column]:
    digest = F.sha2(expression, 256)
    return [F.substring(digest, 1, SHORT_DIGITS).alias("_short"), digest.alias("_digest")]


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains if the URL's path starts with the rule's.  The longest rule
    that fits wins; of equally long ones the one with the longer host, and of
    equal ones ``block``.  Without one, ``rule`` is null and the verdict is
    ``default``.  A null URL, or one without ``://``, has an empty host and
    path.  Rules with a null host or path never fit.  Columns of ``pages``
    named like an added one are replaced; all rows stay, repeated ones too.
    """
    added = ["host", "path", "rule", "verdict"]
    pages = (pages.withColumns({"_host": url_host(F.col(url)), "_path": url_path(F.col(url))})
             .drop(*added))
    rules = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).select(
        F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.col("path").alias("rule_path"),
        F.col("verdict").alias("rule_verdict"))
    # The deepest rule bounds how far each URL is expanded.
    labels, depth = rules.agg(F.coalesce(F.max(F.size(F.split("rule_host", r"\."))), F.lit(0)),
                              F.coalesce(F.max(_slashes(F.col("rule_path"))), F.lit(0))).first()
    rules = rules.select("*", *_digests(F.concat(
        "rule_host", _upto_slash(F.col("rule_path"), _slashes(F.col("rule_path"))))))

    places = pages.select("_host", "_path").distinct()
    parts = F.split("_host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(max(labels, 1)))),
                        lambda n: F.array_join(F.slice(parts, -n, n), "."))
    paths = F.transform(F.sequence(F.lit(0), F.least(_slashes(F.col("_path")), F.lit(depth))),
                        lambda n: _upto_slash(F.col("_path"), n))
    expressions = (places.select("_host", "_path", F.explode(hosts).alias("_suffix"))
                   .select("_host", "_path", F.explode(F.transform(paths, lambda p: F.concat("_suffix", p))).alias("_expression"))
                   .select("_host", "_path", *_digests(F.col("_expression"))))
    order = F.struct((F.length("rule_host") + F.length("rule_path")).alias("length"), F.length("rule_host").alias("host_length"),
                     (F.col("rule_verdict") == "block").alias("blocks"),
                     F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict"))
    best = (expressions.join(rules, ["_short", "_digest"])
            .where(F.startswith("_path", F.col("rule_path")))
            .groupBy("_host", "_path").agg(F.max(order).alias("_best")))
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("_host", "_path")]
    return pages.join(best, ["_host", "_path"], "left").select(
        *kept, F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))
