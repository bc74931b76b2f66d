"""URL allow and block rules by hashed host-suffix and path-prefix expressions.

A rule names a host and a path prefix.  It fits its host and every subdomain, for
URLs whose path starts with the rule's.  Each URL is expanded into the expressions
that a fitting rule could have; URLs and rules meet in an equi-join on a short
hash prefix, and the full digest, the rest of the path and the precedence decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8


def _folded(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return _folded(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _folder(path: Column) -> Column:
    """The path up to and including its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 1)


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), folder), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; replaces columns of these names.

    ``rules`` has ``host``, ``path`` (starting with a slash, or empty for any) and
    ``verdict``.  The longest fitting rule wins, a longer host first among equal
    lengths, then block before allow.  Null URLs and URLs without ``://`` have an
    empty host and path; what no rule fits gets ``default``.  Equal URLs are judged once.
    """
    rule_text = F.concat("host", "path")
    keyed = (rules.select(_folded(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
             .where("host is not null").distinct()
             .select(rule_text.alias("rule"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"),
                     F.length("host").alias("host_length"), F.length(rule_text).alias("rule_length"),
                     (F.size(F.split("host", r"\.", -1))).alias("labels"),
                     (F.size(F.split("path", "/", -1)) - 1).alias("slashes"),
                     _digest(F.col("host"), _folder(F.col("path"))).alias("digest"))
             .withColumn("hash_prefix", F.substring("digest", 1, PREFIX_DIGITS)))
    deepest = keyed.agg(F.coalesce(F.max("labels"), F.lit(0)).alias("labels"),
                        F.coalesce(F.max("slashes"), F.lit(0)).alias("slashes")).first()

    urls = (pages.select(F.col(url_col).alias("_url")).where("_url is not null").distinct()
            .select("_url", url_host(F.col("_url")).alias("host"), url_path(F.col("_url")).alias("path"))
            .where("host != ''"))
    labels, steps = F.split("host", r"\.", -1), F.split("path", "/", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(1, deepest.labels)))),
                           lambda k: F.array_join(F.slice(labels, -k, k), "."))
    prefixes = F.transform(F.sequence(F.lit(0), F.least(F.size(steps) - 1, F.lit(deepest.slashes))),
                           lambda k: F.array_join(F.concat(F.slice(steps, 1, k), F.array(F.lit(""))), "/"))
    expressions = (urls.withColumn("suffix", F.explode(suffixes)).withColumn("prefix", F.explode(prefixes))
                   .select("_url", "path", _digest(F.col("suffix"), F.col("prefix")).alias("url_digest"))
                   .withColumn("hash_prefix", F.substring("url_digest", 1, PREFIX_DIGITS)))
    best = F.max_by(F.struct("rule", "rule_verdict"),
                    F.struct("rule_length", "host_length", (F.col("rule_verdict") == "block").alias("blocks")))
    hits = (expressions.join(keyed, "hash_prefix")
            .where("url_digest = digest and startswith(path, rule_path)")
            .groupBy("_url").agg(best.alias("_best")))
    out = pages.drop("host", "path", "rule", "verdict") if url_col not in ("host", "path", "rule", "verdict") else pages
    return (out.withColumn("_key", F.col(url_col)).join(hits, F.col("_key") == F.col("_url"), "left")
            .withColumns({"host": url_host(F.col("_key")), "path": url_path(F.col("_key")), "rule": F.col("_best.rule"),
                          "verdict": F.coalesce("_best.rule_verdict", F.lit(default))})
            .drop("_key", "_url", "_best"))
