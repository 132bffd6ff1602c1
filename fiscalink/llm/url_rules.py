"""Judge URLs by allow and block rules, as lists of unsafe pages are looked up.

A URL is expanded into the suffixes of its host with the directory prefixes of its path.
The expressions meet the rules' in an equi-join on the first four bytes of their SHA-256;
the full digests then confirm a match, and the longest rule decides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalink.llm.shared import stored

RULES_SCHEMA = "verdict string, host string, path string"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expression(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def _short(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` has verdict, host and path. A rule fits its host and all subdomains if the
    path starts with the rule's; the longest (host and path together) wins, and among
    equals the smaller verdict, so allow goes before block. ``rule`` is its host and path, null where
    none fits, and the verdict is then ``default``. A URL that is null or has no ``://``
    has an empty host and path and fits no rule. Equal URLs are judged once, however many
    rows hold them. Rules with a null are left out."""
    rows = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    # A rule is filed under its path up to the last slash.
    filed = (rules.select("verdict", F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path")).dropna()
             .withColumn("digest", _expression(F.col("rule_host"), F.regexp_extract("rule_path", r"(?s)^(.*/)?", 0)))
             .withColumn("short", _short(F.col("digest"))))
    # Longer hosts and deeper paths than the rules' fit none, so a URL's expressions are bounded
    # by the rules, not by its own length.
    count = lambda text, mark: F.length(text) - F.length(F.replace(text, F.lit(mark)))
    most = filed.agg(F.max(count("rule_host", ".")), F.max(count("rule_path", "/"))).first()
    labels, depth = (most[0] or 0) + 1, most[1] or 0
    hosts = F.transform(F.sequence(F.lit(1), F.least(count("host", ".") + 1, F.lit(labels))), lambda i: F.call_function("substring_index", F.col("host"), F.lit("."), -i))
    parts = F.split("path", "/", depth + 1)
    paths = F.transform(F.sequence(F.lit(0), F.size(parts) - 1),
                        lambda i: F.when(i == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))))
    known = rows.where("host <> ''").select("host", "path").distinct()
    expressions = (known.select("host", "path", F.explode(hosts).alias("suffix"), paths.alias("prefixes"))
                   .select("host", "path", "suffix", F.explode("prefixes").alias("prefix"))
                   .select("host", "path", _expression(F.col("suffix"), F.col("prefix")).alias("full"))
                   .withColumn("short", _short(F.col("full"))))
    fits = (expressions.join(filed, "short").where("full = digest and startswith(path, rule_path)")
            .withColumn("rule", F.concat("rule_host", "rule_path")))
    best = fits.groupBy("host", "path").agg(F.min(F.struct(-F.length("rule"), "verdict", "rule")).alias("best"))
    judged = stored(best.select("host", "path", "best.rule", "best.verdict"), "judged-urls")
    return rows.join(judged, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
