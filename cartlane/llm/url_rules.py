"""Verdicts on URLs from a table of host and path rules.

Each URL is expanded into the expressions a rule could have been written as: its
host and parent domains, each with the beginnings of its path. Expressions meet
rules in an equi-join on a short prefix of their digests; the full digest confirms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import saved

#: Hexadecimal digits of a digest that URLs and rules are joined on.
PREFIX = 8
#: Rules up to which they are sent to every executor.
BROADCAST_RULES = 100_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains, if the URL's path starts with the rule's. The longest is the one with
    the most characters in host and path, then in the host; of two verdicts for one
    rule, ``block`` holds. Rules with a null are ignored.

    Returns a row per page row: ``page_id``, ``host``, ``path``, ``rule`` (host and path
    of the rule, null if none fits) and ``verdict`` (``default`` if none fits). A null URL
    or one without ``://`` has an empty host and path. Other columns are ignored.
    """
    digest = F.sha2(F.concat_ws("\n", "host", "path"), 256)
    known = (
        rules.dropna(subset=["host", "path", "verdict"])
        .groupBy(F.translate("host", _UPPER, _LOWER).alias("host"), "path").agg(F.max_by("verdict", F.col("verdict") == "block").alias("verdict"))
        .select("host", "path", "verdict", digest.alias("digest"), F.substring(digest, 1, PREFIX).alias("prefix"))
    )
    size = known.agg(F.count("*"), F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(0)), F.array_sort(F.collect_set(F.length("path")))).first()
    count, labels, lengths = size

    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    parts = F.split("host", r"\.")
    starts = F.sequence(F.greatest(F.size(parts) - labels + 1, F.lit(1)), F.size(parts))
    domains = F.transform(starts, lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    beginnings = F.transform(F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path")), lambda n: F.col("path").substr(F.lit(1), n))
    expressions = (
        urls.select("host", "path").distinct()
        .select(F.struct("host", "path").alias("url"), F.explode(domains).alias("host"), beginnings.alias("paths"))
        .select("url", "host", F.explode("paths").alias("path"))
        .select("url", digest.alias("own_digest"))
    )
    listed = F.broadcast(known) if count <= BROADCAST_RULES else known
    matches = expressions.join(listed, (F.substring("own_digest", 1, PREFIX) == F.col("prefix")) & (F.col("own_digest") == F.col("digest")))
    length = F.struct(F.length("host") + F.length("path"), F.length("host"))
    best = saved(matches.groupBy("url.host", "url.path").agg(F.max_by(F.struct(F.concat("host", "path").alias("rule"), "verdict"), length).alias("best")))
    return urls.join(best, ["host", "path"], "left").select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
