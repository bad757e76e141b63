"""URL filters: rules on hosts and paths, found by equi-joins on short hashes.

Each URL is expanded into expressions: its host and every parent domain, each
with the prefixes of the path that have the length of some rule's path. A rule
is one such expression. They meet by the first bits of their digests, then the
full digests confirm the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recipedeck.llm.tables import read_corpus

#: Verdict, host and path of each rule.
SITE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
HASH_PREFIX_CHARS = 8

_HOST = r"(?s)^.*?://([^/?#]*)"
_PATH = r"(?s)^.*?://[^/?#]*([^?#]*)"


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.coalesce(F.regexp_extract(url, _HOST, 1), F.lit("")), upper, lower)


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _PATH, 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge ``pages(page_id, url)`` by ``rules(verdict, host, path)``.

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's. The longest rule wins, and ``default`` holds where none fits. Two
    rules for the same host and path count as the one whose verdict sorts last
    (block before allow). A URL that is null or has no ``://`` has an empty host
    and path. Each distinct URL is expanded once, then joined back to its pages.
    """
    named = rules.select(F.concat("host", "path").alias("rule"), "verdict", F.length("path").alias("chars"))
    listed = named.groupBy("rule").agg(F.max("verdict").alias("verdict")).select(
        "rule", "verdict", F.sha2("rule", 256).alias("digest"))
    # No URL is longer than some thousand characters, and so are these lengths few.
    lengths = [row["chars"] for row in named.select("chars").distinct().collect() if row["chars"] is not None]

    urls = pages.select("url").distinct().select(
        "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    # Only parent domains with as many labels as some rule's host can match.
    depths = sorted(row[0] for row in rules.where("host is not null")
                    .select(F.size(F.split("host", r"\."))).distinct().collect())
    labels = F.regexp_count("host", F.lit(r"\.")) + 1
    hosts = F.array_compact(F.array(*[F.when(labels >= depth, F.substring_index("host", ".", -depth))
                                      for depth in depths]).cast("array<string>"))
    prefixes = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"),
                        lambda n: n <= F.length("path"))
    expressions = (urls.select("url", "path", F.explode(hosts).alias("host"))
                   .select("url", "path", "host", F.explode(prefixes).alias("chars"))
                   .select("url", F.sha2(F.concat("host", F.substring(
                       "path", F.lit(1), F.col("chars"))), 256).alias("digest")))
    start = lambda digest: F.substring(digest, 1, HASH_PREFIX_CHARS)
    hits = (expressions.alias("e").join(listed.alias("r"),
                                        (start("e.digest") == start("r.digest"))
                                        & (F.col("e.digest") == F.col("r.digest")))
            .groupBy("e.url").agg(F.max(F.struct(F.length("r.rule"), "r.rule", "r.verdict")).alias("best")))
    judged = hits.select("url", "best.rule", "best.verdict")
    rows = pages.select("page_id", "url").alias("p")
    return rows.join(judged.alias("j"), F.col("p.url") == F.col("j.url"), "left").select(
        "p.page_id", url_host(F.col("p.url")).alias("host"), url_path(F.col("p.url")).alias("path"),
        "j.rule", F.coalesce("j.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge the URL of every page by the site rules."""
    rules = spark.createDataFrame(SITE_RULES, "verdict string, host string, path string")
    return judge_urls(read_corpus(spark, base_dir, "pages"), rules)
