"""Allow and block rules for URLs, found by hashed host-suffix and path-prefix expressions.

A rule is a host and the beginning of a path. Each URL expands to the expressions
that a rule for it can have: every suffix of its host with every folder above its
path. Short hash prefixes of these meet the rules' in an equi-join; the full
digest and the whole rule path then confirm a match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _folders(path: Column, deepest: Column) -> Column:
    """The beginnings of a path that end in a slash, at most ``deepest``, and the empty one."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.least(F.size(parts) - 1, deepest)),
                       lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))))


def _suffixes(host: Column, longest: Column) -> Column:
    """The host and its parents of at most ``longest`` labels."""
    labels = F.split(host, r"\.")
    count = F.least(F.size(labels), longest)
    return F.transform(F.sequence(F.lit(1), count), lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."))


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), folder).cast("binary"), 256)


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Verdict on each distinct URL: (url, host, path, rule, verdict).

    ``rules`` has (host, path, verdict). A rule fits its host and all its
    subdomains if the URL's path starts with the rule's. Of several the longest
    counts, host and path together, then the longer host, then ``block``. ``rule``
    is that host and path in one string; without one it is null and the verdict is
    ``default``. A null URL, or one without ``://``, has an empty host and path
    and fits no rule; rules with a null part or an empty host are ignored.
    """
    known = rules.select(F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict")).dropna().where("rule_host <> ''")
    known = known.withColumn("folder", F.regexp_extract("rule_path", r"(?s)^(.*/)?", 1))
    known = known.withColumn("digest", _digest(F.col("rule_host"), F.col("folder"))).withColumn("short", F.substring("digest", 1, _PREFIX_DIGITS))
    # Expressions longer than every rule cannot match, however long a URL is.
    most = known.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("folder", "/")) - 1)).first()
    labels, depth = F.lit(most[0] or 0), F.lit(most[1] or 0)

    pages = urls.select(F.col(url_col).alias("url")).distinct().withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    rows = pages.where("host <> ''").select("url", "path", "host", F.explode(_suffixes(F.col("host"), labels)).alias("suffix")) if most[0] else pages.where("false").withColumn("suffix", F.lit(""))
    rows = rows.select("url", "path", F.explode(F.transform(_folders(F.col("path"), depth), lambda folder: _digest(F.col("suffix"), folder))).alias("expression"))
    rows = rows.withColumn("short", F.substring("expression", 1, _PREFIX_DIGITS))
    fits = rows.join(known, "short").where("expression = digest and startswith(path, rule_path)")
    rank = F.struct((F.length("rule_host") + F.length("rule_path")).alias("length"), F.length("rule_host").alias("host_length"), (F.col("rule_verdict") == "block").alias("blocks"),
                    F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict"))
    best = fits.groupBy("url").agg(F.max(rank).alias("best"))
    return pages.join(best, "url", "left").select("url", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


#: Rules of the crawl: (host, path, verdict).
CRAWL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl rules' verdict on the URL of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    verdicts = judge_urls(pages, spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string"))
    known = pages.join(verdicts, "url", "left")
    return known.select("page_id", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))


PAGE_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id,
           coalesce(translate(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
           coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
    FROM pages
), rules(rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), fits AS (
    SELECT page_id, rule_host || rule_path AS rule, verdict,
           row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) AS place
    FROM parts JOIN rules ON (host = rule_host OR suffix(host, '.' || rule_host)) AND starts_with(path, rule_path)
)
SELECT parts.page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN fits ON parts.page_id = fits.page_id AND place = 1
"""
