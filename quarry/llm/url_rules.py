"""Allow and block verdicts for URLs by host and path rules.

Every URL's site is expanded into the host suffixes and path folders that a rule
could name. These expressions meet the rules in an equi-join on a short hash
prefix; full digests and the rule's whole path confirm a match, and the longest
rule wins. Everything is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import apart

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULE_FIELDS = "host string, path string, verdict string"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")


def _folder(path: Column) -> Column:
    return F.regexp_extract(path, r"^(?s:.*/)?", 0)


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, folder), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains where the URL's path starts with the rule's path. The longest host
    and path together win; among rules of that length ``block`` does, then the
    later rule in code-point order. Without a fitting rule ``rule`` is null and the
    verdict is ``default``. A null URL or one without ``://`` has an empty host and
    path. Existing columns with the added names are replaced; repeated rows are kept.
    """
    rules = (rules.where("host is not null and path is not null")
             .select(F.translate("host", UPPER, LOWER).alias("_rule_host"),
                     F.col("path").alias("_rule_path"), F.col("verdict").alias("_rule_verdict"))
             .withColumn("_rule_digest", _digest(F.col("_rule_host"), _folder(F.col("_rule_path"))))
             .withColumn("_short", F.substring("_rule_digest", 1, 8)))
    # Two numbers bound the expansion: no rule names more labels or folders.
    labels, folders = rules.agg(
        F.coalesce(F.max(F.size(F.split("_rule_host", r"\."))), F.lit(0)),
        F.coalesce(F.max(F.size(F.split("_rule_path", "/")) - 1), F.lit(0))).first()

    return apart(pages, {"url": url_col}, ("host", "path", "rule", "verdict"),
                 lambda own, _: _judged(own, rules, labels, folders, default))


def _judged(pages: DataFrame, rules: DataFrame, labels: int, folders: int, default: str) -> DataFrame:
    judged = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    sites = judged.select(F.col("host").alias("_host"), F.col("path").alias("_path")).distinct()
    split_host, split_path = F.split("_host", r"\."), F.split("_path", "/")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(split_host), F.lit(max(labels, 1)))),
        lambda n: F.array_join(F.slice(split_host, -n, n), "."))
    prefixes = F.transform(
        F.sequence(F.lit(0), F.least(F.size(split_path) - 1, F.lit(folders))),
        lambda n: F.when(n == 0, "").otherwise(
            F.concat(F.array_join(F.slice(split_path, 1, F.greatest(n, F.lit(1))), "/"), F.lit("/"))))
    expressions = (sites.select("_host", "_path", F.explode(suffixes).alias("_suffix"))
                   .select("_host", "_path", "_suffix", F.explode(prefixes).alias("_prefix"))
                   .withColumn("_digest", _digest(F.col("_suffix"), F.col("_prefix")))
                   .withColumn("_short", F.substring("_digest", 1, 8)))
    rule = F.concat("_rule_host", "_rule_path")
    winner = F.max(F.struct(F.length(rule).alias("length"),
                            (F.col("_rule_verdict") == "block").alias("blocks"),
                            rule.alias("rule"), F.col("_rule_verdict").alias("verdict")))
    found = (expressions.join(rules, "_short")
             .where((F.col("_digest") == F.col("_rule_digest"))
                    & (F.col("_suffix") == F.col("_rule_host"))
                    & F.startswith("_path", "_rule_path"))
             .groupBy("_host", "_path").agg(winner.alias("_winner")))
    return (judged.join(found, (judged["host"] == found["_host"]) & (judged["path"] == found["_path"]),
                        "left")
            .withColumns({"rule": F.col("_winner.rule"),
                          "verdict": F.coalesce("_winner.verdict", F.lit(default))})
            .drop("_host", "_path", "_winner"))


# The site policy that page verdicts follow.
PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def page_verdicts(spark, data_dir: str) -> DataFrame:
    """Host, path, winning rule and verdict of every page under ``PAGE_RULES``."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, spark.createDataFrame(PAGE_RULES, RULE_FIELDS)).drop("url")


PAGE_VERDICTS_SQL = r"""
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
rest AS (SELECT page_id, CASE WHEN instr(url, '://') > 0
                              THEN substr(url, instr(url, '://') + 3) ELSE '' END AS tail FROM pages),
sites AS (SELECT page_id,
                 translate(regexp_extract(tail, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                           'abcdefghijklmnopqrstuvwxyz') AS host,
                 regexp_extract(tail, '^[^/?#]*([^?#]*)', 1) AS path FROM rest)
SELECT page_id, host, path,
       (SELECT r.host || r.path FROM rules r
        WHERE (s.host = r.host OR ends_with(s.host, '.' || r.host)) AND starts_with(s.path, r.path)
        ORDER BY length(r.host || r.path) DESC LIMIT 1) AS rule,
       coalesce((SELECT r.verdict FROM rules r
                 WHERE (s.host = r.host OR ends_with(s.host, '.' || r.host)) AND starts_with(s.path, r.path)
                 ORDER BY length(r.host || r.path) DESC LIMIT 1), 'allow') AS verdict
FROM sites s
"""
