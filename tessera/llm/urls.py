"""URL filtering: host and path rules, carried over to pages that redirect or point to one another.

A rule such as ``example.net/en/`` fits its host with all subdomains, and paths that start with
its own; the longest rule that fits decides. A page that no rule fits takes the decision of its
aliases: addresses are linked by redirects and canonical links, and in each connected group an
allowed address allows the others, or else a blocked one blocks them. All of it is built-in
column functions, and links and groups stay in tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.graph import connected_components
from tessera.sources.readers import read_table
from tessera.storage import stored

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
CANONICAL = r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
REFRESH = r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def host_of(url: Column) -> Column:
    """The host, A-Z lower-cased, as written: with any port."""
    return F.translate(F.regexp_extract(after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def address_of(url: Column) -> Column:
    """One name for the addresses of a resource: without ``www.``, query, fragment and last slash."""
    return F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_replace(path_of(url), r"/$", ""))


def page_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``(from_url, to_url)`` of the canonical links and redirects that the pages' HTML names."""
    url, html = F.col(url_column), F.col(html_column)
    canonical = F.transform(
        F.regexp_extract_all(html, F.lit(CANONICAL), F.lit(0)),
        lambda tag: F.regexp_extract(tag, r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""", 1),
    )
    redirect = F.transform(
        F.regexp_extract_all(html, F.lit(REFRESH), F.lit(0)),
        lambda tag: F.regexp_extract(tag, r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""", 1),
    )
    named = pages.select(url.alias("from_url"), F.explode(F.concat(canonical, redirect)).alias("to")).where("to <> ''")
    scheme = F.substring_index("from_url", "://", 1)
    folder = F.regexp_replace(path_of(F.col("from_url")), r"[^/]*$", "")
    target = F.regexp_replace("to", "&amp;", "&")
    absolute = (
        F.when(F.instr(target, "://") > 0, target)
        .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
        .when(target.startswith("/"), F.concat(scheme, F.lit("://"), host_of(F.col("from_url")), target))
        .otherwise(F.concat(scheme, F.lit("://"), host_of(F.col("from_url")), F.when(folder == "", "/").otherwise(folder), target))
    )
    return named.select("from_url", absolute.alias("to_url"))


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``url`` values that a rule fits, with that ``rule`` and its ``decision``.

    ``rules`` has ``decision`` (allow or block) and ``rule``. Of several that fit the longest wins,
    then an allowing one.
    """
    parts = rules.select("decision", "rule", F.substring_index("rule", "/", 1).alias("suffix"))
    parts = parts.withColumn("start", F.expr("substring(rule, length(suffix) + 1)"))
    longest = parts.agg(F.coalesce(F.max(F.size(F.split("suffix", r"\."))), F.lit(1))).first()[0]
    labels = F.split(host_of(F.col("url")), r"\.")
    # Only as many of a host's last labels as some rule has can make a match.
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(longest))), lambda k: F.array_join(F.slice(labels, -k, k), "."))
    asked = urls.select("url").where("url is not null").distinct()
    asked = asked.select("url", path_of(F.col("url")).alias("path"), F.explode(suffixes).alias("suffix"))
    fits = asked.join(parts, "suffix").where(F.expr("startswith(path, start)"))
    order = F.struct(F.length("rule"), F.col("decision") == "allow", "rule", "decision")
    best = fits.groupBy("url").agg(F.max(order).alias("best"))
    return best.select("url", F.col("best.rule").alias("rule"), F.col("best.decision").alias("decision"))


def judge_urls(urls: DataFrame, links: DataFrame, rules: DataFrame, url_column: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path``, the deciding ``rule`` (or null) and the ``verdict``.

    ``links`` has ``from_url`` and ``to_url``. Every row is kept, also repeated ones. A null url,
    or one without ``://``, has an empty host and path and is allowed, like every url that
    neither a rule nor an alias decides. Columns of ``urls`` with the names of results are replaced.
    """
    others = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    urls = urls.select(F.struct(*others).alias("page"), F.col(url_column).alias("url"))
    links = stored(links.select("from_url", "to_url").where("from_url is not null and to_url is not null"), "url-links")
    all_urls = urls.select("url").union(links.select("to_url")).union(links.select("from_url"))
    ruled = stored(matching_rules(all_urls, rules), "ruled-urls")
    groups = connected_components(
        links.select(address_of(F.col("from_url")).alias("a"), address_of(F.col("to_url")).alias("b")), "a", "b"
    ).withColumnRenamed("node", "address")
    # An address outside every link is a group of its own: its urls differ in query or last slash.
    decided = ruled.select(address_of(F.col("url")).alias("address"), "decision").distinct().join(groups, "address", "left")
    decided = decided.groupBy(F.coalesce("component", "address").alias("component")).agg(F.min("decision").alias("shared"))
    url = F.col("url")
    judged = urls.join(ruled, "url", "left").select("page", "url", "rule", "decision")
    open_ = judged.where("decision is null").withColumn("address", address_of(url)).join(groups, "address", "left")
    open_ = open_.withColumn("component", F.coalesce("component", "address")).join(decided, "component", "left")
    open_ = open_.select("page", "url", "rule", F.coalesce("shared", F.lit("allow")).alias("decision"))
    judged = judged.where("decision is not null").union(open_)
    return judged.select("page.*", host_of(url).alias("host"), path_of(url).alias("path"), "rule", F.col("decision").alias("verdict"))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str]] = RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "decision string, rule string")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every page, with the rule that decides it."""
    pages = read_table(spark, folder, "pages")
    judged = judge_urls(pages.select("page_id", "url"), page_links(pages), rule_table(spark))
    return judged.select("page_id", "host", "path", "rule", "verdict")
