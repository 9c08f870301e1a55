"""Blocking pages by rules on their urls, and the aliases of what is blocked."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.graph import connected_components
from ledgerspark.llm.staging import Workspace

# host, start of the path, verdict
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)([^#]*)"
CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*?\burl\s*=\s*[\"']?([^\"'\s>]+)"


def _part(url: str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, group), F.lit(""))


def host_of(url: str) -> Column:
    """What stands between ``://`` and the path, with A-Z in lower case; empty without ``://``."""
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: str) -> Column:
    """The path of a url, up to its query or fragment; empty without ``://``."""
    return _part(url, 2)


def longest_rule(host: str, path: str, rules: tuple[tuple[str, str, str], ...] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits a host and path, and its verdict; both null if none does."""
    rule = verdict = F.lit(None).cast("string")
    for name, start, said in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col(host) == name) | F.col(host).endswith(f".{name}")) & F.col(path).startswith(start)
        rule, verdict = F.when(fits, name + start).otherwise(rule), F.when(fits, said).otherwise(verdict)
    return rule, verdict


def _unescaped(value: str) -> Column:
    """An attribute's value with the html escapes of ASCII punctuation decoded, once."""
    names, found = {"&": "|amp", "<": "|lt", ">": "|gt", '"': "|quot", "'": "|apos"}, F.col(value)
    for mark in sorted(string.punctuation, key="&".__eq__):  # & last, as it may begin what looks like an escape
        found = F.regexp_replace(found, f"(?i)&(#0*{ord(mark)}|#x0*{ord(mark):x}{names.get(mark, '')});", re.sub(r"([\\$])", r"\\\1", mark))
    return found


def alias_links(pages: DataFrame) -> DataFrame:
    """(url, target) for every canonical link and every redirect that a page's html declares."""
    found = F.explode(F.concat(*(F.regexp_extract_all("html", F.lit(pattern), F.lit(1)) for pattern in (CANONICAL, REFRESH))))
    links = pages.where(F.col("html").rlike("(?i)canonical|refresh")).select("url", found.alias("target"))
    links = links.select("url", _unescaped("target").alias("target"))
    site = F.regexp_extract("url", r"^(?s)(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract("url", r"^(?s)(.*?://[^/?#]*/(?:[^?#]*/)?)", 1)
    absolute = (
        F.when(F.col("target").contains("://"), F.col("target"))
        .when(F.col("target").startswith("//"), F.concat(F.lit("http:"), "target"))
        .when(F.col("target").startswith("/"), F.concat(site, "target"))
        .otherwise(F.concat(F.when(folder == "", F.concat(site, F.lit("/"))).otherwise(folder), "target"))
    )
    return links.select("url", absolute.alias("target"))


def judge_pages(pages: DataFrame, links: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Whether each page may be used, by rules on urls and by its aliases.

    ``links`` (url, target) are redirects and canonical links. Urls that they connect
    are aliases; scheme and fragment don't tell urls apart. A page that a rule fits
    takes the verdict of the longest one. Any other page follows its aliases:
    allowed if a rule allows one of them, else blocked if a rule blocks one, else
    allowed.

    Returns (page_id, host, path, rule, verdict), a row for each page. A null url or
    one without ``://`` has an empty host and path and is allowed. Links with a null
    end or without ``://`` connect nothing. Other columns are ignored.
    """

    def parts(frame: DataFrame, url: str, *kept: str) -> DataFrame:
        frame = frame.select(*kept, F.col(url).alias("url")).withColumns({"host": host_of("url"), "path": path_of("url"), "query": _part("url", 3)})
        rule, said = longest_rule("host", "path", rules)
        return frame.withColumns({"id": F.when(F.col("host") != "", F.xxhash64("host", "path", "query")), "rule": rule, "said": said})

    work = Workspace(pages.sparkSession, "url-filters")
    ends = work.land(links.select("url", "target").distinct(), "links")
    named = [parts(ends, end).select("id", "said") for end in ("url", "target")]
    edges = parts(ends, "url", "target").select(F.col("id").alias("a"), "target")
    edges = parts(edges, "target", "a").select("a", F.col("id").alias("b"))
    components = connected_components(edges, work)
    judged = parts(pages, "url", "page_id")
    known = named[0].unionByName(named[1]).where("said is not null").select("id", "said").distinct()
    heard = known.join(components, "id").groupBy("component").agg(F.bool_or(F.col("said") == "allow").alias("allowed"))
    spread = components.join(heard, "component").select("id", F.when(F.col("allowed"), "allow").otherwise("block").alias("alias_said"))
    verdict = F.coalesce("said", "alias_said", F.lit("allow")).alias("verdict")
    return judged.join(spread, "id", "left").select("page_id", "host", "path", "rule", verdict)


def filtered_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every crawled page, aliases taken from the pages' own html."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return judge_pages(pages, alias_links(pages))
