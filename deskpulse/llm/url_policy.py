"""Allow and block decisions for URLs, carried over redirects and canonical links to their aliases."""

from __future__ import annotations

import html
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.components import connected_components
from deskpulse.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Decides on a host with its subdomains, for paths that start with path."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?` or `#`, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to `?` or `#`; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else null. Rules are a short policy, not a table."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        decided = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, decided).otherwise(found)
    return found.cast("struct<rule:string,verdict:string>")


def address(url: Column) -> Column:
    """A URL without its fragment, scheme and host lower-cased (A-Z)."""
    whole = F.regexp_extract(url, r"(?s)^[^#]*", 0)
    root = F.regexp_extract(whole, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*", 0)
    return F.concat(F.translate(root, UPPER, LOWER), F.substr(whole, F.length(root) + 1))


def resolved(url: Column, target: Column) -> Column:
    """The address that a link in the HTML of a page leads to; null where it can't be read."""

    def join(base: str, link: str) -> str | None:
        try:
            return urljoin(base, html.unescape(link))
        except ValueError:
            return None

    @F.arrow_udf("string")
    def joined(bases: pa.Array, links: pa.Array) -> pa.Array:
        return pa.array(map(join, bases.to_pylist(), links.to_pylist()), pa.string(), size=len(bases))

    return joined(url, target)


def alias_links(pages: DataFrame) -> DataFrame:
    """Links (a, b) from each page (url, html) to the target of its canonical link or its refresh.

    Targets are decoded and resolved against the page as browsers do. Null and
    empty targets give no link.
    """
    canonical = F.regexp_extract("html", r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(
        "html", r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""", 1
    )
    marked = pages.where(F.col("html").rlike(r"(?i)\bcanonical\b|\brefresh\b") & F.col("url").isNotNull())
    target = F.explode(F.array(canonical, refresh))
    links = marked.select("url", target.alias("target")).where("target != ''")
    return links.select(address(F.col("url")).alias("a"), address(resolved(F.col("url"), F.col("target"))).alias("b"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Decide on every page (page_id, url): page_id, host, path, rule and verdict.

    A fitting rule decides. Other pages follow their aliases, the addresses that
    links (a, b) connect with theirs, directly or not: if a rule allows one of
    these, the page is allowed, else if a rule blocks one, it is blocked. The
    rest is allowed, as are null URLs and those without `://`, whose host and path are
    empty. Repeated rows give repeated results; other columns are ignored.
    """
    roots = stored(connected_components(links), "aliases")

    def ruled(url: Column) -> Column:
        return rule_for(host_of(url), path_of(url), rules)["verdict"]

    said = roots.withColumn("verdict", ruled(F.col("node"))).groupBy("root").agg(
        F.bool_or(F.col("verdict") == "allow").alias("allowed"), F.bool_or(F.col("verdict") == "block").alias("blocked")
    )
    blocked = said.where("blocked and not coalesce(allowed, false)").select("root")
    blocked = stored(roots.join(blocked, "root").select("node", F.lit("block").alias("alias")), "blocked")
    judged = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    return judged.join(blocked, address(F.col("url")) == F.col("node"), "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "alias", F.lit("allow")).alias("verdict"),
    )
