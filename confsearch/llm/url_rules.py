"""Judge URLs by allow and block rules that also reach the aliases of a page.

Pages that redirect to one another or name a canonical address are one page under several URLs.
If one of them is blocked by a rule, the others are blocked as well; a URL that a rule allows
stays allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from urllib.parse import urljoin, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from confsearch.llm.components import connected_components
from confsearch.llm.tables import read, written

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """Holds for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

#: A tag with the attribute that makes it a link to the page's own address, and where it leads.
CANONICAL = (r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""")
BASE = (r"(?is)<base\b[^>]*>", CANONICAL[1])
REFRESH = (r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""", r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""")


def host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, query or fragment; A-Z in lower case."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, CAPITALS, CAPITALS.lower())


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(url: Column, rules: tuple[UrlRule, ...]) -> Column:
    """A struct (length, allowed, rule) of the longest rule that fits, else null. Of equally long
    ones that allow a URL win. ``rules`` become part of the expression: keep them to hundreds."""
    fits = lambda r: ((host(url) == r.host) | host(url).endswith("." + r.host)) & path(url).startswith(r.path)
    each = [F.when(fits(r), F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.verdict == "allow").alias("allowed"),
                                     F.lit(r.host + r.path).alias("rule"))) for r in rules]
    return F.array_max(F.array(*each))


def _target(page: str, base: str, to: str) -> str | None:
    """Where the attribute ``to`` leads from ``page``, whose base address is ``base`` if it has one."""
    try:
        target = urljoin(urljoin(page, unescape(base)), unescape(to))
        return target if urlsplit(target).netloc else None
    except ValueError:  # malformed
        return None


def alias_links(pages: DataFrame) -> DataFrame:
    """``source`` and ``target`` URLs, without fragments, of all canonical links and refreshes in ``html``.

    Relative targets are resolved like a browser does; those that lead to no host are left out."""
    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            targets = [_target(*row) for row in zip(*(column.to_pylist() for column in batch.columns))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(targets, pa.string())], ["source", "target"])

    attributes = lambda tag, where: F.transform(F.regexp_extract_all("html", F.lit(tag), F.lit(0)), lambda found: F.regexp_extract(found, where, 1))
    base = F.regexp_extract(F.regexp_extract("html", BASE[0], 0), BASE[1], 1)  # only the first base address of a page counts
    links = pages.where("url is not null and html is not null").select(
        "url", base.alias("base"), F.explode(F.concat(attributes(*CANONICAL), attributes(*REFRESH))).alias("to"))
    links = links.where("to <> ''").mapInArrow(resolve, "source string, target string")
    return links.select(_whole(F.col("source")).alias("source"), _whole(F.col("target")).alias("target")).where("source <> target")


def _whole(url: Column) -> Column:
    """``url`` without its fragment, A-Z in lower case up to the end of the host."""
    whole = F.regexp_extract(url, r"(?s)^[^#]*", 0)
    root = F.regexp_extract(whole, r"(?s)^.*?://[^/?]*", 0)
    return F.concat(F.translate(root, CAPITALS, CAPITALS.lower()), F.substr(whole, F.length(root) + 1))


def blocked_aliases(links: DataFrame, rules: tuple[UrlRule, ...]) -> DataFrame:
    """``blocked``: the URLs that redirects and canonical links, followed either way, connect with
    a URL that a rule blocks."""
    ends = links.select(F.explode(F.array("source", "target")).alias("blocked")).distinct()
    urls = written(ends.withColumn("node", F.monotonically_increasing_id()), "urls")
    number = lambda end, name: urls.select(F.col("blocked").alias(end), F.col("node").alias(name))
    edges = links.join(number("source", "a"), "source").join(number("target", "b"), "target").select("a", "b")
    parts = urls.join(connected_components(edges), "node")
    bad = parts.where(~matching_rule(F.col("blocked"), rules)["allowed"]).select("component").distinct()
    return parts.join(bad, "component").select("blocked")


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """Return a row per row of ``pages`` (page_id, url, html): ``page_id``, ``host``, ``path``,
    ``rule`` (the longest that fits, or null) and ``verdict``.

    ``redirects`` may add links (source, target) from a crawl log. A URL without a rule is blocked
    if an alias is, and else allowed. A null or malformed URL has an empty host and path."""
    links = alias_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select(_whole(F.col("source")).alias("source"), _whole(F.col("target")).alias("target")))
    links = written(links.where("source is not null and target is not null").distinct(), "links")
    judged = pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"),
                          matching_rule(F.col("url"), rules).alias("own"))
    if links.isEmpty():
        judged = judged.withColumn("blocked", F.lit(None).cast("string"))
    else:
        judged = judged.join(blocked_aliases(links, rules), _whole(F.col("url")) == F.col("blocked"), "left")
    allowed = F.coalesce(F.col("own.allowed"), F.col("blocked").isNull())
    return judged.select("page_id", "host", "path", F.col("own.rule").alias("rule"), F.when(allowed, "allow").otherwise("block").alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every crawled page."""
    return judge_urls(read(spark, data_dir, "pages"))
