"""Allowing and blocking pages by address, with decisions shared among aliases.

Rules decide what they fit. Pages without a rule take over the decision of
their aliases: addresses connected by redirects, by canonical links in the
pages, or by having one canonical form. In such a group an explicitly allowed
address outweighs blocked ones.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components, stored
from tarmac.llm.urls import canonical_url, url_host, url_path
from tarmac.sources import read_table


class Rule(NamedTuple):
    """A decision for a host with its subdomains, and for paths with this beginning."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)

_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def _fitting(rules: tuple[Rule, ...], value: str) -> Column:
    """The rule (as text) or verdict of the longest rule that fits the columns host and path, else null."""
    out = F.when(F.lit(False), F.lit(""))
    for rule in sorted(rules, key=lambda r: len(r.host + r.path), reverse=True):
        fits = (F.concat(F.lit("."), "host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        out = out.when(fits, rule.host + rule.path if value == "rule" else rule.verdict)
    return out


def page_aliases(pages: DataFrame) -> DataFrame:
    """Edges a, b between addresses: to their canonical form, and to what a page redirects or links to as canonical."""
    base = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)

    def target(pattern: str) -> Column:
        found = F.regexp_extract("html", pattern, 1)
        full = (F.when(found.startswith("//"), F.concat(F.lit("http:"), found)).when(found.startswith("/"), F.concat(base, found))
                .when(F.contains(found, F.lit("://")), found))
        return canonical_url(full)

    ends = F.array(canonical_url(F.col("url")), target(_CANONICAL), target(_REFRESH))
    return pages.where("url is not null").select(F.col("url").alias("a"), F.explode(ends).alias("b")).where("b is not null").distinct()


def judge_pages(pages: DataFrame, aliases: DataFrame | None = None, rules: tuple[Rule, ...] = RULES, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict for every page; one row per input row.

    The longest fitting rule decides. Without one (rule is null), a page whose
    aliases include an allowed address is allowed, else one with a blocked alias
    is blocked, else default holds. aliases are edges a, b between addresses, by
    default those found in the pages; more, such as logged redirects, may be
    added to them. A null url, or one without ://, has an empty host and path
    and no aliases by form. An empty table gives no rows.
    """
    judged = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumns({"rule": _fitting(rules, "rule"), "by_rule": _fitting(rules, "verdict")})
    roots = connected_components(page_aliases(pages) if aliases is None else aliases).toDF("url", "root")
    nodes = roots.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    groups = nodes.groupBy("root").agg(F.min(_fitting(rules, "verdict")).alias("by_alias"))  # allow sorts before block
    decided = stored(roots.join(groups.where("by_alias is not null"), "root").select("url", "by_alias"), "decided")
    return judged.join(decided, "url", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("by_rule", "by_alias", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Verdicts for every row of pages."""
    return judge_pages(read_table(spark, table_dir, "pages"))
