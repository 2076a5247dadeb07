"""Judge URLs by rules, and carry block decisions over to their redirect aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytrail.llm.components import connected_components
from keytrail.llm.sizes import broadcast_if_small
from keytrail.sources.storage import materialize

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """Between the first :// and the next /, ? or #, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _CAPITALS, _SMALL)


def path(url: Column) -> Column:
    """From the end of the host to the next ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target): where a page's html says that its content has another address.

    That is in a canonical link or an immediate refresh. Addresses without a host get the
    page's own.
    """
    tag = lambda pattern: F.regexp_extract("html", pattern, 0)
    canonical = F.regexp_extract(tag(r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"), r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(tag(r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"), r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    site = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    return (
        pages.select("url", site.alias("site"), F.explode(F.array(canonical, refresh)).alias("target"))
        .where((F.col("target") != "") & (F.col("target").contains("://") | F.col("target").startswith("/")))
        .select("url", F.when(F.col("target").contains("://"), F.col("target")).otherwise(F.concat("site", "target")).alias("target"))
    )


def by_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict) for the distinct urls that a rule fits.

    `rules` has host, path and verdict (allow or block). A rule fits its host and all
    subdomains of it, if the url's path starts with the rule's. Of several, the longest
    wins, and an allowing one among equally long ones.
    """
    labels = F.split("host", r"\.", -1)
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels) - k + 1), ".")
    )
    known = rules.select(
        F.col("host").alias("suffix"), F.col("path").alias("start"), "verdict", F.concat("host", "path").alias("rule")
    )
    order = F.struct(F.length("rule").alias("length"), (F.col("verdict") == "allow").alias("allows"), "rule", "verdict")
    return (
        urls.select("url").where(F.col("url").isNotNull()).distinct()
        .select("url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
        .select("url", "path", F.explode(suffixes).alias("suffix"))
        .join(broadcast_if_small(known), "suffix")
        .where(F.expr("startswith(path, start)"))
        .groupBy("url")
        .agg(F.max(order).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def judge(pages: DataFrame, rules: DataFrame, redirects: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page.

    `pages` has page_id, url and html; `redirects` url and target, both as observed by the
    crawler. A page's own rule decides first. Redirects and the pages' canonical links join
    addresses into groups of aliases, over any number of steps. A page without a rule is
    blocked if a rule blocks an alias of it, and else allowed; so an explicit allow outranks
    a block that comes by an alias. A null url, or one without ://, has no rule and no alias.
    """
    edges = materialize(redirects.select("url", "target").union(page_links(pages)), "redirects").where(
        host(F.col("url")) != ""
    )
    judged = materialize(by_rules(pages.select("url").union(edges.select("url")).union(edges.select("target")), rules), "ruled")
    groups = materialize(connected_components(edges, "url", "target"), "aliases")
    blocked = materialize(
        groups.join(judged.where("verdict = 'block'"), groups["id"] == judged["url"]).select("component").distinct(),
        "blocked_groups",
    )
    by_alias = groups.join(broadcast_if_small(blocked), "component").select(
        F.col("id").alias("url"), F.lit("block").alias("by_alias")
    )
    return (
        pages.select("page_id", "url")
        .join(judged, "url", "left")
        .join(by_alias, "url", "left")
        .select(
            "page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "rule",
            F.coalesce("verdict", "by_alias", F.lit("allow")).alias("verdict"),
        )
    )
