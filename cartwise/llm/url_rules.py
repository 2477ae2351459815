"""URL allow and block rules that also hold for a page's aliases.

A page's own rule decides first. Pages without one take the decision of their
aliases: addresses that differ only in form, redirect to each other, or name
each other as canonical. Aliases are the connected components over those links,
and an allow rule anywhere in a component outranks a block rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.common import staged
from cartwise.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_form(url: Column) -> Column:
    """One name for addresses that differ in scheme, www or mobile host, query, fragment or page suffix."""
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    path = F.regexp_replace(url_path(url), r"(/|\.html?|/index\.html?)$", "")
    return F.when(url.contains("://"), F.concat(host, path))


def link_address(target: Column, url: Column) -> Column:
    """The full address of a link target on the page ``url``; null for targets such as ``mailto:``."""
    path = F.regexp_extract(target, r"^[^?#]*", 0)
    folder = F.concat(F.regexp_extract(url_path(url), r"(?s)^(.*)/", 1), F.lit("/"))
    full = F.when(path == "", url_path(url)).when(path.startswith("/"), path).otherwise(F.concat(folder, path))
    steps = F.aggregate(F.split(full, "/"), F.array().cast("array<string>"), lambda done, step: F.when(step == ".", done)
                        .when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
                        .otherwise(F.concat(done, F.array(step))))
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.startswith("//"), F.concat(F.regexp_extract(url, r"(?s)^(.*?:)//", 1), target))
            .when(~target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"),
                  F.concat(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0), F.array_join(steps, "/"))))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], page_id: str = "page_id", url: str = "url",
               html: str = "html") -> DataFrame:
    """Judge each page: page_id, host, path, rule (null if none fits) and verdict.

    ``rules`` holds (verdict, host, path start); the longest that fits wins. A
    page that neither a rule nor an alias decides is allowed. A null url has an
    empty host and path and no alias. Each input row gives one row.
    """
    page = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    known = page.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                        url_form(F.col("url")).alias("form"))
    chosen, ruling = F.lit(None).cast("string"), F.lit(None).cast("string")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):  # the longest is tried first
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        chosen, ruling = F.when(fits, host + path).otherwise(chosen), F.when(fits, verdict).otherwise(ruling)
    judged = known.withColumns({"rule": chosen, "ruling": ruling})
    targets = F.array_union(F.regexp_extract_all("html", F.lit(CANONICAL), F.lit(1)),
                            F.regexp_extract_all("html", F.lit(REFRESH), F.lit(1)))
    links = (page.select("url", F.explode(targets).alias("target"))
             .select(url_form(F.col("url")).alias("a"), url_form(link_address(F.col("target"), F.col("url"))).alias("b"))
             .where("a is not null and b is not null"))
    aliases = connected_components(links)
    grouped = judged.join(aliases.withColumnRenamed("node", "form"), "form", "left") \
        .withColumn("component", F.coalesce("component", "form"))
    shared = staged(grouped.where("ruling is not null and component is not null").groupBy("component")
                    .agg(F.min("ruling").alias("inherited")), "url-decisions")  # "allow" sorts before "block"
    return grouped.join(shared, "component", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruling", "inherited", F.lit("allow")).alias("verdict"))
