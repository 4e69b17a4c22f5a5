"""Filter URLs by host and path rules, and by the rules of their aliases.

URLs that redirect to each other, name one canonical link or differ only in
scheme, www, tracking parameters and the like are one page under several
names. Connected components over these edges carry block decisions to aliases
that no rule names. An explicit allow rule goes first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import component_labels

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = "://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first `://` up to a slash, question mark or hash, A-Z
    lower-cased; empty for a null or a text without `://`."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def page_name(url: Column) -> Column:
    """A name that variants of one address share: without scheme, leading www
    or m, fragment, tracking parameters, and a closing slash or `.html`."""
    host = F.regexp_replace(host_of(url), r"^(?:www|m)\.", "")
    path = F.regexp_replace(path_of(url), r"(?:/index)?(?:\.html?|/)?$", "")
    query = F.split(F.regexp_extract(url, r"\?([^#]*)", 1), "&")
    kept = F.filter(query, lambda p: (p != "") & ~p.rlike("^(?:utm_[a-z]+|ref|fbclid|gclid)="))
    return F.concat(F.lit("//"), host, path, F.lit("?"), F.array_join(F.array_sort(kept), "&"))


def resolve(url: Column, target: Column) -> Column:
    """The address that a link to `target` on the page `url` leads to."""
    site = F.regexp_extract(url, r"^[^/?#]*://[^/?#]*", 0)
    folder = F.regexp_extract(path_of(url), "^.*/", 0)
    full = (F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.regexp_extract(url, "^[^/?#]*:", 0), target))
            .when(target.startswith("/"), F.concat(site, target))
            .when(target.startswith("?"), F.concat(site, path_of(url), target))
            .when(target.startswith("#"), F.concat(F.regexp_extract(url, "^[^#]*", 0), target))
            .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), target)))
    # Steps to the same folder or the one above are taken out of the path.
    parts = F.split(F.regexp_replace(path_of(full), r"(/\.\.?)$", "$1/"), "/")
    steps = F.aggregate(F.slice(parts, 2, F.size(parts)), F.array().cast("array<string>"), lambda done, part: (
        F.when(part == ".", done).when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .otherwise(F.concat(done, F.array(part)))))
    short = F.concat(F.regexp_extract(full, "^[^/?#]*://[^/?#]*", 0), F.lit("/"), F.array_join(steps, "/"),
                     F.regexp_extract(full, r"^[^?#]*(.*)$", 1))
    return F.when(path_of(full).rlike(r"/\.\.?(?:/|$)"), short).otherwise(full)


def link_edges(pages: DataFrame) -> DataFrame:
    """Redirects and canonical links that the pages' html declares, as url and
    target. Targets are resolved against the page's url; those that lead to no
    host are left out."""
    refresh = F.regexp_extract("html", r"(?i)<meta[^>]*http-equiv=[\"']?refresh[^>]*>", 0)
    canonical = F.regexp_extract("html", r"(?i)<link[^>]*rel=[\"']?canonical[^>]*>", 0)
    targets = F.array(F.regexp_extract(refresh, r"(?i)url=[\"']?([^\"'>\s]+)", 1),
                      F.regexp_extract(canonical, r"(?i)href=[\"']?([^\"'>\s]+)", 1))
    return (pages.where(F.col("url").isNotNull()).select("url", F.explode(targets).alias("target")).where("target != ''")
            .select("url", resolve(F.col("url"), F.col("target")).alias("target")).where(host_of(F.col("target")) != ""))


def rule_decisions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of each url that has one: url, rule, verdict.

    `rules` has host, path and verdict. A rule fits its host and all
    subdomains if the url's path starts with the rule's path. Hosts are looked
    up by their suffixes, so lists of any size are a join."""
    labels = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    parts = F.split(F.col("host"), r"\.")
    first = F.greatest(F.lit(1), F.size(parts) - (labels - 1))
    suffixes = F.transform(F.sequence(first, F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    looked_up = (urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
                 .where("host != ''").select("url", "path", F.explode(suffixes).alias("suffix")))
    named = rules.select(F.col("host").alias("suffix"), F.col("path").alias("rule_path"), "verdict",
                         F.concat("host", "path").alias("rule"))
    best = F.max(F.struct(F.length("rule").alias("length"), F.length("suffix").alias("host_length"), "rule", "verdict"))
    return (looked_up.join(named, "suffix").where(F.col("path").startswith(F.col("rule_path")))
            .groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Judge the url of every page: page_id, host, path, rule, verdict.

    The longest fitting rule decides. A url without one is blocked if an alias
    is blocked by a rule and no alias is allowed by one; `links` (url, target)
    and common page names make aliases. A null url is allowed."""
    known = links.select(F.col("url").alias("a"), F.col("target").alias("b"))
    urls = pages.select("url").unionByName(known.select(F.col("b").alias("url"))).where("url is not null").distinct()
    names = urls.where(host_of(F.col("url")) != "").select(F.col("url").alias("a"), page_name(F.col("url")).alias("b"))
    aliases = component_labels(known.unionByName(names))
    decided = rule_decisions(urls, rules)
    groups = urls.join(aliases, F.col("url") == F.col("node")).select("url", "component")
    blocked = (groups.join(decided, "url").groupBy("component").agg(F.max(F.col("verdict") == "allow").alias("allowed"))
               .where("not allowed").select("component"))
    inherited = groups.join(blocked, "component", "left_semi").select("url", F.lit("block").alias("inherited"))
    return (pages.select("page_id", "url").join(decided, "url", "left").join(inherited, "url", "left")
            .select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule",
                    F.coalesce("verdict", "inherited", F.lit("allow")).alias("verdict")))
