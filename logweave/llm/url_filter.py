"""URL filtering that reaches the aliases of a page.

A rule names a host and a path prefix. Pages that no rule names may still be
another address of one: a redirect, a canonical link, or the same address
with a fragment, tracking parameters or other letter case in its host. These links join addresses to groups
(connected components), and a group's explicit decisions hold for all of it.
An explicit allow anywhere in a group outweighs a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.components import connected_components
from logweave.llm.staging import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SCHEME = "[A-Za-z][A-Za-z0-9+.-]*"
#: Query parameters that say where a visitor came from, not what is shown.
TRACKING = r"(?:utm_[a-z]+|gclid|fbclid|msclkid)=[^&#]*"


def after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """From the first :// up to /, ?, # or the end, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host up to ?, # or the end; else empty."""
    return F.coalesce(F.regexp_extract(after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def url_origin(url: Column) -> Column:
    """Scheme, :// and host as written; empty if the address does not start with a scheme."""
    return F.regexp_extract(url, rf"^{SCHEME}://[^/?#]*", 0)


def plain_url(url: Column) -> Column:
    """The address without fragment and tracking parameters, scheme and host with A-Z in lower case."""
    kept = F.regexp_replace(F.regexp_replace(url, r"#.*\z", ""), rf"(?<=[?&]){TRACKING}(?:&|\z)", "")
    kept = F.regexp_replace(kept, r"[?&]+\z", "")
    origin = url_origin(kept)
    return F.concat(F.translate(origin, UPPER, LOWER), F.substring(kept, F.length(origin) + 1, F.length(kept)))


def without_dots(url: Column) -> Column:
    """The address with the steps . and .. of its path taken."""
    origin, path = url_origin(url), url_path(url)
    steps = F.split(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    taken = F.aggregate(F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"), lambda done, step: (
        F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step)))))
    rest = F.substring(url, F.length(origin) + F.length(path) + 1, F.length(url))
    return F.when(F.contains(path, F.lit("/.")), F.concat(origin, F.lit("/"), F.array_join(taken, "/"), rest)).otherwise(url)


def linked_url(url: Column, html: Column, tag: str, attribute: str) -> Column:
    """The absolute address in the first such tag, or null.

    Relative ones start from the page's scheme, host, folder or path. Those
    of another kind, such as mailto:, and places within the page are null.
    """
    found = F.regexp_extract(F.regexp_extract(html, tag, 0), attribute, 1)
    found = F.replace(F.trim(found), F.lit("&amp;"), F.lit("&"))
    origin, path = url_origin(url), url_path(url)
    folder = F.regexp_extract(path, r"^.*/", 0)
    starts = lambda text: F.startswith(found, F.lit(text))
    return without_dots(
        F.when(url_origin(found) != "", found)
        .when((found == "") | starts("#") | (origin == "") | F.rlike(found, F.lit(rf"^{SCHEME}:")), None)
        .when(starts("//"), F.concat(F.substring_index(origin, "//", 1), found))
        .when(starts("/"), F.concat(origin, found))
        .when(starts("?"), F.concat(origin, F.when(path == "", "/").otherwise(path), found))
        .otherwise(F.concat(origin, F.when(folder == "", "/").otherwise(folder), found)))


def alias_links(pages: DataFrame) -> DataFrame:
    """(a, b): pairs of addresses of one page, from (url, html)."""
    canonical = linked_url(F.col("url"), F.col("html"), r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>",
                           r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)")
    redirect = linked_url(F.col("url"), F.col("html"), r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>",
                          r"(?i)\burl\s*=\s*'?([^\"'\s>]+)")
    return pages.select(F.col("url").alias("a"), F.explode(F.array(*[plain_url(u) for u in (F.col("url"), canonical, redirect)])).alias("b")).where("a <> b")


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, decision): the longest rule that names the url's host or a parent domain and starts its path."""
    parts = F.split(F.col("host"), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    named = urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    named = named.select("url", "path", F.explode(domains).alias("rule_host"))
    rules = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "decision")
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule).alias("length"), rule.alias("rule"), "decision"))
    return (named.join(rules, "rule_host").where(F.startswith("path", "rule_path"))
            .groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.decision"))


def filter_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None, id_col: str = "page_id",
                url_col: str = "url", html_col: str = "html", default: str = "allow") -> DataFrame:
    """One row per page with the decision on its address.

    ``rules`` has host, path and decision ("allow" or "block"), and of the rules that fit
    the longest counts. ``redirects`` may add known pairs of addresses (a, b). A page without a
    rule takes the decision of its aliases, allow before block, else
    ``default``. A null address or one without :// has an empty host and path, fits no
    rule and gets ``default`` unless aliases decide. Repeated pages are each judged. Other columns
    are not read.

    Returns page_id, host, path, rule, verdict.
    """
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    links = alias_links(pages)
    links = written(links.union(redirects.select(plain_url(F.col("a")), plain_url(F.col("b")))) if redirects is not None else links, "links")
    urls = pages.select("url").union(links.select("b")).where("url is not null").distinct()
    ruled = written(matching_rules(urls, rules), "ruled")
    groups = connected_components(links)
    allows = F.max(F.when(F.col("decision") == "allow", True))
    decided = written(groups.join(ruled, groups["node"] == ruled["url"]).groupBy("component").agg(
        F.when(allows, "allow").otherwise("block").alias("inherited")), "decided")
    aliases = written(groups.join(decided, "component").select(F.col("node").alias("url"), "inherited"), "aliases")
    return pages.select("page_id", "url").join(ruled, "url", "left").join(aliases, "url", "left").select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule",
        F.coalesce("decision", "inherited", F.lit(default)).alias("verdict"))
