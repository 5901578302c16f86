"""Allow or block web addresses by rules, and carry decisions over to other names of the same page.

A rule names a host and the start of a path; it fits that host, all its
subdomains, and every path that starts so.  The longest rule that fits an
address decides.

Many addresses lead to one page: they redirect, or their pages name a canonical
address.  Addresses that such links connect, over any number of steps, are
aliases.  An address without a rule of its own is allowed if a rule allows one of
its aliases, blocked if a rule blocks one and none allows any, and allowed if no
alias has a rule.  A rule for the address itself always comes first.  Targets of
links count as aliases even where the table holds no page for them.

Aliases share scheme-free addresses: host, path and query are compared, the
fragment isn't.  Null addresses and texts without ``://`` have an empty host and
path, fit no rule, have no alias and are allowed.  Repeated rows are judged alike.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm import tables
from starforge.llm.components import connected_components

_SCHEME = r"^(?s:.*?)://"
_TAG = r"(?i)<(?:link|meta)\b[^>]*>"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    name = F.regexp_extract(url, _SCHEME + r"([^/?#]*)", 1)
    return F.coalesce(F.translate(name, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _SCHEME + r"[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """The name under which links know a page: host, path and query; null without ``://``."""
    rest = F.regexp_extract(url, _SCHEME + r"[^/?#]*/?([^#]*)", 1)
    return F.when(url.contains("://"), F.concat(host(url), F.lit("/"), rest))


def resolved(link: Column, url: Column) -> Column:
    """A link as it stands in the page at ``url``, made absolute."""
    site = F.regexp_extract(url, r"^[^/?#]*//[^/?#]*", 0)
    folder = F.regexp_extract(path(url), r"^(?s:.*)/", 0)
    return (F.when(F.locate("://", link) > 0, link).when(link.startswith("//"), F.concat(F.lit("http:"), link))
            .when(link.startswith("/"), F.concat(site, link))
            .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), link)))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Where pages say they belong or send their reader: canonical links and refresh tags, as ``source`` and ``target``."""
    tags = pages.select(F.col(url).alias("source"), F.explode(F.regexp_extract_all(F.col(html), F.lit(_TAG), F.lit(0))).alias("tag"))
    attribute = lambda name: F.regexp_extract("tag", rf"""(?i)\b{name}\s*=\s*["']?([^"'>\s]+)""", 1)
    refresh = F.regexp_extract("tag", r"""(?i)\bcontent\s*=\s*["']?\s*[0-9.]+\s*[;,]\s*url\s*=\s*["']?([^"'>\s]+)""", 1)
    target = F.when(F.lower(attribute("rel")) == "canonical", attribute("href")).when(F.lower(attribute("http-equiv")) == "refresh", refresh)
    return tags.select("source", target.alias("target")).where("target <> ''").select("source", resolved(F.col("target"), F.col("source")).alias("target"))


def fitting_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule for each row of ``places`` (``host``, ``path``) that has one, as ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  Hosts are matched by
    equality with each of an address's parent domains, and paths by equality
    with its beginning at the lengths that occur for that host, so long rule
    lists need no comparison of every rule with every address.
    """
    rules = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict", F.length("path").alias("cut")).distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    tried = places.select("host", "path").distinct().withColumn("rule_host", F.explode(parents))
    tried = tried.join(rules.select("rule_host", "cut").distinct(), "rule_host").where(F.length("path") >= F.col("cut"))
    found = tried.withColumn("rule_path", F.substring(F.col("path"), F.lit(1), F.col("cut"))).join(rules.drop("cut"), ["rule_host", "rule_path"])
    rule = F.concat("rule_host", "rule_path")
    # The same rule with both verdicts allows.
    best = F.min(F.struct((-F.length(rule)).alias("n"), "verdict", rule.alias("rule")))
    return found.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, links: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null without one), ``verdict`` (``allow`` or ``block``) and ``alias_of``.

    ``links`` has ``source`` and ``target`` addresses.  ``alias_of`` is one name
    shared by all aliases of a page, null for a page without links.  Input
    columns with these names give way to the new ones.
    """
    own = ("host", "path", "rule", "verdict", "alias_of")
    pages = pages.select(*(c for c in pages.columns if c not in own), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"),
                         address(F.col(url)).alias("_address"))
    ends = links.select(address(F.col("source")).alias("a"), address(F.col("target")).alias("b"), F.col("source").alias("u"), F.col("target").alias("v"))
    ends = tables.stored(ends.where("a is not null and b is not null and a <> b").dropDuplicates(["a", "b"]), "page-links")
    aliases = tables.stored(connected_components(ends.select("a", "b")), "aliases")
    linked = ends.select(F.col("a").alias("node"), F.col("u").alias("url")).unionAll(ends.select("b", "v")).dropDuplicates(["node"])
    linked = linked.select("node", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    ruled = tables.stored(fitting_rules(pages.select("host", "path").unionAll(linked.select("host", "path")), rules), "fitting-rules")
    decided = linked.join(ruled, ["host", "path"]).join(aliases, "node").groupBy("root").agg(F.min("verdict").alias("_alias_verdict"))
    of_alias = aliases.join(decided, "root", "left").select(F.col("node").alias("_address"), F.col("root").alias("alias_of"), "_alias_verdict")
    judged = pages.join(ruled, ["host", "path"], "left").join(of_alias, "_address", "left")
    kept = [c for c in pages.columns if c not in (*own, "_address")]
    return judged.select(*kept, "host", "path", "rule", F.coalesce("verdict", "_alias_verdict", F.lit("allow")).alias("verdict"), "alias_of")
