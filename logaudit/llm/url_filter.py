"""Judge urls by host and path rules, and carry blocks over to their aliases.

A page names its canonical address in a link element and its redirect target in a refresh
element. Urls joined that way, directly or over others, are one resource. A url that no rule
fits is blocked if a rule blocks one of its aliases, unless a rule allows one of them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import connected_components, stored

#: Verdict, host and path. A rule fits its host and all subdomains, where the path starts with its own.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def _lower(c: Column) -> Column:
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: str) -> Column:
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _resource(url: Column) -> Column:
    """A url without its fragment, scheme and host in lower case."""
    whole = F.regexp_extract(url, r"(?s)^([^#]*)", 1)
    head = F.regexp_extract(whole, r"(?s)^(.*?://[^/?]*)", 1)
    return F.concat(_lower(head), F.substr(whole, F.length(head) + 1))


def alias_links(pages: DataFrame) -> DataFrame:
    """``a`` and ``b``: each page's resource and the one that its canonical link or refresh element names.

    An element ends at ``>``; one in which another begins before that names nothing.
    """
    tags = F.regexp_extract_all("html", F.lit(r"(?i)<(?:link|meta)\b[^<>]*>"), F.lit(0))
    canonical, refresh = r"""(?i)\brel\s*=\s*["']?canonical\b""", r"""(?i)\bhttp-equiv\s*=\s*["']?refresh\b"""
    tagged = pages.where("url is not null").select("url", F.explode(tags).alias("tag"))
    target = F.when(F.col("tag").rlike(canonical), F.regexp_extract("tag", r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)""", 1)).when(
        F.col("tag").rlike(refresh), F.regexp_extract("tag", r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1))
    # Each address is exploded from a one-element array, so that what uses it several times doesn't repeat its expression.
    links = tagged.select("url", F.explode(F.array(F.replace(target, F.lit("&amp;"), F.lit("&")))).alias("to")).where("to <> ''")
    scheme, site, folder = (F.regexp_extract("url", p, 1) for p in (r"^(.*?:)//", r"^(.*?://[^/?#]*)", r"^(.*?://[^/?#]*(?:[^?#]*/)?)"))
    whole = (F.when(F.col("to").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), F.col("to")).when(F.col("to").startswith("//"), F.concat(scheme, "to"))
             .when(F.col("to").startswith("/"), F.concat(site, "to")).otherwise(F.concat(F.regexp_replace(folder, r"(://[^/]*)$", "$1/"), "to")))
    links = links.select("url", F.explode(F.array(whole)).alias("to"))
    return links.select(_resource(F.col("url")).alias("a"), _resource(F.col("to")).alias("b"))


def best_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each row of ``urls`` (``host``, ``path``, distinct): adds ``rule`` and ``decision``, null if none fits."""
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fits = (urls.withColumn("end", F.explode(ends)).join(rules, (F.col("end") == F.col("rule_host")) & F.col("path").startswith(F.col("rule_path")))
            .groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("n"), (F.col("decision") == "allow").alias("allow"), "rule", "decision")).alias("best")))
    return urls.join(fits, ["host", "path"], "left").select("host", "path", "best.rule", "best.decision")


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every row of ``pages`` (``page_id``, ``url``, ``html``).

    The longest fitting rule decides; ``rule`` shows it as host and path, or is null. Without
    one, aliases decide as described above, and a url without judged aliases is allowed. A
    null url or one without ``://`` has an empty host and path. A null html names no aliases.
    Repeated rows each get a row; other columns are ignored.
    """
    spark = pages.sparkSession
    rules = spark.range(1).select(F.inline(F.array(*[F.struct(
        F.lit(h).alias("rule_host"), F.lit(p).alias("rule_path"), F.lit(h + p).alias("rule"), F.lit(v).alias("decision")) for v, h, p in rules])))
    aliases = stored(connected_components(alias_links(pages), "alias-links"), "aliases")
    own = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"), _resource(F.col("url")).alias("node"))
    linked = aliases.select("node", host_of("node").alias("host"), path_of("node").alias("path"))
    judged = stored(best_rule(own.select("host", "path").union(linked.select("host", "path")).distinct(), rules), "judged-paths")
    by_class = (linked.join(judged, ["host", "path"]).join(aliases, "node").groupBy("component")
                .agg(F.min("decision").alias("class_decision")))  # allow comes before block
    classes = aliases.join(by_class, "component").select("node", "class_decision")
    return (own.join(judged, ["host", "path"]).join(classes, "node", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("decision", "class_decision", F.lit("allow")).alias("verdict")))
