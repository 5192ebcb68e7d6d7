"""Allow and block decisions for URLs, shared by their aliases.

A rule names a host and the start of a path. URLs that no rule fits take the
decision of the pages they redirect to or name as canonical, found as connected
components over those links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutrispark.llm.components import connected_components
from nutrispark.llm.storage import materialize

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Rule tables up to this many rows are sent to every executor.
BROADCAST_RULES = 100_000

# Query parameters that name where a visitor came from, not another page.
TRACKING = "(?:utm_[a-z]+|ref|fbclid|gclid)"

URL_PARTS = "(?s)^.*?://([^/?#]*)([^?#]*)([^#]*)"


def _lower(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.coalesce(_lower(F.regexp_extract(url, URL_PARTS, 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def alias_key(url: Column) -> Column:
    """One spelling for addresses that servers redirect to each other.

    Scheme, fragment, tracking parameters, a leading ``www.`` or ``m.`` and a
    closing slash are dropped. Null for a text that is no absolute URL.
    """
    host = F.regexp_replace(url_host(url), r"^(?:www|m)\.", "")
    query = F.regexp_replace(F.regexp_extract(url, URL_PARTS, 3), rf"(?<=[?&]){TRACKING}=[^&]*(?:&|$)", "")
    query = F.regexp_replace(query, "[?&]$", "")
    return F.when(url_host(url) != "", F.concat(host, F.regexp_replace(url_path(url), "/$", ""), query))


def _without_dots(path: Column) -> Column:
    """A path that starts with a slash, its ``.`` and ``..`` parts carried out."""
    parts = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    kept = F.aggregate(
        parts,
        F.array().cast("array<string>"),
        lambda kept, part: F.when(part == "..", F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(1))))
        .when(part == ".", kept)
        .otherwise(F.concat(kept, F.array(part))),
    )
    return F.array_join(kept, "/")


def resolve_url(base: Column, target: Column) -> Column:
    """The absolute URL that ``target`` means on the page ``base``.

    Null for an empty target, for schemes without a host such as ``mailto:``, and
    for a relative target on a page without an absolute URL.
    """
    origin = F.regexp_extract(base, "(?s)^(.*?://[^/?#]*)", 1)
    path = F.regexp_extract(target, "(?s)^([^?#]*)", 1)
    rest = F.regexp_extract(target, "(?s)^[^?#]*(.*)$", 1)
    folder = F.concat(F.lit("/"), F.regexp_extract(url_path(base), "(?s)^/(.*/)?", 1))
    return (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when((target == "") | target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:") | (origin == ""), None)
        .when(target.startswith("//"), F.concat(F.regexp_extract(base, "(?s)^(.*?:)//", 1), target))
        .when(target.startswith("#"), base)
        .when(target.startswith("?"), F.concat(origin, url_path(base), target))
        .when(target.startswith("/"), F.concat(origin, _without_dots(path), rest))
        .otherwise(F.concat(origin, _without_dots(F.concat(folder, path)), rest))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """``source`` and ``target`` of canonical links and refresh redirects in ``html``.

    Relative targets are resolved against the page's ``url``. Tags that never close
    are ignored.
    """
    # Cutting the page at each ``>`` first keeps the search linear in its length.
    closed = F.split("html", ">")
    closed = F.slice(closed, F.lit(1), F.size(closed) - 1)
    naming = F.filter(closed, lambda part: part.rlike("(?i)canonical|http-equiv=.?refresh"))
    tags = F.filter(
        F.transform(naming, lambda part: F.regexp_extract(part, r"(?is)<(?:link|meta)\b.*", 0)),
        lambda tag: tag.rlike("(?i)canonical|http-equiv=.?refresh"),
    )
    written = F.regexp_extract(F.col("tag"), r"""(?i)(?:href\s*=\s*["']?|url\s*=\s*["']?)([^"'\s>]+)""", 1)
    target = F.regexp_replace(written, "(?i)&(?:amp|#38|#x26);", "&")
    return (
        pages.filter(F.col("html").rlike("(?i)canonical|http-equiv"))
        .select(F.col("url").alias("source"), F.explode(tags).alias("tag"))
        .select("source", target.alias("target"))
        .select("source", resolve_url(F.col("source"), F.col("target")).alias("target"))
        .filter("source is not null and target is not null")
    )


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Longest rule that fits each distinct ``host`` and ``path``.

    ``rules`` has ``host``, ``path`` and ``verdict`` ('allow' or 'block'). A rule
    fits its host and all subdomains if the path starts with the rule's. Of
    equally long rules an allowing one wins. Addresses without a rule give no
    row.
    """
    named = rules.select(
        F.col("host").alias("rule_host"),
        F.col("path").alias("rule_path"),
        F.concat("host", "path").alias("rule"),
        F.col("verdict").alias("rule_verdict"),
    )
    if rules.limit(BROADCAST_RULES + 1).count() <= BROADCAST_RULES:
        named = F.broadcast(named)
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    rank = F.struct(
        F.length("rule").alias("length"),
        (F.col("rule_verdict") == "allow").alias("allows"),
        F.col("rule"),
        F.col("rule_verdict"),
    )
    return (
        addresses.withColumn("rule_host", F.explode(suffixes))
        .join(named, "rule_host")
        .filter(F.col("path").startswith(F.col("rule_path")))
        .groupBy("host", "path")
        .agg(F.max(rank).alias("best"))
        .select("host", "path", "best.rule", "best.rule_verdict")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    A URL that a rule fits has that rule's verdict. Any other is blocked if one
    of its aliases is blocked by a rule and none is allowed by one, else
    allowed. ``links`` has ``source`` and ``target`` URLs that redirect or name
    a canonical address. URLs that are null or have no ``://`` have empty host
    and path, no aliases, and are allowed unless a rule names them. Repeated
    rows stay; other columns of ``pages`` pass through unless named like one
    that is added.
    """
    added = ["host", "path", "alias", "rule", "rule_verdict", "verdict", "alias_verdict"]
    parsed = pages.drop(*added).select(
        "*", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), alias_key(F.col("url")).alias("alias")
    )
    linked = links.select(F.explode(F.array("source", "target")).alias("url")).select(
        url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), alias_key(F.col("url")).alias("alias")
    )
    addresses = parsed.select("host", "path", "alias").union(linked).distinct()
    ruled = materialize(
        addresses.join(match_rules(addresses.select("host", "path").distinct(), rules), ["host", "path"], "left"),
        "judged_urls",
    )
    edges = links.select(alias_key(F.col("source")).alias("a"), alias_key(F.col("target")).alias("b"))
    components = connected_components(edges)
    # Only addresses that a rule fits can lend their aliases a decision.
    lending = ruled.filter("rule is not null and alias is not null").join(
        components, F.col("alias") == F.col("node"), "left"
    )
    decided = lending.groupBy(F.coalesce("component", "alias").alias("component")).agg(
        F.when(F.max(F.col("rule_verdict") == "allow"), "allow").otherwise("block").alias("alias_verdict")
    )
    open_urls = ruled.filter("rule is null and alias is not null").select("alias").distinct()
    inherited = (
        open_urls.join(components, F.col("alias") == F.col("node"), "left")
        .select("alias", F.coalesce("component", "alias").alias("component"))
        .join(decided, "component")
        .select("alias", "alias_verdict")
    )
    verdicts = (
        ruled.join(inherited, "alias", "left")
        .withColumn("verdict", F.coalesce("rule_verdict", "alias_verdict", F.lit("allow")))
        .select("host", "path", F.col("alias").alias("known"), "rule", "verdict")
    )
    same = (
        (parsed["host"] == verdicts["host"])
        & (parsed["path"] == verdicts["path"])
        & parsed["alias"].eqNullSafe(verdicts["known"])
    )
    return parsed.join(verdicts, same).select(
        *(parsed[c] for c in parsed.columns if c != "alias"), verdicts["rule"], verdicts["verdict"]
    )
