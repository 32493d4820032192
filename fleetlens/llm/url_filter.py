"""Filter URLs with allow and block rules, also blocking a blocked page's aliases. Uses only built-in Spark functions.

Redirects and canonical links identify two URLs as the same page, so each connected component of the link graph is
a set of aliases. A block rule that matches any URL in a component, crawled or not, blocks the rest. An explicitly
allowed URL stays allowed. Allow rules do not propagate, or any page could evade a block by pointing to a trusted one.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.frames import create_literal_df, union_by_name
from fleetlens.operators.graph import connected_components
from fleetlens.operators.joins import Lookup, join_lookups
from fleetlens.storage.scratch import materialize

# Tracking query parameters, which identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid|msclkid)=[^&]*&?"

# Comments and scripts, inside which browsers ignore tags. An unclosed one matches to the end of the input, which
# also keeps matching linear-time.
_INERT_MARKUP_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z))"
_CANONICAL_LINK_PATTERN = r"""(?i)<link(?=\s)(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*\shref\s*=\s*["']?\s*([^\s"'<>]+)"""
_META_REFRESH_PATTERN = r"""(?i)<meta(?=\s)(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*[;,]\s*url\s*=\s*["']?([^\s"'<>]+)"""


def build_rule_table(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """A table of ``host``, ``path`` and ``action`` from a few rules written like ``example.com/en/``."""
    rules_by_action = {"allow": allow, "block": block}
    parsed_rules = [
        (rule.partition("/"), action)
        for action, rules in rules_by_action.items()
        for rule in rules
    ]
    rows = [
        (host, slash + path, action) for (host, slash, path), action in parsed_rules
    ]
    return create_literal_df(spark, rows, "host string, path string, action string")


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if there is none."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if there is none."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, redirects_df: DataFrame | None = None
) -> DataFrame:
    """Assign an allow or block verdict to each row of ``pages_df`` (``page_id``, ``url``, ``html``).

    ``rules_df`` (``host``, ``path``, ``action``) may be of any size. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest rule wins, with ties broken by the longer host, then ``allow``.
    ``redirects_df`` (``url``, ``location``) adds a crawler's HTTP redirects to the links extracted from the pages.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the page's direct match, or null), ``verdict`` and
    ``alias_rule``, the lexicographically first block rule matching any URL in its component. A page with neither rule
    is allowed. A URL that is null or has no ``://`` has an empty host and path, no rule and no aliases. Null HTML has
    no links, and long HTML is not truncated. Duplicate rows are preserved, extra columns are ignored, and empty input
    returns no rows.
    """
    parsed_df = materialize(
        pages_df.select(
            "page_id",
            "url",
            F.regexp_replace("html", _INERT_MARKUP_PATTERN, "").alias("html"),
        ).select(
            "page_id",
            "url",
            *_parse_url("url"),
            _extract_redirect_targets("html").alias("locations"),
        )
    )
    # A bare host is an alias of its root page, whether it is the source or the target of a link.
    link_dfs = [
        parsed_df.select("url", F.explode("locations").alias("location")),
        parsed_df.filter("path = ''").select("url", F.col("url").alias("location")),
    ]
    if redirects_df is not None:
        link_dfs.append(redirects_df.select("url", "location"))
    links_df = materialize(
        union_by_name(link_dfs)
        .select(
            _parse_url("url")[-1].alias("origin"),
            _resolve_url("url", "location").alias("target"),
        )
        .withColumn(
            "target", F.regexp_replace("target", r"\A([^/]*://[^/?#]*+)(?!/)", "$1/")
        )
        .select("origin", *_parse_url("target"))
        .filter("origin != page")
    )

    # Every crawled page and link endpoint is a graph node. Its host and path can be parsed from its key.
    page_keys_df = (
        union_by_name(
            [
                parsed_df.select("page"),
                links_df.selectExpr("explode(array(origin, page)) AS page"),
            ]
        )
        .dropna()
        .distinct()
    )
    nodes_df = materialize(
        page_keys_df.select(
            F.monotonically_increasing_id().alias("node"),
            "page",
            *_parse_url("page")[:2],
        )
    )
    matches_df = materialize(_match_best_rules(nodes_df, rules_df))
    src_lookup = Lookup(nodes_df.selectExpr("page AS origin", "node AS src"), "origin")
    dst_lookup = Lookup(nodes_df.selectExpr("page", "node AS dst"), "page")
    components_df = materialize(
        connected_components(
            join_lookups(
                links_df.select("origin", "page"), src_lookup, dst_lookup, how="inner"
            )
        )
    )
    blocked_nodes_df = components_df.join(matches_df.filter("action = 'block'"), "node")
    blocked_components_df = blocked_nodes_df.groupBy("component").agg(
        F.min("rule").alias("alias_rule")
    )
    alias_rules_df = join_lookups(
        components_df, Lookup(blocked_components_df, "component"), how="inner"
    ).select("node", "alias_rule")

    decisions_df = materialize(
        nodes_df.select("node", "page").join(
            matches_df.join(alias_rules_df, "node", "full"), "node"
        )
    )
    return join_lookups(
        parsed_df.select("page_id", "host", "path", "page"),
        Lookup(decisions_df, "page"),
    ).selectExpr(
        *("page_id", "host", "path", "rule"),
        "coalesce(action, if(alias_rule IS NULL, 'allow', 'block')) AS verdict",
        "coalesce(alias_rule, if(action = 'block', rule, NULL)) AS alias_rule",
    )


def _match_best_rules(nodes_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``action`` for each ``node`` that matches any rule.

    Both steps are equi-joins: look up each domain's rule path lengths, then join on path prefixes of only those lengths.
    """
    rules_df = rules_df.filter("host != '' AND action IN ('allow', 'block')").select(
        _ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "action",
    )
    prefix_lengths_df = rules_df.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    host_suffixes = F.regexp_extract_all("host", F.lit(r"(?s)(?<![^.])(?=(.+))"))
    prefixes_df = (
        join_lookups(
            nodes_df.select("node", "path", F.explode(host_suffixes).alias("domain")),
            Lookup(prefix_lengths_df, "domain"),
            how="inner",
        )
        .selectExpr("node", "domain", "path", "explode(lengths) AS length")
        .selectExpr("node", "domain", "left(path, length) AS prefix")
    )
    precedence = "length(domain || prefix), length(domain), action = 'allow'"
    return (
        join_lookups(prefixes_df, Lookup(rules_df, "domain", "prefix"), how="inner")
        .groupBy("node")
        .agg(
            F.expr(
                f"max(struct({precedence}, domain || prefix AS rule, action)) AS best"
            )
        )
        .select("node", "best.rule", "best.action")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parse_url(url_col: str) -> list[Column]:
    """Parse a URL into ``host``, ``path`` and ``page``.

    ``page`` is the URL normalized by removing its scheme, fragment and tracking parameters, or null if it has no host.
    """
    query = F.regexp_replace(
        F.regexp_extract(url_col, r"://[^?#]*([^#]*)", 1), _TRACKING_PARAM_PATTERN, ""
    )
    page_key = F.concat(
        F.lit("://"),
        F.nullif(url_host(url_col), F.lit("")),
        url_path(url_col),
        F.rtrim(query, F.lit("?&")),
    )
    return [
        url_host(url_col).alias("host"),
        url_path(url_col).alias("path"),
        page_key.alias("page"),
    ]


def _extract_redirect_targets(html_col: str) -> Column:
    """Extract every canonical link and meta refresh target, so that a benign one cannot mask the others."""
    targets = F.array_union(
        *(
            F.regexp_extract_all(html_col, F.lit(pattern))
            for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
        )
    )
    return F.transform(
        targets, lambda target: F.replace(target, F.lit("&amp;"), F.lit("&"))
    )


def _resolve_url(base_col: str, reference_col: str) -> Column:
    """Resolve a URL reference against a base URL. Returns null for schemes without a host, such as ``mailto:``."""
    target = F.col(reference_col)

    def prepend_base(base_pattern: str) -> Column:
        return F.concat(F.regexp_extract(base_col, base_pattern, 0), target)

    base_dir = F.regexp_replace(url_path(base_col), r"[^/]*\z", "")
    segments = F.split(
        F.concat(
            F.substring(base_dir, 2, F.length(base_dir)),
            F.regexp_extract(target, "^[^?#]*", 0),
        ),
        "/",
    )
    normalized_path = F.aggregate(
        segments,
        F.lit(""),
        lambda path, segment: F.when(
            segment == "..", F.regexp_replace(path, r"/[^/]*\z", "")
        )
        .when(segment == ".", path)
        .otherwise(F.concat(path, F.lit("/"), segment)),
    )
    trailing_slash = F.when(F.element_at(segments, -1).isin(".", ".."), "/").otherwise(
        ""
    )
    query = F.regexp_extract(target, "[?#].*", 0)
    return (
        F.when(
            target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"),
            F.when(target.rlike("^[^:]*://"), target),
        )
        .when(target.startswith("//"), F.concat(F.lit(":"), target))
        .when(target.startswith("/"), prepend_base("://[^/?#]*"))
        .when(target.startswith("?"), prepend_base("://[^?#]*"))
        .when(target.startswith("#") | (target == ""), F.col(base_col))
        .otherwise(
            F.concat(
                F.regexp_extract(base_col, "://[^/?#]*", 0),
                normalized_path,
                trailing_slash,
                query,
            )
        )
    )
