"""URL filtering with pattern rules indexed by their rarest literal token, using only built-in Spark expressions.

Rules are matched against a URL's *target*: its host followed by its path. Tokens are runs of ASCII letters and
digits. A complete token in a rule also occurs in every target that the rule matches, so a URL only needs to be
checked against the regular expressions of the rules indexed under one of its own tokens.
"""

import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.columns import Sql, quote, sql_string
from ticketlake.llm.corpus import checkpoint
from ticketlake.operators.joins import lookup_join, salted_join
from ticketlake.operators.skew import find_hot_keys

# Patterns for non-prose pages: advertising and tracking hosts, account and shop pages, feeds, binaries.
DEFAULT_BLOCKED_PATTERNS = (
    "ads.*",
    "adserver.*",
    "tracking.*",
    "*/wp-admin/*",
    "*/wp-login.php",
    "*/cgi-bin/*",
    "*/login^*",
    "*/signup^*",
    "*/cart^*",
    "*/checkout^*",
    "*/feed^",
    "*/sitemap.xml",
    "*/robots.txt",
    "*.exe",
    "*.zip",
    "*.jpg",
    "*.png",
    "*.css",
    "*.js",
)
_TARGET_COLUMNS = ["host", "path"]
_SEPARATOR = "[^A-Za-z0-9]"
# Added to every target's tokens. Rules without a complete token are indexed under it.
_WILDCARD_TOKEN = "''"


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build site rules from rows of ``host``, ``path`` and ``verdict``.

    A site rule matches its host and all subdomains, by path prefix. It takes precedence over all pattern rules.
    Rows with a null host or verdict are dropped, and a null path is treated as empty.
    """
    normalised = sites.selectExpr(
        f"{_lower_ascii('host')} AS host", "coalesce(path, '') AS path", "verdict"
    )
    escaped_target = _escape_chars("host || path", _SEPARATOR)
    return normalised.filter("host IS NOT NULL AND verdict IS NOT NULL").selectExpr(
        "host || path AS rule",
        "true AS is_site",
        "verdict",
        rf"'^([^/]*[.])?' || {escaped_target} || IF(path = '', '(/|\\z)', '') AS regex",
        _extract_complete_tokens("host || IF(path = '', '/', path) || '*'")
        + " AS tokens",
    )


def build_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build pattern rules from rows of ``pattern`` and ``verdict``, dropping rows where either is null.

    A pattern must match the whole target. ``*`` matches any text, and ``^`` matches the end of the target or one
    character other than an ASCII letter or digit.
    """
    regex = _escape_chars("pattern", "[^A-Za-z0-9*^]")
    regex = rf"replace(replace({regex}, '^', '({_SEPARATOR}|\\z)'), '*', '.*')"
    return patterns.filter("pattern IS NOT NULL AND verdict IS NOT NULL").selectExpr(
        "pattern AS rule",
        "false AS is_site",
        "verdict",
        rf"'(?s)^' || {regex} || '\\z' AS regex",
        _extract_complete_tokens("pattern") + " AS tokens",
    )


def build_rules_from_lists(
    spark: SparkSession,
    sites: Iterable[tuple[str, str, str]],
    blocked_patterns: Iterable[str] = DEFAULT_BLOCKED_PATTERNS,
) -> DataFrame:
    """Build rules from small in-memory lists of ``(verdict, host, path)`` site tuples and patterns to block."""

    def create_dataframe(rows: Iterable[tuple[str, ...]], *columns: str) -> DataFrame:
        array_type = (
            f"array<struct<{', '.join(f'{name}: string' for name in columns)}>>"
        )
        row_array = F.array(*[F.struct(*map(F.lit, row)) for row in rows]).cast(
            array_type
        )
        return spark.range(0, 1, numPartitions=1).select(F.inline(row_array))

    patterns = create_dataframe(
        (("block", pattern) for pattern in blocked_patterns), "verdict", "pattern"
    )
    return build_site_rules(create_dataframe(sites, "verdict", "host", "path")).union(
        build_pattern_rules(patterns)
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, key: str = "page_id", default: str = "allow"
) -> DataFrame:
    """Assign each ``url`` the verdict of its highest-priority matching rule, or ``default`` if none matches.

    The host runs from after the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lowercased; the path
    follows, up to ``?``, ``#`` or the end. Site rules take precedence over patterns, and longer rules over shorter
    ones. Ties go to ``block`` over ``allow``, then to the lexicographically greater rule.

    Returns the ``key``, ``host``, ``path``, the matched ``rule`` and its ``is_site`` flag (both null if none matches)
    and ``verdict`` for every input row. Null keys and duplicate rows are preserved, and empty input gives no rows.
    A URL that is null, empty or missing ``://`` has an empty host and path. Long URLs are not truncated. Other
    columns are ignored.
    """
    host, path = (
        f"coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', {group}), '')"
        for group in (1, 2)
    )
    parsed = checkpoint(
        pages.selectExpr(
            f"{quote(key)} AS key", f"{_lower_ascii(host)} AS host", f"{path} AS path"
        )
    )
    token_expr = f"explode(array_union(split(host || path, '{_SEPARATOR}+'), array({_WILDCARD_TOKEN}))) AS token"
    tokens = checkpoint(parsed.select(*_TARGET_COLUMNS).distinct()).selectExpr(
        *_TARGET_COLUMNS, token_expr
    )

    candidates = lookup_join(
        tokens, build_rule_index(rules, tokens), ["token"], _TARGET_COLUMNS, "inner"
    )
    best_rule = F.expr("max(struct(is_site, length(rule), verdict, rule)) AS best")
    matches = (
        candidates.filter("regexp_like(host || path, regex)")
        .groupBy(*_TARGET_COLUMNS)
        .agg(best_rule)
    )
    # Both sides scale with the number of pages, so never broadcast either.
    return salted_join(
        parsed,
        matches.hint("merge"),
        _TARGET_COLUMNS,
        ["key"],
        find_hot_keys(parsed, _TARGET_COLUMNS),
    ).selectExpr(
        f"key AS {quote(key)}",
        "host",
        "path",
        "best.rule",
        "best.is_site",
        f"coalesce(best.verdict, {sql_string(default)}) AS verdict",
    )


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Deduplicate the rules and index each by its ``token`` with the lowest frequency in ``url_tokens``."""
    rule_tokens = checkpoint(
        rules.withColumn("token", F.explode("tokens")).drop("tokens")
    )
    frequencies = url_tokens.groupBy("token").count()
    with_counts = lookup_join(
        rule_tokens,
        checkpoint(frequencies.join(rule_tokens, "token", "left_semi")),
        ["token"],
        ["regex"],
    )
    rarest_token = F.expr(
        "min_by(token, struct(coalesce(count, 0), -length(token), token)) AS token"
    )
    return checkpoint(
        with_counts.groupBy("rule", "is_site", "verdict", "regex").agg(rarest_token)
    )


def _lower_ascii(text: Sql) -> Sql:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _escape_chars(text: Sql, char_class: str) -> Sql:
    return rf"regexp_replace({text}, '{char_class}', '\\\\$0')"


def _extract_complete_tokens(pattern: Sql) -> Sql:
    """Extract the tokens not adjacent to a ``*``, which must appear as whole tokens in any matching target."""
    tokens = (
        f"regexp_extract_all({pattern}, '(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])', 0)"
    )
    return f"IF(size({tokens}) = 0, array({_WILDCARD_TOKEN}), {tokens})"
