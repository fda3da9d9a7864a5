import itertools
import re

from tests.llm.corpora import CONFLICTING_COLUMNS, lower
from tests.support import create_df, sort_records, get_executed_plan, rows
from ticketlake.llm.queries import SITE_RULES
from ticketlake.llm.url_filter import (
    DEFAULT_BLOCKED_PATTERNS,
    classify_urls,
    build_rules_from_lists,
    build_pattern_rules,
    build_rule_index,
    build_site_rules,
)

# All URLs are synthetic test data.
HOSTS = [
    "org",
    "example.org",
    "WWW.Example.ORG",
    "badexample.org",
    "example.org.net",
    "a.com",
    "a.com:80",
]
HOSTS += ["ads.x.net", "É.net", ""]
PATHS = [
    "",
    "/",
    "/es",
    "/es/",
    "/ES/",
    "/en/1",
    "/en/123",
    "/en/2",
    "/de/x",
    "/fr/",
    "/x/com/de/",
    "/login",
]
PATHS += [
    "/logins",
    "/login/a",
    "/a.exe",
    "/axexe",
    "/a+b(c)\\E$",
    "/line\nbreak/feed/",
    "/long" * 5000 + "/cart",
]
URLS = [f"https://{host}{path}" for host, path in itertools.product(HOSTS, PATHS)]
URLS += [
    None,
    "",
    "example.org/es/",
    "://",
    "http://a.net?u=://example.org/es/",
    "http://a.com#/de/",
    "x://com/de/?q",
]


def brute_force_url_filter(url: str | None, site_rules, patterns) -> tuple:
    parsed = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(parsed[1]), parsed[2]) if parsed else ("", "")
    matching_rules = [
        (True, len(site + prefix), verdict, site + prefix)
        for verdict, site, prefix in site_rules
        if f".{host}".endswith(f".{site}") and path.startswith(prefix)
    ]
    for pattern in patterns:
        regex = "".join(
            {"*": ".*", "^": r"([^A-Za-z0-9]|\Z)"}.get(char, re.escape(char))
            for char in pattern
        )
        if re.fullmatch(regex, host + path, re.DOTALL):
            matching_rules.append((False, len(pattern), "block", pattern))
    is_site_rule, _, verdict, rule = max(
        matching_rules, default=(None, 0, "allow", None)
    )
    return host, path, rule, is_site_rule, verdict


def test_indexed_lookup_matches_brute_force(spark, large_spark):
    site_rules = [
        *SITE_RULES,
        *SITE_RULES,
        ("allow", "com", "/de/"),
        ("allow", "x.net", ""),
        ("block", "net", "/a+b(c)\\E"),
    ]
    patterns = [*DEFAULT_BLOCKED_PATTERNS, "*xex*", "*(c)*"]
    pages = [*enumerate(URLS), (3, URLS[3]), (None, URLS[22])]
    expected = sort_records(
        (page_id, *brute_force_url_filter(url, site_rules, patterns))
        for page_id, url in pages
    )
    for session in (spark, large_spark):
        extra_columns = [
            f"1 AS `{name}`"
            for name in (
                *CONFLICTING_COLUMNS,
                "host",
                "path",
                "token",
                "rule",
                "verdict",
            )
        ]
        pages_df = create_df(session, "page_id long, url string", pages).selectExpr(
            "*", *extra_columns
        )
        classified_df = classify_urls(
            pages_df, build_rules_from_lists(session, site_rules, patterns)
        )
        assert rows(classified_df) == expected and "Python" not in get_executed_plan(
            classified_df
        )


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    tokens_df = create_df(
        spark,
        "token string",
        [(token,) for token in "example example org org org en es es es".split()],
    )
    site_rules = [
        ("Example.org", "/en/1", "block"),
        ("example.org", "/es/", "block"),
        (None, "/", "block"),
        ("a", "", None),
    ]
    rules_df = build_site_rules(
        create_df(spark, "host string, path string, verdict string", site_rules)
    )
    patterns_df = create_df(
        spark, "pattern string, verdict string", [("*ad*", "block"), (None, "block")]
    )
    rules_df = rules_df.union(build_pattern_rules(patterns_df))
    expected = [
        ("*ad*", ""),
        ("example.org/en/1", "en"),
        ("example.org/es/", "example"),
    ]
    assert rows(build_rule_index(rules_df, tokens_df), "rule", "token") == expected


def test_default_verdict_applies_without_rules(spark):
    pages_df = create_df(spark, "page_id long, url string", [(1, "http://a.example/b")])
    classified_df = classify_urls(
        pages_df, build_rules_from_lists(spark, [], []), default="block"
    )
    assert rows(classified_df) == [(1, "a.example", "/b", None, None, "block")]
