import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hooplake.errors import InvalidArgument
from hooplake.llm import url_filter
from hooplake.llm.queries import URL_RULES
from hooplake.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules
from hooplake.llm.wildcards import WildcardAutomaton
from tests.llm.corpus import preserves_conflicting_columns, with_conflicting_columns
from tests.support import assert_rows, make_df, get_physical_plan

GLOB_TO_REGEX = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
PATTERNS = st.lists(
    st.sampled_from(["a", "b", "é", "/", "*", "**", "?", r"\*"]), max_size=7
).map("".join)


def reference_glob_match(pattern: str, text: str) -> bool:
    parts = (
        GLOB_TO_REGEX.get(part) or re.escape(part[-1])
        for part in re.findall(r"\\.|\*\*|.", pattern)
    )
    return bool(re.fullmatch("".join(parts), text, re.DOTALL))


@given(
    st.lists(PATTERNS, max_size=40),
    st.lists(st.text("ab/é😀*\n", max_size=7), max_size=20),
    st.integers(0, 70),
)
@settings(deadline=None, max_examples=300)
def test_automaton_matches_regex_reference(patterns, texts, padding):
    patterns = ["z" * padding, *patterns]
    expected = [
        next(
            (
                i
                for i, pattern in enumerate(patterns)
                if reference_glob_match(pattern, text)
            ),
            -1,
        )
        for text in texts
    ]
    assert (
        WildcardAutomaton(patterns).first_matches(pa.array(texts, pa.string())).tolist()
        == expected
    )


def test_automaton_handles_thousands_of_patterns():
    automaton = WildcardAutomaton(
        [f"*.site{number}.example/**" for number in range(3000)]
    )
    urls = pa.array([f"www.site{number}.example/a/b" for number in range(2700, 3100)])
    assert automaton.first_matches(urls).tolist() == [*range(2700, 3000), *[-1] * 100]


@pytest.mark.parametrize(
    "pattern_bytes", [1 << 20, 50], ids=["one pass", "several passes"]
)
def test_longest_matching_site_rule_takes_precedence(spark, monkeypatch, pattern_bytes):
    monkeypatch.setattr(url_filter, "MAX_PATTERN_BYTES", pattern_bytes)
    # These URLs are fictitious.
    long_path = "/de/" + "x" * 20_000
    expected = [
        (
            "https://A.Example.NET/en/1?x=/de/#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("https://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("x://net/", "net", "/", "net/", BLOCK),
        ("http://example.net?/", "example.net", "", None, ALLOW),
        ("http://example.net:80/", "example.net:80", "/", None, ALLOW),
        ("http://É.com/to/http://a.net/", "É.com", "/to/http://a.net/", None, ALLOW),
        (
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/de/",
            BLOCK,
        ),
        ("http://a\n.org/fr/\n", "a\n.org", "/fr/\n", "org/fr/", ALLOW),
        *((url, "", "", None, ALLOW) for url in ("example.net/", "", None, None)),
    ]
    result = apply_url_rules(
        make_df(spark, [row[:1] for row in expected], "url string"), URL_RULES
    )
    assert_rows(result, expected)
    assert "Exchange" not in get_physical_plan(result)


def test_handles_globs_ties_and_conflicting_columns(spark):
    rules = [
        Rule.glob(ALLOW, "a.org/**"),
        Rule.glob(BLOCK, "**/?.zip"),
        Rule.site(ALLOW, "B*.org"),
    ]
    urls = ["//a.org/x.zip", "//a.org/xy.zip", "//b*.org", "//bb.org/"]
    pages = make_df(
        spark, [(f"http:{url}", 1, 2) for url in urls], "url string, rule int, host int"
    )
    result = apply_url_rules(with_conflicting_columns(pages), rules, default=BLOCK)
    expected = [
        ("**/?.zip", BLOCK),
        ("a.org/**", ALLOW),
        ("b*.org", ALLOW),
        (None, BLOCK),
    ]
    assert [
        (row.rule, row.verdict) for row in result.collect()
    ] == expected and preserves_conflicting_columns(result)


def test_normalization_matches_equivalent_urls(spark):
    # These URLs and the username are fictitious.
    equivalent_urls = [
        "ada:x@a.org:8080/b/",
        "A.org./b/",
        "%41.org/%62/",
        "a.org/x/../../b/.",
        "a.org/b/c/%2E%2e",
        "c.org",
    ]
    unmatched_urls = [
        "a.org@b.org/b/",
        "a.org/b/..",
        "a.org/b%2F",
        "a.org/.b/",
        "a.org//b/",
        "",
    ]
    pages = make_df(
        spark,
        [(f"https://{url}",) for url in equivalent_urls + unmatched_urls],
        "url string",
    )
    result = apply_url_rules(
        pages,
        [Rule.glob(BLOCK, "a.org/b/"), Rule.glob(BLOCK, "c.org/")],
        normalize=True,
    )
    assert [row.verdict for row in result.collect()] == [BLOCK] * len(
        equivalent_urls
    ) + [ALLOW] * len(unmatched_urls)


def test_handles_empty_pages_or_rules_and_rejects_unknown_verdict(spark):
    assert_rows(apply_url_rules(make_df(spark, [], "url string"), URL_RULES), [])
    assert_rows(
        apply_url_rules(make_df(spark, [("a://b",)], "url string"), []),
        [("a://b", "b", "", None, ALLOW)],
    )
    with pytest.raises(InvalidArgument):
        apply_url_rules(make_df(spark, [], "url string"), [Rule.glob("maybe", "*")])
