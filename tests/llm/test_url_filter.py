import itertools
import re

import pytest
from pyspark.sql.functions import coalesce, substring, when

from bronzegate.llm.queries import SITE_RULES
from bronzegate.llm.url_filter import (
    ALLOW,
    BLOCK,
    DEFAULT_BLOCKLIST,
    PatternRule,
    SiteRule,
    drop_blocked,
    classify_urls,
)
from tests.helpers import assert_same_rows, bag, frame
from tests.llm.corpus import add_conflicting_columns

# All URLs are synthetic.
HOSTS = [
    "net",
    "a.net",
    "cabinet",
    "a.net:80",
    "EXAMPLE.net",
    "x.example.net",
    "myexample.net",
    "example.com",
    "É.org",
    "",
]
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/x",
    "/en/x?y",
    "/de/1#top",
    "/fr/",
    "?q=/en/",
    "#/x",
    "/go?to=http://a.net/",
    "/\n",
]


def pages(spark, urls):
    return frame(spark, list(enumerate(urls)), "page_id bigint, url string")


def test_site_rules_match_brute_force_reference(spark):
    urls = [f"https://{host}{path}" for host, path in itertools.product(HOSTS, PATHS)]
    urls += [None, "", "a.net/", "://a.net/"]
    expected = []
    for page_id, url in enumerate(urls):
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
        matching_rules = [
            r
            for r in SITE_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        classification = {
            "rule": rule and rule.name,
            "verdict": rule.verdict if rule else ALLOW,
            "pattern": None,
        }
        expected.append(
            {"page_id": page_id, "host": host, "path": path, **classification}
        )
    assert_same_rows(classify_urls(pages(spark, urls), SITE_RULES), expected)


def test_pattern_matching_and_precedence(spark):
    expected_by_url = {
        "http://Casino-win.test/": ("^casino^", BLOCK),
        "http://casinos.test/": (None, ALLOW),
        "http://m.ads.test/": ("||ads^", BLOCK),
        "http://uploads.test/x.ads/": (None, ALLOW),
        "http://a.test/adult-education": ("^adult^education^", ALLOW),
        "http://a.test/setup.EXE": (".exe|", BLOCK),
        "http://a.test/setup.exe.html": (None, ALLOW),
        "http://a.test/signin?a=1&redirect=b": ("/signin^*redirect=", BLOCK),
        "http://a.test/megabanner2": ("banner", BLOCK),
        "http://casino.org/fr/": (None, ALLOW),
        "http://a.test/" + "signin/" * 20_000: (None, ALLOW),
    }
    classified_df = classify_urls(
        pages(spark, expected_by_url),
        [*SITE_RULES, *DEFAULT_BLOCKLIST, PatternRule(BLOCK, "banner")],
    )
    assert bag(classified_df, "page_id", "pattern", "verdict") == {
        (n, *v): 1 for n, v in enumerate(expected_by_url.values())
    }


def test_pattern_index_has_no_false_negatives(spark):
    fragments = ["ab", "b", "^", "*", "/", ".c"]
    patterns = [
        f"{anchor}{''.join(body)}"
        for anchor in ("", "||")
        for body in itertools.product(fragments, repeat=2)
    ]
    urls = [
        "http://" + "".join(body)
        for body in itertools.product(["ab", "b", "/", ".c"], repeat=3)
    ]
    rules = sorted(
        (PatternRule(BLOCK, name) for name in patterns if name.strip("|*^")),
        key=lambda r: (len(r.name), r.name),
    )
    pages_df = pages(spark, urls)
    first_match = coalesce(
        *[
            when(substring("url", 8, 99).rlike(r.regex()), r.name)
            for r in reversed(rules)
        ]
    )
    expected = bag(pages_df.withColumn("pattern", first_match), "page_id", "pattern")
    assert bag(classify_urls(pages_df, rules), "page_id", "pattern") == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, "http://a.org/"),
        (1, None),
        (2, "http://a.net/"),
        (3, "http://a.org/"),
        (3, "http://a.org/"),
    ]
    pages_df = add_conflicting_columns(frame(spark, rows, "page_id bigint, url string"))
    assert bag(drop_blocked(pages_df, SITE_RULES), "page_id", "host") == {
        (None, "extra"): 1,
        (1, "extra"): 1,
        (3, "extra"): 2,
    }
    assert drop_blocked(pages_df, [], default=BLOCK).isEmpty()
    assert classify_urls(pages(spark, []), SITE_RULES).isEmpty()


def test_rejects_invalid_rules(spark):
    with pytest.raises(ValueError):
        SiteRule(BLOCK, "a.net/x")
    with pytest.raises(ValueError):
        classify_urls(pages(spark, []), [PatternRule("maybe", "x")])


def test_pattern_ties_are_broken_by_name_descending(spark):
    pages_df = frame(
        spark, [(1, "https://one.example/two")], "page_id bigint, url string"
    )
    rules = [PatternRule(BLOCK, "^two^"), PatternRule(BLOCK, "^one^")]
    assert bag(classify_urls(pages_df, rules), "pattern") == {("^two^",): 1}
