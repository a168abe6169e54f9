"""Tests for URL parsing, site rules and vocabulary matching. All URLs are synthetic."""

from gaugecast.llm.queries import SITE_RULES
from gaugecast.llm.url_filter import UrlVocabulary, classify_urls
from gaugecast.scratch import create_small_df
from tests.llm.corpora import collect_by_key, with_conflicting_columns


def make_url_df(spark, urls):
    return with_conflicting_columns(
        create_small_df(spark, [(url,) for url in urls], "url string")
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.ORG/es/A?x=/#y": (
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/porn": (
            "notexample.org",
            "/es/porn",
            "org/",
            "allow",
        ),
        "http://a.org": ("a.org", "", None, "allow"),
        "http://É.com/de/x\ny": ("É.com", "/de/x\ny", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://telecom/de/": ("telecom", "/de/", None, "allow"),
        "x://a.net?next=http://b.com/de/": ("a.net", "", None, "allow"),
        "a.com/de/porn": ("", "", None, "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert (
        collect_by_key(
            classify_urls(make_url_df(spark, expected), SITE_RULES),
            "url",
            "host",
            "path",
            "rule",
            "verdict",
        )
        == expected
    )


def test_blocks_urls_with_one_strict_or_multiple_soft_terms(spark):
    expected = {
        "http://a.net/P%4Frn4u": (["porn"], [], "block"),
        "http://sussex.net/alphabet/pornic": ([], [], "allow"),
        "http://cheappills.net/": ([], ["cheap", "pills"], "block"),
        "http://cheappillsbury.net/": ([], [], "allow"),
        "http://casino.net/casino/casino": ([], ["casino"], "allow"),
        "http://a.net/buy-one-get-one-free": ([], ["buy", "free"], "allow"),
        "http://a.net/"
        + "x/" * 200_000
        + "poker?bonus": ([], ["bonus", "poker"], "block"),
    }
    assert (
        collect_by_key(
            classify_urls(make_url_df(spark, expected)),
            "url",
            "strict_terms",
            "soft_terms",
            "verdict",
        )
        == expected
    )


def test_handles_duplicate_rows_empty_vocabulary_and_empty_table(spark):
    classified_df = classify_urls(
        make_url_df(spark, ["http://porn.net"] * 2), vocabulary=UrlVocabulary((), {})
    )
    assert [(row.verdict, row.score) for row in classified_df.collect()] == [
        ("allow", "mine")
    ] * 2
    assert classify_urls(make_url_df(spark, [])).collect() == []
