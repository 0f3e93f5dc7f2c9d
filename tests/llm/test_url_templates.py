"""Tests for URL classification. All sites are fictional."""

import re

import pytest
from pyspark.sql import functions as F

from recordlift.llm import jobs
from recordlift.llm.url_templates import UrlRule, TemplateTreeConfig, classify_urls
from tests.helpers import get_query_plan, rows
from tests.llm.samples import lower_ascii, with_conflicting_columns

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/no-scheme",
    "://",
    "http://example.net",
    "http://EXAMPLE.Net/en/Page?next=/de/#top",
    "http://example.net/EN/",
    "http://notexample.net/en/",
    "http://net/",
    "http://internet/",
    "http://example.com:8080/de/",
    "http://a.b.example.com/de/x://y",
    "http://example.org?x=/fr/",
    "http://İÄ.org/fr/\nsecond line#",
    "x?y://org/fr/",
    "http://example.org" + "/deep" * 5000,
]


def match_rules_brute_force(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = lower_ascii(host)
    matches = [
        rule
        for rule in jobs.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(matches, key=lambda rule: len(rule.host + rule.path), default=None)
    return host, path, rule and rule.host + rule.path, rule and rule.verdict


def collect_url_verdicts(spark, labelled, rules=(), tree=TemplateTreeConfig()):
    pages_df = spark.createDataFrame(labelled, "url string, bad boolean").withColumn(
        "page_id", F.col("url")
    )
    return {
        row.page_id: row
        for row in classify_urls(pages_df, F.col("bad"), rules, tree).collect()
    }


def make_slug(number):
    return "".join(chr(ord("g") + int(digit)) for digit in str(number))


def test_applies_rules_and_blocks_spam_sites(spark, data_root):
    urls = dict(
        jobs.read_table(spark, f"{data_root}/sf0.1", "pages")
        .select("page_id", "url")
        .collect()
    )
    verdicts_df = jobs.url_verdicts(spark, f"{data_root}/sf0.1")
    actual = verdicts_df.collect()
    assert len(actual) == len(urls)
    assert all(
        (*row[1:4], row.rule and row.verdict)
        == match_rules_brute_force(urls[row.page_id])
        for row in actual
    )
    learned = {
        (bool(re.search("casino|bets|pills|ads", row.host)), row.verdict)
        for row in actual
        if row.rule is None
    }
    assert learned == {(True, "block"), (False, "allow")}
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_query_plan(verdicts_df)
    )


def test_handles_edge_case_urls_duplicate_rows_and_conflicting_columns(spark):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(
            [*enumerate(EDGE_CASE_URLS)] * 2, "page_id bigint, url string"
        )
    )
    actual_df = classify_urls(pages_df, F.lit(None), jobs.URL_RULES).drop(
        "template", "purity"
    )
    expected = [
        (
            i,
            *match_rules_brute_force(url)[:3],
            match_rules_brute_force(url)[3] or "allow",
        )
        for i, url in enumerate(EDGE_CASE_URLS)
    ]
    assert rows(actual_df) == sorted(expected * 2, key=repr)


def test_variable_segments_become_wildcards_and_labels_propagate_to_unseen_urls(spark):
    labelled = [(f"http://a.example/tag/{make_slug(i)}", i != 0) for i in range(30)]
    labelled += [(f"http://a.example/news/{i}.html", i == 0) for i in range(30)]
    labelled += [(f"http://b.example/tag/{i + 2**70:x}", False) for i in range(30)]
    verdicts = collect_url_verdicts(
        spark, [*labelled, ("http://a.example/tag/unseen", None)]
    )
    assert verdicts["http://a.example/tag/unseen"][4:] == (
        "block",
        "/tag/*",
        pytest.approx((29 + 2 * 2 / 32) / 32),
    )
    purity = pytest.approx((1 + 2 * 30 / 32) / 32)
    assert verdicts["http://a.example/news/0.html"][4:] == (
        "allow",
        "/news/{n}.html",
        purity,
    )
    assert verdicts[f"http://b.example/tag/{2**70:x}"][4:6] == ("allow", "/tag/{id}")


def test_similar_branches_merge_and_pool_label_counts(spark):
    """No single language has enough labels to distinguish its sections, but the merged branches do."""
    sections = [
        (language, section)
        for language in ("de", "en", "es", "fr")
        for section in ("blog", "offers")
    ]
    labelled = [
        (f"http://a.example/{language}/{section}/{i}", section == "offers")
        for language, section in sections
        for i in range(3)
    ]
    labelled += [(f"http://a.example/docs/offers/{i}", False) for i in range(40)]
    labelled += [(f"http://a.example/unlabelled/offers/{i}", None) for i in range(10)]
    assert {
        (row.template, row.verdict)
        for row in collect_url_verdicts(spark, labelled).values()
    } == {
        ("/{de+3}/blog/{n}", "allow"),
        ("/{de+3}/offers/{n}", "block"),
        ("/docs/offers/{n}", "allow"),
        ("/unlabelled/offers/{n}", "allow"),
    }


def test_sparse_labels_do_not_block_and_rules_override_templates(spark):
    labelled = [(f"http://few.example/{i}", True) for i in range(2)]
    labelled += [(f"http://many.example/{i}", True) for i in range(9)]
    verdicts = collect_url_verdicts(
        spark, labelled, [UrlRule("allow", "many.example", "/7")]
    )
    assert {url for url, row in verdicts.items() if row.verdict == "allow"} == {
        *("http://few.example/0", "http://few.example/1", "http://many.example/7")
    }


def test_segments_beyond_max_depth_are_classified_together(spark):
    labelled = [
        (f"http://a.example/x/y/{kind}/{i}", kind == "bad")
        for kind in ("bad", "good")
        for i in range(9)
    ]
    verdicts = collect_url_verdicts(spark, labelled, tree=TemplateTreeConfig(depth=2))
    assert {row[4:6] for row in verdicts.values()} == {
        ("block", "/x/y/bad/{n}"),
        ("allow", "/x/y/good/{n}"),
    }


def test_empty_table(spark):
    assert collect_url_verdicts(spark, []) == {}
