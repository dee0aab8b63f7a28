"""URL filtering: rule precedence, canonicalization, and removal of Bloom filter false positives."""

import pytest
from pyspark.sql import functions as F

from retailmart.llm.bloom import BlockedBloomFilter
from retailmart.llm.url_filter import UrlRule, classify_urls
from tests.llm.corpora import keeps_clashing, collect_records, with_conflicting_columns
from tests.support import assert_rows, create_df, get_physical_plan

# All URLs are synthetic.
RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
]


def create_url_df(spark, urls):
    return with_conflicting_columns(
        create_df(spark, "url string", [(url,) for url in urls])
    )


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    long_path = "/" + "x" * 200_000
    cases = [
        (
            "https://A.Example.COM/en/x?y#z",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "http://www.example.com/en/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://listed.com/", "listed.com", "/", "com/", "allow"),
        *[("http://listed.com", "listed.com", "", None, "block")] * 2,
        ("x://É.org?next=http://example.com/en/", "É.org", "", None, "allow"),
        ("http://example.com:8080/en/\n", "example.com:8080", "/en/\n", None, "allow"),
        (f"://a.org{long_path}", "a.org", long_path, None, "allow"),
        *((url, "", "", None, "allow") for url in (None, "", "listed.com")),
    ]
    pages_df = create_url_df(spark, [url for url, *_ in cases])
    classified_df = classify_urls(
        pages_df, create_url_df(spark, ["listed.com", "listed.com", None, ""]), RULES
    )
    assert_rows(classified_df.select("url", "host", "path", "rule", "verdict"), cases)
    assert all(map(keeps_clashing, collect_records(classified_df)))


def test_blocks_only_urls_with_blocklisted_canonical_form(spark):
    equivalent_urls = [
        "https://WWW.shop.test:443//a/?b=2&a=1#top",
        "ftp://me@shop.test./a?utm_source=x&a=1&&b=2&ref",
    ]
    other_urls = [
        "http://shop.test/A?a=1&b=2",
        "http://shop.test/a",
        "http://m.shop.test/a?a=1&b=2",
    ]
    classified_df = classify_urls(
        create_url_df(spark, equivalent_urls + other_urls),
        create_url_df(spark, ["shop.test/a?a=1&b=2"]),
    )
    expected = [
        (url, "block" if url in equivalent_urls else "allow")
        for url in equivalent_urls + other_urls
    ]
    assert_rows(classified_df.select("url", "verdict"), expected)


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(spark):
    pages_df = spark.range(6000).select(
        "id", F.format_string("http://a.test/%d", "id").alias("url")
    )
    classified_df = classify_urls(
        pages_df, pages_df.filter("id % 3 = 0"), bits_per_url=1
    ).select("id", "is_listed")
    assert_rows(classified_df, [(page_id, page_id % 3 == 0) for page_id in range(6000)])
    assert "ShuffledHashJoin" in get_physical_plan(
        classified_df
    ) and "Python" not in get_physical_plan(classified_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.build(spark.range(5000), "id")
    matches_df = bloom.probe(spark.range(105_000), "id", "passes").filter("passes")
    true_positives, false_positives = matches_df.selectExpr(
        "count_if(id < 5000)", "count_if(id >= 5000)"
    ).first()
    assert true_positives == 5000 and false_positives < 300


@pytest.mark.parametrize("pages, listed", [([], ["a.test"]), (["http://a.test"], [])])
def test_handles_empty_input_or_empty_blocklist(spark, pages, listed):
    classified_df = classify_urls(
        create_url_df(spark, pages), create_url_df(spark, listed)
    )
    assert_rows(classified_df.select("verdict"), [("allow",)] * len(pages))
