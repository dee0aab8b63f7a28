"""Canonicalization of synthetic URLs."""

import posixpath
from itertools import product

from pyspark.sql import functions as F

from retailmart.llm import urls
from tests.support import assert_rows, create_df


def assert_canonical(spark, expected: dict[str, str]) -> None:
    df = create_df(spark, "url string", [(url,) for url in expected])
    assert_rows(
        df.select("url", urls.canonicalize_url(F.col("url"))), list(expected.items())
    )


def test_percent_decodes_only_unreserved_characters(spark):
    assert_canonical(
        spark,
        {
            "http://a.test/%7euser/%41%2d1": "a.test/~user/A-1",
            "http://a.test/a%2fb%c3%a9%0a%00": "a.test/a%2Fb%C3%A9%0A%00",
            "http://a.test/100%/%%4/%zz/%2541": "a.test/100%/%%4/%zz/%2541",
            "http://a.test/x/%2E%2e/y": "a.test/y",
            "http://a.test/?%7A=1%262&%75tm_source=x&b=%31": "a.test?b=1&z=1%262",
        },
    )


def test_dot_segment_resolution_matches_posix_normpath(spark):
    paths = [
        "/".join(segments)
        for segments in product(["a", "...", "", ".", ".."], repeat=4)
    ]
    paths.append("a/" * 5000 + "../" * 4999)
    resolved = {path: posixpath.normpath(f"/./{path}").rstrip("/") for path in paths}
    expected = {
        f"http://a.test/{raw}": f"a.test{normalized}"
        for raw, normalized in resolved.items()
    }
    assert_canonical(spark, expected)
