"""Tests for whitespace stripping, term extraction, title casing and snippet extraction."""

from retailmart.functions import text
from tests.support import assert_rows, create_df


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    df = create_df(
        spark, "value string", [("\u00a0\t a\r\n b\u3000\n",), ("\u200ba",), (" \n",)]
    )
    assert_rows(df.select(text.strip("value")), [("a\r\n b",), ("\u200ba",), ("",)])


def test_extract_terms_returns_lowercase_tokens_of_two_or_more_word_characters(spark):
    df = create_df(
        spark, "value string", [("A disk_2 is FULL: 3.14, Naïve-Сервер 磁盘 disk_2",)]
    )
    expected = ["disk_2", "is", "full", "14", "naïve", "сервер", "磁盘", "disk_2"]
    assert_rows(df.select(text.extract_terms("value")), [(expected,)])


def test_title_matches_python_str_title(spark):
    names = ["on-call_team's 2nd", "DISK_full", "élan.v2", "сбой_сети", "__", ""]
    df = create_df(spark, "name string", zip(names))
    expected = [(name, name.replace("_", " ").title()) for name in names]
    assert_rows(df.select("name", text.title("name")), expected)


def test_snippet_starts_shortly_before_first_full_phrase_match(spark):
    body = (
        "\U0001f600 Early. "
        + "Filler words. " * 20
        + "The Disk Is Full. "
        + "More words. " * 20
    )
    start_offsets = {
        "disk is full": body.index("Disk") - 40,
        " DISK": body.index(" Disk") - 40,
        "early": 0,
        "disk full": 0,
    }
    df = create_df(
        spark,
        "body string, phrase string",
        [(body, phrase) for phrase in start_offsets],
    )
    expected = [
        (phrase, body[start:][:160].strip()) for phrase, start in start_offsets.items()
    ]
    assert_rows(df.select("phrase", text.extract_snippet("body", "phrase")), expected)
