"""Tests for strict JSON parsing and canonical serialization. Malformed lines are synthetic."""

import json
from datetime import date, datetime

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retailmart.functions.json_text import extract_json_integer, parse_json_object
from retailmart.sources.exports import to_sorted_json_lines
from tests.support import assert_rows, create_df


def test_parses_only_lines_with_exactly_one_json_object(spark):
    valid_lines = {
        '{"a": "x"}': "x",
        ' \t{"b": {"a": "inner"}, "a": "\\u00e9"}\r': "é",
        '{"a": 12345678901234567890123}': "12345678901234567890123",
        '{"A": "x"}': None,
        '{"a": null}': None,
        "{}": None,
    }
    invalid_lines = [
        '{"a": "x"',
        '{"a": "x"} y',
        "{},{}",
        "{}{}",
        "[{}]",
        "{'a': 1}",
        "null",
        "7",
        "",
    ]
    record = parse_json_object("line", {"a": "string"})
    lines_df = create_df(spark, "line string", zip([*valid_lines, *invalid_lines]))
    assert_rows(
        lines_df.select("line", record.isNotNull(), record["a"]),
        [
            (line, line in valid_lines, valid_lines.get(line))
            for line in [*valid_lines, *invalid_lines]
        ],
    )


def test_extract_json_integer_accepts_only_64_bit_integers(spark):
    expected = {"-3": -3, f"{2**63 - 1}": 2**63 - 1, f"{2**63}": None}
    expected |= dict.fromkeys(["5.0", "1e3", '"5"', "true", "null", "[1]", "9" * 60])
    record = parse_json_object("line", {"text": "string"})
    lines = [(f'{{"n": {text}, "text": {json.dumps(text)}}}',) for text in expected]
    result_df = create_df(spark, "line string", lines).select(
        record["text"], extract_json_integer("line", "n")
    )
    assert_rows(result_df, expected.items())


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.none() | st.text(), min_size=20))
@example(
    ['"\\/\b\f\n\r\t', "\x00\x1f\x7f", "é\u2028\U0001f600", "$0 ~", "ends\n", "", None]
)
def test_string_serialization_matches_json_dumps(spark, values):
    df = create_df(spark, "z string", zip(values)).withColumn("a", F.lit(1))
    expected = [(json.dumps({"z": value, "a": 1}, sort_keys=True),) for value in values]
    assert_rows(to_sorted_json_lines(df), expected)


def test_sorts_nested_keys(spark):
    schema = "m map<string,int>, s struct<y:boolean,x:date>, l array<timestamp>"
    row = (
        [("b", 1), ("a", None)],
        (True, date(2025, 1, 2)),
        [datetime(2025, 1, 2, 3), None],
    )
    expected = {
        "m": {"b": 1, "a": None},
        "s": {"y": True, "x": "2025-01-02"},
        "l": ["2025-01-02T03:00:00.000000Z", None],
    }
    lines_df = to_sorted_json_lines(create_df(spark, schema, [row]))
    assert_rows(lines_df, [(json.dumps(expected, sort_keys=True),)])
