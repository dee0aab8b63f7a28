"""Strict parsing and canonical serialization of JSON objects, one per line."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StructType,
    TimestampType,
)

from retailmart.functions.text import strip

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

_SENTINEL = uuid4().hex[:12]

# Numeric field values the parser would reformat: those with a fraction or an exponent, and -0.
_FLOAT_PATTERN = (
    r"(?:-?(?:0|[1-9]\d*)(?=[.eE])(?:\.\d+)?(?:[eE][+-]?\d+)?|-0)(?=\s*[,}])"
)
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_FLOAT_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^":]++|:(?!\s*{_FLOAT_PATTERN}))*+:\s*)({_FLOAT_PATTERN})'

# JSON's two-character escapes.
_SHORT_ESCAPES = {
    '"': r"\"",
    "\\": r"\\",
    "\b": r"\b",
    "\f": r"\f",
    "\n": r"\n",
    "\r": r"\r",
    "\t": r"\t",
}

# Characters that need no escaping in a JSON string: printable ASCII except quote and backslash.
_UNESCAPED_CHARS = r" !#-\[\]-~"


def parse_json_object(line: Column | str, fields: Mapping[str, str]) -> Column:
    """Parse the given top-level fields into a struct; null unless the line is exactly one object.

    ``from_json`` stops after the first value and so accepts trailing text. Wrapping the line in an
    envelope forces the parser to consume all of it before reaching the sentinel, a random value
    that the input cannot forge. Numbers read as strings keep their original formatting.
    """
    fields_ddl = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in fields.items()
    )
    quoted = F.regexp_replace(line, _NEXT_FLOAT_PATTERN, '$1"$2"')
    quoted_if_needed = F.when(F.rlike(line, F.lit(rf":\s*{_FLOAT_PATTERN}")), quoted)
    suffix = F.lit(f',{{"seal":"{_SENTINEL}"}}]}}')
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL}":['),
            strip(F.coalesce(quoted_if_needed, line)),
            suffix,
        ),
        f"`{_SENTINEL}` array<struct<{fields_ddl}, seal: string>>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )

    def is_valid(parsed: Column) -> Column:
        values = parsed[_SENTINEL]
        return parsed["unreadable"].isNull() & (F.get(values, 1)["seal"] == _SENTINEL)

    valid = F.filter(F.array(envelope), is_valid)
    return F.get(
        F.transform(valid, lambda parsed: parsed[_SENTINEL][0].dropFields("seal")), 0
    )


def extract_json_integer(line: Column | str, field: str) -> Column:
    """Return the field if it is a JSON integer that fits in 64 bits; otherwise null."""
    return F.from_json(strip(line), f"`{field}` bigint", _STRICT_JSON_OPTIONS)[field]


def to_canonical_json(value: Column, data_type: DataType) -> Column:
    """Serialize a value as deterministic ASCII JSON with sorted keys and explicit nulls."""
    if isinstance(data_type, StructType):
        members = [
            _format_member(
                F.lit(name), to_canonical_json(value[name], data_type[name].dataType)
            )
            for name in sorted(data_type.names)
        ]
        text = _join_with_brackets("{", members, "}")
    elif isinstance(data_type, MapType):
        members = F.transform(
            F.sort_array(F.map_keys(value)),
            lambda key: _format_member(
                key.cast("string"), to_canonical_json(value[key], data_type.valueType)
            ),
        )
        text = _join_with_brackets("{", [members], "}")
    elif isinstance(data_type, ArrayType):
        items = F.transform(
            value, lambda item: to_canonical_json(item, data_type.elementType)
        )
        text = _join_with_brackets("[", [items], "]")
    elif isinstance(data_type, NumericType | BooleanType):
        text = value.cast("string")
    elif isinstance(data_type, TimestampType):
        options = {
            "timeZone": "UTC",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
        }
        text = F.btrim(F.to_json(F.array(value), options), F.lit("[]"))
    else:
        text = _quote_string(value.cast("string"))
    return F.when(value.isNull(), "null").otherwise(text)


def _format_member(key: Column, value_json: Column) -> Column:
    return F.concat(_quote_string(key), F.lit(": "), value_json)


def _join_with_brackets(opening: str, parts: list[Column], closing: str) -> Column:
    return F.concat(F.lit(opening), F.concat_ws(", ", *parts), F.lit(closing))


def _quote_string(text: Column) -> Column:
    """Quote text as a JSON string, with a fast path for text that needs no escaping."""
    escape_map = F.map_from_arrays(
        F.lit(list(_SHORT_ESCAPES)), F.lit(list(_SHORT_ESCAPES.values()))
    )

    def escape(token: Column) -> Column:
        unicode_escape = F.regexp_replace(
            F.lower(F.hex(F.encode(token, "UTF-16BE"))), "....", r"\\u$0"
        )
        return F.when(token.rlike(f"[{_UNESCAPED_CHARS}]"), token).otherwise(
            F.coalesce(escape_map[token], unicode_escape)
        )

    tokens = F.regexp_extract_all(
        text, F.lit(f"[{_UNESCAPED_CHARS}]+|[^{_UNESCAPED_CHARS}]"), 0
    )
    escaped = F.array_join(F.transform(tokens, escape), "")
    # An anchored full match is many times faster than searching for a character to escape.
    is_plain = text.rlike(rf"\A[{_UNESCAPED_CHARS}]*+\z")
    return F.concat(F.lit('"'), F.when(is_plain, text).otherwise(escaped), F.lit('"'))
