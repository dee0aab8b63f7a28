"""DuckDB equivalents of the column functions, for the SQL queries that validate the jobs."""

# Regex character class for Unicode whitespace.
WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def parse_event_time(text: str) -> str:
    """Return SQL that parses a log timestamp to UTC, or gives null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d([0-5]\d)?)"
    offset_hours = f"coalesce(try_cast(substr({text}, 21, 2) AS int), 0)"
    offset_minutes = (
        f"(60 * {offset_hours} + coalesce(try_cast(substr({text}, 23, 2) AS int), 0))"
    )
    return f"""CASE
        WHEN regexp_full_match({text}, '{pattern}') AND {text} >= '0001' AND {offset_minutes} <= 18 * 60
        THEN try_cast(left({text}, 19) AS timestamp)
            - to_minutes(if(substr({text}, 20, 1) = '-', -1, 1) * {offset_minutes})
    END"""


def parse_strict_date(text: str) -> str:
    """Return SQL that strictly parses a ``yyyy-MM-dd`` date, or gives null if it is invalid."""
    matches_format = (
        rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'"
    )
    return f"CASE WHEN {matches_format} THEN try_cast({text} AS date) END"


def parse_date_prefix(text: str) -> str:
    """Return SQL that parses the leading date in the text, or gives null if there is none."""
    return parse_strict_date(f"left({text}, 10)")


def to_utc(timestamp: str) -> str:
    """Return SQL that converts to a naive UTC timestamp, ignoring the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for ``end - start``, rounded down to whole seconds."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1e6)::bigint"


def strip(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def parse_json_object(line: str) -> str:
    """Return SQL that parses the line as JSON, or gives null if it is not an object."""
    return (
        f"CASE WHEN {strip(line)} LIKE '{{%' THEN try_cast({strip(line)} AS json) END"
    )
