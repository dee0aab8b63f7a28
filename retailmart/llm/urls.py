"""Column expressions for parsing and canonicalizing URLs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = (
    r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid|mc_cid|mc_eid|ref)(=|$)"
)


def host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and ASCII-lowercase it.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, credentials, ``www.``, the host's trailing dot, default ports, repeated and
    trailing slashes, tracking parameters and the fragment. Remaining parameters are sorted. Dot
    segments are resolved and unreserved characters percent-decoded, per RFC 3986, section 6.2.2.
    """
    normalized_host = F.regexp_replace(
        host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", ""
    )
    normalized_path = _normalize_path(_normalize_percent_encoding(path(url)))
    params = F.split(_normalize_percent_encoding(_extract_url_part(url, 3)), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = F.nullif(F.array_join(F.sort_array(filtered_params), "&"), F.lit(""))
    return F.when(
        normalized_host != "",
        F.concat_ws("?", F.concat(normalized_host, normalized_path), query),
    )


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded letters, digits and ``-._~``, and uppercase all other escapes."""

    def normalize_escape(chunk: Column) -> Column:
        hex_digits = F.upper(F.substring(chunk, 2, 2))
        decoded_char = F.char(F.conv(hex_digits, 16, 10).cast("int"))
        unreserved_char = F.when(decoded_char.rlike(r"[A-Za-z0-9._~-]"), decoded_char)
        replacement = F.coalesce(unreserved_char, F.concat(F.lit("%"), hex_digits))
        is_escape = chunk.rlike("^%[0-9A-Fa-f]{2}")
        return F.when(is_escape, F.overlay(chunk, replacement, 1, 3)).otherwise(chunk)

    return F.array_join(F.transform(F.split(text, "(?=%)"), normalize_escape), "")


def _normalize_path(url_path: Column) -> Column:
    """Remove empty and dot segments. Scanning right to left, each ``..`` skips one segment."""

    def prepend_segment(acc: Column, segment: Column) -> Column:
        skip_delta = F.when(segment == "..", 1).when(acc["skip"] > 0, -1).otherwise(0)
        prefix = F.when(skip_delta == 0, F.concat(F.lit("/"), segment))
        resolved_path = F.concat_ws("", prefix, acc["rest"])
        return F.struct(
            (acc["skip"] + skip_delta).alias("skip"), resolved_path.alias("rest")
        )

    segments = F.filter(F.split(url_path, "/"), lambda segment: ~segment.isin("", "."))
    initial_acc = F.struct(F.lit(0).alias("skip"), F.lit("").alias("rest"))
    return F.aggregate(F.reverse(segments), initial_acc, prepend_segment)["rest"]


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)
