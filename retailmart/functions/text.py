"""Stripping, tokenization, titles and snippets. Positions and lengths are in code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A search term is a run of two or more letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Snippet length, and the number of characters to include before the match.
SNIPPET_LENGTH = 160
SNIPPET_LEADING_CHARS = 40


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; SQL's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def percent_decode(url_part: Column | str) -> Column:
    """Decode a percent-encoded file name or path, preserving plus signs."""
    return F.url_decode(F.replace(url_part, F.lit("+"), F.lit("%2B")))


def extract_terms(text: Column | str) -> Column:
    """Tokenize text into lowercase terms, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def title(name: Column | str) -> Column:
    """Title-case a file stem: replace underscores with spaces and capitalize each letter run."""

    def capitalize(token: Column) -> Column:
        capitalized = F.concat(
            F.upper(F.left(token, F.lit(1))), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(r"\p{L}"), capitalized).otherwise(token)

    tokens = F.regexp_extract_all(
        F.translate(name, "_", " "), F.lit(r"\p{L}+|\P{L}+"), 0
    )
    return F.array_join(F.transform(tokens, capitalize), "")


def extract_snippet(text: Column | str, phrase: Column | str) -> Column:
    """Extract a snippet around the first case-insensitive phrase match, or the text's start."""
    match_pos = F.instr(F.lower(text), F.lower(phrase))
    return strip(
        F.substr(
            text,
            F.greatest(match_pos - SNIPPET_LEADING_CHARS, F.lit(1)),
            F.lit(SNIPPET_LENGTH),
        )
    )
