"""Small synthetic corpora and pure Python reference implementations of the operators."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "item",
    "size",
    "cell",
    "bucket",
    "lines",
    "first",
    "count",
    "a.b",
    "x y",
)

# Null, blank and very short texts, plus unusual characters and whitespace.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "One",
    "oNE",
    "ÉTÉ à Noël",
    "été à Noël",
    "no\xa0break\u2003em \x1c \x00 \x00\x00 😀 漢字",
    "a b c d e",
    "A\tB\r\nC  D\fE ",
)


def generate_text(seed: Hashable, num_words: int, vocabulary: int = 5000) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    rng = random.Random(str(seed))
    return " ".join(
        _make_word(int(vocabulary ** rng.random())) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: Hashable, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new synthetic words."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = _make_word(rng.randrange(10**6, 10**7))
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition (``doc_id``, ``text``) DataFrame with conflicting columns added."""
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, using its name as the literal value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def keeps_clashing(row: dict) -> bool:
    """Return whether all conflicting columns are unchanged in a result row."""
    return all(row[name] == name for name in CONFLICTING_COLUMNS)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts, preserving row order."""
    return df.toArrow().to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, width: int) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return frozenset(tuple(words[start : start + width]) for start in starts)


def is_similar(left: frozenset, right: frozenset, threshold: float) -> bool:
    overlap = len(left & right)
    return overlap > 0 and overlap >= Fraction(str(threshold)) * (
        len(left) + len(right) - overlap
    )


def find_connected_components(sets: Sequence[frozenset], threshold: float) -> list[int]:
    """Label each set with the lowest index in its component of the Jaccard similarity graph."""
    labels = list(range(len(sets)))
    for left, right in combinations(range(len(sets)), 2):
        if labels[left] != labels[right] and is_similar(
            sets[left], sets[right], threshold
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = [low if label == high else label for label in labels]
    return labels


def _make_word(word_id: int) -> str:
    syllables = "ka to mi ren sul ba do ve li no".split()
    return "".join(syllables[int(digit)] for digit in str(word_id))
