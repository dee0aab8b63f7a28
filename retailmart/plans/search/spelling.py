"""Spelling suggestions for out-of-vocabulary query terms.

Two terms at edit distance 1 share a single-wildcard pattern: ``dsk`` and ``disk`` both produce
``d*sk``. The pattern is the join key, and only the best term per pattern is kept, which avoids
pairwise comparisons.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.operators.joins import lookup
from retailmart.plans.search.index import count_terms
from retailmart.plans.search.retrieval import get_valid_requests
from retailmart.workspace import materialize


def suggest_spellings(
    requests: DataFrame, vocabulary: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Return each unknown ``term`` in valid requests, its ``requests`` count and a ``suggestion``.

    The suggestion differs by one insertion, deletion, substitution or adjacent transposition.
    Candidates are ranked by highest document frequency (``documents``), then lexicographically.
    The suggestion is null if there is no candidate.
    """
    query_terms = count_terms(get_valid_requests(requests), "request_id", stop_words)
    unknown_terms = materialize(
        query_terms.groupBy("term")
        .agg(F.count("*").alias("requests"))
        .join(vocabulary, "term", "left_anti")
    )
    query_patterns = _explode_wildcard_patterns(
        _filter_by_similar_length(unknown_terms, vocabulary), with_swaps=True
    )
    vocab_patterns = _explode_wildcard_patterns(
        _filter_by_similar_length(vocabulary, unknown_terms)
    )
    candidates = (
        lookup(vocab_patterns, query_patterns.select("pattern"), "pattern", "left_semi")
        .groupBy("pattern")
        .agg(F.min(F.struct((-F.col("df")).alias("rarity"), "term")).alias("offer"))
    )
    best = F.min("offer")
    suggestions = (
        lookup(query_patterns, candidates, "pattern")
        .groupBy("term")
        .agg(best["term"].alias("suggestion"), (-best["rarity"]).alias("documents"))
    )
    return unknown_terms.join(suggestions, "term", "left")


def _filter_by_similar_length(terms: DataFrame, other_terms: DataFrame) -> DataFrame:
    """Keep terms whose length is within 1 of the length of some term in ``other_terms``.

    Only these can be at edit distance 1. This avoids exploding long pasted strings into patterns.
    """
    length = F.length("term")
    lengths = other_terms.select(
        F.explode(F.sequence(length - 1, length + 1)).alias("length")
    )
    return lookup(
        terms.withColumn("length", length), lengths.distinct(), "length", "left_semi"
    )


def _explode_wildcard_patterns(terms: DataFrame, with_swaps: bool = False) -> DataFrame:
    """Explode each term into every ``pattern`` with one wildcard inserted or substituted."""
    position, wildcard = F.col("place"), F.lit("*")
    prefix = F.left("term", position)

    def suffix(offset: int) -> Column:
        return F.substr("term", position + offset + 1)

    patterns = [
        F.concat(prefix, wildcard, suffix(0)),
        F.concat(prefix, wildcard, suffix(1)),
    ]
    if with_swaps:
        patterns.append(
            F.concat(
                prefix, F.reverse(F.left(suffix(0), F.lit(2))), suffix(2), wildcard
            )
        )
    term_positions = terms.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.length("term")))
    )
    return term_positions.withColumn("pattern", F.explode(F.array(*patterns)))
