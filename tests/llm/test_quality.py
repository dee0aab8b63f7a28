"""Tests for quality metrics against reference SQL and quality filtering on synthetic text."""

import base64
import random

import duckdb
import pytest

from retailmart.llm.quality import (
    QualityRules,
    calibrate,
    drop_low_quality,
    evaluate_quality,
    materialize_quality_metrics,
)
from retailmart.llm.queries import document_quality
from retailmart.llm.sql import DOCUMENT_QUALITY_COUNTS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing,
    generate_text,
    collect_records,
)
from tests.support import (
    create_arrow_table,
    assert_rows,
    assert_matches_duckdb,
    get_physical_plan,
    collect_sorted_rows,
    watching_writes,
)


def make_numbered_words(prefix: str, num_words: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(num_words))


def generate_base64_noise(num_words: int) -> str:
    """Generate synthetic noise from Base64-encoded random bytes."""
    rng = random.Random(num_words)
    return " ".join(
        base64.b64encode(rng.randbytes(30)).decode() for _ in range(num_words)
    )


def generate_log_lines(num_lines: int) -> str:
    """Generate near-identical log lines with no repeated word 8-grams."""
    return "\n".join(
        f"connection refused by upstream gateway, retrying {n}"
        for n in range(num_lines)
    )


def test_quality_counts_match_reference_sql(spark):
    repeated_span = make_numbered_words("r", 15)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\na\n a\na\r\n \n \na",
        "#*$%&|<> !?",
        "la " * 8,
        "la " * 9,
        make_numbered_words("w", 19),
        make_numbered_words("w", 20),
        # Boundary cases: 30 repeated words out of 100, then 30 out of 99.
        f"{repeated_span} {make_numbered_words('w', 70)} {repeated_span}",
        f"{repeated_span} {make_numbered_words('w', 69)} {repeated_span}",
        generate_text(0, 5000, vocabulary=4),
    ]
    rows = list(enumerate(texts))
    connection = duckdb.connect()
    connection.register(
        "documents", create_arrow_table("doc_id long, text string", rows)
    )
    expected = connection.sql(DOCUMENT_QUALITY_COUNTS)
    assert_matches_duckdb(
        evaluate_quality(documents(spark, rows)).select(expected.columns), expected
    )


def test_keeps_prose_across_lengths_and_rejects_low_quality_text_with_reason(spark):
    cases = [
        *(
            (generate_text(num_words, num_words, 10**6), None)
            for num_words in (20, 60, 400, 5000, 300_000)
        ),
        (None, "too short"),
        ("again and again " * 50, "repeated words"),
        (generate_log_lines(40), "repetitive"),
        (generate_base64_noise(100), "incompressible"),
        # The two halves average out to a compression ratio typical of prose.
        (f"{generate_log_lines(200)}\n{generate_base64_noise(200)}", "odd chunks"),
    ]
    result_df = evaluate_quality(documents(spark, enumerate(text for text, _ in cases)))
    expected = [
        (doc_id, reason is None, reason) for doc_id, (_, reason) in enumerate(cases)
    ]
    assert_rows(result_df.select("doc_id", "kept", "reason"), expected)


def generate_varied_texts() -> list[str]:
    return [generate_text(i, 150 + i, 10**6) for i in range(900)]


def get_rejected_ids(
    spark, texts: list[str | None], calibrated: bool = True
) -> set[int]:
    df = documents(spark, enumerate(texts))
    result_df = (
        evaluate_quality(df, calibrate(df)) if calibrated else evaluate_quality(df)
    )
    return {
        row.doc_id for row in result_df.filter("NOT kept").select("doc_id").collect()
    }


def test_calibrated_thresholds_reject_padded_text_that_default_bands_accept(spark):
    padded = [generate_text(-i, 200, 10**6).replace(" ", " *** ") for i in range(1, 21)]
    texts = [*padded, None, "", *generate_varied_texts()]
    assert get_rejected_ids(spark, texts, calibrated=False) == {20, 21}
    assert get_rejected_ids(spark, texts) == set(range(22))


def test_rare_lengths_fall_back_to_thresholds_of_common_lengths(spark):
    # Synthetic prose, fully or partially padded with symbols.
    padded = [
        generate_text(-num_words, num_words, 10**6).replace(" ", " *** ")
        for num_words in (1500, 4000)
    ]
    partly_padded = f"{generate_text(-1, 8000, 10**6)} {padded[1]}"
    clean = [
        generate_text(-num_words, num_words, 10**6) for num_words in (3000, 30_000)
    ]
    texts = [*padded, partly_padded, *clean, *generate_varied_texts()]
    assert get_rejected_ids(spark, texts, calibrated=False) == set()
    assert get_rejected_ids(spark, texts) == {0, 1, 2}


def test_near_duplicates_do_not_skew_calibrated_thresholds(spark):
    noisy_words = f"{generate_text(-1, 300, 10**6)} {generate_base64_noise(8)}".split(
        " "
    )
    near_duplicates = [
        " ".join(random.Random(seed).sample(noisy_words, len(noisy_words)))
        for seed in range(1000)
    ]
    assert (
        get_rejected_ids(
            spark,
            [*near_duplicates, *[near_duplicates[0]] * 1000, *generate_varied_texts()],
        )
        == set()
    )


def test_dominant_script_thresholds_do_not_apply_to_rare_script(spark):
    to_cyrillic = {ord("a") + offset: ord("а") + offset for offset in range(26)}
    cyrillic_texts = [
        generate_text(-i, 300, 10**6).translate(to_cyrillic) for i in range(1, 11)
    ]
    df = documents(spark, enumerate([*cyrillic_texts, *generate_varied_texts()]))
    # Use permissive bands to isolate the effect of the calibrated lower bounds.
    rules = calibrate(df, QualityRules(bands=((64, 0.0, 2.0),)))
    records = collect_records(evaluate_quality(df, rules))
    assert all(row["kept"] for row in records)
    min_threshold = min(
        threshold for threshold in rules.floors.values() if threshold > 0
    )
    assert sum(row["compression_ratio"] < min_threshold for row in records) == len(
        cyrillic_texts
    )


def test_drop_low_quality_preserves_duplicate_rows_and_input_columns(spark):
    df = documents(spark, [(None, generate_text(0, 99, 10**6))] * 2 + [(1, None)])
    records = collect_records(drop_low_quality(df.selectExpr("*", "'own' AS kept")))
    assert [(row["doc_id"], row["kept"], keeps_clashing(row)) for row in records] == [
        (None, "own", True)
    ] * 2


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert_rows(evaluate_quality(empty_df), [])
    assert_rows(evaluate_quality(empty_df, calibrate(empty_df)), [])
    metrics_df = materialize_quality_metrics(empty_df)
    assert_rows(evaluate_quality(metrics_df, calibrate(metrics_df)), [])


def test_materialized_metrics_give_same_thresholds_and_results_as_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_log_lines(200),
        generate_base64_noise(100),
        *generate_varied_texts(),
    ]
    duplicates = [
        (None, generate_text(0, 999, 10**6)),
        (0, generate_text(1, 99, 10**6)),
    ] * 2
    df = documents(spark, [*enumerate(texts), *duplicates])
    metrics_df = materialize_quality_metrics(df)
    rules = calibrate(df)
    assert calibrate(metrics_df) == rules

    result_df = evaluate_quality(metrics_df, rules)
    expected_df = evaluate_quality(df, rules).drop("text")
    assert result_df.dtypes == expected_df.dtypes and collect_sorted_rows(
        result_df
    ) == collect_sorted_rows(expected_df)
    with pytest.raises(ValueError, match="2048 bytes, not 512"):
        evaluate_quality(metrics_df, QualityRules(chunk_bytes=512))


def test_calibration_and_evaluation_share_a_single_text_scan(spark, sample_folder):
    write_plans = []
    with watching_writes(write_plans.append):
        result_plan = get_physical_plan(document_quality(spark, sample_folder))
    assert "ArrowEvalPython" not in result_plan and "text:" not in result_plan
    assert ["ArrowEvalPython" in plan for plan in write_plans] == [True]
