"""Tests for the corpus queries and end-to-end pipeline on the sample tables."""

import html
import re
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from retailmart.llm import queries, sql
from retailmart.workspace import materialize
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    collect_records,
)
from tests.support import assert_rows, assert_matches_duckdb, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.document_quality, sql.DOCUMENT_QUALITY_COUNTS),
        (queries.near_duplicate_documents, sql.NEAR_DUPLICATE_DOCUMENTS),
    ],
    ids=["quality", "near duplicates"],
)
def test_query_matches_reference_sql(spark, sample_folder, query, statement):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_folder}/documents.parquet'"
    )
    expected = connection.sql(statement)
    assert_matches_duckdb(
        query(spark, sample_folder).select(expected.columns), expected
    )


def test_page_main_text_extracts_only_article_content(spark, sample_folder):
    def extract_article_text(page_html: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return "\n\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )

    pages = collect_records(queries.read_table(spark, sample_folder, "pages"))
    result_df = queries.page_main_text(spark, sample_folder).select("page_id", "text")
    assert_rows(
        result_df,
        [(page["page_id"], extract_article_text(page["html"])) for page in pages],
    )


def test_each_pipeline_stage_applies_its_transformation(spark, sample_folder):
    text = generate_text("kept", 400, 10**6)
    # Different line breaks let this near-duplicate survive line-level deduplication.
    rewrapped = re.sub(r"((?:\S+ ){19}\S+) ", "\\1\n", replace_random_words(text, 0, 2))
    extra_texts = [
        text,
        text,
        rewrapped,
        "junk " * 99,
        *EDGE_CASE_TEXTS,
        generate_text("long", 50_000, 10**6),
    ]
    rows = [
        (doc_id, doc_text, None, None, None)
        for doc_id, doc_text in enumerate(extra_texts, 10**6)
    ]
    edge_case_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [*rows, rows[0], (None, generate_text(0, 99, 10**6), "en", "src0", 1)],
    )
    docs_df = corpora.with_conflicting_columns(
        queries.read_table(spark, sample_folder, "documents").union(edge_case_df)
    )

    results = {}
    for stage_name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, sample_folder))
        results[stage_name] = collect_records(docs_df)
        assert docs_df.dtypes == input_dtypes or stage_name == "sequence_packing"

    def get_retained_indices(stage_name: str) -> list[int]:
        indices = ((row["doc_id"] or 0) - 10**6 for row in results[stage_name])
        return sorted(index for index in indices if 0 <= index < 4)

    assert get_retained_indices("quality_rules") == [0, 0, 1, 2]
    assert get_retained_indices("line_dedup") == [0, 0, 2]
    assert get_retained_indices("near_dedup") == [0]
    assert all(row["n_chars"] == len(row["text"]) for row in results["line_dedup"])
    assert all(map(corpora.keeps_clashing, results["source_mixing"]))
    copy_counts = Counter(row["doc_id"] for row in results["source_mixing"])
    assert max(copy_counts.values()) > 1 and set(copy_counts) < {
        row["doc_id"] for row in results["near_dedup"]
    }
    assert copy_counts == Counter(
        r["doc_id"] for r in results["sequence_packing"] if r["piece"] == 0
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])
