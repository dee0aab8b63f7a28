"""Reference DuckDB SQL that computes the search queries' expected results from the raw tables."""

from retailmart.functions.sql import to_utc, strip


def _build_term_counts_sql(table: str, key: str, text: str) -> str:
    tokens = rf"unnest(regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}_]{{2,}}'))"
    return f"""
    SELECT {key}, term, count(*) AS term_count FROM (SELECT {key}, {tokens} AS term FROM {table})
    WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY 1, 2
    """


_TITLE = r"""array_to_string(list_transform(
    regexp_extract_all(replace(doc_id, '_', ' '), '\p{L}+|\P{L}+'),
    lambda run: if(regexp_matches(run, '\p{L}'), upper(run[1]) || lower(run[2:]), run)
), '')"""

_CORPUS = f"""corpus AS (
    SELECT path, left(path, length(path) - 3) AS doc_id, {strip("content")} AS body, modified_at
    FROM doc_files WHERE ends_with(path, '.md') AND NOT contains(path, '/')
)"""

_INDEX = f"""{_CORPUS},
counts AS ({_build_term_counts_sql("corpus", "doc_id", "body")}),
vocabulary AS (
    SELECT term, count(*) AS df, sum(term_count)::bigint AS occurrences,
        ln((1 + (SELECT count(*) FROM corpus)) / (1 + count(*))) + 1 AS idf
    FROM counts GROUP BY 1
),
weights AS (
    SELECT doc_id, term, term_count,
        sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY doc_id)) AS norm,
        term_count * idf / norm AS weight
    FROM counts JOIN vocabulary USING (term)
)"""

SCORED_REQUESTS = f"""{_INDEX},
requests AS (
    SELECT * REPLACE (coalesce(k, 3) AS k) FROM search_requests
    WHERE length(q) >= 2 AND coalesce(k, 3) BETWEEN 1 AND 10
),
request_counts AS ({_build_term_counts_sql("requests", "request_id", "q")}),
request_weights AS (
    SELECT request_id, term,
        term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY request_id))
            AS asked
    FROM request_counts JOIN vocabulary USING (term)
),
hits AS (
    SELECT request_id, doc_id, sum(asked * weight) AS product
    FROM request_weights JOIN weights USING (term) GROUP BY 1, 2
)"""

DOC_LISTING = f"""
WITH {_CORPUS}
SELECT doc_id, row_number() OVER (ORDER BY path) AS position, {_TITLE} AS title,
    length(body) AS characters
FROM corpus
"""

TFIDF_INDEX_BUILD = (
    f"WITH {_INDEX} SELECT doc_id, term, term_count, weight FROM weights"
)

SEARCH_VOCABULARY = f"WITH {_INDEX} SELECT * FROM vocabulary"

TFIDF_INDEX_REFRESH = f"""
WITH {_INDEX}
SELECT doc_id, {to_utc("modified_at")} >= TIMESTAMP '2025-04-01' AS added, count(term) AS terms,
    coalesce(max(norm), 0) AS norm
FROM corpus LEFT JOIN weights USING (doc_id) GROUP BY 1, 2
"""

SEARCH_REQUEST_VALIDATION = """
SELECT request_id,
    CASE WHEN q IS NULL THEN 'missing_query' WHEN length(q) < 2 THEN 'short_query'
        WHEN k < 1 OR k > 10 THEN 'bad_k' ELSE 'ok' END AS outcome,
    CASE WHEN outcome = 'ok' THEN coalesce(k, 3) END AS effective_k
FROM search_requests
"""

_SNIPPET = "substr(body, greatest(instr(lower(body), lower(q)) - 40, 1), 160)"

DOC_SEARCH_JOB = f"""
WITH {SCORED_REQUESTS},
ranked AS (
    SELECT request_id, doc_id, coalesce(product, 0) AS score,
        row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, path) AS place
    FROM requests CROSS JOIN corpus LEFT JOIN hits USING (request_id, doc_id) QUALIFY place <= k
)
SELECT request_id, place::int AS rank, doc_id, {_TITLE} AS title, score,
    {strip(_SNIPPET)} AS snippet
FROM ranked JOIN corpus USING (doc_id) JOIN requests USING (request_id)
"""

UNANSWERED_SEARCHES = f"""
WITH {SCORED_REQUESTS}
SELECT trim(lower(q), ' ') AS query,
    if(request_id IN (SELECT request_id FROM request_counts), 'unknown_terms', 'no_terms')
        AS reason,
    count(*) AS requests, {to_utc("min(requested_at)")} AS first_at,
    {to_utc("max(requested_at)")} AS last_at
FROM requests ANTI JOIN hits USING (request_id) GROUP BY 1, 2
"""

DOC_KEYWORDS = f"""
WITH {_INDEX}
SELECT doc_id,
    (row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 9) DESC, term))::int AS rank,
    term, weight
FROM weights QUALIFY rank <= 5
"""

# Exact top matches. ``related_documents`` is approximate and may miss a few of them.
BEST_RELATED_DOCUMENTS = f"""
WITH {_INDEX},
alike AS (
    SELECT a.doc_id, b.doc_id AS related_id, sum(a.weight * b.weight) AS score
    FROM weights a JOIN weights b USING (term) WHERE a.doc_id <> b.doc_id GROUP BY 1, 2
)
SELECT doc_id, related_id,
    (row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, related_id))::int
        AS rank,
    score
FROM alike WHERE score >= 0.3 QUALIFY rank <= 3
"""
