"""DuckDB reference SQL for the streaming queries' results after all input is processed."""

from retailmart.plans.events.sql import DELIVERY_ORDER, PARSED_LINES, TIMED_EVENTS
from retailmart.plans.retail.sql import HISTORY, LATEST_ORDER_FACTS
from retailmart.plans.search.sql import SCORED_REQUESTS

STREAM_CLOSED_DAYS = f"""
WITH {TIMED_EVENTS}
SELECT event_date, event_type, count(*) FILTER (landed_at < event_date + 2) AS on_time_events,
    count(*) FILTER (landed_at >= event_date + 2) AS late_events
FROM timed WHERE event_date IS NOT NULL GROUP BY 1, 2
"""

STREAM_LOG_INGEST = f"""
WITH {PARSED_LINES}
SELECT file_name, count(*) AS lines, count(*) FILTER (outcome = 'blank') AS blank,
    count(*) FILTER (outcome = 'malformed') AS malformed,
    count(*) FILTER (outcome IN ('missing_time', 'bad_time')) AS untimed,
    count(*) FILTER (outcome = 'accepted') AS accepted
FROM parsed GROUP BY 1
"""

STREAM_EVENT_DEDUP = f"""
WITH {TIMED_EVENTS}
SELECT event_id, user_id, event_type, "timestamp", session_id, landed_at
FROM timed WHERE event_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY event_id ORDER BY {DELIVERY_ORDER})
"""

STREAM_USER_SESSIONS = f"""
WITH {TIMED_EVENTS},
pauses AS (
    SELECT *, epoch(event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts)) AS pause
    FROM timed WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit
    FROM pauses
)
SELECT user_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS events,
    count(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, visit
"""

STREAM_PURCHASE_ATTRIBUTION = f"""
WITH {TIMED_EVENTS},
page_views AS (SELECT user_id, event_ts FROM timed WHERE event_type = 'page_view')
SELECT p.user_id, p.event_ts AS purchased_at, count(DISTINCT v.event_ts) AS views,
    max(v.event_ts) AS last_view_at
FROM timed p LEFT JOIN page_views v ON v.user_id = p.user_id
    AND v.event_ts BETWEEN p.event_ts - INTERVAL 1800 SECONDS AND p.event_ts
WHERE p.event_type = 'purchase' AND p.user_id IS NOT NULL AND p.event_ts IS NOT NULL GROUP BY 1, 2
"""

STREAM_ORDER_UPSERT = LATEST_ORDER_FACTS

STREAM_CUSTOMER_HISTORY = f"""
WITH {HISTORY}
SELECT customer_id,
    (row_number() OVER (PARTITION BY customer_id ORDER BY valid_from))::int AS version,
    email, city, state, valid_from, valid_to
FROM history
"""

STREAM_SEARCH_ANSWERS = f"""
WITH {SCORED_REQUESTS}
SELECT request_id, doc_id, coalesce(product, 0) AS score
FROM requests LEFT JOIN hits USING (request_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY request_id ORDER BY round(product, 9) DESC, doc_id || '.md'
)
"""
