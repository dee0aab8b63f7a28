"""DuckDB reference SQL that defines the expected results of the event queries on the raw tables."""

from retailmart.functions.sql import (
    parse_event_time,
    to_utc,
    parse_json_object,
    seconds_between,
    parse_strict_date,
    strip,
)

TIMED_EVENTS = f"""timed AS (
    SELECT * REPLACE ({to_utc("landed_at")} AS landed_at),
        {parse_event_time('"timestamp"')} AS event_ts, event_ts::date AS event_date
    FROM raw_events
)"""

PARSED_LINES = f"""parsed AS (
    SELECT *, record ->> 'timestamp' AS logged_time, {parse_event_time("logged_time")} AS event_ts,
        CASE WHEN {strip("line")} = '' THEN 'blank'
            WHEN record IS NULL THEN 'malformed'
            WHEN logged_time IS NULL THEN 'missing_time'
            WHEN event_ts IS NULL THEN 'bad_time'
            ELSE 'accepted' END AS outcome
    FROM (SELECT *, {parse_json_object("line")} AS record FROM event_lines)
)"""

DELIVERY_ORDER = """landed_at, "timestamp" NULLS FIRST, user_id NULLS FIRST, event_type NULLS FIRST,
    session_id NULLS FIRST"""

DAILY_METRICS_EXACT = f"""
WITH {TIMED_EVENTS}
SELECT event_date, event_type, count(*) AS event_count, count(DISTINCT user_id) AS unique_users
FROM timed GROUP BY ALL
"""

EXACT_METRICS_OF_LOG_LINES = f"""
WITH {PARSED_LINES}
SELECT event_ts::date AS event_date, record ->> 'event_type' AS event_type,
    count(*) AS event_count, count(DISTINCT record ->> 'user_id') AS unique_users
FROM parsed WHERE outcome <> 'blank' GROUP BY ALL
"""

EXACT_SUMMARY_OF_LOG_LINES = f"""
SELECT coalesce(sum(event_count), 0) AS total_events, count(DISTINCT reported) AS event_types,
    coalesce(sum(event_count) FILTER (reported = 'unknown'), 0) AS unknown_events,
    min(event_date) AS start_date, max(event_date) AS end_date,
    coalesce(sum(unique_users), 0) AS daily_unique_users_sum
FROM (
    SELECT *, coalesce(nullif(event_type, ''), 'unknown') AS reported
    FROM ({EXACT_METRICS_OF_LOG_LINES})
)
"""

EXACT_METRICS_AFTER_RERUN = f"""
WITH {TIMED_EVENTS}
SELECT event_date, event_type, count(*) AS event_count, count(DISTINCT user_id) AS unique_users
FROM timed WHERE landed_at < '2025-04-02' OR event_date = '2025-04-01' GROUP BY ALL
"""

EXACT_USERS_BY_PERIOD = f"""
WITH {TIMED_EVENTS}
SELECT period,
    CASE period WHEN 'week' THEN date_trunc('week', event_date)
        WHEN 'month' THEN date_trunc('month', event_date) END::date AS period_start,
    event_type, count(*) AS event_count, count(DISTINCT user_id) AS unique_users
FROM timed, (VALUES ('week'), ('month'), ('all')) AS periods (period)
WHERE event_date IS NOT NULL GROUP BY 1, 2, 3
"""

METRICS_LISTING = rf"""
WITH records AS (
    SELECT line_id, prefix, {parse_json_object("line")} AS record,
        (record -> 'event_count')::varchar AS events, (record -> 'unique_users')::varchar AS users
    FROM metric_lines
)
SELECT line_id, prefix,
    record ->> 'event_date' AS event_date, record ->> 'event_type' AS event_type,
    try_cast(regexp_extract(events, '^-?\d+$') AS bigint) AS event_count,
    try_cast(regexp_extract(users, '^-?\d+$') AS bigint) AS unique_users
FROM records WHERE record IS NOT NULL
"""

METRICS_SUMMARY_JOB = f"""
WITH records AS ({METRICS_LISTING}),
types AS (
    SELECT prefix, coalesce(nullif(event_type, ''), 'unknown') AS event_type,
        sum(event_count) AS type_events
    FROM records GROUP BY 1, 2
),
files AS (
    SELECT prefix, sum(event_count) AS total_events, sum(unique_users) AS users,
        min({parse_strict_date("event_date")}) AS start_date, max({parse_strict_date("event_date")}) AS end_date
    FROM records GROUP BY 1
)
SELECT prefix, event_type, coalesce(type_events, 0)::bigint AS type_events,
    coalesce(total_events, 0)::bigint AS total_events,
    coalesce(users, 0)::bigint AS daily_unique_users_sum, start_date, end_date
FROM (SELECT DISTINCT prefix FROM metric_lines)
LEFT JOIN types USING (prefix) LEFT JOIN files USING (prefix)
"""

EVENT_LOG_LANDING = f"""
WITH {PARSED_LINES}
SELECT line_id, record ->> 'event_id' AS event_id, record ->> 'user_id' AS user_id,
    record ->> 'event_type' AS event_type, record ->> 'session_id' AS session_id,
    event_ts, event_ts::date AS event_date
FROM parsed WHERE record IS NOT NULL
"""

EVENT_LOG_QUARANTINE = f"""
WITH {PARSED_LINES}
SELECT line_id, file_name, outcome AS reason, line
FROM parsed WHERE outcome NOT IN ('blank', 'accepted')
"""

EVENT_COUNT_DROP_ALERTS = f"""
WITH {TIMED_EVENTS},
daily AS (
    SELECT event_date AS counted_on, event_type, count(*) AS n FROM timed
    WHERE event_date IS NOT NULL AND event_type IS NOT NULL GROUP BY ALL
),
checked AS (
    SELECT event_date, event_type,
        sum(if(counted_on = event_date, n, 0))::bigint AS event_count,
        sum(if(counted_on < event_date, n, 0))::bigint AS prior_week_count
    FROM (SELECT DISTINCT counted_on AS event_date FROM daily)
    JOIN daily ON counted_on BETWEEN event_date - 7 AND event_date GROUP BY ALL
)
SELECT *, 7 * event_count / prior_week_count AS ratio
FROM checked WHERE prior_week_count >= 21 AND 14 * event_count < prior_week_count
"""

INGESTION_LATENCY_HOURLY = f"""
WITH {TIMED_EVENTS},
hours AS (
    SELECT date_trunc('hour', landed_at) AS landed_hour, count(*) AS events, count(delay) AS n,
        count(*) FILTER (delay > 900) AS late, list(delay ORDER BY delay NULLS LAST) AS delays
    FROM (SELECT landed_at, {seconds_between("event_ts", "landed_at")} AS delay FROM timed)
    GROUP BY 1
)
SELECT landed_hour, events, events - n AS untimed, late, delays[(n + 1) // 2] AS median_seconds,
    delays[(95 * n + 99) // 100] AS p95_seconds, delays[n] AS max_seconds
FROM hours
"""

ERROR_RATE_INCIDENTS = f"""
WITH {TIMED_EVENTS},
bad AS (
    SELECT floor(epoch(event_ts) / 300)::bigint AS slot, count(*) AS n,
        count(*) FILTER (event_type = 'error') AS failed
    FROM timed WHERE event_ts IS NOT NULL GROUP BY 1 HAVING 50 * failed > n
)
SELECT make_timestamp(min(slot) * 300000000) AS started_at,
    make_timestamp((max(slot) + 1) * 300000000) AS ended_at,
    sum(n)::bigint AS events, sum(failed)::bigint AS errors, sum(failed) / sum(n) AS error_rate
FROM (SELECT *, slot - row_number() OVER (ORDER BY slot) AS run FROM bad)
GROUP BY run HAVING count(*) >= 3
"""

EVENT_REDELIVERIES_DAILY = f"""
WITH {TIMED_EVENTS},
deliveries AS (
    SELECT landed_at::date AS landed_on,
        CASE WHEN event_id IS NULL THEN 'without_id'
            WHEN row_number() OVER same_id = 1 THEN 'new'
            WHEN said IS NOT DISTINCT FROM first_value(said) OVER same_id THEN 'repeated'
            ELSE 'conflicting' END AS kind
    FROM (SELECT *, ["timestamp", user_id, event_type, session_id] AS said FROM timed)
    WINDOW same_id AS (PARTITION BY event_id ORDER BY {DELIVERY_ORDER})
)
SELECT landed_on, count(*) FILTER (kind = 'new') AS new,
    count(*) FILTER (kind = 'repeated') AS repeated,
    count(*) FILTER (kind = 'conflicting') AS conflicting,
    count(*) FILTER (kind = 'without_id') AS without_id
FROM deliveries GROUP BY 1
"""

EVENT_LOG_FIELD_CENSUS = f"""
WITH {PARSED_LINES}
SELECT field, field IN ('event_id', 'user_id', 'event_type', 'timestamp', 'session_id') AS declared,
    count(DISTINCT line_id) AS lines, {to_utc("min(landed_at)")} AS first_at,
    {to_utc("max(landed_at)")} AS last_at
FROM (SELECT line_id, landed_at, unnest(json_keys(record)) AS field FROM parsed) GROUP BY 1
"""

SESSION_SUMMARY = f"""
WITH {TIMED_EVENTS},
visits AS (
    SELECT *, min(event_ts) OVER visit AS started_at, max(event_ts) OVER visit AS ended_at
    FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM timed)
    WHERE event_ts IS NOT NULL AND session_id IS NOT NULL
    WINDOW visit AS (PARTITION BY session_id)
)
SELECT session_id, started_at, ended_at, count(*) AS events, count(DISTINCT user_id) AS users,
    min(event_type) FILTER (event_ts = started_at) AS entry_type,
    max(event_type) FILTER (event_ts = ended_at) AS exit_type,
    coalesce(bool_or(event_type = 'purchase'), false) AS purchased
FROM visits GROUP BY 1, 2, 3
"""

EVENT_TRANSITIONS = f"""
WITH {TIMED_EVENTS},
steps AS (
    SELECT event_type AS from_type, lead(event_type) OVER visit AS to_type,
        epoch(lead(event_ts) OVER visit) - epoch(event_ts) AS gap
    FROM (SELECT DISTINCT session_id, event_ts, event_type, event_id FROM timed)
    WHERE session_id IS NOT NULL AND event_ts IS NOT NULL AND event_type IS NOT NULL
    WINDOW visit AS (PARTITION BY session_id ORDER BY event_ts, event_type)
)
SELECT from_type, to_type, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share, avg(gap) AS mean_gap_seconds
FROM steps WHERE to_type IS NOT NULL GROUP BY 1, 2
"""

SIGNUP_PURCHASE_FUNNEL = f"""
WITH {TIMED_EVENTS},
entered AS (
    SELECT user_id, min(event_ts) AS entered_at, entered_at + INTERVAL 168 HOURS AS deadline
    FROM timed WHERE event_type = 'page_view' AND user_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY 1
),
signed AS (
    SELECT user_id, deadline AS signed_by, min(event_ts) AS signed_at
    FROM entered JOIN timed USING (user_id)
    WHERE event_type = 'signup' AND event_ts BETWEEN entered_at AND deadline GROUP BY 1, 2
),
bought AS (
    SELECT user_id, min(event_ts) AS bought_at FROM signed JOIN timed USING (user_id)
    WHERE event_type = 'purchase' AND event_ts BETWEEN signed_at AND signed_by GROUP BY 1
)
SELECT entered_at::date AS entry_date, count(*) AS viewers, count(signed_at) AS signups,
    count(bought_at) AS purchasers
FROM entered LEFT JOIN signed USING (user_id) LEFT JOIN bought USING (user_id) GROUP BY 1
"""

WEEKLY_RETENTION = f"""
WITH {TIMED_EVENTS},
weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', event_date)::date AS active_week
    FROM timed WHERE user_id IS NOT NULL AND event_date IS NOT NULL
),
cohorts AS (SELECT user_id, min(active_week) AS cohort_week FROM weeks GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_week, ((active_week - cohort_week) // 7)::int AS weeks_since, cohort_size,
    count(*) AS active_users, count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY 1, 2, 3
"""

ROLLING_ACTIVE_USERS = f"""
WITH {TIMED_EVENTS},
visits AS (
    SELECT DISTINCT user_id, event_date AS seen_on
    FROM timed WHERE user_id IS NOT NULL AND event_date IS NOT NULL
)
SELECT event_date, count(DISTINCT user_id) FILTER (seen_on = event_date) AS users_1d,
    count(DISTINCT user_id) FILTER (seen_on >= event_date - 6) AS users_7d,
    count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT seen_on AS event_date FROM visits)
JOIN visits ON seen_on BETWEEN event_date - 27 AND event_date GROUP BY 1
"""

VISITOR_IDENTITY_STITCHING = """
WITH RECURSIVE visits AS (SELECT DISTINCT user_id, session_id FROM raw_events WHERE user_id <> ''),
links AS (
    SELECT DISTINCT a.user_id AS here, b.user_id AS there
    FROM visits a JOIN visits b USING (session_id) WHERE session_id <> ''
),
reachable AS (
    SELECT user_id, user_id AS reached FROM visits
    UNION
    SELECT user_id, there FROM reachable JOIN links ON here = reached
)
SELECT user_id, min(reached) AS identity_id, count(DISTINCT reached) AS identity_size
FROM reachable GROUP BY 1
"""
