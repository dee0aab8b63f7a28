"""Reference DuckDB SQL over the raw tables, defining the expected result of each retail query."""

from retailmart.functions.sql import to_utc, parse_date_prefix, seconds_between
from retailmart.sources.raw import SCHEMAS

_OPEN_VALID_TO = "TIMESTAMP '9999-12-31 00:00:00'"

CUSTOMERS_COPY = "SELECT * FROM raw_customers"

CUSTOMERS_WITH_EMAIL = "SELECT * FROM raw_customers WHERE email IS NOT NULL"

STG_CUSTOMERS = DIM_CUSTOMERS = f"""
SELECT customer_id, upper(first_name) AS first_name, upper(last_name) AS last_name,
    lower(email) AS email, city, state, {parse_date_prefix("signup_date")} AS signup_date
FROM raw_customers
"""

STG_PRODUCTS = DIM_PRODUCTS = (
    "SELECT product_id, product_name, category FROM raw_products"
)

STG_ORDER_ITEMS = "SELECT order_id, product_id, quantity, price FROM raw_order_items"

STG_ORDERS = f"""
SELECT order_id, customer_id, {parse_date_prefix("order_date")} AS order_date, status,
    {to_utc("updated_at")} AS updated_at
FROM raw_orders
"""

INT_ORDER_ENRICHED = f"""
SELECT order_id, customer_id, order_date, status,
    sum(quantity::hugeint * price)::decimal(38, 2) AS order_amount,
    sum(quantity::hugeint * price * 100)::decimal(38, 2) AS order_amount_cents
FROM ({STG_ORDERS}) JOIN raw_order_items USING (order_id) GROUP BY ALL
"""

FCT_ORDERS_FULL_BUILD = (
    f"SELECT * EXCLUDE (order_amount_cents) FROM ({INT_ORDER_ENRICHED})"
)

_FACTS = f"facts AS ({FCT_ORDERS_FULL_BUILD})"

ORDER_TOTALS = """totals AS (
    SELECT order_id, sum(quantity::hugeint * price)::decimal(38, 2) AS order_amount
    FROM raw_order_items GROUP BY 1
)"""

LATEST_ORDER_FACTS = f"""
WITH {ORDER_TOTALS}
SELECT order_id, customer_id, {parse_date_prefix("order_date")} AS order_date, status, order_amount,
    {to_utc("updated_at")} AS updated_at
FROM order_loads JOIN totals USING (order_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, change_id DESC
)
"""


def _build_facts_per_load_sql(lookback_days: int) -> str:
    """Build SQL for the fact table after each incremental run, one snapshot per recursive step."""
    return f"""
WITH RECURSIVE {ORDER_TOTALS},
runs AS (
    SELECT loaded_at AS run_at, row_number() OVER (ORDER BY loaded_at) AS run
    FROM (SELECT DISTINCT loaded_at FROM order_loads)
),
sources AS (
    SELECT run, order_id, customer_id, {parse_date_prefix("order_date")} AS order_date, status,
        order_amount, {to_utc("run_at")} AS merged_at
    FROM runs JOIN order_loads ON loaded_at <= run_at JOIN totals USING (order_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run, order_id ORDER BY updated_at DESC NULLS LAST, change_id DESC
    )
),
kept AS (
    SELECT * FROM sources WHERE run = 1
    UNION ALL
    SELECT * FROM (
        SELECT * REPLACE (run + 1 AS run) FROM kept WHERE run < (SELECT max(run) FROM runs)
        UNION ALL
        SELECT sources.* FROM sources JOIN (
            SELECT max(run) + 1 AS next_run,
                coalesce(max(order_date), DATE '1900-01-01') - {lookback_days} AS mark
            FROM kept
        ) ON run = next_run AND order_date >= mark
    ) QUALIFY 1 = row_number() OVER (PARTITION BY order_id ORDER BY merged_at DESC)
)
SELECT * FROM kept
"""


def _build_merged_facts_sql(lookback_days: int) -> str:
    is_last_run = "run = (SELECT count(DISTINCT loaded_at) FROM order_loads)"
    return f"SELECT * EXCLUDE (run) FROM ({_build_facts_per_load_sql(lookback_days)}) WHERE {is_last_run}"


FCT_ORDERS_INCREMENTAL_MERGE = (
    f"SELECT * EXCLUDE (merged_at) FROM ({_build_merged_facts_sql(0)})"
)

FCT_ORDERS_LOOKBACK_MERGE = _build_merged_facts_sql(7)

FCT_ORDERS_DRIFT_AUDIT = f"""
SELECT f.order_id, if(s.order_id IS NULL, 'missing', 'stale') AS problem,
    s.order_date AS stored_date, f.order_date AS fresh_date,
    s.status AS stored_status, f.status AS fresh_status, f.order_amount
FROM ({LATEST_ORDER_FACTS}) f
LEFT JOIN ({FCT_ORDERS_INCREMENTAL_MERGE}) s ON s.order_id = f.order_id
WHERE s.order_id IS NULL OR s.customer_id IS DISTINCT FROM f.customer_id
    OR s.order_date IS DISTINCT FROM f.order_date OR s.status IS DISTINCT FROM f.status
"""

FCT_ORDERS_DEDUPLICATED = f"""
WITH {ORDER_TOTALS}
SELECT order_id, customer_id, {parse_date_prefix("o.order_date")} AS order_date, status, order_amount,
    count(*) OVER (PARTITION BY order_id) AS source_rows
FROM raw_orders o JOIN totals USING (order_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST, o.order_date DESC NULLS LAST,
        customer_id DESC NULLS LAST
)
"""

ORDER_STATUS_LOOKUP_LOAD = """
SELECT status, description, coalesce(n, 0) AS order_rows
FROM (VALUES ('NEW', 'New Order'), ('SHIPPED', 'Shipped'), ('CANCELLED', 'Cancelled'))
    AS known (status, description)
FULL JOIN (SELECT status, count(*) AS n FROM raw_orders GROUP BY 1) USING (status)
"""

_ACCEPTED_EXTRACTS = f"""extracts AS (
    SELECT * REPLACE ({to_utc("extracted_at")} AS extracted_at) FROM customer_extracts
),
accepted AS (
    SELECT *, CASE WHEN row_number() OVER customer = 1 THEN 'added'
        WHEN [email, city, state] IS DISTINCT FROM lag([email, city, state]) OVER customer
        THEN 'changed' ELSE 'unchanged' END AS effect
    FROM (
        SELECT * FROM extracts WHERE customer_id IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY customer_id, extracted_at) = 1
    )
    WINDOW customer AS (PARTITION BY customer_id ORDER BY extracted_at)
)"""

CUSTOMER_HISTORY_SNAPSHOT = f"""
WITH {_ACCEPTED_EXTRACTS}
SELECT * EXCLUDE (extracted_at, effect), extracted_at AS valid_from,
    lead(extracted_at, 1, {_OPEN_VALID_TO}) OVER (PARTITION BY customer_id ORDER BY extracted_at)
        AS valid_to
FROM accepted WHERE effect <> 'unchanged'
"""

HISTORY = f"history AS ({CUSTOMER_HISTORY_SNAPSHOT})"

CUSTOMER_HISTORY_WITH_DELETES = f"""
WITH {_ACCEPTED_EXTRACTS},
absences AS (
    SELECT * FROM (SELECT DISTINCT customer_id FROM accepted),
        (SELECT DISTINCT extracted_at FROM extracts)
    EXCEPT SELECT customer_id, extracted_at FROM extracts
),
turns AS (
    SELECT * FROM (
        SELECT customer_id, extracted_at, [email, city, state] AS tracked FROM accepted
        UNION ALL SELECT *, NULL FROM absences
    )
    QUALIFY tracked
        IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY extracted_at)
)
SELECT customer_id, tracked[1] AS email, tracked[2] AS city, tracked[3] AS state,
    extracted_at AS valid_from, lead(extracted_at, 1, {_OPEN_VALID_TO}) OVER customer AS valid_to,
    lead(if(tracked IS NULL, 'deleted', 'changed')) OVER customer AS end_reason
FROM turns WINDOW customer AS (PARTITION BY customer_id ORDER BY extracted_at)
QUALIFY tracked IS NOT NULL
"""

CUSTOMER_HISTORY_RUN_LOG = f"""
WITH {_ACCEPTED_EXTRACTS},
runs AS (
    SELECT extracted_at, count(*) AS rows_read, count(*) FILTER (effect IS NULL) AS set_aside,
        count(*) FILTER (effect = 'added') AS added,
        count(*) FILTER (effect = 'changed') AS changed,
        count(*) FILTER (effect = 'unchanged') AS unchanged
    FROM extracts LEFT JOIN accepted USING (customer_id, extracted_at) GROUP BY 1
)
SELECT *, (
    SELECT count(*) FROM (
        SELECT customer_id FROM accepted a WHERE a.extracted_at < runs.extracted_at
        EXCEPT SELECT customer_id FROM extracts e WHERE e.extracted_at = runs.extracted_at
    )
) AS missing
FROM runs
"""

CUSTOMER_CURRENT_VERSIONS = f"""
WITH {HISTORY}
SELECT * EXCLUDE (valid_to), count(*) OVER (PARTITION BY customer_id) AS versions
FROM history QUALIFY valid_to = {_OPEN_VALID_TO}
"""

CUSTOMERS_AS_OF = f"""
WITH {HISTORY}
SELECT as_of, customer_id, email, city, state, valid_from, valid_to
FROM (VALUES (TIMESTAMP '2025-01-01 02:00:00'), (TIMESTAMP '2025-03-15 00:00:00')) AS asked (as_of)
JOIN history ON valid_from <= as_of AND as_of < valid_to
"""

CUSTOMER_STATE_MOVES = f"""
WITH {HISTORY}
SELECT a.state AS from_state, b.state AS to_state, count(*) AS moves,
    count(DISTINCT customer_id) AS customers, max(b.valid_from) AS last_moved_at
FROM history a JOIN history b USING (customer_id)
WHERE a.valid_to = b.valid_from AND a.state <> b.state GROUP BY ALL
"""

ORDERS_AT_CUSTOMER_VERSION = f"""
WITH {_FACTS}, {HISTORY}
SELECT f.*, valid_from AS version_from, city, state
FROM facts f LEFT JOIN history h
    ON h.customer_id = f.customer_id AND valid_from <= order_date AND order_date < valid_to
"""

CHECK_NULL_KEYS = (
    f"SELECT * EXCLUDE (customer_id) FROM ({DIM_CUSTOMERS}) WHERE customer_id IS NULL"
)

CHECK_DUPLICATE_KEYS = f"""
WITH {_FACTS}
SELECT model, key_value, count(*) AS occurrences
FROM (
    SELECT 'dim_customers' AS model, customer_id AS key_value FROM raw_customers
    UNION ALL SELECT 'fct_orders', order_id FROM facts
)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

CHECK_ORPHAN_ORDERS = f"""
WITH {_FACTS}
SELECT * FROM facts ANTI JOIN raw_customers USING (customer_id) WHERE customer_id IS NOT NULL
"""

CHECK_NEGATIVE_AMOUNTS = f"WITH {_FACTS} SELECT * FROM facts WHERE order_amount < 0"

QUALITY_REPORT_JOB = f"""
WITH {_FACTS}, repeated AS ({CHECK_DUPLICATE_KEYS})
SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'dim_customers_id_not_null' AS check_name, count(*) AS failures FROM ({CHECK_NULL_KEYS})
    UNION ALL SELECT 'dim_customers_id_unique', count(*) FROM repeated WHERE model = 'dim_customers'
    UNION ALL SELECT 'fct_orders_id_not_null', count(*) FROM facts WHERE order_id IS NULL
    UNION ALL SELECT 'fct_orders_id_unique', count(*) FROM repeated WHERE model = 'fct_orders'
    UNION ALL SELECT 'fct_orders_customer_exists', count(*) FROM ({CHECK_ORPHAN_ORDERS})
    UNION ALL SELECT 'fct_orders_amount_not_negative', count(*) FROM facts WHERE order_amount < 0
)
"""

ORDER_SOURCE_FRESHNESS = f"""
SELECT as_of, last_updated_at, {seconds_between("last_updated_at", "as_of")} AS age_seconds,
    CASE WHEN age_seconds <= 24 * 3600 THEN 'pass'
        WHEN age_seconds <= 48 * 3600 THEN 'warn' ELSE 'error' END AS status
FROM generate_series(TIMESTAMP '2025-04-28 12:00', TIMESTAMP '2025-04-30 12:00', INTERVAL 1 DAY)
    AS checks (as_of),
    (SELECT {to_utc("max(updated_at)")} AS last_updated_at FROM raw_orders)
"""

ORDER_LINE_INTEGRITY = """
WITH lines AS (SELECT *, quantity::hugeint * price AS amount FROM raw_order_items)
SELECT problem, key_value, count(*) AS row_count, coalesce(sum(amount), 0)::decimal(38, 2) AS amount
FROM (
    SELECT 'lines_without_order' AS problem, order_id AS key_value, amount
    FROM lines ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'order_without_lines', order_id, 0 FROM raw_orders ANTI JOIN lines USING (order_id)
    UNION ALL
    SELECT 'unknown_product', product_id, amount
    FROM lines ANTI JOIN raw_products USING (product_id)
) GROUP BY 1, 2
"""

RAW_SOURCE_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
    coalesce(sum(n), 0)::bigint AS row_count,
    coalesce(sum(n) FILTER (v IS NULL), 0)::bigint AS null_count,
    coalesce(sum(n) FILTER (regexp_full_match(v::varchar, ' *')), 0)::bigint AS blank_count,
    count(v) AS distinct_count, coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
FROM (SELECT {column} AS v, count(*) AS n FROM {table} GROUP BY 1)"""
    for table in ("raw_customers", "raw_products", "raw_orders", "raw_order_items")
    for column in SCHEMAS[table]
)

SALES_DAILY_TREND = f"""
WITH {_FACTS},
daily AS (
    SELECT order_date, count(DISTINCT order_id) AS orders,
        count(DISTINCT order_id) FILTER (status = 'CANCELLED') AS cancelled_orders,
        count(DISTINCT customer_id) AS customers, sum(coalesce(order_amount, 0)) AS revenue
    FROM facts WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT *,
    (SELECT sum(revenue) FROM daily e WHERE d.order_date - e.order_date BETWEEN 0 AND 6)
        AS revenue_7d,
    (SELECT sum(revenue) FROM daily e WHERE e.order_date <= d.order_date) AS revenue_to_date
FROM daily d
"""

_CATALOGUE = """catalogue AS (
    SELECT product_id, min(category) AS category, min(product_name) AS product_name
    FROM raw_products GROUP BY 1
)"""

SALES_DASHBOARD_CUBE = f"""
WITH {_CATALOGUE},
states AS (SELECT customer_id, min(state) AS state FROM raw_customers GROUP BY 1),
sold AS (
    SELECT *, date_trunc('month', order_date)::date AS "month"
    FROM ({STG_ORDERS}) JOIN raw_order_items USING (order_id)
    LEFT JOIN states USING (customer_id) LEFT JOIN catalogue USING (product_id)
)
SELECT grouping("month", state, category)::int AS rollup_level, "month", state, category,
    count(DISTINCT order_id) AS orders, coalesce(sum(quantity), 0)::bigint AS units,
    coalesce(sum(quantity::hugeint * price), 0)::decimal(38, 2) AS revenue
FROM sold GROUP BY CUBE ("month", state, category) HAVING count(*) > 0
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
WITH {_CATALOGUE},
sales AS (
    SELECT product_id, coalesce(sum(quantity), 0)::bigint AS units,
        coalesce(sum(quantity::hugeint * price), 0)::decimal(38, 2) AS revenue
    FROM raw_order_items SEMI JOIN raw_orders USING (order_id)
    WHERE product_id IS NOT NULL GROUP BY 1
)
SELECT category,
    (row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id))::int AS rank,
    product_id, product_name, units, revenue
FROM sales LEFT JOIN catalogue USING (product_id) QUALIFY rank <= 10
"""

ORDER_STATUS_DURATIONS = f"""
WITH entered AS (
    SELECT * FROM order_loads
    WHERE order_id IS NOT NULL AND status IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY status
        IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY updated_at, change_id)
),
steps AS (
    SELECT status AS from_status, lead(status) OVER life AS to_status,
        {seconds_between("updated_at", "lead(updated_at) OVER life")} AS lasted
    FROM entered WINDOW life AS (PARTITION BY order_id ORDER BY updated_at, change_id)
)
SELECT from_status, to_status, count(*) AS moves, avg(lasted) AS mean_seconds,
    list_sort(list(lasted))[(count(*) + 1) // 2] AS median_seconds, max(lasted) AS max_seconds
FROM steps WHERE to_status IS NOT NULL GROUP BY 1, 2
"""

ORDER_BACKLOG_DAILY = f"""
WITH changes AS (
    SELECT *, {to_utc("updated_at")}::date AS changed_on FROM order_loads
    WHERE order_id IS NOT NULL AND status IS NOT NULL AND updated_at IS NOT NULL
),
standing AS (
    SELECT "day", order_id, status
    FROM (SELECT changed_on AS "day" FROM changes UNION SELECT changed_on - 1 FROM changes)
    JOIN changes ON changed_on <= "day"
    QUALIFY 1 = row_number() OVER (
        PARTITION BY "day", order_id ORDER BY updated_at DESC, change_id DESC
    )
)
SELECT "day", status, count(*) - count(yesterday) AS entered, count(*) - count(today) AS departed,
    count(today) AS orders
FROM (SELECT *, true AS today FROM standing)
FULL JOIN (SELECT * REPLACE ("day" + 1 AS "day"), true AS yesterday FROM standing)
    USING ("day", order_id, status)
WHERE "day" IN (SELECT changed_on FROM changes) GROUP BY 1, 2 HAVING entered + departed > 0
"""

ORDER_LOOKBACK_COVERAGE = f"""
WITH marks AS (
    SELECT run + 1 AS run, max(order_date) AS mark FROM ({_build_facts_per_load_sql(0)}) GROUP BY 1
),
lags AS (
    SELECT coalesce(mark, DATE '1900-01-01') - {parse_date_prefix("order_date")} AS lag
    FROM (SELECT *, dense_rank() OVER (ORDER BY loaded_at) AS run FROM order_loads)
    LEFT JOIN marks USING (run)
    WHERE run > 1 AND order_id IN (SELECT order_id FROM raw_order_items)
),
needs AS (
    SELECT greatest(lag, 0)::int AS lookback_days, count(*) AS changes
    FROM lags WHERE lag IS NOT NULL GROUP BY 1
)
SELECT *, sum(changes) OVER (ORDER BY lookback_days) / sum(changes) OVER () AS covered FROM needs
"""

CUSTOMER_VALUE_SCORES = f"""
WITH {_FACTS},
buyers AS (
    SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
        count(DISTINCT order_id) AS orders, sum(coalesce(order_amount, 0)) AS revenue
    FROM facts WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER ())::int AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::int AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::int AS spend_score
FROM buyers
"""

SIGNUP_COHORT_REVENUE = f"""
WITH {_FACTS},
cohorts AS (
    SELECT customer_id, date_trunc('month', min(signup_date))::date AS cohort_month
    FROM ({DIM_CUSTOMERS}) WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL GROUP BY 1
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::int AS months_since, cohort_size,
    count(DISTINCT customer_id) AS buyers, count(DISTINCT order_id) AS orders,
    sum(coalesce(order_amount, 0)) AS revenue
FROM facts JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
WHERE order_date IS NOT NULL GROUP BY 1, 2, 3
"""

CUSTOMER_ACCOUNT_CLUSTERS = """
WITH RECURSIVE accounts AS (
    SELECT customer_id, trim(lower(email), ' ') AS address
    FROM (
        SELECT customer_id, email FROM raw_customers
        UNION SELECT customer_id, email FROM customer_extracts
    ) WHERE customer_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there
    FROM accounts a JOIN accounts b USING (address) WHERE address LIKE '%@%'
),
reachable AS (
    SELECT customer_id, customer_id AS reached FROM accounts
    UNION
    SELECT customer_id, there FROM reachable JOIN links ON here = reached
)
SELECT customer_id, min(reached) AS cluster_id, count(DISTINCT reached) AS cluster_size
FROM reachable GROUP BY 1
"""

_BASKETS = """members AS (
    SELECT DISTINCT order_id, product_id FROM raw_order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)"""

_PAIRS = """pairs AS MATERIALIZED (
    SELECT a.product_id, b.product_id AS other_id, count(*) AS together
    FROM members a JOIN members b USING (order_id) WHERE a.product_id <> b.product_id GROUP BY 1, 2
)"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {_BASKETS}, {_PAIRS},
held AS (SELECT product_id AS id, count(*) AS n FROM members GROUP BY 1)
SELECT product_id,
    (row_number() OVER (PARTITION BY product_id ORDER BY together DESC, other_id))::int AS rank,
    other_id, together, together / mine.n AS confidence,
    together / mine.n * (SELECT count(DISTINCT order_id) FROM members) / theirs.n AS lift
FROM pairs JOIN held mine ON mine.id = product_id JOIN held theirs ON theirs.id = other_id
WHERE together >= 3 QUALIFY rank <= 5
"""

FREQUENT_BASKETS = f"""
WITH RECURSIVE {_BASKETS},
holders AS (
    SELECT order_id, [product_id] AS ids FROM members
    UNION ALL
    SELECT * FROM (
        SELECT order_id, list_append(ids, product_id) AS grown
        FROM holders JOIN members USING (order_id) WHERE product_id > ids[-1] AND len(ids) < 5
    ) QUALIFY count(*) OVER (PARTITION BY grown) >= 5
)
SELECT array_to_string(ids, ',') AS products, len(ids)::int AS size, count(*) AS baskets
FROM holders WHERE len(ids) > 1 GROUP BY ids
"""

_PAGERANK_STEPS = ",\n".join(f"""step_{step} AS MATERIALIZED (
    SELECT other_id AS product_id, count(*) AS partners,
        0.15 / (SELECT count(*) FROM linked) + 0.85 * sum(score * together / weight) AS score
    FROM step_{step - 1} JOIN pairs USING (product_id) JOIN linked USING (product_id) GROUP BY 1
)""" for step in range(1, 11))

PRODUCT_ANCHOR_RANK = f"""
WITH {_BASKETS}, {_PAIRS},
linked AS MATERIALIZED (SELECT product_id, sum(together) AS weight FROM pairs GROUP BY 1),
step_0 AS (SELECT product_id, 1 / count(*) OVER () AS score FROM linked),
{_PAGERANK_STEPS}
SELECT * FROM step_10
"""

MARTS_SERVING_JOB = f"""
WITH {_FACTS},
revenues AS (
    SELECT order_id, category, sum(coalesce(quantity::hugeint * price, 0)) AS revenue
    FROM raw_order_items
    JOIN (SELECT product_id, min(category) AS category FROM raw_products GROUP BY 1)
        USING (product_id)
    WHERE category IS NOT NULL GROUP BY ALL
)
SELECT *,
    EXISTS (FROM raw_customers c WHERE c.customer_id = f.customer_id) AS customer_known,
    (SELECT min(lower(c.email)) FROM raw_customers c WHERE c.customer_id = f.customer_id) AS email,
    (SELECT count(*) FROM raw_order_items i WHERE i.order_id = f.order_id) AS lines,
    (SELECT first(category ORDER BY revenue DESC, category) FROM revenues r
        WHERE r.order_id = f.order_id) AS top_category
FROM facts f
"""

RETAIL_SCHEDULED_RUN_JOB = f"""
WITH {HISTORY},
stored AS ({_build_facts_per_load_sql(0)}),
runs AS (
    SELECT loaded_at, row_number() OVER (ORDER BY loaded_at) AS run,
        max(max(updated_at)) OVER (ORDER BY loaded_at) AS updated_at,
        (SELECT max(extracted_at) FROM customer_extracts WHERE extracted_at <= loaded_at) AS taken
    FROM order_loads GROUP BY loaded_at
),
customers AS (SELECT run, customer_id FROM runs JOIN customer_extracts ON extracted_at = taken),
customer_checks AS (
    SELECT run, (count(*) > count(customer_id))::int
        + (count(customer_id) > count(DISTINCT customer_id))::int AS failed
    FROM customers GROUP BY run
),
facts AS (
    SELECT f.run, f.order_id, f.order_amount, was.order_id IS NULL AS is_new,
        (f.customer_id, f.order_date, f.status)
            IS DISTINCT FROM (was.customer_id, was.order_date, was.status) AS differs,
        f.customer_id IS NOT NULL AND NOT EXISTS (
            FROM customers c WHERE c.run = f.run AND c.customer_id = f.customer_id) AS is_orphan
    FROM stored f LEFT JOIN stored was ON was.run = f.run - 1 AND was.order_id = f.order_id
)
SELECT {to_utc("loaded_at")} AS loaded_at,
    CASE WHEN {seconds_between("updated_at", "loaded_at")} <= 24 * 3600 THEN 'pass'
        WHEN {seconds_between("updated_at", "loaded_at")} <= 48 * 3600 THEN 'warn'
        ELSE 'error' END AS freshness,
    count(order_id) AS facts, count(*) FILTER (is_new) AS inserted,
    count(*) FILTER (differs AND NOT is_new) AS changed,
    coalesce(sum(order_amount), 0)::decimal(38, 2) AS total_amount,
    (SELECT count(*) FROM history WHERE valid_from <= {to_utc("runs.loaded_at")})
        AS history_versions,
    (coalesce(failed, 0) + (count(*) FILTER (is_orphan) > 0)::int
        + (count(*) FILTER (order_amount < 0) > 0)::int)::int AS failed_checks,
    count(*) FILTER (is_orphan) AS orphan_facts
FROM runs LEFT JOIN facts USING (run) LEFT JOIN customer_checks USING (run)
GROUP BY runs.loaded_at, updated_at, failed
"""
