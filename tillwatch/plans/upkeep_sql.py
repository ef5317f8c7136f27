"""Expected results of the store maintenance plans, as DuckDB SQL queries."""

from tillwatch import schemas
from tillwatch.plans.shared_sql import DECIMAL_PAYMENTS_CTE, SPLIT_LINES_CTES

_MONTH_CLOSE = "TIMESTAMPTZ '2025-04-01 00:00:00+00'"
_DETECTION_COLUMNS_SQL = ", ".join(schemas.DETECTION_SCHEMA)

INIT_STORE_SKIP_BACKLOG = """
SELECT chunk_id, path, processed OR NOT processed AS processed, created_at,
    processed IS FALSE AS skipped
FROM chunk_manifest
"""

# The output of register_new_files, excluding the IDs, which the job generates.
UNREGISTERED_DELIVERIES = """
SELECT path, false AS processed, modified_at AS created_at
FROM stored_files ANTI JOIN chunk_manifest USING (path)
WHERE path LIKE 'input-chunks/%.csv' AND path NOT LIKE 'input-chunks/export=%'
"""

MARK_CHUNKS_PROCESSED = f"""WITH {SPLIT_LINES_CTES},
files AS (
    SELECT path, names, count(*) FILTER (line_no > header_no AND line <> '') AS n
    FROM file_lines JOIN headers USING (path) GROUP BY ALL
)
SELECT chunk_id, m.processed OR NOT m.processed AS processed,
    CASE
        WHEN m.processed IS NOT FALSE THEN 'untouched'
        WHEN size_bytes IS NULL THEN 'missing'
        WHEN coalesce(n, 0) = 0 THEN 'empty'
        WHEN NOT list_has_all(names, {list(schemas.PAYMENT_FILE_LAYOUT.header)}) THEN 'bad_header'
        ELSE 'read'
    END AS outcome,
    CASE WHEN NOT m.processed THEN coalesce(n, 0) END AS data_lines
FROM chunk_manifest m LEFT JOIN stored_files USING (path) LEFT JOIN files USING (path)
"""

# The output of flush_detections, excluding the IDs, which the job generates.
UNSTORED_DETECTIONS = f"""
SELECT *, false AS processed, {_MONTH_CLOSE} AS created_at
FROM (SELECT {_DETECTION_COLUMNS_SQL} FROM detection_buffer EXCEPT SELECT {_DETECTION_COLUMNS_SQL} FROM prior_detections)
"""

EXPORT_DETECTIONS_IST = """
WITH shifted AS (
    SELECT *, make_timestamp(epoch_us(y_start_time)) + INTERVAL 330 MINUTE AS started,
        make_timestamp(epoch_us(detection_time)) + INTERVAL 330 MINUTE AS detected
    FROM prior_detections
)
SELECT coalesce(strftime(started, '%Y%m%d_%H%M%S'), 'unknown') AS run_stamp,
    strftime(started, '%Y-%m-%d %H:%M:%S.%f+05:30') AS y_start_time,
    strftime(detected, '%Y-%m-%d %H:%M:%S.%f+05:30') AS detection_time,
    nullif(pattern_id, '') AS pattern_id, nullif(action_type, '') AS action_type,
    nullif(customer_name, '') AS customer_name, nullif(merchant_id, '') AS merchant_id
FROM shifted
"""

DEDUP_STORED_DETECTIONS = f"""
SELECT * REPLACE (CASE WHEN bool_or(processed) OVER same THEN true ELSE processed END AS processed),
    count(*) OVER same AS copies
FROM prior_detections
WINDOW same AS (PARTITION BY {_DETECTION_COLUMNS_SQL})
QUALIFY row_number() OVER (same ORDER BY created_at NULLS LAST, detection_id) = 1
"""

UPSERT_MERCHANT_TOTALS = f"""
WITH added AS (SELECT merchant, count(*) AS n FROM payments WHERE merchant IS NOT NULL GROUP BY ALL)
SELECT coalesce(p.merchant_id, merchant) AS merchant_id,
    coalesce(total_transactions + n, total_transactions, n) AS total_transactions,
    CASE WHEN p.merchant_id IS NULL THEN 0 ELSE male_customers END AS male_customers,
    CASE WHEN p.merchant_id IS NULL THEN 0 ELSE female_customers END AS female_customers,
    CASE WHEN n IS NULL THEN last_updated ELSE {_MONTH_CLOSE} END AS last_updated
FROM prior_merchant_stats p FULL JOIN added ON p.merchant_id = merchant
"""

MERGE_CUSTOMER_MERCHANT_STATS = f"""WITH {DECIMAL_PAYMENTS_CTE},
added AS (
    SELECT customer AS customer_name, merchant AS merchant_id, count(*) AS n, sum(money) AS spent
    FROM priced WHERE customer IS NOT NULL AND merchant IS NOT NULL GROUP BY ALL
),
raised AS (
    SELECT customer_name, merchant_id, coalesce(transaction_count, 0) + n AS new_count,
        try_cast(coalesce(total_amount, 0) + coalesce(spent, 0) AS decimal(15,2)) AS new_total,
        (new_total::decimal(38,2) * 100)::hugeint AS cents
    FROM added LEFT JOIN prior_pair_stats USING (customer_name, merchant_id)
)
SELECT customer_name, merchant_id, new_count AS transaction_count, new_total AS total_amount,
    (
        sign(cents) * sign(new_count)
        * ((2 * abs(cents) + abs(new_count)) // nullif(2 * abs(new_count), 0)) * 0.01
    )::decimal(15,2) AS avg_amount,
    {_MONTH_CLOSE} AS last_updated
FROM raised
UNION ALL SELECT * FROM prior_pair_stats ANTI JOIN added USING (customer_name, merchant_id)
"""

REBUILD_MERCHANT_STATS = """
SELECT merchant AS merchant_id, count(*) AS total_transactions,
    (count(DISTINCT customer) FILTER (gender = 'M'))::int AS male_customers,
    (count(DISTINCT customer) FILTER (gender = 'F'))::int AS female_customers
FROM payments WHERE merchant IS NOT NULL GROUP BY merchant
"""

ADHOC_SQL = """
SELECT m.merchant_id, total_transactions, count(detection_id) AS detection_count,
    max(detection_time) AS last_detection_time,
    (SELECT count(*) FROM prior_pair_stats p WHERE p.merchant_id = m.merchant_id) AS known_customers
FROM prior_merchant_stats m
LEFT JOIN prior_detections d ON d.merchant_id = m.merchant_id AND pattern_id = 'PatId1'
WHERE total_transactions > 10000 GROUP BY m.merchant_id, total_transactions
"""

OPEN_ACTIONS = """
WITH marked AS (
    SELECT *, max(detection_time) FILTER (processed)
        OVER (PARTITION BY action_type, customer_name, merchant_id) AS done_at
    FROM prior_detections WHERE detection_time IS NOT NULL
)
SELECT action_type, customer_name, merchant_id, count(DISTINCT detection_time) AS open_count,
    min(detection_time) AS first_open_time, max(detection_time) AS last_open_time,
    first(detection_id ORDER BY detection_time DESC, detection_id) AS detection_id
FROM marked WHERE NOT processed AND (done_at IS NULL OR detection_time > done_at) GROUP BY ALL
"""

DETECTION_RUN_REPORT = f"""
WITH distinct_rows AS (
    SELECT {_DETECTION_COLUMNS_SQL}, epoch_us(detection_time) - epoch_us(y_start_time) AS delay, count(*) AS n
    FROM prior_detections GROUP BY ALL
)
SELECT y_start_time, pattern_id, sum(n)::bigint AS stored_rows, count(*) AS detection_count,
    count(DISTINCT nullif(merchant_id, '')) AS merchant_count,
    count(DISTINCT nullif(customer_name, '')) AS customer_count,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay_us,
    max(delay) AS max_delay_us
FROM distinct_rows GROUP BY y_start_time, pattern_id
"""

ACKNOWLEDGE_DETECTIONS = f"""
WITH marked AS (
    SELECT *, processed IS NOT TRUE AND EXISTS (
        FROM detection_buffer done
        WHERE done.action_type IS NOT DISTINCT FROM stored.action_type
            AND done.customer_name IS NOT DISTINCT FROM stored.customer_name
            AND done.merchant_id IS NOT DISTINCT FROM stored.merchant_id
            AND done.detection_time >= stored.detection_time
    ) AS changed
    FROM prior_detections stored
),
updated AS (SELECT * REPLACE (processed OR changed AS processed) FROM marked)
SELECT {", ".join(schemas.STORED_DETECTION_SCHEMA)}, changed,
    (NOT processed AND detection_time > coalesce(max(detection_time) FILTER (processed) OVER (
        PARTITION BY action_type, customer_name, merchant_id
    ), '-infinity')) IS TRUE AS still_open
FROM updated
"""
