"""DuckDB reference queries for the final state of each streaming plan."""

from tillwatch.plans.shared_sql import (
    CHUNKED_PAYMENTS_CTES,
    AMOUNT_DECIMAL_EXPR,
    PATTERN_DETECTION_CTES,
    DECIMAL_PAYMENTS_CTE,
    build_loaded_rows_ctes,
    build_pending_chunks_ctes,
)
from tillwatch.schemas import PAYMENT_FILE_LAYOUT

STREAM_DETECT = (
    f"WITH {CHUNKED_PAYMENTS_CTES}, {PATTERN_DETECTION_CTES} SELECT * FROM detections"
)

STREAM_POLL_MANIFEST = f"""WITH {build_loaded_rows_ctes(PAYMENT_FILE_LAYOUT)},
queue AS (
    SELECT chunk_id, path, size_bytes,
        row_number() OVER (ORDER BY is_late, created_at NULLS LAST, chunk_id) AS chunk_seq
    FROM (
        SELECT chunk_id, path, created_at, false AS is_late FROM chunk_manifest WHERE NOT processed
        UNION ALL
        SELECT path, path, modified_at, true FROM stored_files ANTI JOIN chunk_manifest USING (path)
        WHERE path LIKE 'input-chunks/%.csv' AND path NOT LIKE 'input-chunks/export=%'
    )
    LEFT JOIN stored_files USING (path)
),
chunked AS (
    SELECT *, {AMOUNT_DECIMAL_EXPR} AS money FROM loaded JOIN queue USING (path) WHERE size_bytes IS NOT NULL
),
{PATTERN_DETECTION_CTES},
filled AS (
    SELECT DISTINCT path, names FROM file_lines JOIN headers USING (path)
    WHERE line_no > header_no AND line <> ''
)
SELECT chunk_id,
    CASE
        WHEN size_bytes IS NULL THEN 'missing'
        WHEN names IS NULL THEN 'empty'
        WHEN NOT list_has_all(names, {list(PAYMENT_FILE_LAYOUT.header)}) THEN 'bad_header'
        ELSE 'read'
    END AS outcome,
    coalesce(size, 0) AS row_count, pattern_id, action_type, customer_name, merchant_id
FROM queue LEFT JOIN filled USING (path) LEFT JOIN detections USING (chunk_seq)
LEFT JOIN (SELECT chunk_seq, count(*) AS size FROM chunked GROUP BY ALL) USING (chunk_seq)
"""

STREAM_LATE_CHUNKS = f"""
WITH {build_pending_chunks_ctes("path IN (SELECT path FROM stored_files)")}, {PATTERN_DETECTION_CTES}
SELECT chunk_id, merchant_id, chunk_count, running_total, eligible
FROM ledger JOIN queue USING (chunk_seq)
"""

STREAM_MATCH_FILES_TO_MANIFEST = """
SELECT chunk_id, m.path, created_at, f.path IS NOT NULL AS confirmed, modified_at, size_bytes
FROM chunk_manifest m
LEFT JOIN stored_files f ON f.path = m.path
    AND epoch_us(modified_at) - epoch_us(created_at) BETWEEN -600000000 AND 60000000
WHERE created_at IS NOT NULL
"""

STREAM_MERCHANT_TOTALS = """
SELECT coalesce(p.merchant_id, merchant) AS merchant_id, count(row_no) AS streamed_count,
    coalesce(max(p.total_transactions), 0) + count(row_no) AS total_transactions,
    max(row_no) AS last_row_no,
    coalesce(max(p.total_transactions), 0) + count(row_no) > 10000 AS eligible
FROM prior_merchant_stats p FULL JOIN payments ON merchant = p.merchant_id
WHERE coalesce(p.merchant_id, merchant) IS NOT NULL GROUP BY 1
"""

STREAM_MERCHANT_WINDOWS = f"""WITH {DECIMAL_PAYMENTS_CTE},
placed AS (
    SELECT *, (step // 6 - unnest([0, 1, 2, 3])) * 6 AS start_step
    FROM priced WHERE merchant IS NOT NULL AND step BETWEEN 0 AND 1000000
)
SELECT merchant AS merchant_id, start_step, count(*) AS payment_count,
    count(*) FILTER (fraud = 1) AS fraud_count, sum(money)::decimal(25,2) AS total_amount
FROM placed GROUP BY merchant, start_step
"""

STREAM_GENDER_BALANCE = """
WITH steps AS (
    SELECT merchant, row_no,
        count(DISTINCT CASE WHEN gender = 'M' THEN customer END) OVER so_far AS males,
        count(DISTINCT CASE WHEN gender = 'F' THEN customer END) OVER so_far AS females
    FROM payments WHERE merchant IS NOT NULL
    WINDOW so_far AS (PARTITION BY merchant ORDER BY row_no)
)
SELECT merchant AS merchant_id, max(males) AS male_count, max(females) AS female_count,
    female_count > 100 AND female_count < male_count AS dei_needed,
    min(row_no) FILTER (females > 100 AND females < males) AS first_flag_row_no
FROM steps GROUP BY merchant
"""

STREAM_CHILD_ALERTS = f"""WITH {DECIMAL_PAYMENTS_CTE},
steps AS (
    SELECT customer, merchant, row_no, count(*) OVER so_far AS n,
        count(money) OVER so_far AS priced_count, sum(money) OVER so_far AS total
    FROM priced WINDOW so_far AS (PARTITION BY customer, merchant ORDER BY row_no)
)
SELECT customer AS customer_name, merchant AS merchant_id, row_no AS alert_row_no,
    n AS transaction_count, total::double / priced_count AS avg_amount
FROM steps WHERE n >= 50 AND total < 30 * priced_count
QUALIFY row_number() OVER (PARTITION BY customer, merchant ORDER BY row_no) = 1
"""

STREAM_DEDUP_PAYMENTS = f"""
SELECT * FROM payments
QUALIFY row_number() OVER (PARTITION BY {", ".join(PAYMENT_FILE_LAYOUT.columns)} ORDER BY row_no) = 1
"""

STREAM_ENRICH_IMPORTANCE = """
WITH finite AS (SELECT * FROM customer_importance WHERE isfinite(weight)),
of_pair AS (SELECT source, target, count(*) AS n, min(weight) AS lowest FROM finite GROUP BY ALL),
of_customer AS (SELECT source, count(*) AS n, min(weight) AS lowest FROM finite GROUP BY ALL)
SELECT row_no, customer, merchant,
    CASE WHEN p.n > 0 THEN 'pair' WHEN c.n > 0 THEN 'customer' ELSE 'none' END AS matched_on,
    coalesce(p.n, c.n, 0) AS weight_rows, coalesce(p.lowest, c.lowest) AS min_weight
FROM payments
LEFT JOIN of_pair p ON p.source = customer AND p.target = merchant
LEFT JOIN of_customer c ON c.source = customer
"""

STREAM_CUSTOMER_SESSIONS = f"""WITH {DECIMAL_PAYMENTS_CTE},
marked AS (
    SELECT *, step - lag(step) OVER (PARTITION BY customer ORDER BY step, row_no) > 2 AS opens
    FROM priced WHERE customer <> '' AND step BETWEEN 0 AND 1000000
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer ORDER BY step, row_no) AS number
    FROM marked
)
SELECT customer, min(step) AS first_step, max(step) AS last_step, count(*) AS payment_count,
    sum(money)::decimal(25,2) AS total_amount
FROM numbered GROUP BY customer, number
"""
