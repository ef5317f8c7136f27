"""DuckDB reference queries for the ingest and detection plans."""

from tillwatch.plans.shared_sql import (
    CHUNKED_PAYMENTS_CTES,
    PATTERN_DETECTION_CTES,
    build_chunked_lines_ctes,
    build_importance_files_query,
    build_pending_chunks_ctes,
)
from tillwatch.schemas import IMPORTANCE_SCHEMA, PAYMENT_FILE_LAYOUT

RUN_INGEST_AND_DETECT = (
    f"WITH {CHUNKED_PAYMENTS_CTES}, {PATTERN_DETECTION_CTES} SELECT * FROM detections"
)

# The output of ingest_chunks, excluding the chunk IDs and paths that the job generates.
CHUNK_CONTENTS = f"""WITH {CHUNKED_PAYMENTS_CTES}
SELECT chunk_seq, false AS processed, min(row_no) AS first_row_no, max(row_no) AS last_row_no,
    count(*) AS row_count, sum(money)::decimal(25,2) AS total_amount
FROM chunked GROUP BY chunk_seq
"""

CHUNK_EXTENTS = (
    f"SELECT chunk_seq, first_row_no, last_row_no, row_count FROM ({CHUNK_CONTENTS})"
)

DETECT_PENDING_CHUNKS = f"""WITH {build_pending_chunks_ctes()}, {PATTERN_DETECTION_CTES}
SELECT chunk_id, pattern_id, action_type, customer_name, merchant_id
FROM detections JOIN queue USING (chunk_seq)
"""

RESUME_INGEST = f"""
SELECT chunk_seq, first_row_no, last_row_no, row_count,
    CASE WHEN chunk_seq < count(*) OVER () // 2 THEN 1 ELSE 2 END AS registered_by_run
FROM ({CHUNK_CONTENTS})
"""

RESUME_DETECTION = f"""WITH {CHUNKED_PAYMENTS_CTES}, {PATTERN_DETECTION_CTES},
totals AS (
    SELECT merchant_id, coalesce(sum(n), 0)::bigint AS total_transactions
    FROM (
        SELECT merchant_id, total_transactions AS n FROM prior_merchant_stats
        UNION ALL SELECT merchant, 1 FROM payments WHERE merchant IS NOT NULL
    )
    GROUP BY merchant_id
)
SELECT merchant_id, total_transactions,
    count(*) FILTER (pattern_id = 'PatId1') AS upgrade_count,
    count(*) FILTER (pattern_id = 'PatId2') AS child_count,
    count(*) FILTER (pattern_id = 'PatId3') AS dei_count
FROM totals LEFT JOIN detections USING (merchant_id) GROUP BY ALL
"""

INGEST_CSV_EXPORT = f"""WITH {build_chunked_lines_ctes()}
SELECT position, chunk_seq, {", ".join(PAYMENT_FILE_LAYOUT.columns)} FROM chunked
"""

RUN_SIDE_BY_SIDE = f"""
WITH customer_importance AS {build_importance_files_query()}, {build_chunked_lines_ctes()}, {PATTERN_DETECTION_CTES}
SELECT * FROM detections
"""

BACKFILL_UPGRADES = f"""
WITH all_importance AS (
    SELECT {", ".join(IMPORTANCE_SCHEMA)} FROM customer_importance UNION ALL {build_importance_files_query()}
)
SELECT chunk_seq, merchant_id, customer_name,
    count(*) FILTER (is_old) AS old_count, count(*) FILTER (NOT is_old) AS new_count
FROM (
    SELECT *, true AS is_old FROM ({RUN_INGEST_AND_DETECT})
    UNION ALL (
        WITH customer_importance AS (FROM all_importance), {CHUNKED_PAYMENTS_CTES}, {PATTERN_DETECTION_CTES}
        SELECT *, false FROM detections
    )
)
WHERE pattern_id = 'PatId1' GROUP BY ALL
"""

_MERCHANT_METRICS = """
SELECT merchant AS merchant_id, 1 AS paid, 0 AS found FROM chunked
UNION ALL SELECT merchant_id, 0, 1 FROM detections
UNION ALL SELECT merchant_id, coalesce(total_transactions, 0), 0 FROM prior_merchant_stats
"""

WITHDRAW_DOUBLED_CHUNKS = f"""
WITH contents AS (SELECT path, list(line ORDER BY line_no) AS lines FROM file_lines GROUP BY path),
originals AS (
    SELECT chunk_id FROM chunk_manifest JOIN contents USING (path) WHERE NOT processed
    QUALIFY row_number() OVER (PARTITION BY lines ORDER BY created_at NULLS LAST, chunk_id) = 1
),
with_doubles AS (WITH {build_pending_chunks_ctes()}, {PATTERN_DETECTION_CTES} {_MERCHANT_METRICS}),
without_doubles AS (
    WITH {build_pending_chunks_ctes("chunk_id IN (FROM originals)")}, {PATTERN_DETECTION_CTES} {_MERCHANT_METRICS}
)
SELECT merchant_id, sum(paid * stays)::bigint AS total_transactions,
    sum(paid * (1 - 2 * stays))::bigint AS removed_payments,
    sum(found * stays)::bigint AS detection_count,
    sum(found * (1 - 2 * stays))::bigint AS removed_detections
FROM (SELECT *, 0 AS stays FROM with_doubles UNION ALL SELECT *, 1 FROM without_doubles)
WHERE merchant_id IS NOT NULL GROUP BY merchant_id
"""
