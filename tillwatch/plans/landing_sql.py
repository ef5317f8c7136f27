"""DuckDB reference queries for the loading and validation plans."""

from tillwatch.plans.shared_sql import (
    AMOUNT_DECIMAL_EXPR,
    SPLIT_LINES_CTES,
    build_loaded_rows_ctes,
)
from tillwatch.schemas import IMPORTANCE_FILE_LAYOUT, PAYMENT_FILE_LAYOUT

LOAD_CHUNK_FILES = (
    f"WITH {build_loaded_rows_ctes(PAYMENT_FILE_LAYOUT)} SELECT * FROM loaded"
)

LOAD_IMPORTANCE_FILES = (
    f"WITH {build_loaded_rows_ctes(IMPORTANCE_FILE_LAYOUT)} SELECT * FROM loaded"
)

ARCHIVE_PROCESSED_CHUNKS = f"""WITH {build_loaded_rows_ctes(PAYMENT_FILE_LAYOUT)},
done AS (
    SELECT path, make_timestamp(epoch_us(min(created_at)))::date AS landed_date
    FROM chunk_manifest WHERE processed GROUP BY path
)
SELECT landed_date, count(DISTINCT path) AS file_count, count(*) AS row_count,
    count(DISTINCT merchant) AS merchant_count, sum({AMOUNT_DECIMAL_EXPR})::decimal(25,2) AS total_amount
FROM loaded JOIN done USING (path) GROUP BY landed_date
"""

CHECK_FILE_HEADERS = f"""WITH {SPLIT_LINES_CTES},
compared AS (
    SELECT *, CASE
        WHEN starts_with(path, '{PAYMENT_FILE_LAYOUT.folder}') THEN {list(PAYMENT_FILE_LAYOUT.header)}
        WHEN starts_with(path, '{IMPORTANCE_FILE_LAYOUT.folder}') THEN {list(IMPORTANCE_FILE_LAYOUT.header)}
    END AS required
    FROM headers
)
SELECT path, list_has_all(names, required) AS valid,
    coalesce(array_to_string([n FOR n IN required IF NOT list_contains(names, n)], ','), '')
        AS missing_columns,
    len([n FOR n IN names IF NOT list_contains(required, n)]) AS extra_count,
    names = required AS standard_layout
FROM compared WHERE required IS NOT NULL
"""

VALIDATE_PAYMENTS = f"""
SELECT row_no, customer, merchant, amount, fraud, concat_ws(',',
    CASE WHEN coalesce(merchant, '') = '' THEN 'merchant_missing' END,
    CASE WHEN length(merchant) > 50 THEN 'merchant_too_long' END,
    CASE WHEN coalesce(customer, '') = '' THEN 'customer_missing' END,
    CASE WHEN length(customer) > 100 THEN 'customer_too_long' END,
    CASE WHEN {AMOUNT_DECIMAL_EXPR} IS NULL THEN 'amount_unusable' END,
    CASE WHEN coalesce(fraud, -1) NOT IN (0, 1) THEN 'fraud_invalid' END
) AS reasons
FROM payments WHERE reasons <> ''
"""

_UNQUOTED = ", ".join(
    f"regexp_replace(regexp_replace({name}, '^''', ''), '''$', '') AS {name}"
    for name, dtype in PAYMENT_FILE_LAYOUT.columns.items()
    if dtype == "string"
)

CLEAN_PAYMENTS = f"SELECT * REPLACE ({_UNQUOTED}) FROM payments"


def _build_column_profile_sql(name: str, is_string: bool) -> str:
    empty_count = f"count(*) FILTER ({name} = '')" if is_string else "NULL"
    max_length = f"max(length({name}))" if is_string else "NULL"
    return f"""
SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
    count(DISTINCT {name}) AS distinct_count,
    (SELECT coalesce(max(n), 0) FROM (SELECT count({name}) AS n FROM payments GROUP BY {name}))
        AS top_value_count,
    {empty_count}::bigint AS empty_count, {max_length}::bigint AS max_length
FROM payments
"""


PROFILE_PAYMENTS = "UNION ALL".join(
    _build_column_profile_sql(name, dtype == "string")
    for name, dtype in PAYMENT_FILE_LAYOUT.columns.items()
)

PENDING_CHUNKS = """
SELECT chunk_id, row_number() OVER (ORDER BY created_at NULLS LAST, chunk_id) AS queue_position,
    path, created_at, count(*) OVER () AS pending_count
FROM chunk_manifest WHERE NOT processed
"""

BACKLOG_BY_DAY = """
WITH days AS (
    SELECT (make_timestamp(epoch_us(created_at)) + INTERVAL 330 MINUTE)::date AS landed_date,
        count(*) AS chunk_count, count(*) FILTER (processed) AS processed_count,
        count(*) FILTER (NOT processed) AS pending_count,
        coalesce(sum(size_bytes) FILTER (NOT processed), 0)::bigint AS pending_bytes
    FROM chunk_manifest LEFT JOIN stored_files USING (path) GROUP BY landed_date
)
SELECT *, (sum(pending_count) OVER (ORDER BY landed_date NULLS LAST))::bigint AS pending_so_far
FROM days
"""

NEW_FILES = """
SELECT *, EXISTS (SELECT 1 FROM chunk_manifest m WHERE m.path = f.path) AS registered
FROM stored_files f
WHERE starts_with(path, 'input-chunks/')
    AND NOT EXISTS (SELECT 1 FROM chunk_manifest m WHERE m.path = f.path AND processed)
"""

RECONCILE_MANIFEST = """
WITH paths AS (
    SELECT path, size_bytes, count(chunk_id) AS manifest_rows,
        count(*) FILTER (NOT processed) AS pending_rows
    FROM chunk_manifest FULL JOIN stored_files USING (path) WHERE path IS NOT NULL GROUP BY ALL
)
SELECT path, CASE
    WHEN size_bytes IS NULL AND pending_rows > 0 THEN 'lost'
    WHEN size_bytes IS NULL THEN 'expired'
    WHEN manifest_rows = 0 THEN 'unregistered'
    WHEN manifest_rows > 1 THEN 'registered_twice'
    WHEN size_bytes = 0 THEN 'empty'
END AS problem, manifest_rows, pending_rows, size_bytes
FROM paths WHERE (manifest_rows > 0 OR starts_with(path, 'input-chunks/')) AND problem IS NOT NULL
"""

RESENT_CHUNK_FILES = """
WITH files AS (
    SELECT path, list(line ORDER BY line_no) AS content, count(*) AS line_count
    FROM file_lines WHERE starts_with(path, 'input-chunks/') GROUP BY path HAVING line_count > 1
)
SELECT path,
    first_value(path) OVER (PARTITION BY content ORDER BY modified_at NULLS LAST, path)
        AS original_path,
    line_count
FROM files LEFT JOIN stored_files USING (path) QUALIFY path <> original_path
"""
