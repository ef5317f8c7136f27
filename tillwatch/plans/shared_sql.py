"""Shared CTEs and expressions for the plans' DuckDB reference queries."""

from tillwatch import schemas

# Cast via varchar to round the printed value rather than the binary float: 1.005 becomes 1.01.
AMOUNT_DECIMAL_EXPR = "try_cast(amount::varchar AS decimal(15,2))"

DECIMAL_PAYMENTS_CTE = (
    f"priced AS (SELECT *, {AMOUNT_DECIMAL_EXPR} AS money FROM payments)"
)

CHUNKED_PAYMENTS_CTES = f"""{DECIMAL_PAYMENTS_CTE},
chunked AS (
    SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS position, position // 20000 AS chunk_seq
    FROM priced
)"""

SINGLE_CHUNK_CTES = (
    f"{DECIMAL_PAYMENTS_CTE}, chunked AS (SELECT *, 0 AS chunk_seq FROM priced)"
)

# CTEs for the three detection patterns. They require an input relation named `chunked`.
PATTERN_DETECTION_CTES = """
ledger AS (
    SELECT chunk_seq, merchant AS merchant_id, chunk_count,
        (coalesce(total_transactions, 0)
            + sum(chunk_count) OVER (PARTITION BY merchant ORDER BY chunk_seq))::bigint
            AS running_total,
        running_total > 10000 AS eligible
    FROM (SELECT chunk_seq, merchant, count(*) AS chunk_count FROM chunked GROUP BY ALL)
    LEFT JOIN prior_merchant_stats p ON p.merchant_id = merchant
    WHERE merchant IS NOT NULL
),
ranked AS (
    SELECT chunk_seq, merchant AS merchant_id, customer AS customer_name,
        count(*) AS payment_count,
        count(*) OVER (PARTITION BY chunk_seq, merchant) AS customer_count,
        row_number() OVER (
            PARTITION BY chunk_seq, merchant ORDER BY count(*) DESC, customer NULLS FIRST
        ) AS place
    FROM chunked GROUP BY chunk_seq, merchant, customer
    QUALIFY place <= greatest(1, customer_count // 100)
),
candidates AS (
    SELECT ranked.* FROM ranked JOIN ledger USING (chunk_seq, merchant_id) WHERE eligible
),
upgrades AS (
    SELECT chunk_seq, merchant_id,
        row_number() OVER (
            PARTITION BY chunk_seq, merchant_id ORDER BY weight NULLS FIRST, source
        ) AS pick_no,
        customer_name, weight, 'PatId1' AS pattern_id, 'UPGRADE' AS action_type
    FROM candidates JOIN customer_importance ON source = customer_name
    QUALIFY pick_no <= greatest(1, count(*) OVER (PARTITION BY chunk_seq, merchant_id) // 100)
        AND customer_name <> ''
),
children AS (
    SELECT chunk_seq, customer AS customer_name, merchant AS merchant_id,
        count(*) AS transaction_count, sum(money)::double / count(money) AS avg_amount,
        'PatId2' AS pattern_id, 'CHILD' AS action_type
    FROM chunked GROUP BY chunk_seq, customer, merchant
    HAVING count(*) >= 50 AND sum(money) < 30 * count(money)
),
gaps AS (
    SELECT chunk_seq, merchant AS merchant_id,
        count(DISTINCT customer) FILTER (gender = 'M') AS male_count,
        count(DISTINCT customer) FILTER (gender = 'F') AS female_count,
        'PatId3' AS pattern_id, 'DEI-NEEDED' AS action_type, '' AS customer_name
    FROM chunked GROUP BY chunk_seq, merchant
    HAVING female_count > 100 AND female_count < male_count
),
detections AS (
    SELECT chunk_seq, pattern_id, action_type, customer_name, merchant_id FROM upgrades
    UNION ALL SELECT chunk_seq, pattern_id, action_type, customer_name, merchant_id FROM children
    UNION ALL SELECT chunk_seq, pattern_id, action_type, customer_name, merchant_id FROM gaps
)"""

_CSV_FIELD_REGEX = '"(?:[^"]|"")*"|[^",]*'

# Parse each line into unquoted fields (null if malformed) and extract each file's header.
SPLIT_LINES_CTES = f"""
split_lines AS (
    SELECT *, CASE WHEN line <> '' AND regexp_full_match(line, '({_CSV_FIELD_REGEX})(,({_CSV_FIELD_REGEX}))*') THEN [
        CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(',' || line, ',({_CSV_FIELD_REGEX})', 1)
    ] END AS fields
    FROM file_lines
),
headers AS (
    SELECT path, line_no AS header_no, line AS header, coalesce(fields, []) AS names
    FROM split_lines QUALIFY line_no = min(line_no) OVER (PARTITION BY path)
)"""

_FIELD_CAST_TEMPLATES = {
    "string": "nullif({0}, '')",
    "double": r"CASE WHEN regexp_full_match({0}, '-?[0-9]+(\.[0-9]+)?') THEN {0}::double END",
    "bigint": r"try_cast(regexp_extract({0}, '^(-?[0-9]+)(\.0+)?$', 1) AS bigint)",
}


def build_loaded_rows_ctes(layout: schemas.FileLayout) -> str:
    """Build CTEs defining ``loaded``: typed rows from the layout's files with valid headers."""
    select_list = ", ".join(
        _FIELD_CAST_TEMPLATES[dtype].format(f"fields[list_position(names, '{name}')]")
        + f" AS {name.lower()}"
        for name, dtype in layout.header.items()
    )
    return f"""{SPLIT_LINES_CTES},
loaded AS (
    SELECT path, line_no, {select_list}
    FROM split_lines JOIN headers USING (path)
    WHERE starts_with(path, '{layout.folder}') AND list_has_all(names, {list(layout.header)})
        AND line <> header AND len(fields) = len(names)
)"""


def build_importance_files_query() -> str:
    """Build a subquery that selects the rows of the importance files."""
    columns = ", ".join(schemas.IMPORTANCE_SCHEMA)
    return f"(WITH {build_loaded_rows_ctes(schemas.IMPORTANCE_FILE_LAYOUT)} SELECT {columns} FROM loaded)"


def build_chunked_lines_ctes() -> str:
    """Build CTEs defining ``chunked``: the payment files concatenated and split into chunks."""
    return f"""{build_loaded_rows_ctes(schemas.PAYMENT_FILE_LAYOUT)},
chunked AS (
    SELECT *, {AMOUNT_DECIMAL_EXPR} AS money, row_number() OVER (ORDER BY path, line_no) - 1 AS position,
        position // 20000 AS chunk_seq
    FROM loaded
)"""


def build_pending_chunks_ctes(condition: str = "true") -> str:
    """Build CTEs for pending chunks matching a condition (``queue``) and their rows (``chunked``)."""
    return f"""{build_loaded_rows_ctes(schemas.PAYMENT_FILE_LAYOUT)},
queue AS (
    SELECT chunk_id, path, row_number() OVER (ORDER BY created_at NULLS LAST, chunk_id) AS chunk_seq
    FROM chunk_manifest WHERE NOT processed AND {condition}
),
chunked AS (SELECT *, {AMOUNT_DECIMAL_EXPR} AS money FROM loaded JOIN queue USING (path))"""
