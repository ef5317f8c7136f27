"""DuckDB reference queries for the detection plans."""

from tillwatch.plans.shared_sql import (
    CHUNKED_PAYMENTS_CTES,
    PATTERN_DETECTION_CTES,
    SINGLE_CHUNK_CTES,
)

_PER_CHUNK = f"WITH {CHUNKED_PAYMENTS_CTES}, {PATTERN_DETECTION_CTES}"
_WHOLE_HISTORY = f"WITH {SINGLE_CHUNK_CTES}, {PATTERN_DETECTION_CTES}"

DETECT_UPGRADE = f"{_PER_CHUNK} SELECT * FROM upgrades"

DETECT_CHILD = f"{_PER_CHUNK} SELECT * FROM children"

DETECT_DEI = f"{_PER_CHUNK} SELECT * FROM gaps"

DETECT_WHOLE_HISTORY = f"{_WHOLE_HISTORY} SELECT * EXCLUDE (chunk_seq) FROM detections"

DETECT_UPGRADE_OWN_MERCHANT = f"""{_WHOLE_HISTORY},
taken AS (
    SELECT merchant_id, customer_name, payment_count
    FROM candidates JOIN customer_importance ON source = customer_name AND target = merchant_id
    QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY weight NULLS FIRST, source)
        <= greatest(1, count(*) OVER (PARTITION BY merchant_id) // 100)
)
SELECT *, count(*) AS rows_taken FROM taken WHERE customer_name <> '' GROUP BY ALL
"""

UPGRADE_CANDIDATES = f"""{_PER_CHUNK}
SELECT chunk_seq, merchant_id, place, customer_name, payment_count, customer_count FROM candidates
"""

UPGRADE_CUTOFFS = f"""{_PER_CHUNK}
SELECT chunk_seq, merchant_id, customer_count, greatest(1, customer_count // 100) AS top_count,
    count(source) AS weight_count,
    CASE WHEN weight_count = 0 THEN 0 ELSE greatest(1, weight_count // 100) END AS bottom_count
FROM candidates LEFT JOIN customer_importance ON source = customer_name
GROUP BY chunk_seq, merchant_id, customer_count
"""

MERCHANT_RUNNING_TOTALS = f"{_PER_CHUNK} SELECT * FROM ledger"

ELIGIBLE_MERCHANTS = f"""WITH {CHUNKED_PAYMENTS_CTES},
counted AS (
    SELECT merchant AS merchant_id, row_no, chunk_seq,
        row_number() OVER (PARTITION BY merchant ORDER BY row_no) AS n
    FROM chunked WHERE merchant IS NOT NULL
),
opened AS (
    SELECT *, coalesce(total_transactions, 0) AS prior_total
    FROM counted FULL JOIN prior_merchant_stats USING (merchant_id)
)
SELECT merchant_id, prior_total, prior_total + count(n) AS final_total,
    min(row_no) FILTER (prior_total + n = 10001) AS crossing_row_no,
    min(chunk_seq) FILTER (prior_total + n = 10001) AS crossing_chunk_seq
FROM opened GROUP BY merchant_id, prior_total HAVING final_total > 10000
"""

ELIGIBLE_PAYMENTS = f"""{_PER_CHUNK}
SELECT row_no, c.chunk_seq, merchant, customer, amount
FROM chunked c JOIN ledger l ON l.chunk_seq = c.chunk_seq AND merchant_id = merchant
WHERE eligible
"""

TOP_CUSTOMERS_PER_MERCHANT = f"""{_WHOLE_HISTORY}
SELECT merchant_id, place, customer_name, payment_count, customer_count
FROM ranked WHERE merchant_id IS NOT NULL
"""

DETECTION_COUNTS_PER_CHUNK = f"""{_PER_CHUNK},
eligible_since AS (
    SELECT merchant_id, chunk_seq AS since FROM ledger WHERE eligible
    UNION ALL SELECT merchant_id, 0 FROM prior_merchant_stats WHERE total_transactions > 10000
),
found AS (SELECT chunk_seq AS seq, pattern_id FROM detections)
SELECT chunk_seq, count(*) AS row_count, count(*) - count(merchant) AS null_merchant_rows,
    count(DISTINCT merchant) AS merchant_count,
    (SELECT count(DISTINCT merchant_id) FROM eligible_since WHERE since <= chunk_seq)
        AS eligible_count,
    (SELECT count(*) FROM found WHERE seq = chunk_seq AND pattern_id = 'PatId1') AS upgrade_count,
    (SELECT count(*) FROM found WHERE seq = chunk_seq AND pattern_id = 'PatId2') AS child_count,
    (SELECT count(*) FROM found WHERE seq = chunk_seq AND pattern_id = 'PatId3') AS dei_count
FROM chunked GROUP BY chunk_seq
"""

NEW_DETECTIONS = f"""{_PER_CHUNK}
SELECT pattern_id, customer_name, merchant_id, action_type, min(chunk_seq) AS first_chunk_seq,
    max(chunk_seq) AS last_chunk_seq, count(*) AS detection_count
FROM detections d
WHERE NOT EXISTS (
    SELECT 1 FROM prior_detections p
    WHERE p.pattern_id = d.pattern_id
        AND p.customer_name IS NOT DISTINCT FROM d.customer_name
        AND p.merchant_id IS NOT DISTINCT FROM d.merchant_id
)
GROUP BY ALL
"""

DETECTION_STREAKS = f"""{_PER_CHUNK},
islands AS (
    SELECT *, chunk_seq - dense_rank() OVER (
        PARTITION BY pattern_id, customer_name, merchant_id ORDER BY chunk_seq
    ) AS island
    FROM detections
)
SELECT pattern_id, customer_name, merchant_id, min(chunk_seq) AS first_chunk_seq,
    max(chunk_seq) AS last_chunk_seq, count(*) AS detection_count,
    max(chunk_seq) = (SELECT max(chunk_seq) FROM chunked) AS ongoing
FROM islands GROUP BY pattern_id, customer_name, merchant_id, island
"""

DETECTION_FRAUD_RATES = f"""{_PER_CHUNK},
flags AS (
    SELECT customer_name AS customer, merchant_id AS merchant,
        CASE WHEN count(DISTINCT action_type) = 2 THEN 'BOTH' ELSE min(action_type) END AS action
    FROM detections WHERE pattern_id <> 'PatId3' GROUP BY ALL
)
SELECT coalesce(action, 'NONE') AS flag, count(DISTINCT (customer, merchant)) AS pair_count,
    count(*) AS payment_count, count(*) FILTER (fraud IN (0, 1)) AS labelled_count,
    count(*) FILTER (fraud = 1) AS fraud_count,
    fraud_count / nullif(labelled_count, 0) AS fraud_rate
FROM payments LEFT JOIN flags USING (customer, merchant)
WHERE customer IS NOT NULL AND merchant IS NOT NULL GROUP BY flag
"""

CHILD_EVIDENCE = f"""WITH {CHUNKED_PAYMENTS_CTES}
SELECT row_no, chunk_seq, customer, merchant, step, money AS amount,
    count(*) OVER so_far AS payment_no,
    coalesce(sum(money) OVER so_far, 0)::decimal(25,2) AS running_amount
FROM chunked
WINDOW pair AS (PARTITION BY chunk_seq, customer, merchant),
    so_far AS (PARTITION BY chunk_seq, customer, merchant ORDER BY row_no)
QUALIFY count(*) OVER pair >= 50 AND sum(money) OVER pair < 30 * count(money) OVER pair
"""

CHILD_THRESHOLD_SWEEP = f"""WITH {CHUNKED_PAYMENTS_CTES},
settings AS (
    SELECT min_count, unnest([10, 20, 30, 50]) AS mean_below
    FROM (SELECT unnest([10, 25, 50, 100]) AS min_count)
),
pairs AS (
    SELECT customer, merchant, count(*) AS n, count(money) AS priced_count, sum(money) AS total
    FROM chunked GROUP BY chunk_seq, customer, merchant
)
SELECT min_count, mean_below, count(n) AS detection_count,
    coalesce(sum(n), 0)::bigint AS payment_count,
    count(DISTINCT customer) AS customer_count, count(DISTINCT merchant) AS merchant_count
FROM settings LEFT JOIN pairs ON n >= min_count AND total < mean_below * priced_count
GROUP BY ALL
"""

CHILD_SLIDING_WINDOW = f"""WITH {CHUNKED_PAYMENTS_CTES},
judged AS (
    SELECT customer, merchant, row_no,
        count(*) OVER span >= 50 AND sum(money) OVER span < 30 * count(money) OVER span AS hit,
        count(*) OVER cut >= 50 AND sum(money) OVER cut < 30 * count(money) OVER cut AS caught
    FROM chunked
    WINDOW cut AS (PARTITION BY customer, merchant, chunk_seq),
        span AS (PARTITION BY customer, merchant ORDER BY position RANGE 19999 PRECEDING)
)
SELECT customer AS customer_name, merchant AS merchant_id,
    min(row_no) FILTER (hit) AS first_hit_row_no, count(*) FILTER (hit) AS hit_count,
    count(*) FILTER (caught) > 0 AS caught_by_chunks
FROM judged GROUP BY customer, merchant HAVING hit_count > 0
"""
