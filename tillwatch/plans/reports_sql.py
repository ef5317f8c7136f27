"""DuckDB reference queries for the report plans."""

from tillwatch.plans.shared_sql import DECIMAL_PAYMENTS_CTE

_LINKS = """
links AS (
    SELECT DISTINCT customer, merchant FROM payments WHERE customer <> '' AND merchant <> ''
)"""

_PAIRS = f"""{_LINKS},
sizes AS (SELECT merchant, count(*) AS n FROM links GROUP BY merchant),
pairs AS (
    SELECT a.merchant AS merchant_a, b.merchant AS merchant_b, count(*) AS shared_customers
    FROM links a JOIN links b ON a.customer = b.customer AND a.merchant < b.merchant
    GROUP BY ALL HAVING shared_customers >= 20
)"""

CUSTOMER_PROFILES = f"""WITH {DECIMAL_PAYMENTS_CTE},
spending AS (
    SELECT customer, count(*) AS payment_count, count(DISTINCT merchant) AS merchant_count,
        sum(money)::decimal(25,2) AS total_amount,
        arg_max(gender, row_no) FILTER (gender IS NOT NULL) AS last_gender
    FROM priced WHERE customer <> '' GROUP BY customer
),
favourites AS (
    SELECT customer, merchant AS top_merchant FROM payments WHERE merchant IS NOT NULL
    GROUP BY customer, merchant
    QUALIFY row_number() OVER (PARTITION BY customer ORDER BY count(*) DESC, merchant) = 1
),
weights AS (
    SELECT source AS customer, count(*) AS n, avg(weight) FILTER (isfinite(weight)) AS mean_weight
    FROM customer_importance GROUP BY source
)
SELECT customer, payment_count, merchant_count, total_amount, top_merchant, last_gender,
    coalesce(n, 0) AS importance_rows, mean_weight
FROM spending LEFT JOIN favourites USING (customer) LEFT JOIN weights USING (customer)
"""

CUSTOMER_ATTRIBUTE_HISTORY = """
WITH marked AS (
    SELECT *, gender IS DISTINCT FROM lag(gender) OVER in_order
        OR zipcodeori IS DISTINCT FROM lag(zipcodeori) OVER in_order AS changed
    FROM payments
    WHERE customer <> '' AND step IS NOT NULL AND gender IS NOT NULL AND zipcodeori IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer ORDER BY step, row_no)
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY customer ORDER BY step, row_no)
        AS version_no
    FROM marked
)
SELECT customer, version_no, gender, zipcodeori, min(step) AS from_step,
    lead(min(step)) OVER (PARTITION BY customer ORDER BY version_no) AS to_step,
    count(*) AS payment_count
FROM numbered GROUP BY customer, version_no, gender, zipcodeori
"""

CUSTOMER_VELOCITY = f"""WITH {DECIMAL_PAYMENTS_CTE}
SELECT DISTINCT customer, step, count(*) OVER last_day AS payment_count,
    count(DISTINCT merchant) OVER last_day AS merchant_count,
    coalesce(sum(money) OVER last_day, 0)::decimal(25,2) AS total_amount
FROM priced WHERE customer <> '' AND step IS NOT NULL
WINDOW last_day AS (PARTITION BY customer ORDER BY step RANGE 23 PRECEDING)
QUALIFY payment_count >= 20
"""

IMPORTANCE_COVERAGE = f"""WITH {_LINKS},
rated AS (
    SELECT DISTINCT source AS customer, target AS merchant FROM customer_importance
    WHERE source <> '' AND target <> ''
),
flagged AS (
    SELECT merchant, l.customer IS NOT NULL AS paid, r.customer IS NOT NULL AS here,
        customer IN (SELECT customer FROM rated) AS anywhere
    FROM links l FULL JOIN rated r USING (customer, merchant)
)
SELECT merchant AS merchant_id, count(*) FILTER (paid) AS paying_customers,
    count(*) FILTER (paid AND here) AS rated_here,
    count(*) FILTER (paid AND NOT here AND anywhere) AS rated_elsewhere,
    count(*) FILTER (paid AND NOT anywhere) AS unrated,
    count(*) FILTER (NOT paid) AS rated_not_paying
FROM flagged GROUP BY merchant
"""

MERCHANT_DAILY_TREND = f"""WITH {DECIMAL_PAYMENTS_CTE},
days AS (
    SELECT merchant AS merchant_id, floor(step / 24)::bigint AS day_no, count(*) AS payment_count,
        coalesce(sum(money), 0)::decimal(25,2) AS total_amount
    FROM priced WHERE merchant IS NOT NULL AND step IS NOT NULL GROUP BY ALL
)
SELECT d.*,
    coalesce(max(e.payment_count) FILTER (e.day_no = d.day_no - 1), 0) AS previous_day_count,
    sum(e.payment_count)::bigint AS week_count, sum(e.total_amount)::decimal(25,2) AS week_amount
FROM days d
JOIN days e ON e.merchant_id = d.merchant_id AND e.day_no BETWEEN d.day_no - 6 AND d.day_no
GROUP BY ALL
"""

MERCHANT_RETENTION = """
WITH weeks AS (
    SELECT merchant, customer, floor(step / 168)::bigint AS week_no,
        min(week_no) OVER (PARTITION BY merchant, customer) AS cohort_week
    FROM payments WHERE customer <> '' AND merchant <> '' AND step IS NOT NULL
),
active AS (
    SELECT merchant AS merchant_id, cohort_week, week_no - cohort_week AS weeks_later,
        count(DISTINCT customer) AS active_customers
    FROM weeks GROUP BY ALL
)
SELECT a.*, c.active_customers AS cohort_size, a.active_customers / c.active_customers AS retention
FROM active a JOIN active c USING (merchant_id, cohort_week) WHERE c.weeks_later = 0
"""

AMOUNT_OUTLIERS = f"""WITH {DECIMAL_PAYMENTS_CTE},
quartiles AS (
    SELECT merchant, list(money ORDER BY money)[ceil(count(*) / 4)::bigint] AS q1,
        list(money ORDER BY money)[ceil(3 * count(*) / 4)::bigint] AS q3
    FROM priced WHERE money IS NOT NULL GROUP BY merchant HAVING count(*) >= 30
)
SELECT row_no, merchant, money AS amount, q1, q3
FROM priced JOIN quartiles USING (merchant) WHERE money > q3 + 3 * (q3 - q1)
"""

SPEND_CUBE = f"""WITH {DECIMAL_PAYMENTS_CTE},
banded AS (
    SELECT *, CASE WHEN gender IN ('M', 'F') THEN gender ELSE 'other' END AS gender_group,
        floor(age / 10)::bigint * 10 AS age_band
    FROM priced
)
SELECT grouping(category, gender_group, age_band)::int AS rolled_up, category, gender_group,
    age_band, count(*) AS payment_count, count(DISTINCT customer) AS customer_count,
    count(*) FILTER (fraud = 1) AS fraud_count, sum(money)::decimal(25,2) AS total_amount
FROM banded GROUP BY CUBE (category, gender_group, age_band) HAVING count(*) > 0
"""

MERCHANT_OVERLAP = f"""WITH {_PAIRS}
SELECT pairs.*, a.n AS customers_a, b.n AS customers_b,
    shared_customers / (a.n + b.n - shared_customers) AS jaccard
FROM pairs JOIN sizes a ON a.merchant = merchant_a JOIN sizes b ON b.merchant = merchant_b
"""

MERCHANT_ASSOCIATION_RULES = f"""WITH {_PAIRS},
everyone AS (SELECT count(DISTINCT customer) AS n FROM links),
common AS (SELECT * FROM links JOIN sizes USING (merchant) WHERE 100 * n >= (FROM everyone)),
triples AS (
    SELECT a.merchant AS merchant_a, b.merchant AS merchant_b, c.merchant AS then_merchant,
        c.n AS then_customers, count(*) AS support_count
    FROM common a
    JOIN common b ON b.customer = a.customer AND a.merchant < b.merchant
    JOIN common c ON c.customer = a.customer AND c.merchant NOT IN (a.merchant, b.merchant)
    GROUP BY ALL
)
SELECT merchant_a, merchant_b, then_merchant, support_count,
    support_count / shared_customers AS confidence,
    support_count / shared_customers / (then_customers / (FROM everyone)) AS lift
FROM triples JOIN pairs USING (merchant_a, merchant_b)
WHERE support_count >= 20 AND 100 * support_count >= (FROM everyone) AND confidence >= 0.5
"""
