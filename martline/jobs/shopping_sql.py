"""DuckDB statements of the jobs on customers' shopping."""

from martline.jobs.common import DIM_CUSTOMER_SQL, SALES_FACTS_SQL

CUSTOMER_MONTH_FEATURES_SQL = SALES_FACTS_SQL + DIM_CUSTOMER_SQL + """
, sold AS (
    SELECT customer_id, txn_id, net_amount, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM facts
), starts AS (
    SELECT customer_id, CAST(unnest(generate_series(date_trunc('month', min(day)) + INTERVAL 1 MONTH,
                                                    (SELECT max(day) FROM sold)::TIMESTAMP, INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM sold GROUP BY customer_id
)
SELECT m.customer_id, m.month_start, count(DISTINCT txn_id) FILTER (day < month_start) AS receipts_before,
       CAST(sum(net_amount) FILTER (day < month_start) AS DECIMAL(22,2)) AS net_before,
       CAST(coalesce(sum(net_amount) FILTER (day < month_start AND day >= month_start - 90), 0) AS DECIMAL(22,2)) AS net_90_days,
       CAST(month_start - max(day) FILTER (day < month_start) AS INT) AS days_since_last,
       any_value(v.segment) AS segment,
       count(*) FILTER (date_trunc('month', day) = month_start) > 0 AS bought
FROM starts m JOIN sold s ON s.customer_id = m.customer_id
LEFT JOIN dim_customer v ON v.customer_id = m.customer_id AND effective_date <= month_start AND month_start < expiry_date
GROUP BY m.customer_id, m.month_start
"""

CUSTOMER_RETENTION_SQL = SALES_FACTS_SQL + """
, dated AS (
    SELECT customer_id, net_amount, date_key // 100 AS month, min(date_key // 100) OVER (PARTITION BY customer_id) AS cohort
    FROM facts
), sizes AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY cohort
)
SELECT cohort AS cohort_month, CAST((month // 100 - cohort // 100) * 12 + month % 100 - cohort % 100 AS INT) AS months_since,
       count(DISTINCT customer_id) AS customers, cohort_size, count(DISTINCT customer_id) / cohort_size AS retention,
       CAST(sum(net_amount) AS DECIMAL(22,2)) AS net_total
FROM dated JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_size
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = SALES_FACTS_SQL + """
, items AS (SELECT DISTINCT txn_id, product_id FROM facts),
counts AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
total AS (SELECT count(DISTINCT txn_id) AS n FROM items)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS receipts, ca.n AS receipts_a, cb.n AS receipts_b,
       count(*)::DOUBLE * total.n / (ca.n::DOUBLE * cb.n) AS lift
FROM items a JOIN items b ON a.txn_id = b.txn_id AND a.product_id < b.product_id
JOIN counts ca ON ca.product_id = a.product_id JOIN counts cb ON cb.product_id = b.product_id, total
GROUP BY a.product_id, b.product_id, ca.n, cb.n, total.n
"""
