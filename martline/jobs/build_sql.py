"""DuckDB statements of the jobs that load and correct the stored facts."""

from martline.jobs.common import SALES_FACTS_SQL

LOAD_SALES_FACTS_ROWS_SQL = SALES_FACTS_SQL + """
SELECT txn_id, line_no, batch_id, date_key, store_id, customer_id, product_id, promotion_key, quantity_sold, unit_price,
       gross_amount, discount_amount, net_amount, cost_amount, profit_amount
FROM facts
"""

APPLY_SALES_CORRECTIONS_SQL = SALES_FACTS_SQL + """
, old AS (
    SELECT txn_id, line_no, sum(quantity_sold) AS old_quantity, sum(net_amount) AS old_net, min(updated_at) AS oldest
    FROM facts GROUP BY txn_id, line_no
), latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_id, line_no ORDER BY updated_at DESC) AS rn FROM sales_txn)
    WHERE rn = 1
), newer AS (
    SELECT *, CAST(round(quantity * unit_price, 2) AS DECIMAL(12,2)) AS gross
    FROM latest JOIN old USING (txn_id, line_no) WHERE oldest < updated_at
), netted AS (
    SELECT *, CAST(gross - CAST(round(gross * coalesce(discount_rate, 0) * 0.01, 2) AS DECIMAL(12,2)) AS DECIMAL(12,2)) AS net
    FROM newer
), judged AS (
    SELECT *, coalesce(customer_id IN (SELECT customer_id FROM customer_feed WHERE customer_id IS NOT NULL)
                AND product_id IN (SELECT product_id FROM product_feed) AND store_id IN (SELECT store_id FROM store_master)
                AND date_key BETWEEN 20230101 AND 20251231 AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL
                AND quantity > 0 AND unit_price > 0 AND cost_price IS NOT NULL AND net > 0, FALSE) AS good
    FROM netted
)
SELECT txn_id, line_no, date_key, CASE WHEN good THEN 'restated' ELSE 'removed' END AS change,
       CAST(old_quantity AS DECIMAL(20,2)) AS old_quantity, CASE WHEN good THEN quantity END AS new_quantity,
       CAST(old_net AS DECIMAL(22,2)) AS old_net, CASE WHEN good THEN net END AS new_net
FROM judged
"""
