"""DuckDB statements of the summary and mart jobs, for comparison in tests."""

from martline.jobs.common import DIM_CUSTOMER_SQL, DIM_PRODUCT_SQL, DIM_STORE_SQL, SALES_FACTS_SQL

DAILY_SALES_SUMMARY_SQL = SALES_FACTS_SQL + """
SELECT date_key, count(*) AS total_transactions,
       CAST(sum(quantity_sold) AS DECIMAL(20,2)) AS total_quantity,
       CAST(sum(gross_amount) AS DECIMAL(22,2)) AS total_gross_amount,
       CAST(sum(discount_amount) AS DECIMAL(22,2)) AS total_discount,
       CAST(sum(net_amount) AS DECIMAL(22,2)) AS total_net_amount,
       CAST(sum(cost_amount) AS DECIMAL(22,2)) AS total_cost,
       CAST(sum(profit_amount) AS DECIMAL(22,2)) AS total_profit,
       CAST(sum(net_amount) AS DOUBLE) / count(*) AS avg_transaction_value,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT product_id) AS unique_products
FROM facts GROUP BY date_key
"""

MONTHLY_SALES_SUMMARY_SQL = SALES_FACTS_SQL + """
SELECT CAST(date_key // 10000 AS INTEGER) AS year, CAST(date_key // 100 % 100 AS INTEGER) AS month_number,
       strftime(make_date(CAST(date_key // 10000 AS INTEGER), CAST(date_key // 100 % 100 AS INTEGER), 1), '%B') AS month_name,
       count(*) AS total_transactions,
       CAST(sum(quantity_sold) AS DECIMAL(20,2)) AS total_quantity,
       CAST(sum(gross_amount) AS DECIMAL(22,2)) AS total_gross_amount,
       CAST(sum(discount_amount) AS DECIMAL(22,2)) AS total_discount,
       CAST(sum(net_amount) AS DECIMAL(22,2)) AS total_net_amount,
       CAST(sum(cost_amount) AS DECIMAL(22,2)) AS total_cost,
       CAST(sum(profit_amount) AS DECIMAL(22,2)) AS total_profit,
       CAST(sum(net_amount) AS DOUBLE) / count(*) AS avg_transaction_value,
       count(DISTINCT customer_id) AS unique_customers
FROM facts GROUP BY 1, 2, 3
"""

STORE_DAILY_SALES_SQL = SALES_FACTS_SQL + """
SELECT store_id, date_key, count(*) AS lines, count(DISTINCT txn_id) AS receipts,
       count(DISTINCT customer_id) AS customers,
       CAST(sum(net_amount) AS DECIMAL(22,2)) AS net_total,
       CAST(sum(profit_amount) AS DECIMAL(22,2)) AS profit_total
FROM facts GROUP BY store_id, date_key
"""

SALES_BY_SPEC_SQL = SALES_FACTS_SQL + """
SELECT store_id, channel_id, count(*) AS lines, CAST(sum(net_amount) AS DECIMAL(22,2)) AS net_total,
       count(DISTINCT customer_id) AS customers, avg(CAST(quantity_sold AS DOUBLE)) AS avg_quantity
FROM facts GROUP BY store_id, channel_id
"""

MONTHLY_CATEGORY_REGION_MART_SQL = SALES_FACTS_SQL + DIM_PRODUCT_SQL + DIM_STORE_SQL + """
, fd AS (
    SELECT *, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM facts
    WHERE date_key // 10000 >= 2024
)
SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month_number,
       strftime(day, '%B') AS month_name, c.category_name, g.region_name AS region,
       count(*) AS total_transactions,
       CAST(sum(quantity_sold) AS DECIMAL(20,2)) AS total_quantity,
       CAST(sum(gross_amount) AS DECIMAL(22,2)) AS total_gross_amount,
       CAST(sum(discount_amount) AS DECIMAL(22,2)) AS total_discount,
       CAST(sum(net_amount) AS DECIMAL(22,2)) AS total_net_amount,
       CAST(sum(profit_amount) AS DECIMAL(22,2)) AS total_profit,
       CAST(sum(net_amount) AS DOUBLE) / count(*) AS avg_transaction_value
FROM fd f
JOIN dim_product p ON p.product_id = f.product_id AND p.effective_date <= f.day AND f.day < p.expiry_date
JOIN category_tree c ON c.category_id = p.category_id
JOIN dim_store s ON s.store_id = f.store_id AND s.effective_date <= f.day AND f.day < s.expiry_date
JOIN geo_region g ON g.region_id = s.region_id
GROUP BY 1, 2, 3, 4, 5
"""

CUSTOMER_ANALYTICS_MART_SQL = SALES_FACTS_SQL + DIM_CUSTOMER_SQL + """
, cur AS (
    SELECT d.customer_id, d.customer_name, d.segment, d.region_id, g.region_name, d.effective_date
    FROM dim_customer d JOIN geo_region g ON g.region_id = d.region_id WHERE d.is_current = 'Y'
), fd AS (
    SELECT customer_id, date_key, net_amount, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day
    FROM facts
)
SELECT c.customer_id, c.customer_name, c.segment, c.region_id, c.region_name,
       count(f.customer_id) AS total_orders,
       CAST(sum(f.net_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(f.net_amount) AS DOUBLE) / nullif(count(f.customer_id), 0) AS avg_order_value,
       min(f.day) AS first_purchase_date, max(f.day) AS last_purchase_date,
       count(DISTINCT f.date_key) AS active_days
FROM cur c LEFT JOIN fd f ON f.customer_id = c.customer_id AND f.day >= c.effective_date
GROUP BY 1, 2, 3, 4, 5
"""

FINANCE_MART_SQL = SALES_FACTS_SQL + """
SELECT CAST(date_key // 10000 AS INTEGER) AS year, CAST(date_key // 100 % 100 AS INTEGER) AS month_number,
       ch.channel_name, s.source_name, count(*) AS lines,
       CAST(sum(net_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(cost_amount) AS DECIMAL(22,2)) AS cost,
       CAST(sum(profit_amount) AS DECIMAL(22,2)) AS profit,
       CAST(sum(round(net_amount * tax_rate, 2)) AS DECIMAL(22,2)) AS tax,
       CAST(sum(discount_amount) AS DECIMAL(22,2)) AS discount
FROM facts f JOIN sales_channel ch ON ch.channel_id = f.channel_id JOIN data_source s ON s.source_id = f.source_id
GROUP BY 1, 2, 3, 4
"""

CATEGORY_MONTH_REPORT_SQL = """
SELECT year, month_name, category_name, region, total_net_amount FROM (
""" + MONTHLY_CATEGORY_REGION_MART_SQL + """
) WHERE year = 2024 AND category_name = 'Electronics / Serum / Soft'
ORDER BY month_number, region
"""

REVENUE_DEVELOPMENT_SQL = """
WITH rows AS (
    SELECT txn_id, line_no, updated_at, CAST(strftime(timezone('UTC', updated_at), '%Y%m') AS INT) AS arrived,
           CAST(strftime(timezone('UTC', first_value(sale_ts) OVER (PARTITION BY txn_id, line_no ORDER BY updated_at)),
                         '%Y%m') AS INT) AS sale_month,
           CAST(round(quantity * unit_price, 2) AS DECIMAL(12,2)) AS gross, discount_rate
    FROM sales_txn
), nets AS (
    SELECT * EXCLUDE (gross, discount_rate),
           gross - CAST(round(gross * coalesce(discount_rate, 0) * 0.01, 2) AS DECIMAL(12,2)) AS net FROM rows
), months AS (
    SELECT DISTINCT sale_month, arrived AS known_month FROM nets
), known AS (
    SELECT m.sale_month, m.known_month, n.net
    FROM months m JOIN nets n ON n.sale_month = m.sale_month AND n.arrived <= m.known_month
    QUALIFY row_number() OVER (PARTITION BY m.sale_month, m.known_month, txn_id, line_no ORDER BY updated_at DESC) = 1
), totals AS (
    SELECT sale_month, known_month, count(*) AS line_count, CAST(coalesce(sum(net), 0) AS DECIMAL(28,2)) AS net_total
    FROM known GROUP BY ALL
)
SELECT *, CAST(net_total - coalesce(lag(net_total) OVER (PARTITION BY sale_month ORDER BY known_month), 0) AS DECIMAL(28,2))
              AS net_change
FROM totals
"""
