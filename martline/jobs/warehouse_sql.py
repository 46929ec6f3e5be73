"""DuckDB statements of the warehouse load jobs, for comparison in tests."""

from martline.jobs.common import DIM_CUSTOMER_SQL, SALES_FACTS_SQL

_LATEST_LINES = """
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_id, line_no ORDER BY updated_at DESC) AS rn FROM sales_txn)
    WHERE rn = 1
)"""


def _current(table: str, key: str) -> str:
    return (f"(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY updated_at DESC)"
            f" AS rn FROM {table}) WHERE rn = 1)")


MONTH_SALES_OF_DATE_SQL = SALES_FACTS_SQL + """
SELECT txn_id, line_no, date_key, customer_id, net_amount FROM facts WHERE date_key // 100 = 202402
"""

_REVENUE = """
, revenue AS (
    SELECT txn_id, line_no, date_key, product_id, customer_id, f.channel_id, f.source_id,
           net_amount AS revenue_amount, cost_amount, profit_amount,
           CAST(round(net_amount * tax_rate, 2) AS DECIMAL(10,2)) AS tax_amount,
           CAST(discount_amount AS DECIMAL(10,2)) AS discount_amount
    FROM facts f
    WHERE f.channel_id IN (SELECT channel_id FROM sales_channel) AND f.source_id IN (SELECT source_id FROM data_source)
)
"""

BUILD_REVENUE_FACTS_SQL = SALES_FACTS_SQL + _REVENUE + "SELECT * FROM revenue"

FINANCE_SNOWFLAKE_VIEW_SQL = SALES_FACTS_SQL + _REVENUE + f"""
SELECT r.txn_id, r.line_no, CAST(r.date_key // 10000 AS INTEGER) AS year,
       CAST(r.date_key // 100 % 100 AS INTEGER) AS month_number,
       c.category_name, pc.category_name AS parent_category_name, g.region_name, g.country,
       ch.channel_name, s.source_name, r.revenue_amount, r.cost_amount, r.tax_amount
FROM revenue r
LEFT JOIN {_current('product_feed', 'product_id')} p ON p.product_id = r.product_id
LEFT JOIN category_tree c ON c.category_id = p.category_id
LEFT JOIN category_tree pc ON pc.category_id = c.parent_category_id
LEFT JOIN {_current('customer_feed', 'customer_id')} cu ON cu.customer_id = r.customer_id
LEFT JOIN geo_region g ON g.region_id = cu.region_id
LEFT JOIN sales_channel ch ON ch.channel_id = r.channel_id
LEFT JOIN data_source s ON s.source_id = r.source_id
"""

NEW_CUSTOMERS_IN_BATCH_SQL = """
SELECT customer_id, customer_name, email, batch_id, updated_at FROM customer_feed
WHERE batch_id = 1311
  AND (customer_id IS NULL OR customer_id NOT IN (
      SELECT customer_id FROM customer_feed WHERE batch_id < 1311 AND customer_id IS NOT NULL))
"""

CHANGED_CUSTOMERS_IN_BATCH_SQL = f"""
WITH staged AS (
    SELECT DISTINCT customer_id, updated_at, customer_name, email, phone, segment, address
    FROM customer_feed WHERE batch_id = 1311
), cur AS {_current('(SELECT * FROM customer_feed WHERE batch_id < 1311)', 'customer_id')},
d AS (
    SELECT s.*, list_filter([
        CASE WHEN s.customer_name IS DISTINCT FROM c.customer_name THEN 'customer_name' END,
        CASE WHEN s.email IS DISTINCT FROM c.email THEN 'email' END,
        CASE WHEN s.phone IS DISTINCT FROM c.phone THEN 'phone' END,
        CASE WHEN s.segment IS DISTINCT FROM c.segment THEN 'segment' END,
        CASE WHEN s.address IS DISTINCT FROM c.address THEN 'address' END], lambda x: x IS NOT NULL) AS changed_columns
    FROM staged s JOIN cur c ON c.customer_id = s.customer_id
)
SELECT * FROM d WHERE len(changed_columns) > 0
"""

KEYS_IN_BATCH_AND_DIMENSION_SQL = """
SELECT DISTINCT customer_id FROM customer_feed
WHERE batch_id = 1311 AND customer_id IN (SELECT customer_id FROM customer_feed WHERE batch_id < 1311)
"""

RESOLVE_CUSTOMER_VERSION_SQL = "WITH " + _LATEST_LINES.strip() + DIM_CUSTOMER_SQL + """
, lines AS (
    SELECT txn_id, line_no, customer_id, CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS sale_date
    FROM latest WHERE customer_id IS NOT NULL
)
SELECT l.txn_id, l.line_no, l.customer_id, l.sale_date, d.effective_date AS version_effective_date,
       d.segment AS segment_at_sale
FROM lines l LEFT JOIN dim_customer d
  ON d.customer_id = l.customer_id AND d.effective_date <= l.sale_date AND l.sale_date < d.expiry_date
"""

SEGMENT_SALES_AS_OF_SQL = SALES_FACTS_SQL + DIM_CUSTOMER_SQL + """
, fd AS (SELECT *, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM facts)
SELECT CAST(year(f.day) AS INTEGER) AS year, v.segment AS segment_at_sale, c.segment AS current_segment,
       count(*) AS lines, CAST(sum(f.net_amount) AS DECIMAL(22,2)) AS net_total
FROM fd f
LEFT JOIN dim_customer v ON v.customer_id = f.customer_id AND v.effective_date <= f.day AND f.day < v.expiry_date
LEFT JOIN dim_customer c ON c.customer_id = f.customer_id AND c.is_current = 'Y'
GROUP BY 1, 2, 3
"""

UPSERT_PRODUCTS_SQL = f"""
WITH t AS {_current("(SELECT * FROM product_feed WHERE updated_at < TIMESTAMPTZ '2024-01-01 00:00:00+00')",
                    'product_id')},
s AS {_current("(SELECT * FROM product_feed WHERE updated_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00')",
               'product_id')}
SELECT product_id, product_name, category_id, brand_id, unit_price, cost_price, is_active, updated_at FROM s
UNION ALL
SELECT product_id, product_name, category_id, brand_id, unit_price, cost_price, is_active, updated_at FROM t
WHERE product_id NOT IN (SELECT product_id FROM s)
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH per_line AS (
    SELECT txn_id, line_no, arg_min(sale_ts, updated_at) AS sale_ts, min(updated_at) AS first_seen,
           count(DISTINCT updated_at) AS versions
    FROM sales_txn GROUP BY txn_id, line_no
), l AS (
    SELECT CAST(timezone('UTC', sale_ts) AS DATE) AS sale_date,
           CAST(timezone('UTC', first_seen) AS DATE) - CAST(timezone('UTC', sale_ts) AS DATE) AS lag, versions
    FROM per_line
)
SELECT sale_date, count(*) AS lines, count(*) FILTER (WHERE lag > 0) AS late_lines,
       CAST(coalesce(max(lag) FILTER (WHERE lag > 0), 0) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE versions > 1) AS corrected_lines
FROM l GROUP BY sale_date
"""

SALES_STAR_VIEW_SQL = "WITH " + _LATEST_LINES.strip() + f"""
, priced AS (
    SELECT *, CAST(round(quantity * unit_price, 2) AS DECIMAL(12,2)) AS gross FROM latest
)
SELECT l.txn_id, l.line_no, l.date_key, l.customer_id, l.product_id, l.store_id, l.quantity, l.unit_price,
       CAST(l.gross - CAST(round(l.gross * coalesce(l.discount_rate, 0) * 0.01, 2) AS DECIMAL(12,2))
            AS DECIMAL(12,2)) AS net_amount,
       c.customer_name, c.segment, cg.region_name AS customer_region, p.product_name, p.brand_id, ct.category_name,
       s.store_name, sg.region_name AS store_region
FROM priced l
LEFT JOIN {_current('customer_feed', 'customer_id')} c ON c.customer_id = l.customer_id
LEFT JOIN geo_region cg ON cg.region_id = c.region_id
LEFT JOIN {_current('product_feed', 'product_id')} p ON p.product_id = l.product_id
LEFT JOIN category_tree ct ON ct.category_id = p.category_id
LEFT JOIN {_current('store_master', 'store_id')} s ON s.store_id = l.store_id
LEFT JOIN geo_region sg ON sg.region_id = s.region_id
"""
