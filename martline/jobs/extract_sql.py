"""DuckDB statements of the extract jobs (provenance timestamps excluded where they are run-dependent)."""

EXTRACT_BY_SOURCE_QUERY_ROWS_SQL = """
SELECT txn_id, line_no, date_key, store_id, quantity FROM sales_txn WHERE store_id = 'S0001' AND quantity > 0
"""

SCAN_SALES_PARTITION_ROWS_SQL = """
SELECT txn_id, line_no, date_key, store_id, customer_id, product_id, quantity, unit_price, updated_at
FROM sales_txn WHERE date_key = 20240315
"""

LAND_RAW_SALES_ROWS_SQL = """
SELECT * FROM sales_txn
WHERE updated_at >= TIMESTAMPTZ '2024-03-15 00:00:00+00' AND updated_at < TIMESTAMPTZ '2024-03-16 00:00:00+00'
"""

INCREMENTAL_SALES_EXTRACT_SQL = """
SELECT txn_id, line_no, date_key, store_id, customer_id, product_id, quantity, updated_at,
       (SELECT max(updated_at) FROM sales_txn WHERE updated_at > TIMESTAMPTZ '2025-06-01 00:00:00+00') AS new_mark
FROM sales_txn WHERE updated_at > TIMESTAMPTZ '2025-06-01 00:00:00+00'
"""

NEXT_INCREMENT_PREVIEW_SQL = """
SELECT updated_at, txn_id, line_no, store_id, product_id, quantity FROM sales_txn
WHERE updated_at > TIMESTAMPTZ '2025-06-01 00:00:00+00'
ORDER BY updated_at, txn_id, line_no LIMIT 5
"""
