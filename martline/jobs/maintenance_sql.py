"""DuckDB statements of the maintenance and log jobs, for comparison in tests."""

from martline.jobs.common import SALES_FACTS_SQL

ARCHIVE_OLD_FACTS_SQL = SALES_FACTS_SQL + """
SELECT txn_id, line_no, date_key, date_key < 20240701 AS archived FROM facts
"""

PURGE_RUN_HISTORY_SQL = """
WITH purged AS (SELECT DISTINCT run_id FROM etl_run_log WHERE run_date < DATE '2024-07-01')
SELECT 'etl_run_log' AS table_name, count(*) FILTER (WHERE run_id NOT IN (SELECT run_id FROM purged)) AS rows_kept,
       count(*) FILTER (WHERE run_id IN (SELECT run_id FROM purged)) AS rows_purged FROM etl_run_log
UNION ALL
SELECT 'dq_check_log', count(*) FILTER (WHERE run_id NOT IN (SELECT run_id FROM purged)),
       count(*) FILTER (WHERE run_id IN (SELECT run_id FROM purged)) FROM dq_check_log
UNION ALL
SELECT 'lineage_log', count(*) FILTER (WHERE run_id NOT IN (SELECT run_id FROM purged)),
       count(*) FILTER (WHERE run_id IN (SELECT run_id FROM purged)) FROM lineage_log
"""

# Column names and kinds of the four profiled tables, in table order.
STAT_COLUMNS = {
    "sales_txn": [("txn_id", "n"), ("line_no", "n"), ("date_key", "n"), ("sale_ts", "ts"), ("store_id", "s"),
                  ("customer_id", "s"), ("product_id", "s"), ("promotion_key", "n"), ("channel_id", "s"),
                  ("source_id", "s"), ("quantity", "n"), ("unit_price", "n"), ("cost_price", "n"),
                  ("discount_rate", "n"), ("tax_rate", "n"), ("note", "s"), ("batch_id", "n"), ("updated_at", "ts")],
    "customer_feed": [("customer_id", "s"), ("customer_name", "s"), ("first_name", "s"), ("last_name", "s"),
                      ("email", "s"), ("phone", "s"), ("gender", "s"), ("birth_date", "d"), ("address", "s"),
                      ("city", "s"), ("state_province", "s"), ("country", "s"), ("postal_code", "s"),
                      ("region_id", "s"), ("segment", "s"), ("customer_type", "s"), ("loyalty_tier", "s"),
                      ("is_active", "s"), ("effective_date", "d"), ("batch_id", "n"), ("updated_at", "ts")],
    "product_feed": [("product_id", "s"), ("product_name", "s"), ("product_description", "s"), ("category_id", "s"),
                     ("brand_id", "n"), ("supplier_id", "n"), ("unit_price", "n"), ("cost_price", "n"),
                     ("weight", "n"), ("dimensions", "s"), ("color", "s"), ("size", "s"), ("launch_date", "d"),
                     ("discontinuation_date", "d"), ("is_active", "s"), ("updated_at", "ts")],
    "store_master": [("store_id", "s"), ("store_name", "s"), ("store_type", "s"), ("address", "s"), ("city", "s"),
                     ("state_province", "s"), ("country", "s"), ("postal_code", "s"), ("region_id", "s"),
                     ("opening_date", "d"), ("square_footage", "n"), ("number_of_employees", "n"),
                     ("closing_date", "d"), ("is_active", "s"), ("updated_at", "ts")],
}


def _text(expr: str, kind: str) -> str:
    if kind == "ts":
        return f"strftime(timezone('UTC', {expr}), '%Y-%m-%d %H:%M:%S.%f')"
    if kind == "d":
        return f"strftime({expr}, '%Y-%m-%d')"
    return f"CAST({expr} AS VARCHAR)"


TABLE_STATISTICS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(DISTINCT {c}) AS distinct_count, "
    f"{_text(f'min({c})', k)} AS min_value, {_text(f'max({c})', k)} AS max_value FROM {t}"
    for t, cols in STAT_COLUMNS.items() for c, k in cols)

COMPACT_SALES_SQL = """
SELECT txn_id, line_no, date_key, store_id, customer_id, product_id, quantity, unit_price, updated_at FROM sales_txn
"""

PARTITION_SALES_BY_PERIOD_SQL = """
SELECT txn_id, line_no, date_key,
       CASE WHEN date_key < 20240101 THEN 'p_2023' WHEN date_key < 20240401 THEN 'p_2024_q1'
            WHEN date_key < 20240701 THEN 'p_2024_q2' WHEN date_key < 20241001 THEN 'p_2024_q3'
            WHEN date_key < 20250101 THEN 'p_2024_q4' ELSE 'p_future' END AS period
FROM (SELECT *, row_number() OVER (PARTITION BY txn_id, line_no ORDER BY updated_at DESC) AS rn FROM sales_txn)
WHERE rn = 1
"""

_LATEST_RUNS = """
(SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC,
                                 CASE WHEN status <> 'RUNNING' THEN 1 ELSE 0 END DESC) AS rn
    FROM etl_run_log) WHERE rn = 1)"""

RUN_STATUS_LATEST_SQL = f"""
SELECT run_id, pipeline_name, run_date, status, start_time, end_time, records_processed, records_failed,
       error_message FROM {_LATEST_RUNS}
"""

RUN_METRICS_SQL = f"""
WITH r AS (SELECT *, status <> 'RUNNING' AS fin, epoch(end_time) - epoch(start_time) AS dur FROM {_LATEST_RUNS})
SELECT pipeline_name, count(DISTINCT run_id) AS runs, count(*) FILTER (WHERE fin) AS finished,
       count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
       CAST(count(*) FILTER (WHERE status = 'SUCCESS') AS DOUBLE) / nullif(count(*) FILTER (WHERE fin), 0)
           AS success_rate,
       avg(dur) FILTER (WHERE fin AND end_time IS NOT NULL) AS avg_duration_s,
       count(*) FILTER (WHERE fin AND dur > 3600) AS over_one_hour,
       coalesce(CAST(count(*) FILTER (WHERE status = 'SUCCESS') AS DOUBLE)
                / nullif(count(*) FILTER (WHERE fin), 0) >= 0.99, false) AS meets_target
FROM r GROUP BY pipeline_name
"""

LINEAGE_UPSTREAM_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT target_table AS t, source_table AS s FROM lineage_log),
n AS (SELECT count(*) AS k FROM (SELECT t FROM e UNION SELECT s FROM e)),
walk(table_name, upstream_table, distance) AS (
    SELECT t, s, 1 FROM e
    UNION
    SELECT w.table_name, e.s, w.distance + 1 FROM walk w JOIN e ON e.t = w.upstream_table
    WHERE w.distance < (SELECT k FROM n)
)
SELECT table_name, upstream_table, CAST(min(distance) AS INTEGER) AS distance FROM walk GROUP BY 1, 2
"""

CATEGORY_PATHS_SQL = """
WITH RECURSIVE walk(category_id, top_id, next_id, path, depth) AS (
    SELECT category_id, category_id, parent_category_id, category_name, 1 FROM category_tree
    UNION ALL
    SELECT w.category_id, p.category_id, p.parent_category_id, p.category_name || ' > ' || w.path, w.depth + 1
    FROM walk w JOIN category_tree p ON p.category_id = w.next_id
    WHERE w.depth < 10
), last AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY depth DESC) AS rn FROM walk)
    WHERE rn = 1
)
SELECT category_id,
       CASE WHEN depth <= 9 THEN top_id END AS root_category_id,
       CASE WHEN depth <= 9 THEN CAST(depth AS INTEGER) END AS depth,
       CASE WHEN depth <= 9 THEN path END AS path,
       CASE WHEN depth <= 9 AND next_id IS NULL THEN 'N' ELSE 'Y' END AS broken
FROM last
"""

CATEGORY_ROLLUP_SALES_SQL = SALES_FACTS_SQL + """
, below AS (
    SELECT category_id AS anc, category_id AS d, 0 AS lvl FROM category_tree
    UNION ALL
    SELECT * FROM (
        WITH RECURSIVE r(anc, d, lvl) AS (
            SELECT parent_category_id, category_id, 1 FROM category_tree WHERE parent_category_id IS NOT NULL
            UNION
            SELECT r.anc, c.category_id, r.lvl + 1 FROM r JOIN category_tree c ON c.parent_category_id = r.d
            WHERE r.lvl < 1000
        ) SELECT DISTINCT anc, d, 1 FROM r WHERE anc <> d)
), cur AS (
    SELECT * FROM (SELECT product_id, category_id,
                          row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) AS rn
                   FROM product_feed) WHERE rn = 1
), own AS (
    SELECT c.category_id, sum(f.net_amount) AS own FROM facts f JOIN cur c ON c.product_id = f.product_id
    GROUP BY 1
)
SELECT t.category_id,
       CAST(coalesce((SELECT own FROM own WHERE own.category_id = t.category_id), 0) AS DECIMAL(18,2)) AS own_net,
       CAST(coalesce((SELECT sum(o.own) FROM below b JOIN own o ON o.category_id = b.d WHERE b.anc = t.category_id), 0)
            AS DECIMAL(18,2)) AS rollup_net,
       CAST((SELECT count(*) FROM below b WHERE b.anc = t.category_id AND b.lvl > 0) AS INTEGER) AS descendant_count
FROM category_tree t
"""
