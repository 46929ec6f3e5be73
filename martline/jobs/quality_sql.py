"""DuckDB statements of the data-quality jobs, for comparison in tests."""

from martline.jobs.common import SALES_FACTS_SQL


def _row(table: str, name: str, ctype: str, actual: str, failing: str = "FAILED", expected: int = 0,
         passes: str | None = None) -> str:
    ok = passes or f"({actual}) = 0"
    return (f"SELECT '{table}' AS table_name, '{name}' AS check_name, '{ctype}' AS check_type, "
            f"CAST({expected} AS BIGINT) AS expected_value, CAST({actual} AS BIGINT) AS actual_value, "
            f"CASE WHEN {ok} THEN 'PASSED' ELSE '{failing}' END AS status")


_EMAIL = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"
_LATEST = """(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY txn_id, line_no
              ORDER BY updated_at DESC) AS rn FROM sales_txn) WHERE rn = 1)"""
_CURRENT_CUSTOMERS = """(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
              ORDER BY updated_at DESC) AS rn FROM customer_feed) WHERE rn = 1)"""
_DAY = "CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE)"
_NET = """CAST(CAST(round(quantity * unit_price, 2) AS DECIMAL(12,2))
          - CAST(round(CAST(round(quantity * unit_price, 2) AS DECIMAL(12,2)) * coalesce(discount_rate, 0) * 0.01, 2)
            AS DECIMAL(12,2)) AS DECIMAL(12,2))"""
_COST = "CAST(round(quantity * cost_price, 2) AS DECIMAL(12,2))"

CHECK_EMAIL_PATTERN_SQL = _row(
    "customer_feed", "email_format", "PATTERN",
    f"(SELECT count(*) FROM customer_feed WHERE email IS NOT NULL AND NOT regexp_matches(email, '{_EMAIL}'))")

CHECK_NON_NEGATIVE_SQL = "\nUNION ALL\n".join(
    _row("sales_txn", f"positive_values:{c}", "RANGE", f"(SELECT count(*) FROM sales_txn WHERE {c} < 0)")
    for c in ["quantity", "unit_price", "cost_price", "discount_rate"])

CHECK_SALE_DATE_RANGE_SQL = _row(
    "sales_txn", "date_range:date_key", "RANGE",
    f"(SELECT count(*) FROM sales_txn WHERE {_DAY} < DATE '2020-01-01' OR {_DAY} > DATE '2025-12-31')", "WARNING")

VALIDATE_RULES_SQL = "\nUNION ALL\n".join([
    CHECK_EMAIL_PATTERN_SQL,
    _row("customer_feed", "positive_values:batch_id", "RANGE", "(SELECT count(*) FROM customer_feed WHERE batch_id < 0)"),
    _row("customer_feed", "date_range:birth_date", "RANGE",
         "(SELECT count(*) FROM customer_feed WHERE birth_date < DATE '1900-01-01' OR birth_date > DATE '2025-07-01')",
         "WARNING"),
])

CHECK_ROW_COUNT_SQL = """
WITH c AS (SELECT (SELECT count(*) FROM sales_txn) AS actual,
                  (SELECT count(*) FROM (SELECT DISTINCT txn_id, line_no FROM sales_txn)) AS expected)
SELECT 'sales_txn' AS table_name, CAST(expected AS BIGINT) AS expected_count, CAST(actual AS BIGINT) AS actual_count,
       CAST(abs(actual - expected) AS BIGINT) AS difference,
       CASE WHEN actual = expected THEN 'PASSED' ELSE 'FAILED' END AS status
FROM c
"""

CUSTOMER_FEED_COLUMNS = ["customer_id", "customer_name", "first_name", "last_name", "email", "phone", "gender",
                         "birth_date", "address", "city", "state_province", "country", "postal_code", "region_id",
                         "segment", "customer_type", "loyalty_tier", "is_active", "effective_date", "batch_id",
                         "updated_at"]

PROFILE_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT 'customer_feed' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count "
    f"FROM customer_feed HAVING count(*) > 0" for c in CUSTOMER_FEED_COLUMNS)

CHECK_CRITICAL_NULLS_SQL = "\nUNION ALL\n".join([
    _row("FACT_SALES", "NULL_DATE_KEY", "NULL_CHECK", f"(SELECT count(*) FROM {_LATEST} WHERE date_key IS NULL)"),
    _row("FACT_SALES", "NULL_PRODUCT_KEY", "NULL_CHECK", f"(SELECT count(*) FROM {_LATEST} WHERE product_id IS NULL)"),
    _row("FACT_SALES", "NULL_CUSTOMER_KEY", "NULL_CHECK",
         f"(SELECT count(*) FROM {_LATEST} WHERE customer_id IS NULL)"),
    _row("DIM_CUSTOMER", "NULL_CUSTOMER_ID", "NULL_CHECK",
         f"(SELECT count(*) FROM {_CURRENT_CUSTOMERS} WHERE customer_id IS NULL)"),
])

CHECK_ORPHAN_SALES_SQL = "\nUNION ALL\n".join([
    _row("FACT_SALES", "FACT_SALES_DATE_FK", "REFERENTIAL_INTEGRITY",
         f"(SELECT count(*) FROM {_LATEST} WHERE date_key IS NULL OR {_DAY} IS NULL "
         "OR date_key NOT BETWEEN 20230101 AND 20251231)"),
    _row("FACT_SALES", "FACT_SALES_PRODUCT_FK", "REFERENTIAL_INTEGRITY",
         f"(SELECT count(*) FROM {_LATEST} WHERE product_id IS NULL "
         "OR product_id NOT IN (SELECT product_id FROM product_feed WHERE product_id IS NOT NULL))"),
])

CHECK_FRESHNESS_SQL = SALES_FACTS_SQL + _row(
    "FACT_SALES", "DATA_FRESHNESS", "DATE_CHECK", "(SELECT count(*) FROM facts WHERE date_key = 20250630)",
    "WARNING", expected=1, passes="(SELECT count(*) FROM facts WHERE date_key = 20250630) > 0")

PROFILE_DAILY_LOAD_SQL = f"""
WITH day AS (SELECT *, {_NET} AS net_amount FROM {_LATEST} WHERE date_key = 20240315),
cur AS {_CURRENT_CUSTOMERS}
SELECT 'sales_txn' AS table_name, 'date_key' AS column_name, count(*) AS total_records,
       count(*) FILTER (WHERE date_key IS NULL) AS null_count FROM day
UNION ALL SELECT 'sales_txn', 'product_id', count(*), count(*) FILTER (WHERE product_id IS NULL) FROM day
UNION ALL SELECT 'sales_txn', 'customer_id', count(*), count(*) FILTER (WHERE customer_id IS NULL) FROM day
UNION ALL SELECT 'sales_txn', 'net_amount', count(*), count(*) FILTER (WHERE net_amount IS NULL) FROM day
UNION ALL SELECT 'customer_feed', 'customer_id', count(*), count(*) FILTER (WHERE customer_id IS NULL) FROM cur
UNION ALL SELECT 'customer_feed', 'customer_name', count(*), count(*) FILTER (WHERE customer_name IS NULL) FROM cur
"""

_FRESHNESS_ROW = _row(
    "FACT_SALES", "DATA_FRESHNESS", "DATE_CHECK", "(SELECT count(*) FROM facts WHERE date_key = 20250630)",
    "WARNING", expected=1, passes="(SELECT count(*) FROM facts WHERE date_key = 20250630) > 0")

WAREHOUSE_QUALITY_RUN_SQL = SALES_FACTS_SQL + f"""
SELECT CAST(1 AS BIGINT) AS run_id, * FROM (
{CHECK_CRITICAL_NULLS_SQL}
UNION ALL
{CHECK_ORPHAN_SALES_SQL}
UNION ALL
{_FRESHNESS_ROW})
"""

_UNIQUE = [
    ("category_tree", ["category_id"]),
    ("geo_region", ["region_id"]),
    ("sales_txn", ["txn_id", "line_no"]),
    ("customer_feed", ["customer_id", "effective_date"]),
    ("product_feed", ["product_id", "updated_at"]),
]

CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    _row(t, f"{t}.{'+'.join(k)}", "UNIQUE",
         f"(SELECT count(*) FROM (SELECT {', '.join(k)} FROM {t} WHERE "
         + " AND ".join(f"{c} IS NOT NULL" for c in k) + f" GROUP BY {', '.join(k)} HAVING count(*) > 1))")
    for t, k in _UNIQUE)

_LINES = f"(SELECT *, {_NET} AS net_amount, {_COST} AS cost_amount FROM {_LATEST})"
_LINES2 = f"(SELECT *, CAST(net_amount - cost_amount AS DECIMAL(12,2)) AS profit_amount FROM {_LINES})"

CHECK_ROW_CONSTRAINTS_SQL = "\nUNION ALL\n".join(
    [_row("sales_txn", c, "NOT_NULL", f"(SELECT count(*) FROM {_LATEST} WHERE {c} IS NULL)")
     for c in ["customer_id", "product_id", "quantity", "unit_price"]]
    + [_row("sales_txn", n, "CHECK", f"(SELECT count(*) FROM {_LINES2} WHERE NOT ({e}))")
       for n, e in [("quantity_positive", "quantity > 0"), ("unit_price_positive", "unit_price > 0"),
                    ("net_positive", "net_amount > 0"), ("profit_identity", "profit_amount = net_amount - cost_amount")]]
    + [_row("customer_feed", "is_active_domain", "CHECK",
            "(SELECT count(*) FROM customer_feed WHERE NOT (is_active IN ('Y', 'N')))"),
       _row("store_master", "opening_before_closing", "CHECK",
            "(SELECT count(*) FROM store_master WHERE NOT (opening_date < closing_date))")])

_REFS = [
    ("sales_txn", "store_id", "store_master", "store_id"),
    ("sales_txn", "product_id", "product_feed", "product_id"),
    ("sales_txn", "customer_id", "customer_feed", "customer_id"),
    ("sales_txn", "channel_id", "sales_channel", "channel_id"),
    ("sales_txn", "source_id", "data_source", "source_id"),
    ("customer_feed", "region_id", "geo_region", "region_id"),
    ("product_feed", "category_id", "category_tree", "category_id"),
    ("store_master", "region_id", "geo_region", "region_id"),
    ("category_tree", "parent_category_id", "category_tree", "category_id"),
]

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    _row(c, f"{c}.{cc}->{p}.{pc}", "FOREIGN_KEY",
         f"(SELECT count(*) FROM {c} WHERE {cc} IS NOT NULL AND {cc} NOT IN "
         f"(SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL))")
    for c, cc, p, pc in _REFS)

QUARANTINE_SALES_SQL = f"""
WITH l AS (SELECT *, {_NET} AS net_amount FROM {_LATEST}),
r AS (
    SELECT txn_id, line_no, batch_id, list_filter([
        CASE WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customer_feed
             WHERE customer_id IS NOT NULL) THEN 'customer_missing' END,
        CASE WHEN product_id IS NULL OR product_id NOT IN (SELECT product_id FROM product_feed
             WHERE product_id IS NOT NULL) THEN 'product_unknown' END,
        CASE WHEN store_id IS NULL OR store_id NOT IN (SELECT store_id FROM store_master) THEN 'store_unknown' END,
        CASE WHEN date_key IS NULL OR date_key NOT BETWEEN 20230101 AND 20251231 OR {_DAY} IS NULL
             THEN 'date_invalid' END,
        CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity_not_positive' END,
        CASE WHEN unit_price IS NULL OR unit_price <= 0 THEN 'price_not_positive' END,
        CASE WHEN cost_price IS NULL THEN 'cost_missing' END,
        CASE WHEN net_amount IS NULL OR net_amount <= 0 THEN 'net_not_positive' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM l
)
SELECT txn_id, line_no, batch_id, len(reasons) = 0 AS accepted, reasons FROM r
"""

QUALITY_GATE_SQL = """
SELECT run_id, count(*) AS checks, count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'WARNING') AS warnings,
       count(*) FILTER (WHERE status = 'FAILED') = 0 AS gate_open
FROM dq_check_log GROUP BY run_id
"""

QUALITY_SCORE_SQL = """
SELECT run_id, table_name, count(*) AS checks, count(*) FILTER (WHERE status = 'PASSED') AS passed,
       CAST(count(*) FILTER (WHERE status = 'PASSED') AS DOUBLE) / count(*) AS score,
       CAST(count(*) FILTER (WHERE status = 'PASSED') AS DOUBLE) / count(*) >= 0.95 AS meets_target
FROM dq_check_log GROUP BY run_id, table_name
"""

VOLUME_ANOMALY_SQL = """
WITH s AS (
    SELECT date_key, count(*) AS lines FROM (SELECT DISTINCT date_key, txn_id, line_no FROM sales_txn
                                             WHERE date_key BETWEEN 20230101 AND 20250630)
    GROUP BY date_key
), w AS (
    SELECT date_key, lines,
           count(lines) OVER win AS n, avg(lines) OVER win AS m, stddev_samp(lines) OVER win AS sd
    FROM s WINDOW win AS (ORDER BY date_key ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT date_key, lines, CASE WHEN n >= 2 THEN m END AS trailing_mean, CASE WHEN n >= 2 THEN sd END AS trailing_stddev,
       CASE WHEN n >= 7 AND abs(lines - m) > 3 * sd THEN 'WARNING' ELSE 'PASSED' END AS status
FROM w
"""
