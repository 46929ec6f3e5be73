"""DuckDB statements of the cleaning and derivation jobs, for comparison in tests."""

CLEAN_CUSTOMER_RULES_SQL = """
SELECT customer_id, updated_at, trim(customer_name, ' ') AS customer_name, trim(email, ' ') AS email,
       trim(address, ' ') AS address, coalesce(country, 'Vietnam') AS country, segment
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at) AS rn
      FROM customer_feed WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL)
WHERE rn = 1
"""

DROP_REPEATED_SALES_ROWS_SQL = """
SELECT txn_id, line_no, date_key, store_id, customer_id, product_id, quantity, unit_price, batch_id, updated_at
FROM (SELECT DISTINCT * FROM sales_txn)
"""

LATEST_SALES_LINES_SQL = """
SELECT txn_id, line_no, date_key, sale_ts, store_id, customer_id, product_id, quantity, unit_price, cost_price,
       discount_rate, batch_id, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY txn_id, line_no ORDER BY updated_at DESC NULLS LAST) AS rn
      FROM sales_txn)
WHERE rn = 1
"""

CURRENT_PRODUCT_RECORDS_SQL = """
SELECT product_id, product_name, category_id, brand_id, unit_price, cost_price, is_active, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY product_id
                                   ORDER BY updated_at DESC NULLS LAST, unit_price DESC NULLS LAST) AS rn
      FROM product_feed)
WHERE rn = 1
"""

CUSTOMER_AGE_GROUPS_SQL = """
SELECT customer_id, updated_at, birth_date, CAST(2025 - year(birth_date) AS INTEGER) AS age,
       CASE WHEN 2025 - year(birth_date) < 25 THEN '18-24'
            WHEN 2025 - year(birth_date) < 35 THEN '25-34'
            WHEN 2025 - year(birth_date) < 45 THEN '35-44'
            WHEN 2025 - year(birth_date) < 55 THEN '45-54'
            ELSE '55+' END AS age_group
FROM customer_feed
"""

CUSTOMER_CONTACTS_SQL = """
SELECT customer_id, updated_at, concat_ws(' ', first_name, last_name) AS full_name,
       string_split(email, '@')[2] AS email_domain,
       regexp_replace(phone, '[^0-9]', '', 'g') AS phone_normalized,
       lower(trim(address, ' ')) AS address_normalized
FROM customer_feed
"""


def _percent(num: str, den: str) -> str:
    """Exact ``num / den * 100`` rounded half away from zero to 2 decimals, via integer cents."""
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    return (f"CASE WHEN {d} = 0 THEN NULL ELSE CAST(sign({n}) * sign({d}) * "
            f"((2 * abs({n}) * 10000 + abs({d})) // (2 * abs({d}))) * 0.01 AS DECIMAL(12,2)) END")


PRODUCT_PRICING_SQL = f"""
SELECT product_id, updated_at, upper(product_name) AS product_name_upper,
       CASE WHEN unit_price < 100 THEN 'Low' WHEN unit_price < 500 THEN 'Medium'
            WHEN unit_price < 1000 THEN 'High' ELSE 'Premium' END AS price_tier,
       {_percent('unit_price - cost_price', 'unit_price')} AS profit_margin,
       {_percent('unit_price - cost_price', 'cost_price')} AS markup_percentage
FROM product_feed
"""

SALES_CALENDAR_ATTRIBUTES_SQL = """
SELECT date_key, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       CASE WHEN dayofweek(d) IN (0, 6) THEN 'Y' ELSE 'N' END AS is_weekend
FROM (SELECT date_key, CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d
      FROM (SELECT DISTINCT date_key FROM sales_txn))
"""

BUILD_DIM_DATE_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, strftime(d, '%A') AS day_name,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofyear(d) AS INTEGER) AS day_of_year,
       CAST((dayofyear(d) - 1) // 7 + 1 AS INTEGER) AS week_of_year, CAST(month(d) AS INTEGER) AS month_number,
       strftime(d, '%B') AS month_name, CAST(quarter(d) AS INTEGER) AS quarter, 'Q' || quarter(d) AS quarter_name,
       CAST(year(d) AS INTEGER) AS year, CASE WHEN dayofweek(d) IN (0, 6) THEN 'Y' ELSE 'N' END AS is_weekend,
       CASE WHEN d IN (SELECT holiday_date FROM holiday_date) THEN 'Y' ELSE 'N' END AS is_holiday,
       CAST(year(d + INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year,
       CAST(quarter(d + INTERVAL 3 MONTH) AS INTEGER) AS fiscal_quarter
FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY))
"""

_LIMITS = [("customer_id", 50), ("customer_name", 200), ("email", 200), ("phone", 20), ("gender", 10),
           ("address", 500), ("city", 100), ("state_province", 100), ("country", 100), ("postal_code", 20),
           ("segment", 50), ("customer_type", 50), ("loyalty_tier", 50)]

CONFORM_CUSTOMER_SCHEMA_SQL = """
SELECT customer_id, updated_at, customer_name, country, is_active, DATE '9999-12-31' AS expiry_date,
       'Y' AS is_current,
       list_filter([{checks}], lambda x: x IS NOT NULL) AS violations
FROM customer_feed
""".format(checks=", ".join(f"CASE WHEN length({c}) > {n} THEN '{c}' END" for c, n in _LIMITS))

CURATE_SALES_DAY_SQL = f"""
WITH day AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_id, line_no ORDER BY updated_at DESC) AS rn FROM sales_txn
        WHERE updated_at >= TIMESTAMPTZ '2024-03-15 00:00:00+00' AND updated_at < TIMESTAMPTZ '2024-03-16 00:00:00+00')
    WHERE rn = 1
), ok AS (
    SELECT * FROM day
    WHERE product_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND cost_price IS NOT NULL
      AND coalesce(discount_rate, 0) BETWEEN 0 AND 100
      AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL AND date_key BETWEEN 10000101 AND 99991231
), g AS (
    SELECT *, CAST(round(quantity * unit_price, 2) AS DECIMAL(12,2)) AS gross_amount,
           CAST(round(quantity * cost_price, 2) AS DECIMAL(12,2)) AS cost_amount FROM ok
), d AS (
    SELECT *, CAST(round(gross_amount * coalesce(discount_rate, 0) * 0.01, 2) AS DECIMAL(12,2)) AS discount_amount
    FROM g
), n AS (SELECT *, CAST(gross_amount - discount_amount AS DECIMAL(12,2)) AS net_amount FROM d),
p AS (SELECT *, CAST(net_amount - cost_amount AS DECIMAL(12,2)) AS profit_amount FROM n)
SELECT txn_id, line_no, date_key, store_id, customer_id, product_id, quantity, unit_price, discount_rate,
       gross_amount, discount_amount, net_amount, cost_amount, profit_amount,
       {_percent('profit_amount', 'net_amount')} AS profit_margin
FROM p
"""
