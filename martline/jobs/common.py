"""Shared inputs of the jobs: tables of a folder and the facts built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martline.plans import dimensions, facts
from martline.plans.warehouse_run import write_table
from martline.session import exists, fresh_path, size_tasks
from martline.sources.tables import Tables


def tables(spark: SparkSession, folder: str) -> Tables:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    found = Tables(spark, folder)
    # The sales lines are by far the largest table.
    size_tasks(spark, found.path("sales_txn"))
    return found


def written(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Replace the table ``name`` of the warehouse at ``root`` (default: a new one); return it as written."""
    return write_table(df, f"{root or fresh_path(df.sparkSession, 'warehouse')}/{name}")


def sales_facts(t: Tables, with_sales_key: bool = False,
                dimensions: tuple[DataFrame, DataFrame, DataFrame] | None = None) -> DataFrame:
    """Fact rows of loading every sales batch of the folder, with the keys of ``dimensions`` if they are given."""
    return facts.load_sales_facts(t.sales_txn, t.customer_feed, t.product_feed, t.store_master,
                                  with_sales_key=with_sales_key, dimensions=dimensions)


def stored_facts(t: Tables, root: str | None) -> DataFrame:
    """The facts of the warehouse at ``root``; if it has none, those of loading every sales batch."""
    path = f"{root}/fact_sales"
    return t.spark.read.parquet(path) if root and exists(t.spark, path) else sales_facts(t)


def revenue_facts(t: Tables, root: str | None = None) -> DataFrame:
    return facts.revenue_facts(stored_facts(t, root), t.sales_channel, t.data_source)


def dim_customer(t: Tables, keyed: bool = False) -> DataFrame:
    """Customer versions; surrogate keys only when the caller needs them."""
    return dimensions.customer_history(t.customer_feed, keyed)


def dim_product(t: Tables, keyed: bool = False) -> DataFrame:
    return dimensions.product_history(t.product_feed, keyed)


def dim_store(t: Tables, keyed: bool = False) -> DataFrame:
    return dimensions.store_history(t.store_master, keyed)


# DuckDB statement of the sales-fact load, used by the tests as an independent
# statement of what the loaded facts are. It ends inside a WITH clause: callers
# append their own final SELECT over ``facts``.
SALES_FACTS_SQL = """
WITH per_batch AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_id, txn_id, line_no ORDER BY updated_at DESC) AS rn
        FROM sales_txn)
    WHERE rn = 1
),
gross AS (
    SELECT *, CAST(round(quantity * unit_price, 2) AS DECIMAL(12,2)) AS gross_amount,
           CAST(round(quantity * cost_price, 2) AS DECIMAL(12,2)) AS cost_amount
    FROM per_batch
),
disc AS (
    SELECT *, CAST(round(gross_amount * coalesce(discount_rate, 0) * 0.01, 2) AS DECIMAL(12,2)) AS discount_amount
    FROM gross
),
net AS (
    SELECT *, CAST(gross_amount - discount_amount AS DECIMAL(12,2)) AS net_amount FROM disc
),
accepted AS (
    SELECT *, CAST(net_amount - cost_amount AS DECIMAL(12,2)) AS profit_amount
    FROM net
    WHERE customer_id IS NOT NULL
      AND customer_id IN (SELECT customer_id FROM customer_feed WHERE customer_id IS NOT NULL)
      AND product_id IN (SELECT product_id FROM product_feed WHERE product_id IS NOT NULL)
      AND store_id IN (SELECT store_id FROM store_master WHERE store_id IS NOT NULL)
      AND date_key BETWEEN 20230101 AND 20251231
      AND try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL
      AND quantity > 0 AND unit_price > 0 AND cost_price IS NOT NULL AND net_amount > 0
),
facts AS (
    SELECT * EXCLUDE (first_batch, quantity), quantity AS quantity_sold FROM (
        SELECT *, min(batch_id) OVER (PARTITION BY date_key, product_id, customer_id, store_id) AS first_batch
        FROM accepted)
    WHERE batch_id = first_batch
)
"""


def versions_sql(name: str, table: str, key: str, tracked: list[str], where: str = "TRUE",
                 exclude: str = "rn") -> str:
    """DuckDB CTE fragment ``, <name> AS (...)`` folding a change log into type 2 versions."""
    changed = " OR ".join(f"({c} IS DISTINCT FROM lag({c}) OVER w)" for c in tracked)
    return f"""
, {name}_rows AS (
    SELECT * EXCLUDE ({exclude}) FROM (
        SELECT *, row_number() OVER (PARTITION BY {key}, updated_at) AS rn FROM {table} WHERE {where})
    WHERE rn = 1
), {name}_open AS (
    SELECT *, CAST(timezone('UTC', updated_at) AS DATE) AS effective_date FROM (
        SELECT *, lag(updated_at) OVER w AS prev_ts, {changed} AS changed
        FROM {name}_rows WINDOW w AS (PARTITION BY {key} ORDER BY updated_at))
    WHERE prev_ts IS NULL OR changed
), {name}_last AS (
    SELECT * FROM (
        SELECT *, lead(effective_date) OVER (PARTITION BY {key} ORDER BY updated_at) AS next_eff FROM {name}_open)
    WHERE next_eff IS NULL OR next_eff <> effective_date
), {name} AS (
    SELECT * EXCLUDE (prev_ts, changed, next_eff),
           coalesce(lead(effective_date) OVER (PARTITION BY {key} ORDER BY effective_date), DATE '9999-12-31')
               AS expiry_date,
           CASE WHEN lead(effective_date) OVER (PARTITION BY {key} ORDER BY effective_date) IS NULL
                THEN 'Y' ELSE 'N' END AS is_current
    FROM {name}_last
)
"""


PRODUCT_TRACKED = ["product_name", "product_description", "category_id", "brand_id", "supplier_id", "unit_price",
                   "cost_price", "weight", "dimensions", "color", "size", "launch_date", "discontinuation_date",
                   "is_active"]
STORE_TRACKED = ["store_name", "store_type", "address", "city", "state_province", "country", "postal_code",
                 "region_id", "opening_date", "square_footage", "number_of_employees", "closing_date", "is_active"]
CUSTOMER_TRACKED = ["customer_name", "email", "phone", "segment", "address"]

DIM_PRODUCT_SQL = versions_sql("dim_product", "product_feed", "product_id", PRODUCT_TRACKED)
DIM_STORE_SQL = versions_sql("dim_store", "store_master", "store_id", STORE_TRACKED)
DIM_CUSTOMER_SQL = versions_sql("dim_customer", "customer_feed", "customer_id", CUSTOMER_TRACKED,
                                where="customer_name IS NOT NULL", exclude="rn, effective_date")
