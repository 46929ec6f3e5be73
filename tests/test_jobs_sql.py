"""Each job against its DuckDB statement, on the sf0.01 tables and on the odd-rows copy."""

import pytest

from martline.jobs import transform, transform_sql, warehouse, warehouse_sql
from tests.oracle import assert_same

CASES = [
    (transform, transform_sql, "clean_customer_rules"),
    (transform, transform_sql, "drop_repeated_sales_rows"),
    (transform, transform_sql, "latest_sales_lines"),
    (transform, transform_sql, "current_product_records"),
    (transform, transform_sql, "customer_age_groups"),
    (transform, transform_sql, "customer_contacts"),
    (transform, transform_sql, "product_pricing"),
    (transform, transform_sql, "sales_calendar_attributes"),
    (transform, transform_sql, "build_dim_date"),
    (transform, transform_sql, "conform_customer_schema"),
    (warehouse, warehouse_sql, "month_sales_of_date"),
    (warehouse, warehouse_sql, "build_revenue_facts"),
    (warehouse, warehouse_sql, "finance_snowflake_view"),
    (warehouse, warehouse_sql, "new_customers_in_batch"),
    (warehouse, warehouse_sql, "changed_customers_in_batch"),
    (warehouse, warehouse_sql, "keys_in_batch_and_dimension"),
    (warehouse, warehouse_sql, "resolve_customer_version"),
    (warehouse, warehouse_sql, "segment_sales_as_of"),
    (warehouse, warehouse_sql, "upsert_products"),
    (warehouse, warehouse_sql, "late_arrival_profile"),
    (warehouse, warehouse_sql, "sales_star_view"),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,sql_module,name", CASES, ids=[c[2] for c in CASES])
def test_job_matches_sql(spark, data_dir, folder_name, module, sql_module, name):
    import os

    folder = os.path.join(data_dir, folder_name)
    sql = getattr(sql_module, name.upper() + "_SQL")
    assert_same(getattr(module, name)(spark, folder), folder, sql)
