"""Maintenance and log jobs against their DuckDB statements."""

import os

import pytest

from martline.jobs import maintenance, maintenance_sql
from tests.oracle import assert_same

NAMES = [
    "archive_old_facts", "purge_run_history", "table_statistics", "compact_sales", "partition_sales_by_period",
    "run_status_latest", "run_metrics", "lineage_upstream", "category_paths", "category_rollup_sales",
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_maintenance_job_matches_sql(spark, data_dir, folder_name, name):
    folder = os.path.join(data_dir, folder_name)
    assert_same(getattr(maintenance, name)(spark, folder), folder, getattr(maintenance_sql, name.upper() + "_SQL"))


def test_statistics_reach_the_optimizer(spark, data_dir):
    maintenance.table_statistics(spark, os.path.join(data_dir, "odd"), prefix="kept_")
    found = spark.sql("DESCRIBE EXTENDED kept_store_master store_id").collect()
    assert int({r.info_name: r.info_value for r in found}["distinct_count"]) > 100
    assert "rows" in {r.col_name: r.data_type for r in spark.sql("DESCRIBE EXTENDED kept_sales_txn").collect()}["Statistics"]
