"""Quality jobs against their DuckDB statements."""

import os

import pytest

from martline.jobs import quality, quality_sql
from tests.oracle import assert_same

NAMES = [
    "check_email_pattern", "check_non_negative", "check_sale_date_range", "validate_rules", "check_row_count",
    "profile_nulls", "check_critical_nulls", "check_orphan_sales", "check_freshness", "profile_daily_load",
    "warehouse_quality_run", "check_unique_keys", "check_row_constraints", "check_foreign_keys",
    "quarantine_sales", "quality_gate", "quality_score", "volume_anomaly",
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_quality_job_matches_sql(spark, data_dir, folder_name, name):
    folder = os.path.join(data_dir, folder_name)
    assert_same(getattr(quality, name)(spark, folder), folder, getattr(quality_sql, name.upper() + "_SQL"))
