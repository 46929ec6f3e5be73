"""Plans push filters to the scan, prune partitions and read only needed columns."""

import os
import tempfile

from martline.jobs import extract


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_partition_filter_reaches_the_scan(spark, sf001):
    plan = _plan(extract.scan_sales_partition(spark, sf001, "date_key", 20240315))
    assert "PushedFilters: [IsNotNull(date_key), EqualTo(date_key,20240315)]" in plan
    assert "note" not in plan.split("ReadSchema:")[1].split("\n")[0]
