"""Stored warehouse tables: a rerun changes only the logs, and the marts follow the checks."""

import datetime as dt
import json
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from martline.jobs import  runs
from martline.jobs.common import tables
from martline.session import exists


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def rows(spark, path):
    return sorted(map(str, spark.read.parquet(path).collect()))


def test_scheduled_flow_refreshes_marts_only_when_the_checks_pass(spark, folder):
    root = tempfile.mkdtemp(prefix="flow-")
    marts = ["mv_sales_monthly_summary", "mv_customer_analytics", "agg_daily_sales_summary"]
    row = runs.source_to_marts_run(spark, folder, dt.date(2024, 3, 15), root=root).first()
    assert row.status == "SUCCESS" and all(exists(spark, f"{root}/{name}") for name in marts)
    assert spark.read.parquet(f"{root}/lineage_log").where(f"run_id = {row.run_id}").count() == 3

    spoilt = tempfile.mkdtemp(prefix="flow-")
    # Made up for the test: a stored fact without a customer, which the checks must find.
    bad = spark.read.parquet(f"{root}/fact_sales").limit(1).withColumn("customer_id", F.lit(None).cast("string"))
    bad.write.partitionBy("date_key").parquet(f"{spoilt}/fact_sales")
    row = runs.source_to_marts_run(spark, folder, dt.date(2024, 3, 15), root=spoilt).first()
    assert row.status == "PARTIAL_SUCCESS" and not any(exists(spark, f"{spoilt}/{name}") for name in marts)
