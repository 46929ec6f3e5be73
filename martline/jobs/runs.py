"""Logged warehouse runs as jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from martline.jobs.common import dim_customer, dim_product, dim_store, sales_facts, tables
from martline.plans.fact_table import staged
from martline.plans.warehouse_run import Layout, daily_run, refresh_marts as refresh, source_to_marts
from martline.session import fresh_path

RUN_SCHEMA = ("run_id bigint, pipeline_name string, run_date date, start_time timestamp, end_time timestamp, "
              "status string, records_processed bigint, records_failed bigint, error_message string")


def _row(spark: SparkSession, row: dict) -> DataFrame:
    cols = [c.split()[0] for c in RUN_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(row[c] for c in cols)], RUN_SCHEMA)


def daily_warehouse_run(spark: SparkSession, folder: str, run_date: dt.date = dt.date(2024, 3, 15),
                        batch_id: int = 439, as_of: dt.date = dt.date(2024, 3, 16),
                        root: str | None = None) -> DataFrame:
    """One logged day: load facts, customer history, summaries, checks, marts, statistics."""
    layout = Layout(root or fresh_path(spark, "warehouse"))
    return _row(spark, daily_run(spark, tables(spark, folder), layout, run_date, batch_id, as_of))


def source_to_marts_run(spark: SparkSession, folder: str, run_date: dt.date = dt.date(2024, 3, 15),
                        root: str | None = None) -> DataFrame:
    """The scheduled daily flow for one run date; returns its closing run-log row."""
    layout = Layout(root or fresh_path(spark, "warehouse"))
    return _row(spark, source_to_marts(spark, tables(spark, folder), layout, run_date))


def refresh_marts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Recompute the monthly mart, the customer mart and the daily summary in full."""
    t = tables(spark, folder)
    layout = Layout(root or fresh_path(spark, "warehouse"))
    # The facts feed three tables, so they are computed once.
    loaded = staged(sales_facts(t), "facts")
    found = refresh(loaded, dim_customer(t), dim_product(t), dim_store(t), t, layout)
    return spark.createDataFrame([(name, df.count()) for name, df in found.items()], "table_name string, rows bigint")
