"""Extract jobs: source queries, partitions, increments and raw-zone landings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.functions.dates import timestamp_literal
from martline.jobs.common import tables
from martline.sources import incremental, zones
from martline.sources.files import scan_parquet
from martline.sources.provenance import stamp
from martline.session import fresh_path

# Source query run by the sales source system.
S0001_POSITIVE_LINES_QUERY = (
    "SELECT txn_id, line_no, date_key, store_id, quantity FROM sales_txn WHERE store_id = 'S0001' AND quantity > 0"
)


def extract_from_catalog(spark: SparkSession, table: str, source_system: str, query: str | None = None,
                         partition_column: str | None = None, partition_value=None,
                         extraction_time: dt.datetime | None = None) -> DataFrame:
    """Extract from a source registered in the session catalog.

    Behaves like the JDBC extract: a source query outranks the table and
    partition arguments; the partition filter applies only when both are given.
    """
    if query is not None:
        return stamp(spark.sql(query), source_system, "source_table", "query", extraction_time)
    df = spark.table(table)
    if partition_column is not None and partition_value is not None:
        df = df.where(F.col(partition_column) == F.lit(partition_value))
    return stamp(df, source_system, "source_table", table, extraction_time)


def extract_by_source_query(spark: SparkSession, folder: str, query: str = S0001_POSITIVE_LINES_QUERY) -> DataFrame:
    """Run a source query in the sales source; the partition arguments passed alongside are ignored."""
    tables(spark, folder).sales_txn.createOrReplaceTempView("sales_txn")
    return extract_from_catalog(spark, "sales_txn", "ORACLE", query=query, partition_column="date_key",
                                partition_value=20240101)


def scan_sales_partition(spark: SparkSession, folder: str, partition_column: str | None = "date_key",
                         partition_value: int | None = 20240315) -> DataFrame:
    """Sales lines of one sale-day partition, filtered at the source scan."""
    s = tables(spark, folder).sales_txn
    if partition_column is not None and partition_value is not None:
        s = s.where(F.col(partition_column) == F.lit(partition_value))
    out = stamp(s, "ORACLE", "source_table", "sales_txn")
    return out.select("txn_id", "line_no", "date_key", "store_id", "customer_id", "product_id", "quantity",
                      "unit_price", "updated_at", "source_system", "source_table", "extraction_time")


def land_raw_sales(spark: SparkSession, folder: str, run_date: dt.date = dt.date(2024, 3, 15),
                   zone_path: str | None = None) -> DataFrame:
    """Land one arrival day of sales lines in the raw zone and return that day as landed."""
    s = zones.arrivals_on(tables(spark, folder).sales_txn, run_date)
    extracted = stamp(s, "ORACLE", "source_table", "sales_txn")
    zone = zone_path or fresh_path(spark, "raw_zone")
    zones.land(extracted, zone, run_date, "ORACLE")
    return zones.read_day(spark, zone, run_date, "ORACLE").select(*extracted.columns, "ingest_date")


def land_raw_customers(spark: SparkSession, folder: str, run_date: dt.date = dt.date(2025, 7, 1),
                       zone_path: str | None = None) -> DataFrame:
    """Full extract of the customer source landed in the raw zone."""
    extracted = stamp(tables(spark, folder).customer_feed, "POSTGRES", "source_table", "customer_feed")
    zone = zone_path or fresh_path(spark, "raw_zone")
    zones.land(extracted, zone, run_date, "POSTGRES")
    return zones.read_day(spark, zone, run_date, "POSTGRES").select(*extracted.columns, "ingest_date")


def land_raw_products(spark: SparkSession, folder: str, run_date: dt.date = dt.date(2025, 7, 1),
                      zone_path: str | None = None) -> DataFrame:
    """Read the product Parquet extract (provenance added only where absent) and land it."""
    path = tables(spark, folder).path("product_feed")
    extracted = scan_parquet(spark, path)
    zone = zone_path or fresh_path(spark, "raw_zone")
    zones.land(extracted, zone, run_date, "PARQUET")
    return zones.read_day(spark, zone, run_date, "PARQUET").select(*extracted.columns, "ingest_date")


INCREMENT_COLUMNS = ["txn_id", "line_no", "date_key", "store_id", "customer_id", "product_id", "quantity",
                     "updated_at"]


def incremental_sales_extract(spark: SparkSession, folder: str,
                              last_mark: dt.datetime | None = dt.datetime(2025, 6, 1),
                              target_path: str | None = None) -> DataFrame:
    """Append sales lines changed after ``last_mark`` to the target; return them with the new mark."""
    target = target_path or fresh_path(spark, "sales_increment")
    source = tables(spark, folder).sales_txn.select(*INCREMENT_COLUMNS)
    _, mark = incremental.load_increment(source, target, "updated_at", last_mark)
    if mark == last_mark:
        return source.limit(0).withColumn("new_mark", F.lit(None).cast("timestamp"))
    # The target also holds earlier increments: only what this one added is returned.
    added = incremental.changed_since(source, "updated_at", last_mark)
    added = added.where(F.col("updated_at") <= timestamp_literal(mark))
    return added.withColumn("new_mark", timestamp_literal(mark))


def next_increment_preview(spark: SparkSession, folder: str, last_mark: dt.datetime = dt.datetime(2025, 6, 1),
                           n: int = 5) -> DataFrame:
    """First ``n`` changed lines after the mark in cursor order."""
    changed = incremental.changed_since(tables(spark, folder).sales_txn, "updated_at", last_mark)
    return incremental.preview(changed, "updated_at", ["txn_id", "line_no"], n).select(
        "updated_at", "txn_id", "line_no", "store_id", "product_id", "quantity")
