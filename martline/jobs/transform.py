"""Cleaning, deduplication and derived-column jobs over the raw extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.jobs.common import tables, written
from martline.operators import clean, derive
from martline.operators.dedupe import drop_exact_duplicates, latest_per_key
from martline.operators.conform import CUSTOMER_DIMENSION, conform
from martline.plans import dimensions

LINE_COLUMNS = ["txn_id", "line_no", "date_key", "sale_ts", "store_id", "customer_id", "product_id", "quantity",
                "unit_price", "cost_price", "discount_rate", "batch_id", "updated_at"]

# Rule set applied to customer records before they are staged.
CUSTOMER_RULES = {
    "remove_nulls": ["customer_id", "customer_name"],
    "fill_nulls": {"country": "Vietnam"},
    "remove_duplicates": ["customer_id", "updated_at"],
    "trim_columns": ["customer_name", "email", "address"],
}


def clean_customer_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records after the standard rule set: required values, defaults, unique keys, trimmed text."""
    out = clean.clean_rules(tables(spark, folder).customer_feed, CUSTOMER_RULES)
    return out.select("customer_id", "updated_at", "customer_name", "email", "address", "country", "segment")


def drop_repeated_sales_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The sales extract with exact repeated rows collapsed to one."""
    out = drop_exact_duplicates(tables(spark, folder).sales_txn)
    return out.select("txn_id", "line_no", "date_key", "store_id", "customer_id", "product_id", "quantity",
                      "unit_price", "batch_id", "updated_at")


def latest_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of every sales line (greatest ``updated_at``), all columns."""
    return latest_per_key(tables(spark, folder).sales_txn, ["txn_id", "line_no"], ["updated_at"])


def latest_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return latest_lines(spark, folder).select(*LINE_COLUMNS)


def current_product_records(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Latest record of each product up to ``as_of``; ties go to the greater unit price."""
    feed = tables(spark, folder).product_feed
    if as_of is not None:
        feed = feed.where(F.col("updated_at") <= F.lit(as_of))
    out = latest_per_key(feed, ["product_id"], ["updated_at", "unit_price"])
    return out.select("product_id", "product_name", "category_id", "brand_id", "unit_price", "cost_price",
                      "is_active", "updated_at")


def customer_age_groups(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    out = derive.derive_customer_age(tables(spark, folder).customer_feed, as_of)
    return out.select("customer_id", "updated_at", "birth_date", "age", "age_group")


def customer_contacts(spark: SparkSession, folder: str) -> DataFrame:
    out = derive.derive_customer_contact(tables(spark, folder).customer_feed)
    return out.select("customer_id", "updated_at", "full_name", "email_domain", "phone_normalized",
                      "address_normalized")


def product_pricing(spark: SparkSession, folder: str) -> DataFrame:
    out = derive.derive_product(tables(spark, folder).product_feed)
    return out.select("product_id", "updated_at", "product_name_upper", "price_tier", "profit_margin",
                      "markup_percentage")


def sales_calendar_attributes(spark: SparkSession, folder: str) -> DataFrame:
    keys = tables(spark, folder).sales_txn.select("date_key").distinct()
    return derive.derive_calendar(keys).select(
        "date_key", F.col("year").cast("int"), F.col("month").cast("int"), F.col("quarter").cast("int"),
        F.col("day_of_week").cast("int"), "is_weekend")


def build_dim_date(spark: SparkSession, folder: str, start_date: dt.date = dt.date(2023, 1, 1),
                   end_date: dt.date = dt.date(2025, 12, 31), root: str | None = None) -> DataFrame:
    """Write the date dimension and return it as written."""
    return written(dimensions.date_dimension(spark, start_date, end_date, tables(spark, folder).holiday_date), "dim_date",
                   root)


def conform_customer_schema(spark: SparkSession, folder: str) -> DataFrame:
    out = conform(tables(spark, folder).customer_feed, CUSTOMER_DIMENSION)
    return out.select("customer_id", "updated_at", "customer_name", "country", "is_active", "expiry_date",
                      "is_current", "violations")



def curate_sales_day(spark: SparkSession, folder: str, run_date: dt.date = dt.date(2024, 3, 15),
                     zone_root: str | None = None) -> DataFrame:
    """Curate one arrival day: land it raw, read that day's partition, write curated lines and quarantine.

    Curated and quarantined rows have a folder per ``ingest_date``, so rerunning the
    day replaces that day only.
    """
    from martline.plans.curate import CURATED_COLUMNS, curate_lines
    from martline.session import fresh_path
    from martline.sources import zones
    from martline.sources.provenance import stamp

    root = zone_root or fresh_path(spark, "zones")
    raw = stamp(zones.arrivals_on(tables(spark, folder).sales_txn, run_date), "ORACLE", "source_table", "sales_txn")
    zones.land(raw, f"{root}/raw", run_date, "ORACLE")
    judged = curate_lines(zones.read_day(spark, f"{root}/raw", run_date, "ORACLE")).persist()
    curated = judged.where("accepted").select(*CURATED_COLUMNS)
    rejected = judged.where(~F.col("accepted")).select("txn_id", "line_no", "batch_id", "updated_at", "reasons")
    zones.land(curated, f"{root}/curated", run_date, "ORACLE")
    zones.land(rejected, f"{root}/quarantine", run_date, "ORACLE")
    judged.unpersist()
    return zones.read_day(spark, f"{root}/curated", run_date, "ORACLE").select(*CURATED_COLUMNS)
