"""Dimension builds: versioned customer, product and store; category; calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.functions import dates
from martline.operators.keys import number_rows
from martline.operators.scd import build_versions

CUSTOMER_TRACKED = ["customer_name", "email", "phone", "segment", "address"]
CUSTOMER_ATTRIBUTES = ["customer_id", "customer_name", "email", "phone", "segment", "address", "city",
                       "region_id", "loyalty_tier"]
PRODUCT_ATTRIBUTES = ["product_id", "product_name", "category_id", "brand_id", "unit_price", "cost_price", "is_active"]
STORE_ATTRIBUTES = ["store_id", "store_name", "store_type", "region_id", "square_footage", "is_active", "closing_date"]


def customer_history(customer_feed: DataFrame, keyed: bool = True) -> DataFrame:
    """Type 2 customer dimension tracking name and contact columns.

    Records without a name are not applied; changes to untracked columns alone
    open no version. The outcome depends only on ``updated_at`` order, not on the
    order batches arrive in.
    """
    named = customer_feed.where(F.col("customer_name").isNotNull())
    return build_versions(named, "customer_id", "updated_at", CUSTOMER_TRACKED, CUSTOMER_ATTRIBUTES,
                          surrogate="customer_key" if keyed else None)


def _all_but(df: DataFrame, *skip: str) -> list[str]:
    return [c for c in df.columns if c not in skip]


def product_history(product_feed: DataFrame, keyed: bool = True) -> DataFrame:
    """Type 2 product dimension: any column change other than ``updated_at`` opens a version."""
    return build_versions(product_feed, "product_id", "updated_at", _all_but(product_feed, "product_id", "updated_at"),
                          PRODUCT_ATTRIBUTES, surrogate="product_key" if keyed else None)


def store_history(store_master: DataFrame, keyed: bool = True) -> DataFrame:
    """Type 2 store dimension: any column change other than ``updated_at`` opens a version."""
    return build_versions(store_master, "store_id", "updated_at", _all_but(store_master, "store_id", "updated_at"),
                          STORE_ATTRIBUTES, surrogate="store_key" if keyed else None)


def category_dimension(category_tree: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Category dimension with surrogate keys and the parent link resolved to a key.

    With ``existing`` (an earlier state of the dimension), known ids keep their
    keys and new ids are numbered after the largest key; nothing is deleted.
    """
    rows = category_tree.select(
        "category_id", "category_name", "parent_category_id",
        F.coalesce(F.col("category_level"), F.lit(1)).cast("int").alias("category_level"), "is_active",
    )
    kept = None
    if existing is None:
        keyed = number_rows(rows, ["category_id"], "category_key")
    else:
        base = existing.agg(F.coalesce(F.max("category_key"), F.lit(0))).first()[0]
        known = rows.join(existing.select("category_id", "category_key"), "category_id")
        new = number_rows(rows.join(existing.select("category_id"), "category_id", "left_anti"),
                          ["category_id"], "category_key", base=base)
        keyed = known.unionByName(new)
        kept = existing.join(rows.select("category_id"), "category_id", "left_anti")
    parents = keyed.select(F.col("category_id").alias("_pid"), F.col("category_key").alias("parent_category_key"))
    # The category list has a fixed, small size.
    out = keyed.join(F.broadcast(parents), F.col("parent_category_id") == F.col("_pid"), "left").select(
        "category_key", "category_id", "category_name", "parent_category_key", "category_level", "is_active"
    )
    return out if kept is None else out.unionByName(kept.select(*out.columns))


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date, holidays: DataFrame | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with weeks, fiscal periods and holidays."""
    if start > end:
        raise ValueError(f"start_date {start} is after end_date {end}")
    n = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    days = spark.range(n).select(d.alias("full_date"))
    out = days.select(
        dates.key_from_date("full_date").alias("date_key"),
        "full_date",
        F.dayofweek("full_date").alias("day_of_week"),
        dates.day_name("full_date").alias("day_name"),
        F.dayofmonth("full_date").alias("day_of_month"),
        F.dayofyear("full_date").alias("day_of_year"),
        dates.week_of_year("full_date").alias("week_of_year"),
        F.month("full_date").alias("month_number"),
        dates.month_name("full_date").alias("month_name"),
        F.quarter("full_date").alias("quarter"),
        F.concat(F.lit("Q"), F.quarter("full_date").cast("string")).alias("quarter_name"),
        F.year("full_date").alias("year"),
        dates.is_weekend("full_date").alias("is_weekend"),
        dates.fiscal_year("full_date").alias("fiscal_year"),
        dates.fiscal_quarter("full_date").alias("fiscal_quarter"),
    )
    if holidays is None:
        flag = F.lit("N")
        with_h = out
    else:
        hol = holidays.select(F.col("holiday_date").alias("_h")).distinct()
        with_h = out.join(F.broadcast(hol), F.col("full_date") == F.col("_h"), "left")
        flag = F.when(F.col("_h").isNotNull(), "Y").otherwise("N")
    cols = [c for c in out.columns]
    cols.insert(cols.index("fiscal_year"), "is_holiday")
    return with_h.withColumn("is_holiday", flag).select(*cols)
