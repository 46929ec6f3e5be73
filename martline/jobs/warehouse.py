"""Warehouse load jobs: facts, versioned dimensions, keys, lookups and views over them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.functions import dates, money
from martline.jobs.common import dim_customer, dim_product, dim_store, revenue_facts, sales_facts, tables, written
from martline.operators import joins
from martline.operators.dedupe import latest_per_key
from martline.operators.keys import number_rows
from martline.operators.scd import current_versions, version_on
from martline.operators.upsert import merge_by_key
from martline.plans import dimensions, facts
from martline.plans.dimensions import CUSTOMER_TRACKED
from martline.plans.warehouse_run import Layout, logged, renew_categories, write_revenue, write_table
from martline.session import fresh_path


def product_sales_range(spark: SparkSession, folder: str, product_id: str = "P00000000",
                        from_key: int = 20240101, to_key: int = 20240331) -> DataFrame:
    """Loaded sales of one product over an inclusive day-key range."""
    f = sales_facts(tables(spark, folder), with_sales_key=True)
    return f.where((F.col("product_id") == product_id) & F.col("date_key").between(from_key, to_key)).select(
        "sales_key", "txn_id", "line_no", "date_key", "net_amount", "profit_amount")


def month_sales_of_date(spark: SparkSession, folder: str, d: int = 20240215) -> DataFrame:
    """Loaded sales in the calendar month of day key ``d`` (a key range, so day partitions prune)."""
    first = (d // 100) * 100 + 1
    last = (d // 100) * 100 + 31
    f = sales_facts(tables(spark, folder))
    return f.where(F.col("date_key").between(first, last)).select(
        "txn_id", "line_no", "date_key", "customer_id", "net_amount")


def build_revenue_facts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the finance revenue facts by day and return them as written."""
    layout = Layout(root or fresh_path(spark, "warehouse"))
    return write_revenue(revenue_facts(tables(spark, folder)), layout.fact_revenue).select(
        "txn_id", "line_no", "date_key", "product_id", "customer_id", "channel_id", "source_id", "revenue_amount",
        "cost_amount", "profit_amount", "tax_amount", "discount_amount")


def finance_snowflake_view(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue facts flattened with calendar, category, region, channel and source attributes."""
    t = tables(spark, folder)
    rev = revenue_facts(t).withColumn("_day", dates.date_from_key("date_key"))
    products = latest_per_key(t.product_feed, ["product_id"], ["updated_at"]).select("product_id", "category_id")
    cats = t.category_tree.select("category_id", "category_name", "parent_category_id")
    parents = t.category_tree.select(F.col("category_id").alias("parent_category_id"),
                                     F.col("category_name").alias("parent_category_name"))
    # Category tree, regions, channels and sources have a fixed size.
    product_branch = products.join(F.broadcast(cats), "category_id", "left").join(
        F.broadcast(parents), "parent_category_id", "left").select(
        "product_id", "category_name", "parent_category_name")
    customers = latest_per_key(t.customer_feed, ["customer_id"], ["updated_at"]).select("customer_id", "region_id")
    customer_branch = customers.join(F.broadcast(t.geo_region.select("region_id", "region_name", "country")),
                                     "region_id", "left").select("customer_id", "region_name", "country")
    out = (
        rev.join(product_branch, "product_id", "left")
        .join(customer_branch, "customer_id", "left")
        .join(F.broadcast(t.sales_channel.select("channel_id", "channel_name")), "channel_id", "left")
        .join(F.broadcast(t.data_source.select("source_id", "source_name")), "source_id", "left")
    )
    return out.select(
        "txn_id", "line_no", F.year("_day").alias("year"), F.month("_day").alias("month_number"),
        "category_name", "parent_category_name", "region_name", "country", "channel_name", "source_name",
        "revenue_amount", "cost_amount", "tax_amount")


def build_customer_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the versioned customer dimension into the warehouse at ``root`` and return it."""
    return written(dim_customer(tables(spark, folder), keyed=True), "dim_customer", root)


def build_product_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return written(dim_product(tables(spark, folder), keyed=True), "dim_product", root)


def build_store_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return written(dim_store(tables(spark, folder), keyed=True), "dim_store", root)


def load_category_dimension(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Add new categories to the stored dimension and update known ones, which keep their keys."""
    layout = Layout(root or fresh_path(spark, "warehouse"))
    return renew_categories(layout.dim_category, tables(spark, folder).category_tree)


def _before(feed: DataFrame, b: int) -> DataFrame:
    return feed.where(F.col("batch_id") < b)


def new_customers_in_batch(spark: SparkSession, folder: str, b: int = 1311) -> DataFrame:
    """Records of batch ``b`` whose customer id no earlier batch holds."""
    feed = tables(spark, folder).customer_feed
    batch = feed.where(F.col("batch_id") == b)
    return joins.new_keys(batch, _before(feed, b), ["customer_id"]).select(
        "customer_id", "customer_name", "email", "batch_id", "updated_at")


def changed_customers_in_batch(spark: SparkSession, folder: str, b: int = 1311) -> DataFrame:
    """Records of batch ``b`` that change a tracked attribute of the customer's current version."""
    feed = tables(spark, folder).customer_feed
    cols = ["customer_id", "updated_at", *CUSTOMER_TRACKED]
    staged = feed.where(F.col("batch_id") == b).select(*cols).distinct()
    current = latest_per_key(_before(feed, b).select(*cols), ["customer_id"], ["updated_at"])
    out = joins.changed_rows(staged, current, "customer_id", CUSTOMER_TRACKED)
    return out.select("customer_id", "updated_at", "customer_name", "email", "phone", "segment", "address",
                      "changed_columns")


def keys_in_batch_and_dimension(spark: SparkSession, folder: str, b: int = 1311) -> DataFrame:
    feed = tables(spark, folder).customer_feed
    batch = feed.where((F.col("batch_id") == b) & F.col("customer_id").isNotNull())
    return joins.keys_in_both(batch, _before(feed, b).where(F.col("customer_id").isNotNull()), ["customer_id"])


def resolve_customer_version(spark: SparkSession, folder: str) -> DataFrame:
    """Each sales line with a customer, and the customer version valid on its sale day."""
    t = tables(spark, folder)
    lines = latest_per_key(t.sales_txn.select("txn_id", "line_no", "customer_id", "date_key", "updated_at"),
                           ["txn_id", "line_no"], ["updated_at"])
    lines = lines.where(F.col("customer_id").isNotNull()).withColumn("sale_date", dates.date_from_key("date_key"))
    versions = dim_customer(t).select("customer_id", "effective_date", "expiry_date",
                                      F.col("effective_date").alias("version_effective_date"),
                                      F.col("segment").alias("segment_at_sale"))
    out = version_on(lines, versions, "customer_id", "sale_date", ["version_effective_date", "segment_at_sale"])
    return out.select("txn_id", "line_no", "customer_id", "sale_date", "version_effective_date", "segment_at_sale")


def segment_sales_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales per year by the segment valid at the sale versus the current segment.

    Facts are pre-aggregated per (customer, day) before the version lookups.
    """
    t = tables(spark, folder)
    dim = dim_customer(t)
    per_day = sales_facts(t).groupBy("customer_id", "date_key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("net_amount").alias("_net")
    ).withColumn("_day", dates.date_from_key("date_key"))
    at_sale = version_on(per_day, dim.select("customer_id", "effective_date", "expiry_date",
                                             F.col("segment").alias("segment_at_sale")),
                         "customer_id", "_day", ["segment_at_sale"])
    cur = current_versions(dim).select("customer_id", F.col("segment").alias("current_segment"))
    out = at_sale.join(cur, "customer_id", "left").groupBy(
        F.year("_day").alias("year"), "segment_at_sale", "current_segment"
    ).agg(F.sum("_n").cast("bigint").alias("lines"), F.sum("_net").cast("decimal(22,2)").alias("net_total"))
    return out


def assign_surrogate_keys(spark: SparkSession, folder: str, b: int = 1311) -> DataFrame:
    """Dense keys per customer id: ids first seen before batch ``b`` get 1..m, the others m+1..n."""
    feed = tables(spark, folder).customer_feed
    ids = feed.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("batch_id").alias("first_batch_id"))
    ids = ids.withColumn("_new", (F.col("first_batch_id") >= b).cast("int"))
    return number_rows(ids, ["customer_id"], "customer_key", leading=["_new"]).select(
        "customer_id", "customer_key", "first_batch_id")


UPSERT_COLUMNS = ["product_id", "product_name", "category_id", "brand_id", "unit_price", "cost_price", "is_active",
                  "updated_at"]


def upsert_products(spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2024, 1, 1),
                    root: str | None = None) -> DataFrame:
    """Merge the latest product records from ``cutoff`` on into the table as it stood before it.

    Returns the merged table as written; the run log holds the number of merged records.
    """
    feed = tables(spark, folder).product_feed.select(*UPSERT_COLUMNS)
    ts = dates.timestamp_literal(cutoff)
    target = latest_per_key(feed.where(F.col("updated_at") < ts), ["product_id"], ["updated_at"])
    source = latest_per_key(feed.where(F.col("updated_at") >= ts), ["product_id"], ["updated_at"])
    layout, merged = Layout(root or fresh_path(spark, "warehouse")), merge_by_key(target, source, ["product_id"])

    def steps(run_id: int) -> tuple[str, int, int]:
        write_table(merged, layout.products)
        return "SUCCESS", source.count(), 0

    logged(spark, layout, "upsert_products", dates.utc_now().date(), steps)
    return spark.read.parquet(layout.products)


def append_fact_partition(spark: SparkSession, folder: str, partition_value: int | None = 20240315,
                          batch_id: int = 9001, loaded_at: dt.datetime | None = None,
                          fact_path: str | None = None) -> DataFrame:
    """Append one day partition of the latest sales lines to the fact table; return the rows appended."""
    lines = latest_per_key(
        tables(spark, folder).sales_txn.select("txn_id", "line_no", "date_key", "store_id", "customer_id",
                                               "product_id", "quantity", "unit_price", "updated_at"),
        ["txn_id", "line_no"], ["updated_at"]).drop("updated_at")
    stamp = loaded_at or dates.utc_now()
    path = fact_path or fresh_path(spark, "fact_sales")
    facts.append_partition(lines, path, batch_id, stamp, partition_value)
    out = spark.read.parquet(path).where(F.col("created_at") == dates.timestamp_literal(stamp))
    return out.select("txn_id", "line_no", "date_key", "store_id", "customer_id", "product_id", "quantity",
                      "unit_price", "source_system", "batch_id", "created_at", "updated_at_load")


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale day: lines, lines first seen on a later day, the largest lag and corrected lines."""
    s = tables(spark, folder).sales_txn
    # One aggregate per line, combined map-side: first arrival, its sale time, last arrival.
    per_line = s.groupBy("txn_id", "line_no").agg(
        F.min_by("sale_ts", "updated_at").alias("sale_ts"),
        F.min("updated_at").alias("first_seen"),
        F.max("updated_at").alias("last_seen"),
    )
    lines = per_line.select(
        dates.utc_date("sale_ts").alias("sale_date"),
        F.date_diff(dates.utc_date("first_seen"), dates.utc_date("sale_ts")).alias("_lag"),
        (F.col("first_seen") != F.col("last_seen")).alias("_corrected"),
    )
    return lines.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_lag") > 0).alias("late_lines"),
        F.coalesce(F.max(F.when(F.col("_lag") > 0, F.col("_lag"))), F.lit(0)).cast("int").alias("max_lag_days"),
        F.count_if("_corrected").alias("corrected_lines"),
    )


def sales_star_view(spark: SparkSession, folder: str) -> DataFrame:
    """Latest sales lines with current customer, product and store attributes; unknown ids give NULLs."""
    t = tables(spark, folder)
    lines = latest_per_key(
        t.sales_txn.select("txn_id", "line_no", "date_key", "customer_id", "product_id", "store_id", "quantity",
                           "unit_price", "discount_rate", "updated_at"),
        ["txn_id", "line_no"], ["updated_at"])
    gross = money.gross_amount()
    lines = lines.withColumn("net_amount", (gross - money.discount_amount(gross)).try_cast("decimal(12,2)"))
    regions = t.geo_region.select("region_id", "region_name")
    customers = latest_per_key(t.customer_feed, ["customer_id"], ["updated_at"]).join(
        F.broadcast(regions), "region_id", "left").select(
        "customer_id", "customer_name", "segment", F.col("region_name").alias("customer_region"))
    products = latest_per_key(t.product_feed, ["product_id"], ["updated_at"]).join(
        F.broadcast(t.category_tree.select("category_id", "category_name")), "category_id", "left").select(
        "product_id", "product_name", "brand_id", "category_name")
    stores = latest_per_key(t.store_master, ["store_id"], ["updated_at"]).join(
        F.broadcast(regions), "region_id", "left").select(
        "store_id", "store_name", F.col("region_name").alias("store_region"))
    out = lines.join(customers, "customer_id", "left").join(products, "product_id", "left").join(
        F.broadcast(stores), "store_id", "left")
    return out.select("txn_id", "line_no", "date_key", "customer_id", "product_id", "store_id", "quantity",
                      "unit_price", "net_amount", "customer_name", "segment", "customer_region", "product_name",
                      "brand_id", "category_name", "store_name", "store_region")


def approx_daily_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per sale day over the whole sales history."""
    from martline.operators.sketches import approx_distinct_by

    s = tables(spark, folder).sales_txn.select("date_key", "customer_id")
    return approx_distinct_by(s, ["date_key"], "customer_id", "approx_customers")


def approx_store_customer_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per store and that store's share of all customers."""
    from martline.operators.sketches import approx_distinct_by, approx_share

    s = tables(spark, folder).sales_txn.select("store_id", "customer_id")
    per_store = approx_distinct_by(s, ["store_id"], "customer_id", "approx_customers", keep_sketch=True)
    return approx_share(per_store, "approx_customers", "approx_share").select(
        "store_id", "approx_customers", "approx_share")
