"""Jobs on customers' shopping: features for purchase prediction, retention, products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martline.jobs.common import dim_customer, sales_facts, tables
from martline.plans import shopping


def customer_month_features(spark: SparkSession, folder: str) -> DataFrame:
    """What was known of each customer at each month's start, and whether they bought in that month."""
    t = tables(spark, folder)
    return shopping.customer_month_features(sales_facts(t), dim_customer(t))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the customers of each first month who buy again in each later month."""
    return shopping.customer_retention(sales_facts(tables(spark, folder)))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products on the same receipts, and how much more often than by chance."""
    return shopping.products_bought_together(sales_facts(tables(spark, folder)))
