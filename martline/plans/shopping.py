"""What customers buy, when, and together, from the loaded sales facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martline.functions import dates
from martline.operators.scd import version_on

#: Products of a receipt that are paired in one task; larger receipts are dealt out in tiles.
TILE_PRODUCTS = 1000


def _dated(facts: DataFrame, *columns: str) -> DataFrame:
    return facts.select("customer_id", dates.date_from_key("date_key").alias("day"), *columns)


def customer_month_features(facts: DataFrame, customers: DataFrame, recent_days: int = 90,
                            months_ahead: int = 0) -> DataFrame:
    """Per customer and month start: what was known of the customer by then, and whether they then ``bought``.

    A customer has a row for every month after that of the first fact, up to that of the latest
    fact of any customer, or ``months_ahead`` later. Facts from the month's start on change ``bought`` only. ``customers``
    holds the versions that give the segment.
    """
    sales = _dated(facts, "txn_id", "net_amount")
    days = sales.groupBy("customer_id", "day").agg(F.sum("net_amount").alias("net"))
    # A receipt counts from its first day on, once.
    receipts = sales.groupBy("customer_id", "txn_id").agg(F.min("day").alias("day"))
    receipts = receipts.groupBy("customer_id", "day").agg(F.count("*").alias("receipts"))
    last = facts.agg(dates.date_from_key(F.max("date_key")).alias("last"))
    last = last.select(F.last_day(F.add_months("last", months_ahead)).alias("last"))
    months = days.groupBy("customer_id").agg(F.min("day").alias("first")).crossJoin(F.broadcast(last))
    first = F.add_months(F.trunc("first", "month"), 1)
    starts = months.where(first <= F.col("last")).select(
        "customer_id", F.explode(F.sequence(first, F.col("last"), F.expr("interval 1 month"))).alias("day"))

    # Month starts lie among the customer's days: what came before each is a frame of them.
    rows = (days.withColumn("sold", F.col("day"))
            .unionByName(receipts, allowMissingColumns=True)
            .unionByName(starts.withColumn("asked", F.lit(True)), allowMissingColumns=True)
            .withColumn("at", F.unix_date("day")))
    order = Window.partitionBy("customer_id").orderBy("at")
    before, recent = order.rangeBetween(Window.unboundedPreceding, -1), order.rangeBetween(-recent_days, -1)
    month = Window.partitionBy("customer_id", F.trunc("day", "month"))
    found = rows.select(
        "customer_id", F.col("day").alias("month_start"), "asked",
        F.sum("receipts").over(before).alias("receipts_before"),
        F.sum("net").over(before).cast("decimal(22,2)").alias("net_before"),
        F.coalesce(F.sum("net").over(recent), F.lit(0)).cast("decimal(22,2)").alias(f"net_{recent_days}_days"),
        F.date_diff("day", F.max("sold").over(before)).alias("days_since_last"),
        (F.count("sold").over(month) > 0).alias("bought")).where("asked").drop("asked")
    known = version_on(found, customers, "customer_id", "month_start", ["segment"])
    return known.select(*found.columns[:-1], "segment", "bought")


def customer_retention(facts: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: how many of these customers bought, and for how much."""
    day = dates.date_from_key("date_key")
    months = facts.select("customer_id", (F.year(day) * 12 + F.month(day) - 1).alias("month"), "net_amount")
    months = months.groupBy("customer_id", "month").agg(F.sum("net_amount").alias("net"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    sums = months.withColumn("cohort", cohort).groupBy("cohort", (F.col("month") - F.col("cohort")).alias("since")).agg(
        F.count("*").alias("customers"), F.sum("net").cast("decimal(22,2)").alias("net_total"))
    # Every customer buys in the first month of the cohort: its row holds the cohort's size.
    size = F.first("customers").over(Window.partitionBy("cohort").orderBy("since"))
    sums = sums.withColumn("cohort_size", size)
    return sums.select(
        (F.floor(F.col("cohort") / 12) * 100 + F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("since").cast("int").alias("months_since"), "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"), "net_total")


def products_bought_together(facts: DataFrame, tile_products: int = TILE_PRODUCTS) -> DataFrame:
    """Pairs of products on one receipt, how many receipts hold both, and the lift over chance.

    The products of a receipt are dealt to shares of ``tile_products`` and paired share by share,
    so that a very large receipt is the work of many tasks.
    """
    items = facts.select("txn_id", "product_id").distinct()
    receipts = items.groupBy("txn_id").agg(F.ceil(F.count("*") / tile_products).cast("int").alias("shares"))
    large = receipts.where("shares > 1")
    dealt = items.join(large, "txn_id", "left").fillna(1, ["shares"]).withColumn(
        "own", F.pmod(F.xxhash64("product_id"), F.col("shares")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    tile = ["txn_id", "i", "j"]
    left = dealt.select("txn_id", F.col("own").alias("i"), others.alias("j"), F.col("product_id").alias("product_a"))
    right = dealt.select("txn_id", others.alias("i"), F.col("own").alias("j"), F.col("product_id").alias("product_b"))
    pairs = left.join(right, tile).where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count("*").alias("receipts"))
    of_product = items.groupBy("product_id").agg(F.count("*").alias("n"))
    for side in "ab":
        pairs = pairs.join(of_product.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(
            f"receipts_{side}")), f"product_{side}")
    total = F.broadcast(receipts.agg(F.count("*").alias("total")))
    lift = F.col("receipts").cast("double") * F.col("total") / (F.col("receipts_a").cast("double") * F.col("receipts_b"))
    return pairs.crossJoin(total).select(
        "product_a", "product_b", "receipts", "receipts_a", "receipts_b", lift.alias("lift"))
