"""The batch-by-batch fact load on hand-built batches, plus properties on the shared tables."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from martline.jobs import warehouse
from martline.plans import facts

D = Decimal
SALES = ("txn_id bigint, line_no int, batch_id bigint, date_key int, store_id string, customer_id string, "
         "product_id string, promotion_key bigint, channel_id string, source_id string, quantity decimal(10,2), "
         "unit_price decimal(10,2), cost_price decimal(10,2), discount_rate decimal(5,2), tax_rate decimal(4,2), "
         "updated_at timestamp")


def _line(txn, line, batch, day, cust, prod, qty, minute=0, store="S1"):
    return (txn, line, batch, day, store, cust, prod, None, "CH1", "POS", D(qty), D("10.00"), D("6.00"), D("0.00"),
            D("0.10"), dt.datetime(2024, 1, 1, 0, minute))


def _load(spark, rows):
    sales = spark.createDataFrame(rows, SALES)
    customers = spark.createDataFrame([("C1",), ("C2",)], "customer_id string")
    products = spark.createDataFrame([("P1",), ("P2",)], "product_id string")
    stores = spark.createDataFrame([("S1",)], "store_id string")
    return facts.load_sales_facts(sales, customers, products, stores)


BATCHES = [
    _line(1, 1, 1, 20240105, "C1", "P1", "1.00"),
    _line(1, 2, 1, 20240105, "C2", "P1", "0.00"),             # rejected: quantity not positive
    _line(2, 1, 1, 20240106, "C1", "P2", "2.00"),
    _line(2, 2, 1, 20240106, "C1", "P2", "3.00"),             # same key in the same batch: both load
    _line(3, 1, 2, 20240105, "C1", "P1", "4.00"),             # key loaded by batch 1: skipped
    _line(3, 1, 2, 20240105, "C1", "P1", "4.00"),             # exact copy
    _line(1, 2, 2, 20240105, "C2", "P1", "1.00", minute=5),   # correction of a rejected line: loads
    _line(4, 1, 2, 20240107, "C1", "P9", "1.00"),             # unknown product
    _line(5, 1, 2, 20240107, None, "P1", "1.00"),             # walk-in customer
    _line(6, 1, 2, 20241301, "C1", "P1", "1.00"),             # impossible day
]


def test_first_batch_with_a_key_wins(spark):
    got = sorted((r.txn_id, r.line_no, r.batch_id) for r in _load(spark, BATCHES).collect())
    assert got == [(1, 1, 1), (1, 2, 2), (2, 1, 1), (2, 2, 1)]


def test_reloading_a_batch_adds_nothing(spark):
    once = _load(spark, BATCHES).drop("sales_key")
    twice = _load(spark, BATCHES + [r for r in BATCHES if r[2] == 2]).drop("sales_key")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_reasons_are_ordered(spark):
    sales = spark.createDataFrame([_line(9, 1, 1, 19000101, None, None, "0.00")], SALES)
    empty = spark.createDataFrame([], "customer_id string")
    judged = facts.judge_sales_lines(sales, empty, empty.withColumnRenamed("customer_id", "product_id"),
                                     spark.createDataFrame([("S1",)], "store_id string")).first()
    assert judged.reasons == ["customer_missing", "product_unknown", "date_invalid", "quantity_not_positive",
                              "net_not_positive"]
    assert judged.accepted is False


def test_product_range_is_inclusive(spark, sf001):
    r = warehouse.product_sales_range(spark, sf001, "P00000000", 20240101, 20240131).collect()
    assert r and all(20240101 <= x.date_key <= 20240131 for x in r)
    assert warehouse.product_sales_range(spark, sf001, "NOPE", 20240101, 20240131).count() == 0


def test_surrogate_keys_continue_numbering(spark, sf001):
    k = warehouse.assign_surrogate_keys(spark, sf001, b=1311).collect()
    old = sorted(r.customer_key for r in k if r.first_batch_id < 1311)
    new = sorted(r.customer_key for r in k if r.first_batch_id >= 1311)
    assert old == list(range(1, len(old) + 1))
    assert new == list(range(len(old) + 1, len(k) + 1))
    again = {r.customer_id: r.customer_key for r in warehouse.assign_surrogate_keys(spark, sf001, b=1311).collect()}
    assert again == {r.customer_id: r.customer_key for r in k}


def test_versioned_dimensions_have_one_current_and_no_overlap(spark, sf001):
    for name in ("build_customer_history", "build_product_history", "build_store_history"):
        v = getattr(warehouse, name)(spark, sf001)
        key = v.columns[1]
        assert v.where("is_current = 'Y'").groupBy(key).count().where("count > 1").count() == 0
        assert v.select(key).distinct().count() == v.where("is_current = 'Y'").count()
        assert v.where(~(F.col("effective_date") < F.col("expiry_date"))).count() == 0
        assert v.select(v.columns[0]).distinct().count() == v.count()


def test_approximate_counts_within_tolerance(spark, sf001):
    approx = {r.date_key: r.approx_customers for r in warehouse.approx_daily_unique_customers(spark, sf001).collect()}
    exact = {r.date_key: r.n for r in spark.read.parquet(os.path.join(sf001, "sales_txn.parquet")).groupBy(
        "date_key").agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert (approx[k] == n) if n < 20 else abs(approx[k] - n) <= 0.05 * n
    reach = warehouse.approx_store_customer_reach(spark, sf001).collect()
    assert all(0 <= r.approx_share <= 1 for r in reach)


def test_bucket_and_mask(spark, sf001):
    from martline.jobs import maintenance

    b = maintenance.bucket_sales_by_product(spark, sf001)
    assert b.groupBy("product_id").agg(F.count_distinct("bucket").alias("n")).where("n > 1").count() == 0
    assert b.where(~F.col("bucket").between(0, 15)).count() == 0
    m = maintenance.mask_customer_pii(spark, sf001)
    raw = spark.read.parquet(os.path.join(sf001, "customer_feed.parquet"))
    assert m.count() == raw.count()
    assert m.select("customer_id").distinct().count() == raw.select("customer_id").distinct().count()
    assert m.join(raw.select("customer_id"), "customer_id", "left_semi").count() == 0
    assert m.where(F.col("customer_name").rlike("[a-wyzA-WYZ0-9]")).count() == 0


def test_fact_keys_resolve_to_versions_valid_on_the_sale_day(spark):
    d = dt.date
    dim = spark.createDataFrame([(1, "C1", d(2024, 1, 1), d(2024, 1, 6)), (2, "C1", d(2024, 1, 6), d(9999, 12, 31))],
                                "customer_key bigint, customer_id string, effective_date date, expiry_date date")
    prod = spark.createDataFrame([(7, "P1", d(2020, 1, 1), d(9999, 12, 31))],
                                 "product_key bigint, product_id string, effective_date date, expiry_date date")
    store = spark.createDataFrame([(9, "S1", d(2020, 1, 1), d(9999, 12, 31))],
                                  "store_key bigint, store_id string, effective_date date, expiry_date date")
    f = spark.createDataFrame([(20240105, "C1", "P1", "S1"), (20240106, "C1", "P1", "S1")],
                              "date_key int, customer_id string, product_id string, store_id string")
    got = sorted((r.date_key, r.customer_key, r.product_key, r.store_key)
                 for r in facts.resolve_fact_keys(f, dim, prod, store).collect())
    assert got == [(20240105, 1, 7, 9), (20240106, 2, 7, 9)]


def test_a_load_moves_lines_once_to_number_them_and_to_pick_the_first_batch(spark):
    d = dt.date
    spans = "{0}_key bigint, {0}_id string, effective_date date, expiry_date date"
    dims = (spark.createDataFrame([(1, "C1", d(2024, 1, 1), d(2024, 1, 6)), (2, "C1", d(2024, 1, 6), d(9999, 12, 31))],
                                  spans.format("customer")),
            spark.createDataFrame([(7, "P1", d(2020, 1, 1), d(9999, 12, 31))], spans.format("product")),
            spark.createDataFrame([(9, "S1", d(2020, 1, 1), d(9999, 12, 31))], spans.format("store")))
    ids = [dim.select(f"{name}_id") for dim, name in zip(dims, ("customer", "product", "store"))]
    lines = spark.createDataFrame([_line(1, 1, 1, 20240105, "C1", "P1", "1"), _line(2, 1, 1, 20240106, "C1", "P1", "1"),
                                   _line(3, 1, 1, 20231231, "C1", "P1", "1"), _line(4, 1, 2, 20240105, "C1", "P1", "1")], SALES)
    loaded = facts.load_sales_facts(lines, *ids, dimensions=dims)
    assert sorted((r.txn_id, r.customer_key, r.customer_version, r.product_key, r.store_key) for r in loaded.collect() if
                  r.customer_key) == [(1, 1, d(2024, 1, 1), 7, 9), (2, 2, d(2024, 1, 6), 7, 9)]
    assert {r.txn_id for r in loaded.collect()} == {1, 2, 3}
    plan = facts.load_sales_facts(lines, *ids)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1 and "count(1)" not in plan


def test_lines_of_one_product_are_judged_by_several_tasks(spark):
    # Made-up lines, which lie by product as they do after a join.
    lines = spark.createDataFrame([(20240315, "P1", f"C{i}", "S1", 1) for i in range(400)],
                                  [*facts.FACT_KEY, "batch_id"]).repartition(8, "product_id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = facts.first_batches(lines).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(t["count"] for t in tasks) == 400 and max(t["count"] for t in tasks) < 200
