"""Jobs on customers' shopping against DuckDB and brute force."""

import os
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from martline.jobs import shopping, shopping_sql
from martline.plans import shopping as plans
from tests.oracle import assert_same


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["customer_month_features", "customer_retention", "products_bought_together"])
def test_job_matches_sql(spark, data_dir, folder_name, name):
    folder = os.path.join(data_dir, folder_name)
    assert_same(getattr(shopping, name)(spark, folder), folder, getattr(shopping_sql, f"{name.upper()}_SQL"))


def test_later_sales_change_only_whether_the_customer_bought(spark):
    # Made-up facts and versions.
    facts = spark.createDataFrame([("C1", 1, 20240105, 10), ("C1", 2, 20240220, 5), ("C2", 3, 20240510, 1)],
                                  "customer_id string, txn_id long, date_key int, net_amount int").withColumn(
        "net_amount", F.col("net_amount").cast("decimal(12,2)"))
    versions = spark.createDataFrame([("C1", "2024-02-15", "9999-12-31", "gold")],
                                     "customer_id string, effective_date string, expiry_date string, segment string")
    versions = versions.withColumns({c: F.to_date(c) for c in ("effective_date", "expiry_date")})

    def features(rows):
        found = plans.customer_month_features(rows, versions).where("customer_id = 'C1'").orderBy("month_start").collect()
        return [tuple(r)[:-1] for r in found], [r.bought for r in found]

    known, bought = features(facts)
    assert [r[6] for r in known] == [None, "gold", "gold", "gold"] and bought == [True, False, False, False]
    assert [r[5] for r in known] == [27, 10, 41, 71]
    later = facts.where("txn_id = 2").withColumns({"txn_id": F.lit(9).cast("long"), "date_key": F.lit(20240501)})
    assert features(facts.union(later.select(facts.columns))) == (known, [True, False, False, True])


def test_a_very_large_receipt_is_paired_in_tiles(spark):
    # Made up: one receipt of 2,000 products, some of which are on small receipts too.
    receipts = {1: range(2000), **{i: [i, i + 1, i + 1, 7] for i in range(2, 40)}, 99: [5]}
    rows = [(i, f"P{p:04}") for i, ps in receipts.items() for p in ps]
    found = plans.products_bought_together(spark.createDataFrame(rows, "txn_id long, product_id string"), 300)
    pairs = Counter(pair for ps in receipts.values() for pair in combinations(sorted({f"P{p:04}" for p in ps}), 2))
    assert found.count() == len(pairs) == 1999 * 1000
    often = found.where("receipts > 1").collect()
    assert {(r.product_a, r.product_b): r.receipts for r in often} == {k: n for k, n in pairs.items() if n > 1}
    assert all(abs(r.lift - r.receipts * 40 / (r.receipts_a * r.receipts_b)) < 1e-12 for r in often)
