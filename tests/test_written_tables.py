"""Tables that jobs write: layout, keys and counts as stored."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from martline.jobs import maintenance, quality, transform, warehouse


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("files", [1, 6, 20])
def test_compaction_fills_files_and_keeps_their_number_down(spark, folder, files):
    source = tempfile.mkdtemp(prefix="sales-")
    sales = spark.read.parquet(f"{folder}/sales_txn.parquet")
    sales.repartition(files).write.parquet(f"{source}/sales_txn.parquet")
    rows = sales.count()
    for limit in (None, rows // 3 + 1, rows // 8, rows):
        found = maintenance.compact_sales(spark, source, limit)
        sizes = [r[0] for r in found.groupBy(F.input_file_name()).count().select("count").collect()]
        written = len(glob.glob(os.path.dirname(found.inputFiles()[0]).removeprefix("file:") + "/*.parquet"))
        least = -(-rows // limit) if limit else 1
        assert sum(sizes) == rows and written == len(sizes) and max(sizes) <= (limit or rows)
        assert written <= (files if files >= least else 2 * least) and (written < files or files <= 2 * least)
    ends = found.groupBy(F.input_file_name()).agg(F.min("store_id").alias("a"), F.max("store_id").alias("b")).orderBy("a").collect()
    assert all(x.b <= y.a for x, y in zip(ends, ends[1:]))
    assert found.exceptAll(sales.select(found.columns)).isEmpty()


def test_categories_keep_their_keys(spark, folder):
    root, part = tempfile.mkdtemp(prefix="categories-"), tempfile.mkdtemp(prefix="tables-")
    first = {r.category_id: r.category_key for r in warehouse.load_category_dimension(spark, folder, root).collect()}
    tree = spark.read.parquet(f"{folder}/category_tree.parquet")
    some = tree.where(F.crc32("category_id") % 2 == 0).withColumn("category_name", F.lit("renamed"))
    # Made up: a later delivery with half of the categories and a new one.
    some.unionByName(some.limit(1).withColumn("category_id", F.lit("CAT-NEW"))).write.parquet(f"{part}/category_tree.parquet")
    second = {r.category_id: r for r in warehouse.load_category_dimension(spark, part, root).collect()}
    assert {i: r.category_key for i, r in second.items() if i != "CAT-NEW"} == first
    assert second["CAT-NEW"].category_key == max(first.values()) + 1
    assert sum(r.category_name == "renamed" for r in second.values()) == some.count() + 1


def test_jobs_write_what_they_return(spark, folder):
    root = tempfile.mkdtemp(prefix="written-")
    found = {"dim_date": transform.build_dim_date(spark, folder, root=root).count(),
             "fact_revenue": warehouse.build_revenue_facts(spark, folder, root).count(),
             "products": warehouse.upsert_products(spark, folder, root=root).count()}
    judged = quality.quarantine_sales(spark, folder, root)
    found |= {"accepted_sales": judged.where("accepted").count(), "rejected_sales": judged.where("not accepted").count()}
    assert {name: spark.read.parquet(f"{root}/{name}").count() for name in found} == found and all(found.values())
    assert all("date_key=" in path for path in spark.read.parquet(f"{root}/fact_revenue").inputFiles())
    log = {r.pipeline_name: r for r in spark.read.parquet(f"{root}/etl_run_log").where("status = 'SUCCESS'").collect()}
    assert log["quarantine_sales"].records_failed == found["rejected_sales"]
    assert 0 < log["upsert_products"].records_processed <= found["products"]
