"""Maintenance and log jobs: archive, purge, statistics, layout rewrites, masking, run and lineage views."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.jobs.common import sales_facts, tables
from martline.operators import hierarchy, maintenance
from martline.operators.dedupe import latest_per_key
from martline.plans import runs
from martline.session import fresh_path


def archive_old_facts(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2025, 7, 1),
                      retention_days: int = 365) -> DataFrame:
    """Archive facts dated before ``as_of - retention_days``; report every fact as archived or kept.

    The archive is written first, then the fact table without the archived days,
    both partitioned by day and each to a fresh location.
    """
    cutoff = as_of - dt.timedelta(days=retention_days)
    t = tables(spark, folder)
    # No day has more facts than sales lines, and these need no load to be counted.
    archive_path, kept_path = maintenance.archive(
        sales_facts(t), cutoff, fresh_path(spark, "fact_sales_archive"), fresh_path(spark, "fact_sales"),
        counted=t.sales_txn)
    kept = spark.read.parquet(kept_path).select("txn_id", "line_no", "date_key", F.lit(False).alias("archived"))
    old = spark.read.parquet(archive_path).select("txn_id", "line_no", "date_key", F.lit(True).alias("archived"))
    return kept.unionByName(old)


def purge_run_history(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2025, 7, 1),
                      retention_days: int = 365) -> DataFrame:
    """Remove runs older than the retention period with their quality and lineage rows.

    The three logs are rewritten to fresh locations; the result counts kept and
    purged rows per log.
    """
    t = tables(spark, folder)
    cutoff = as_of - dt.timedelta(days=retention_days)
    purged_runs = t.etl_run_log.where(F.col("run_date") < F.lit(cutoff)).select("run_id").distinct()
    out = []
    for name in ["etl_run_log", "dq_check_log", "lineage_log"]:
        log = getattr(t, name)
        flagged = log.join(purged_runs.withColumn("_purge", F.lit(True)), "run_id", "left")
        kept_path = fresh_path(spark, name)
        flagged.where(F.col("_purge").isNull()).drop("_purge").write.parquet(kept_path)
        kept = spark.read.parquet(kept_path).count()
        total = log.count()
        out.append((name, kept, total - kept))
    return spark.createDataFrame(out, "table_name string, rows_kept bigint, rows_purged bigint")


def table_statistics(spark: SparkSession, folder: str, prefix: str | None = None) -> DataFrame:
    """Rows, NULLs, distinct values, least and greatest value of every column of the main tables.

    The tables are registered in the catalog as ``<prefix><name>`` (by default with a new prefix), with
    statistics that the optimizer uses for queries on them.
    """
    t = tables(spark, folder)
    names = ["sales_txn", "customer_feed", "product_feed", "store_master"]
    prefix = prefix or f"t{fresh_path(spark, 't').rsplit('-', 1)[-1][:12]}_"
    for n in names:
        if not spark.catalog.tableExists(prefix + n):
            spark.catalog.createTable(prefix + n, path=t.path(n), source="parquet")
        maintenance.analyze_table(spark, prefix + n)
    parts = [maintenance.column_statistics(getattr(t, n), n) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


COMPACT_COLUMNS = ["txn_id", "line_no", "date_key", "store_id", "customer_id", "product_id", "quantity",
                   "unit_price", "updated_at"]


def compact_sales(spark: SparkSession, folder: str, max_rows: int | None = None) -> DataFrame:
    """Rewrite sales_txn, sorted on (store_id, date_key), into as few files as ``max_rows`` a file allow.

    Without a limit, half as many files as before are written, if these were more than two.
    """
    s = tables(spark, folder).sales_txn
    files = len(s.inputFiles())
    files = math.ceil(s.count() / max_rows) if max_rows else files if files <= 2 else math.ceil(files / 2)
    path = maintenance.compact(s, fresh_path(spark, "sales_txn_compacted"), fresh_path(spark, "sales_txn_ordered"),
                               ["store_id", "date_key"], files)
    return spark.read.schema(s.schema).parquet(path).select(*COMPACT_COLUMNS)


def cluster_sales_for_lookups(spark: SparkSession, folder: str, max_rows: int | None = None) -> DataFrame:
    """Rewrite sales_txn so that a lookup by store alone, or by day alone, reads few of its files.

    Reports, for every store and every day, how many files such a lookup reads. Files hold
    ``max_rows`` rows at most, by default a sixteenth of the table.
    """
    s = tables(spark, folder).sales_txn
    max_rows = max_rows or max(1, math.ceil(s.count() / 16))
    path = maintenance.tile(s, fresh_path(spark, "sales_txn_tiled"), fresh_path(spark, "sales_txn_ordered"),
                            ["date_key", "txn_id"], ["store_id", "txn_id"], max_rows)
    table = spark.read.schema(s.schema).parquet(path)
    return maintenance.files_per_value(table, "store_id").unionByName(maintenance.files_per_value(table, "date_key"))


def _latest_lines(t, columns):
    return latest_per_key(t.sales_txn.select(*columns, "updated_at"), ["txn_id", "line_no"], ["updated_at"])


def partition_sales_by_period(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    lines = _latest_lines(t, ["txn_id", "line_no", "date_key"]).drop("updated_at")
    path = maintenance.write_by_period(lines, fresh_path(spark, "sales_by_period"))
    return spark.read.parquet(path).select("txn_id", "line_no", "date_key", "period")


def bucket_sales_by_product(spark: SparkSession, folder: str, buckets: int = 16) -> DataFrame:
    """Save the latest sales lines as a table bucketed on product_id and report each line's bucket."""
    t = tables(spark, folder)
    lines = _latest_lines(t, ["txn_id", "line_no", "product_id"]).drop("updated_at")
    name = "sales_by_product_" + fresh_path(spark, "b").rsplit("-", 1)[-1][:12]
    maintenance.write_bucketed(lines, name, fresh_path(spark, "sales_by_product"), "product_id", buckets)
    return spark.table(name).select("txn_id", "line_no", "product_id",
                                    maintenance.bucket_expression("product_id", buckets).alias("bucket"))


def mask_customer_pii(spark: SparkSession, folder: str, salt: str = "martline-masking") -> DataFrame:
    out = maintenance.mask_customers(tables(spark, folder).customer_feed, salt)
    return out.select("customer_id", "customer_name", "first_name", "last_name", "email", "phone", "address",
                      "birth_date", "segment", "updated_at")


def run_status_latest(spark: SparkSession, folder: str) -> DataFrame:
    return runs.latest_run_states(tables(spark, folder).etl_run_log).select(
        "run_id", "pipeline_name", "run_date", "status", "start_time", "end_time", "records_processed",
        "records_failed", "error_message")


def run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_metrics(tables(spark, folder).etl_run_log)


def lineage_upstream(spark: SparkSession, folder: str) -> DataFrame:
    """Every (table, upstream table) pair reachable through lineage edges, with the shortest distance."""
    edges = tables(spark, folder).lineage_log.select(
        F.col("target_table").alias("dst"), F.col("source_table").alias("src"))
    # Walk from each table towards its sources: reverse the edges.
    closure = hierarchy.transitive_closure(edges, src="dst", dst="src")
    return closure.select(F.col("dst").alias("table_name"), F.col("src").alias("upstream_table"),
                          F.col("distance").cast("int"))


def category_paths(spark: SparkSession, folder: str) -> DataFrame:
    tree = tables(spark, folder).category_tree
    out = hierarchy.walk_to_root(tree, "category_id", "parent_category_id", "category_name", max_depth=9)
    return out.select("category_id", F.col("root_id").alias("root_category_id"), "depth", "path", "broken")


def category_rollup_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales of each category and of it together with all its descendants."""
    t = tables(spark, folder)
    tree = t.category_tree.select("category_id", "parent_category_id")
    below = hierarchy.transitive_closure(
        tree.select(F.col("parent_category_id").alias("anc"), F.col("category_id").alias("desc")), "anc", "desc")
    current = latest_per_key(t.product_feed.select("product_id", "category_id", "updated_at"), ["product_id"],
                             ["updated_at"])
    own = sales_facts(t).groupBy("product_id").agg(F.sum("net_amount").alias("_net")).join(
        current.select("product_id", "category_id"), "product_id").groupBy("category_id").agg(
        F.sum("_net").alias("own"))
    cats = tree.select("category_id").distinct()
    pairs = below.where(F.col("anc") != F.col("desc")).select("anc", "desc")
    counts = pairs.groupBy("anc").agg(F.count(F.lit(1)).alias("descendant_count"))
    self_pairs = cats.select(F.col("category_id").alias("anc"), F.col("category_id").alias("desc"))
    rolled = pairs.unionByName(self_pairs).join(own.withColumnRenamed("category_id", "desc"), "desc").groupBy(
        "anc").agg(F.sum("own").alias("rollup"))
    out = cats.join(own, "category_id", "left").join(
        rolled.withColumnRenamed("anc", "category_id"), "category_id", "left").join(
        counts.withColumnRenamed("anc", "category_id"), "category_id", "left")
    return out.select(
        "category_id",
        F.coalesce(F.col("own"), F.lit(0)).cast("decimal(18,2)").alias("own_net"),
        F.coalesce(F.col("rollup"), F.lit(0)).cast("decimal(18,2)").alias("rollup_net"),
        F.coalesce(F.col("descendant_count"), F.lit(0)).cast("int").alias("descendant_count"),
    )
