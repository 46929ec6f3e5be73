"""Logged warehouse runs: the first build, the daily load and the scheduled source-to-marts flow.

A run opens a RUNNING row in the run log, does its steps, and closes with
SUCCESS or, on any error, FAILED with the message (the error is then raised).
A rerun of the same day changes only the logs: facts and quarantined lines already
stored are skipped, summaries and marts replace their day, month or whole table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.functions.dates import utc_now
from martline.operators import maintenance
from martline.operators import quality as q
from martline.operators.scd import apply_changes
from martline.plans import dimensions, facts, marts, runs
from martline.plans.curate import CURATED_COLUMNS, curate_lines
from martline.plans.fact_table import SOURCE_COLUMNS, load_lines, staged
from martline.session import exists
from martline.sources import zones
from martline.sources.provenance import stamp
from martline.sources.tables import Tables


@dataclass(frozen=True)
class Layout:
    """Folders of one warehouse under a root."""

    root: str

    def __getattr__(self, name: str) -> str:
        if name.startswith("_"):
            raise AttributeError(name)
        return f"{self.root.rstrip('/')}/{name}"


def logged(spark: SparkSession, layout: Layout, pipeline_name: str, run_date: dt.date,
           steps: Callable[[int], tuple[str, int, int]]) -> dict:
    """Do ``steps`` (run id to closing status, rows processed, rows failed) inside one logged run."""
    log = layout.etl_run_log
    run_id, start = runs.next_run_id(spark, log), utc_now()
    runs.log_run_state(spark, log, run_id, pipeline_name, run_date, start, "RUNNING")
    try:
        status, processed, failed = steps(run_id)
    except Exception as e:
        runs.log_run_state(spark, log, run_id, pipeline_name, run_date, start, "FAILED", utc_now(),
                           error_message=str(e))
        raise
    return runs.log_run_state(spark, log, run_id, pipeline_name, run_date, start, status, utc_now(), processed, failed)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` and return it as written."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def renew_dimension(path: str, feed: DataFrame, build: Callable[[DataFrame, bool], DataFrame], entity: str,
                    arrived: DataFrame | None = None) -> DataFrame:
    """Bring the versions stored at ``path`` up to ``feed``; those it holds keep their keys."""
    spark = feed.sparkSession
    if not exists(spark, path):
        return write_table(build(feed, True), path)
    renewed = apply_changes(spark.read.parquet(path), feed, build, f"{entity}_id", f"{entity}_key", arrived)
    # Written elsewhere first: the table can't be replaced while it is read.
    renewed = staged(renewed, f"{entity}-versions")
    return write_table(renewed.where(F.col("change") != "removed").drop("change"), path)


def renew_categories(path: str, tree: DataFrame) -> DataFrame:
    """Bring the categories stored at ``path`` up to ``tree``: known ones keep their keys, none is deleted."""
    if not exists(tree.sparkSession, path):
        return write_table(dimensions.category_dimension(tree), path)
    stored = tree.sparkSession.read.parquet(path)
    return write_table(staged(dimensions.category_dimension(tree, stored), "categories"), path)


def write_revenue(revenue: DataFrame, path: str) -> DataFrame:
    """Replace the revenue facts at ``path``, which lie by day, and return them as written."""
    maintenance.write_partitioned(staged(revenue, "revenue"), path, "date_key")
    return revenue.sparkSession.read.parquet(path)


def write_stored_revenue(revenue: DataFrame, path: str) -> None:
    """Replace the revenue facts at ``path`` by those of stored facts.

    These lie by day already, so each task writes the days that it reads and no row moves.
    """
    revenue.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("date_key").parquet(path)


def write_dimensions(t: Tables, layout: Layout, customers: DataFrame, arrived: DataFrame | None = None
                     ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the customer, product and store versions that facts refer to."""
    return (renew_dimension(layout.dim_customer, customers, dimensions.customer_history, "customer", arrived),
            renew_dimension(layout.dim_product, t.product_feed, dimensions.product_history, "product"),
            renew_dimension(layout.dim_store, t.store_master, dimensions.store_history, "store"))


def load_sales(t: Tables, layout: Layout, lines: DataFrame,
               dims: tuple[DataFrame, DataFrame, DataFrame]) -> int:
    return load_lines(lines, t.customer_feed, t.product_feed, t.store_master, dims, layout.fact_sales,
                      layout.quarantine_sales, utc_now())


def load_all_sales(spark: SparkSession, t: Tables, layout: Layout) -> dict:
    """Load every sales batch into the stored fact table, as one logged run."""
    def steps(run_id: int) -> tuple[str, int, int]:
        rejected = load_sales(t, layout, t.sales_txn, write_dimensions(t, layout, t.customer_feed))
        return "SUCCESS", spark.read.parquet(layout.fact_sales).count(), rejected

    return logged(spark, layout, "load_sales_facts", utc_now().date(), steps)


def replace_rows(path: str, new: DataFrame, replaced: Column) -> None:
    """Put ``new`` in place of the ``replaced`` rows of the small table at ``path``."""
    kept = new.sparkSession.read.parquet(path).where(~replaced)
    # Written elsewhere first: the table can't be replaced while it is read.
    write_table(staged(kept.unionByName(new), "summary"), path)


def replace_summaries(spark: SparkSession, layout: Layout, day_keys: Collection[int]) -> None:
    """Recompute the daily rows of some days and the monthly rows of their months; other rows stay.

    A summary that isn't stored yet is computed in full. Summaries have one row a day or month
    and are always stored whole, as plain files.
    """
    f, days = spark.read.parquet(layout.fact_sales), sorted(set(day_keys))
    months = sorted({day // 100 for day in days})
    if exists(spark, layout.agg_daily_sales_summary):
        replace_rows(layout.agg_daily_sales_summary, marts.daily_sales_summary(f.where(F.col("date_key").isin(days))),
                     F.col("date_key").isin(days))
    else:
        write_table(marts.daily_sales_summary(f), layout.agg_daily_sales_summary)
    if exists(spark, layout.agg_monthly_sales_summary):
        # Whole months as ranges of day keys, which prune the folders to read.
        of_months = [F.col("date_key").between(m * 100, m * 100 + 99) for m in months]
        replace_rows(layout.agg_monthly_sales_summary,
                     marts.monthly_sales_summary(f.where(reduce(or_, of_months, F.lit(False)))),
                     (F.col("year") * 100 + F.col("month_number")).isin(months))
    else:
        write_table(marts.monthly_sales_summary(f), layout.agg_monthly_sales_summary)


def refresh_marts(facts_df: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, dim_store: DataFrame,
                  t: Tables, layout: Layout, min_year: int = 2024) -> dict[str, DataFrame]:
    """Recompute both marts and the daily summary in full; returns the written tables by name."""
    monthly = marts.monthly_category_region_mart(facts_df, dim_product, dim_store, t.category_tree, t.geo_region,
                                                 min_year)
    customers = marts.customer_analytics_mart(facts_df, dim_customer, t.geo_region)
    return {
        "mv_sales_monthly_summary": write_table(monthly, layout.mv_sales_monthly_summary),
        "mv_customer_analytics": write_table(customers, layout.mv_customer_analytics),
        "agg_daily_sales_summary": write_table(marts.daily_sales_summary(facts_df), layout.agg_daily_sales_summary),
    }


#: Tables of a built warehouse, with the column that adds up to the net total of those that have one.
BUILT = {
    "dim_date": None, "dim_region": None, "dim_channel": None, "dim_source": None, "dim_category": None,
    "dim_customer": None, "dim_product": None, "dim_store": None, "fact_sales": "net_amount",
    "fact_revenue": "revenue_amount", "agg_monthly_sales_summary": "total_net_amount",
    "mv_sales_monthly_summary": "total_net_amount", "mv_customer_analytics": "total_revenue", "agg_daily_sales_summary": "total_net_amount",
}


def stored_totals(spark: SparkSession, layout: Layout) -> DataFrame:
    """``table_name``, ``row_count`` and ``net_total`` of each table of a built warehouse."""
    return q.union_results([
        spark.read.parquet(getattr(layout, name)).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
            (F.coalesce(F.sum(total), F.lit(0)) if total else F.lit(None)).cast("decimal(22,2)").alias("net_total"))
        for name, total in BUILT.items()])


def build_warehouse(spark: SparkSession, t: Tables, layout: Layout, calendar: tuple[dt.date, dt.date]) -> DataFrame:
    """Build every dimension, fact, summary and mart from the whole source history; returns their totals."""
    def steps(run_id: int) -> tuple[str, int, int]:
        dims = write_dimensions(t, layout, t.customer_feed)
        write_table(dimensions.date_dimension(spark, *calendar, t.holiday_date), layout.dim_date)
        write_table(t.geo_region, layout.dim_region)
        write_table(t.sales_channel, layout.dim_channel)
        write_table(t.data_source, layout.dim_source)
        renew_categories(layout.dim_category, t.category_tree)
        rejected = load_sales(t, layout, t.sales_txn, dims)
        loaded = spark.read.parquet(layout.fact_sales)
        write_stored_revenue(facts.revenue_facts(loaded, t.sales_channel, t.data_source), layout.fact_revenue)
        write_table(marts.monthly_sales_summary(loaded), layout.agg_monthly_sales_summary)
        refresh_marts(loaded, *dims, t, layout)
        return "SUCCESS", loaded.count(), rejected

    logged(spark, layout, "build_warehouse", utc_now().date(), steps)
    return stored_totals(spark, layout)


def check_facts(spark: SparkSession, t: Tables, layout: Layout, as_of: dt.date, run_id: int) -> DataFrame:
    """Run the seven checks on the stored facts and log them; returns the logged rows."""
    from martline.jobs.quality import loaded_checks

    found = loaded_checks(spark.read.parquet(layout.fact_sales), spark.read.parquet(layout.dim_customer),
                          t.product_feed, as_of)
    return runs.append_quality_log(found.withColumn("run_id", F.lit(run_id).cast("bigint")), layout.dq_check_log)


def daily_run(spark: SparkSession, t: Tables, layout: Layout, run_date: dt.date, batch_id: int,
              as_of: dt.date, pipeline_name: str = "SP_RUN_DAILY_ETL_PIPELINE") -> dict:
    """One logged day of the warehouse; returns the closing run-log row.

    Without a stored fact table, the batches before ``batch_id`` are loaded first.
    """
    day_key = int(run_date.strftime("%Y%m%d"))

    def steps(run_id: int) -> tuple[str, int, int]:
        batch = F.col("batch_id")
        if not exists(spark, layout.fact_sales):
            before = write_dimensions(t, layout, t.customer_feed.where(batch < batch_id))
            load_sales(t, layout, t.sales_txn.where(batch < batch_id), before)
        dims = write_dimensions(t, layout, t.customer_feed.where(batch <= batch_id),
                                t.customer_feed.where(batch == batch_id))
        lines = t.sales_txn.where((batch == batch_id) & (F.col("date_key") == day_key))
        rejected = load_sales(t, layout, lines, dims)
        replace_summaries(spark, layout, [day_key])
        check_facts(spark, t, layout, as_of, run_id)
        fact_table = spark.read.parquet(layout.fact_sales)
        refresh_marts(fact_table, *dims, t, layout)
        write_table(maintenance.column_statistics(fact_table, "fact_sales"), layout.table_statistics)
        runs.log_lineage(spark, layout.lineage_log, pipeline_name, run_id, [
            ("sales_txn", "fact_sales", "load day"), ("customer_feed", "dim_customer", "type 2 history"),
            ("fact_sales", "agg_daily_sales_summary", "daily summary"),
            ("fact_sales", "mv_sales_monthly_summary", "monthly mart")])
        return "SUCCESS", fact_table.where(F.col("date_key") == day_key).count(), rejected

    return logged(spark, layout, pipeline_name, run_date, steps)


def source_to_marts(spark: SparkSession, t: Tables, layout: Layout, run_date: dt.date,
                    pipeline_name: str = "daily_etl_pipeline") -> dict:
    """The scheduled flow for one run date: extract, curate, load, check, refresh the marts, log.

    Sales arriving on the run date are landed raw, curated and loaded into the
    fact table; the customer extract is landed whole and folded into its versions.
    The marts and the daily summary refresh only when no check of the loaded facts
    FAILED; otherwise the run ends as PARTIAL_SUCCESS. Without a stored fact table, what arrived
    before the run date is loaded first.
    """
    def steps(run_id: int) -> tuple[str, int, int]:
        if not exists(spark, layout.fact_sales):
            before = F.col("updated_at") < F.lit(dt.datetime.combine(run_date, dt.time(), dt.timezone.utc))
            load_sales(t, layout, t.sales_txn.where(before), write_dimensions(t, layout, t.customer_feed.where(before)))
        raw_sales, raw_customers = f"{layout.raw}/sales_txn", f"{layout.raw}/customer_feed"
        now = utc_now()
        zones.land(stamp(zones.arrivals_on(t.sales_txn, run_date), "ORACLE", "source_table", "sales_txn", now),
                   raw_sales, run_date, "ORACLE")
        zones.land(stamp(t.customer_feed, "POSTGRES", "source_table", "customer_feed", now), raw_customers, run_date,
                   "POSTGRES")
        judged = staged(curate_lines(zones.read_day(spark, raw_sales, run_date, "ORACLE")), "curated-lines")
        good, bad = judged.where("accepted"), judged.where(~F.col("accepted"))
        zones.land(good.select(*CURATED_COLUMNS), f"{layout.curated}/sales_txn", run_date, "ORACLE")
        zones.land(bad.select("txn_id", "line_no", "batch_id", "reasons"), f"{layout.curated}/rejected", run_date,
                   "ORACLE")
        customers = zones.read_day(spark, raw_customers, run_date, "POSTGRES")
        dims = write_dimensions(t, layout, customers)
        lines = good.select(*SOURCE_COLUMNS)
        rejected = load_sales(t, layout, lines, dims) + bad.count()
        open_ = q.gate(check_facts(spark, t, layout, run_date, run_id)).first()["gate_open"]
        fact_table = spark.read.parquet(layout.fact_sales)
        if open_:
            refresh_marts(fact_table, *dims, t, layout)
        runs.log_lineage(spark, layout.lineage_log, pipeline_name, run_id, [
            ("sales_txn", "raw_sales", "extract"), ("raw_sales", "curated_sales", "curate"),
            ("curated_sales", "fact_sales", "load")])
        return "SUCCESS" if open_ else "PARTIAL_SUCCESS", fact_table.count(), rejected

    return logged(spark, layout, pipeline_name, run_date, steps)
