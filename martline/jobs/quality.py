"""Data-quality jobs: rule checks, profiles, warehouse checks, quarantine, gate and score."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martline.functions import dates
from martline.functions.money import sales_amounts
from martline.jobs.common import sales_facts, tables
from martline.operators import quality as q
from martline.operators.dedupe import latest_per_key
from martline.plans import dimensions, facts
from martline.plans.fact_table import staged
from martline.plans.runs import append_quality_log
from martline.plans.warehouse_run import Layout, logged, write_table
from martline.session import fresh_path
from martline.sources.tables import Tables


def _latest_lines(t: Tables, columns=None) -> DataFrame:
    s = t.sales_txn if columns is None else t.sales_txn.select(*columns)
    return latest_per_key(s, ["txn_id", "line_no"], ["updated_at"])


def check_email_pattern(spark: SparkSession, folder: str) -> DataFrame:
    return q.run_checks(tables(spark, folder).customer_feed, [q.pattern_check("customer_feed", "email")])


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    s = tables(spark, folder).sales_txn
    return q.run_checks(s, q.non_negative_checks(s, "sales_txn",
                                                 ["quantity", "unit_price", "cost_price", "discount_rate", "amount"]))


def check_sale_date_range(spark: SparkSession, folder: str) -> DataFrame:
    s = tables(spark, folder).sales_txn
    return q.run_checks(s, [q.date_range_check(s, "sales_txn", "date_key", dt.date(2020, 1, 1),
                                               dt.date(2025, 12, 31))])


# Rule set validated on customer records.
CUSTOMER_VALIDATIONS = {
    "email_format": {"column": "email", "pattern": q.EMAIL_PATTERN},
    "positive_values": ["batch_id", "price"],
    "date_range": {"column": "birth_date", "min": dt.date(1900, 1, 1), "max": dt.date(2025, 7, 1)},
}


def validate_rules(spark: SparkSession, folder: str) -> DataFrame:
    return q.validate_rules(tables(spark, folder).customer_feed, "customer_feed", CUSTOMER_VALIDATIONS)


def check_row_count(spark: SparkSession, folder: str, expected_count: int | None = None) -> DataFrame:
    """Row count of sales_txn against ``expected_count``.

    Without an explicit expectation the table is expected to hold one row per
    sales line, so resent copies and corrections show up as a difference.
    """
    s = tables(spark, folder).sales_txn
    if expected_count is None:
        expected_count = s.select("txn_id", "line_no").distinct().count()
    return q.row_count_check(s, "sales_txn", expected_count)


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return q.null_profile(tables(spark, folder).customer_feed, "customer_feed")


def _critical_nulls(t: Tables) -> DataFrame:
    lines = _latest_lines(t, ["txn_id", "line_no", "date_key", "product_id", "customer_id", "updated_at"])
    current = latest_per_key(t.customer_feed.select("customer_id", "updated_at"), ["customer_id"], ["updated_at"])
    return _null_checks(lines, current)


def _null_checks(lines: DataFrame, customers: DataFrame) -> DataFrame:
    fact_checks = [
        q.Check("FACT_SALES", "NULL_DATE_KEY", "NULL_CHECK", F.col("date_key").isNull()),
        q.Check("FACT_SALES", "NULL_PRODUCT_KEY", "NULL_CHECK", F.col("product_id").isNull()),
        q.Check("FACT_SALES", "NULL_CUSTOMER_KEY", "NULL_CHECK", F.col("customer_id").isNull()),
    ]
    dim_checks = [q.Check("DIM_CUSTOMER", "NULL_CUSTOMER_ID", "NULL_CHECK", F.col("customer_id").isNull())]
    return q.run_checks(lines, fact_checks).unionByName(q.run_checks(customers, dim_checks))


def check_critical_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return _critical_nulls(tables(spark, folder))


def _orphans(t: Tables) -> DataFrame:
    return _orphan_checks(_latest_lines(t, ["txn_id", "line_no", "date_key", "product_id", "updated_at"]),
                          t.product_feed)


def _orphan_checks(lines: DataFrame, product_feed: DataFrame) -> DataFrame:
    calendar = dimensions.date_dimension(lines.sparkSession, dt.date(2023, 1, 1), dt.date(2025, 12, 31)).select(
        F.col("date_key").alias("_dk"), F.lit(True).alias("_d"))
    products = product_feed.select(F.col("product_id").alias("_pk")).distinct().withColumn("_p", F.lit(True))
    # The calendar is bounded by its date range.
    j = lines.join(F.broadcast(calendar), F.col("date_key") == F.col("_dk"), "left").join(
        products, F.col("product_id") == F.col("_pk"), "left")
    checks = [
        q.Check("FACT_SALES", "FACT_SALES_DATE_FK", "REFERENTIAL_INTEGRITY", F.col("_d").isNull()),
        q.Check("FACT_SALES", "FACT_SALES_PRODUCT_FK", "REFERENTIAL_INTEGRITY", F.col("_p").isNull()),
    ]
    return q.run_checks(j, checks)


def check_orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _orphans(tables(spark, folder))


def _freshness(f: DataFrame, as_of: dt.date) -> DataFrame:
    day = dates.key_from_date(F.date_sub(F.lit(as_of), 1))
    check = q.Check("FACT_SALES", "DATA_FRESHNESS", "DATE_CHECK", F.col("date_key") == day, expected=1,
                    status=lambda a: F.when(a > 0, "PASSED").otherwise("WARNING"))
    return q.run_checks(f.select("date_key"), [check])


def check_freshness(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    return _freshness(sales_facts(tables(spark, folder)), as_of)


def profile_daily_load(spark: SparkSession, folder: str, d: int = 20240315) -> DataFrame:
    t = tables(spark, folder)
    day = _latest_lines(t).where(F.col("date_key") == d).withColumns(sales_amounts())
    current = latest_per_key(t.customer_feed.select("customer_id", "customer_name", "updated_at"),
                             ["customer_id"], ["updated_at"])
    return q.column_profile(day, "sales_txn", ["date_key", "product_id", "customer_id", "net_amount"]).unionByName(
        q.column_profile(current, "customer_feed", ["customer_id", "customer_name"]))


def warehouse_checks(t: Tables, as_of: dt.date) -> DataFrame:
    """The seven warehouse checks: critical NULLs, orphans and freshness."""
    return q.union_results([_critical_nulls(t), _orphans(t), _freshness(sales_facts(t), as_of)])


def loaded_checks(facts_table: DataFrame, dim_customer: DataFrame, product_feed: DataFrame,
                  as_of: dt.date) -> DataFrame:
    """The same seven checks on the stored facts and customers, as a warehouse run does them."""
    return q.union_results([_null_checks(facts_table, dim_customer), _orphan_checks(facts_table, product_feed),
                            _freshness(facts_table, as_of)])


def warehouse_quality_run(spark: SparkSession, folder: str, pipeline_name: str = "daily_etl_pipeline",
                          run_id: int = 1, as_of: dt.date = dt.date(2025, 7, 1),
                          log_path: str | None = None) -> DataFrame:
    """Run the seven checks under ``run_id`` and append them to the quality log.

    Failed checks do not raise; their rows are written like the others.
    """
    results = warehouse_checks(tables(spark, folder), as_of).withColumn("run_id", F.lit(run_id).cast("bigint"))
    path = log_path or fresh_path(spark, "dq_check_log")
    logged = append_quality_log(results, path)
    return logged.select("run_id", *q.RESULT_COLUMNS)


UNIQUE_KEYS = [
    ("category_tree", ["category_id"]),
    ("geo_region", ["region_id"]),
    ("sales_txn", ["txn_id", "line_no"]),
    ("customer_feed", ["customer_id", "effective_date"]),
    ("product_feed", ["product_id", "updated_at"]),
]


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return q.union_results([
        q.unique_key_check(getattr(t, table), table, keys, f"{table}.{'+'.join(keys)}") for table, keys in UNIQUE_KEYS
    ])


def check_row_constraints(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    lines = _latest_lines(t, ["txn_id", "line_no", "customer_id", "product_id", "quantity", "unit_price",
                              "cost_price", "discount_rate", "updated_at"]).withColumns(sales_amounts())
    sales_checks = [q.Check("sales_txn", c, "NOT_NULL", F.col(c).isNull())
                    for c in ["customer_id", "product_id", "quantity", "unit_price"]]
    sales_checks += [
        q.Check("sales_txn", "quantity_positive", "CHECK", ~(F.col("quantity") > 0)),
        q.Check("sales_txn", "unit_price_positive", "CHECK", ~(F.col("unit_price") > 0)),
        q.Check("sales_txn", "net_positive", "CHECK", ~(F.col("net_amount") > 0)),
        q.Check("sales_txn", "profit_identity", "CHECK",
                ~(F.col("profit_amount") == F.col("net_amount") - F.col("cost_amount"))),
    ]
    customer_checks = [q.Check("customer_feed", "is_active_domain", "CHECK", ~F.col("is_active").isin("Y", "N"))]
    store_checks = [q.Check("store_master", "opening_before_closing", "CHECK",
                            ~(F.col("opening_date") < F.col("closing_date")))]
    return q.union_results([q.run_checks(lines, sales_checks), q.run_checks(t.customer_feed, customer_checks),
                            q.run_checks(t.store_master, store_checks)])


def _absent(child: DataFrame, column: str, parent: DataFrame, parent_column: str, flag: str,
            broadcast: bool = False) -> DataFrame:
    ids = parent.select(F.col(parent_column).alias(f"{flag}_id")).distinct().withColumn(flag, F.lit(True))
    if broadcast:
        ids = F.broadcast(ids)
    return child.join(ids, F.col(column) == F.col(f"{flag}_id"), "left").drop(f"{flag}_id")


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared reference; a non-NULL value missing from its parent counts, NULL passes.

    References from one child table are checked in one pass over it; the fixed-size
    reference lists (stores, channels, sources, regions, categories) are broadcast.
    """
    t = tables(spark, folder)
    s = t.sales_txn.select("store_id", "product_id", "customer_id", "channel_id", "source_id")
    s = _absent(s, "store_id", t.store_master, "store_id", "_st", broadcast=True)
    s = _absent(s, "product_id", t.product_feed, "product_id", "_pr")
    s = _absent(s, "customer_id", t.customer_feed, "customer_id", "_cu")
    s = _absent(s, "channel_id", t.sales_channel, "channel_id", "_ch", broadcast=True)
    s = _absent(s, "source_id", t.data_source, "source_id", "_so", broadcast=True)

    def fk(child: str, col: str, parent: str, pcol: str, flag: str) -> q.Check:
        return q.Check(child, f"{child}.{col}->{parent}.{pcol}", "FOREIGN_KEY",
                       F.col(col).isNotNull() & F.col(flag).isNull())

    sales = q.run_checks(s, [
        fk("sales_txn", "store_id", "store_master", "store_id", "_st"),
        fk("sales_txn", "product_id", "product_feed", "product_id", "_pr"),
        fk("sales_txn", "customer_id", "customer_feed", "customer_id", "_cu"),
        fk("sales_txn", "channel_id", "sales_channel", "channel_id", "_ch"),
        fk("sales_txn", "source_id", "data_source", "source_id", "_so"),
    ])
    c = _absent(t.customer_feed.select("region_id"), "region_id", t.geo_region, "region_id", "_rg", broadcast=True)
    p = _absent(t.product_feed.select("category_id"), "category_id", t.category_tree, "category_id", "_ct",
                broadcast=True)
    st = _absent(t.store_master.select("region_id"), "region_id", t.geo_region, "region_id", "_rg", broadcast=True)
    ct = _absent(t.category_tree.select("parent_category_id"), "parent_category_id", t.category_tree,
                 "category_id", "_ct", broadcast=True)
    return q.union_results([
        sales,
        q.run_checks(c, [fk("customer_feed", "region_id", "geo_region", "region_id", "_rg")]),
        q.run_checks(p, [fk("product_feed", "category_id", "category_tree", "category_id", "_ct")]),
        q.run_checks(st, [fk("store_master", "region_id", "geo_region", "region_id", "_rg")]),
        q.run_checks(ct, [fk("category_tree", "parent_category_id", "category_tree", "category_id", "_ct")]),
    ])


def quarantine_sales(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every latest sales line, accepted or with the ordered list of load rules it breaks.

    Accepted lines are written to ``accepted_sales`` and the others to ``rejected_sales``; the run
    log holds the number of both.
    """
    t = tables(spark, folder)
    lines = _latest_lines(t, ["txn_id", "line_no", "batch_id", "date_key", "store_id", "customer_id", "product_id",
                              "quantity", "unit_price", "cost_price", "discount_rate", "updated_at"])
    judged = facts.quarantine(lines, t.customer_feed, t.product_feed, t.store_master)
    layout, judged = Layout(root or fresh_path(spark, "warehouse")), staged(judged, "judged-lines")

    def steps(run_id: int) -> tuple[str, int, int]:
        good = write_table(judged.where("accepted").drop("accepted", "reasons"), layout.accepted_sales)
        bad = write_table(judged.where("not accepted").drop("accepted"), layout.rejected_sales)
        return "SUCCESS", good.count(), bad.count()

    logged(spark, layout, "quarantine_sales", dates.utc_now().date(), steps)
    return judged.select("txn_id", "line_no", "batch_id", "accepted", "reasons")


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    return q.gate(tables(spark, folder).dq_check_log)


def quality_score(spark: SparkSession, folder: str) -> DataFrame:
    return q.score(tables(spark, folder).dq_check_log)


def volume_anomaly(spark: SparkSession, folder: str, first_key: int = 20230101, last_key: int = 20250630,
                   window_days: int = 28, min_days: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Flag sale days whose line count is far from the trailing mean of the preceding days.

    The series has one row per sale day, so the trailing window runs over a few
    thousand rows at most, whatever the size of the sales table.
    """
    s = tables(spark, folder).sales_txn.where(F.col("date_key").between(first_key, last_key))
    series = s.select("date_key", "txn_id", "line_no").distinct().groupBy("date_key").agg(
        F.count(F.lit(1)).alias("lines"))
    w = Window.orderBy("date_key").rowsBetween(-window_days, -1)
    out = series.select(
        "date_key", "lines",
        F.count("lines").over(w).alias("_n"),
        F.avg(F.col("lines").cast("double")).over(w).alias("_mean"),
        F.stddev_samp(F.col("lines").cast("double")).over(w).alias("_sd"),
    )
    enough = F.col("_n") >= 2
    return out.select(
        "date_key", "lines",
        F.when(enough, F.col("_mean")).alias("trailing_mean"),
        F.when(enough, F.col("_sd")).alias("trailing_stddev"),
        F.when((F.col("_n") >= min_days) & (F.abs(F.col("lines") - F.col("_mean")) > sigmas * F.col("_sd")),
               "WARNING").otherwise("PASSED").alias("status"),
    )
