"""Corrections of loaded sales facts: lines that their source changed after they were loaded.

Loading keeps a line as it first came. Here all facts of a corrected line give way to one made
from its latest version. Only the folders of the days concerned are written anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.operators.dedupe import latest_per_key
from martline.plans import facts
from martline.plans.fact_table import SOURCE_COLUMNS, replace_days, rewrite_days, staged


#: Keys that every task may hold at once.
SHARED_KEYS = 2_000_000


def shared(keys: DataFrame) -> tuple[DataFrame, bool]:
    """Stored ``keys`` for a join, and whether they are few: then every task gets them all and no other row moves."""
    few = keys.count() <= SHARED_KEYS
    return F.broadcast(keys) if few else keys, few


def outdated_lines(loaded: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame,
                   stores: DataFrame) -> DataFrame:
    """Latest version of every line with a fact made from an older one, judged by the load rules.

    Beside the judged line: ``old_quantity``, ``old_net``, ``old_days`` and ``old_key`` of the facts it replaces.
    """
    # Only the key and the time of each row are grouped; whole rows are read for the few lines found.
    never = F.lit(None).cast("timestamp")
    times = lines.select(*facts.LINE_KEY, F.col("updated_at").alias("latest"), never.alias("oldest")).union(
        loaded.select(*facts.LINE_KEY, never, "updated_at"))
    times = times.groupBy(*facts.LINE_KEY).agg(F.max("latest").alias("latest"), F.min("oldest").alias("oldest"))
    outdated, _ = shared(staged(times.where("oldest < latest").select(*facts.LINE_KEY), "outdated-keys"))
    old = loaded.join(outdated, facts.LINE_KEY, "left_semi").groupBy(*facts.LINE_KEY).agg(
        F.sum("quantity_sold").cast("decimal(20,2)").alias("old_quantity"),
        F.sum("net_amount").cast("decimal(22,2)").alias("old_net"),
        F.collect_set("date_key").alias("old_days"), F.min("sales_key").alias("old_key"))
    versions = lines.select(*SOURCE_COLUMNS).join(outdated, facts.LINE_KEY, "left_semi")
    latest = latest_per_key(versions, facts.LINE_KEY, ["updated_at"])
    return facts.judge_sales_lines(latest.join(old, facts.LINE_KEY), customers, products, stores)


def correct_facts(path: str, lines: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame,
                  dimensions: tuple[DataFrame, DataFrame, DataFrame], loaded_at: dt.datetime) -> tuple[DataFrame, list[int]]:
    """Correct the stored facts at ``path``; returns the changed lines and the days whose facts changed.

    A corrected fact keeps the smallest key of those it replaces. A line whose latest version the
    load rules reject loses its facts. Running again finds nothing to change.
    """
    spark = lines.sparkSession
    stored = spark.read.parquet(path)
    changed = staged(outdated_lines(stored, lines, customers, products, stores), "corrected-lines")
    restated = F.col("accepted")
    new = changed.where(restated).withColumnRenamed("quantity", "quantity_sold").withColumnRenamed("old_key", "sales_key")
    new = facts.resolve_fact_keys(new.select("sales_key", *facts.FACT_COLUMNS), *dimensions)
    new = facts.stamp_load_audit(new, loaded_at).select(stored.columns)
    # One row a day, however many lines changed.
    days = changed.select(F.explode(F.when(restated, F.array_union("old_days", F.array("date_key"))).otherwise(
        F.col("old_days"))).alias("day")).distinct()
    days = sorted(r.day for r in days.collect())
    if days:
        keys, few = shared(changed.select(*facts.LINE_KEY))
        kept = stored.where(F.col("date_key").isin(days)).join(keys, facts.LINE_KEY, "left_anti").select(stored.columns)
        if few:
            rewrite_days(kept, new, path, days)
        else:
            # The join has scattered the facts, so they are dealt out by day again.
            replace_days(staged(kept.unionByName(new), "corrected-facts"), path, days)
    report = changed.select(
        *facts.LINE_KEY, "date_key", F.when(restated, "restated").otherwise("removed").alias("change"), "old_quantity",
        F.when(restated, F.col("quantity")).cast("decimal(10,2)").alias("new_quantity"), "old_net",
        F.when(restated, F.col("net_amount")).cast("decimal(12,2)").alias("new_net"))
    return report, days
