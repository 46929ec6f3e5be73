"""Statistics of the sales facts per day, which add up to those of any period.

The stored table only grows: a day whose facts changed gets a new row, and the newest row of a
day counts. Customers and amounts are kept as sketches, so that periods need no facts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.functions import dates
from martline.operators.sketches import LG_CONFIG_K

#: Accuracy of the amounts' sketch: ranks are off by well under half a percent.
QUANTILE_K = 1000
STORED = "date_key int, fact_count bigint, customers binary, amounts binary, built_at timestamp"


def add_daily_statistics(facts: DataFrame, path: str, days: Sequence[int] | None = None,
                         built_at: dt.datetime | None = None) -> str:
    """Add the statistics of ``days`` (default: all that have facts) to the table at ``path``.

    Of facts stored by day only the folders of these days are read. A day without facts left
    gets a row that says so.
    """
    rows = facts if days is None else facts.where(F.col("date_key").isin(list(days)))
    found = rows.groupBy("date_key").agg(
        F.count("*").alias("fact_count"), F.hll_sketch_agg("customer_id", LG_CONFIG_K).alias("customers"),
        F.kll_sketch_agg_bigint((F.col("net_amount") * 100).cast("bigint"), F.lit(QUANTILE_K)).alias("amounts"))
    if days is not None:
        named = facts.sparkSession.createDataFrame([(d,) for d in days], "date_key int")
        found = named.distinct().join(found, "date_key", "left").fillna(0, ["fact_count"])
    found = found.withColumn("built_at", dates.timestamp_literal(built_at or dates.utc_now()))
    found.select(*(F.col(c.split()[0]) for c in STORED.split(", "))).write.mode("append").parquet(path)
    return path


def statistics_by_period(stored: DataFrame) -> DataFrame:
    """Facts, distinct customers, median and 95th percentile of net amounts per month, per year and overall."""
    newest = stored.groupBy("date_key").agg(F.max_by(F.struct("fact_count", "customers", "amounts"), "built_at").alias("day"))
    periods = F.explode(F.array(*(F.struct(F.lit(kind).alias("period_type"), period.cast("int").alias("period"))
                                  for kind, period in (("month", F.floor(F.col("date_key") / 100)),
                                                       ("year", F.floor(F.col("date_key") / 10000)), ("all", F.lit(0))))))
    rows = newest.where("day.fact_count > 0").select(periods.alias("of"), "day.*")
    merged = rows.groupBy("of").agg(F.sum("fact_count").alias("fact_count"), F.hll_union_agg("customers").alias("customers"),
                                    F.kll_merge_agg_bigint("amounts", F.lit(QUANTILE_K)).alias("amounts"))
    quantiles = {name: (F.kll_sketch_get_quantile_bigint("amounts", F.lit(q)) / 100).alias(name)
                 for name, q in (("approx_median", 0.5), ("approx_p95", 0.95))}
    return merged.select("of.*", "fact_count", F.hll_sketch_estimate("customers").cast("double").alias("approx_customers"),
                         *quantiles.values())
