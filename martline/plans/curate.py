"""Curation of one raw arrival day: latest line versions, validation, derived amounts, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.functions import dates, money
from martline.operators.dedupe import latest_per_key
from martline.plans.facts import reasons_array

CURATED_COLUMNS = ["txn_id", "line_no", "date_key", "store_id", "customer_id", "product_id", "quantity",
                   "unit_price", "discount_rate", "gross_amount", "discount_amount", "net_amount", "cost_amount",
                   "profit_amount", "profit_margin"]


def curation_reasons() -> F.Column:
    """Rules a raw sales line must pass to be curated, in report order."""
    rate = F.coalesce(F.col("discount_rate"), F.lit(0))
    return reasons_array([
        ("product_missing", F.col("product_id").isNull()),
        ("quantity_not_positive", F.coalesce(F.col("quantity") <= 0, F.lit(True))),
        ("price_not_positive", F.coalesce(F.col("unit_price") <= 0, F.lit(True))),
        ("cost_missing", F.col("cost_price").isNull()),
        ("discount_out_of_range", ~rate.between(0, 100)),
        ("date_invalid", dates.date_from_key("date_key").isNull()),
    ])


def curate_lines(raw: DataFrame) -> DataFrame:
    """Latest version of each line with amounts, ``reasons`` and ``accepted``; nothing is dropped."""
    latest = latest_per_key(raw, ["txn_id", "line_no"], ["updated_at"])
    judged = latest.withColumns(money.sales_amounts()).withColumn(
        "profit_margin", money.ratio_percent(F.col("profit_amount"), F.col("net_amount")))
    judged = judged.withColumn("reasons", curation_reasons())
    return judged.withColumn("accepted", F.size("reasons") == 0)
