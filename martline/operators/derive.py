"""Derived columns for sales lines, customers, products and calendar days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.functions import dates, labels, money, text


def derive_sales(df: DataFrame) -> DataFrame:
    """Gross, discount, net, cost and profit amounts plus the profit margin in percent."""
    amounts = money.sales_amounts()
    out = df.withColumns(amounts)
    return out.withColumn("profit_margin", money.ratio_percent(F.col("profit_amount"), F.col("net_amount")))


def derive_customer_age(df: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Age in whole calendar years (birthday ignored) and its age band."""
    today = F.lit(as_of) if as_of else F.current_date()
    return df.withColumn("age", (F.year(today) - F.year("birth_date")).cast("int")).withColumn(
        "age_group", labels.age_group("age")
    )


def derive_customer_contact(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "full_name": text.full_name(),
        "email_domain": text.email_domain(),
        "phone_normalized": text.digits_only(),
        "address_normalized": text.normalized_address(),
    })


def derive_product(df: DataFrame) -> DataFrame:
    margin = F.col("unit_price") - F.col("cost_price")
    return df.withColumns({
        "product_name_upper": F.upper("product_name"),
        "price_tier": labels.price_tier("unit_price"),
        "profit_margin": money.ratio_percent(margin, F.col("unit_price")),
        "markup_percentage": money.ratio_percent(margin, F.col("cost_price")),
    })


def derive_calendar(df: DataFrame, key: str = "date_key") -> DataFrame:
    """Year, month, quarter, day of week (Sunday = 1) and weekend flag of a day key or date."""
    d = dates.date_from_key(key) if dict(df.dtypes)[key] in ("int", "bigint") else F.col(key)
    return df.withColumns({
        "year": F.year(d),
        "month": F.month(d),
        "quarter": F.quarter(d),
        "day_of_week": F.dayofweek(d),
        "is_weekend": dates.is_weekend(d),
    })
