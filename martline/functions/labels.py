"""Banding rules for customers and products."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martline.functions.dates import as_column


def age_group(age="age") -> Column:
    """Age bands; NULL falls into '55+' and minors into '18-24'."""
    a = as_column(age)
    return (
        F.when(a < 25, "18-24")
        .when(a < 35, "25-34")
        .when(a < 45, "35-44")
        .when(a < 55, "45-54")
        .otherwise("55+")
    )


def price_tier(price="unit_price") -> Column:
    """Price tiers; a NULL price falls into 'Premium'."""
    p = as_column(price)
    return (
        F.when(p < 100, "Low")
        .when(p < 500, "Medium")
        .when(p < 1000, "High")
        .otherwise("Premium")
    )
