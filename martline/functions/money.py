"""Sales-line money arithmetic in exact decimals.

Each amount is rounded to cents (half away from zero) before it is used in the
next one, so ``net = gross - discount`` and ``profit = net - cost`` hold exactly
on the stored values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martline.functions.dates import as_column

AMOUNT = "decimal(12,2)"
PERCENT = "decimal(12,2)"


def cents(x: Column, to: str = AMOUNT) -> Column:
    """Round to two decimals, half away from zero, into ``to``; NULL on overflow."""
    return F.round(x, 2).try_cast(to)


def gross_amount(quantity="quantity", unit_price="unit_price") -> Column:
    return cents(as_column(quantity) * as_column(unit_price))


def discount_amount(gross: Column, discount_rate="discount_rate") -> Column:
    """Discount of a percentage rate (10.00 = 10 %); a NULL rate means no discount."""
    rate = F.coalesce(as_column(discount_rate), F.lit(0).cast("decimal(5,2)"))
    return cents(gross * rate / F.lit(100))


def cost_amount(quantity="quantity", cost_price="cost_price") -> Column:
    return cents(as_column(quantity) * as_column(cost_price))


def ratio_percent(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100`` rounded to 2 decimals; NULL for a zero divisor."""
    return F.round(F.try_divide(numerator * F.lit(100), denominator), 2).try_cast(PERCENT)


def sales_amounts(quantity="quantity", unit_price="unit_price", cost_price="cost_price",
                  discount_rate="discount_rate") -> dict[str, Column]:
    """The derived amounts of a sales line, as a name → column mapping for ``withColumns``."""
    gross = gross_amount(quantity, unit_price)
    discount = discount_amount(gross, discount_rate)
    net = (gross - discount).try_cast(AMOUNT)
    cost = cost_amount(quantity, cost_price)
    profit = (net - cost).try_cast(AMOUNT)
    return {
        "gross_amount": gross,
        "discount_amount": discount,
        "net_amount": net,
        "cost_amount": cost,
        "profit_amount": profit,
    }


def tax_amount(net: Column, tax_rate="tax_rate") -> Column:
    """Tax of a fractional rate (0.08 = 8 %), rounded to cents."""
    return cents(net * as_column(tax_rate), "decimal(10,2)")
