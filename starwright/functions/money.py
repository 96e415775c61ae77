"""Exact decimal expressions for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(10,2)"
REVENUE_TYPE = "decimal(20,2)"


def line_amount(
    price_col: str = "unit_price", quantity_col: str = "quantity"
) -> Column:
    """Multiply price by quantity. Return null on overflow, e.g. when a barcode was entered as the quantity."""
    return (F.col(price_col) * F.col(quantity_col)).try_cast(AMOUNT_TYPE)


def as_revenue(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used in reports, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(REVENUE_TYPE)


def revenue(amount: Column | str = "amount") -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return as_revenue(F.sum(amount))
