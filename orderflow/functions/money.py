"""Exact money arithmetic on decimals; never binary floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow import config

SUM_TYPE = "decimal(38,2)"


def line_total(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """quantity × unit_price as decimal(21,2); exact for any int and decimal(10,2)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return q.cast("decimal(10,0)") * p.cast("decimal(10,2)")


def stored_line_total(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """The line total as stored, decimal(10,2): null when it exceeds 99,999,999.99."""
    return line_total(quantity, unit_price).try_cast("decimal(10,2)")


def exceeds_line_limit(total: Column) -> Column:
    return total > F.lit(config.MAX_LINE_TOTAL).cast("decimal(10,2)")


def money_sum(col: Column) -> Column:
    """Exact sum as decimal(38,2), 0.00 when there is nothing to sum."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(SUM_TYPE)
