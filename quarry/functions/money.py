"""Exact money arithmetic.

Prices, costs and discounts carry at most two decimals. A line amount is
therefore an exact integer number of ten-thousandths of the currency unit:
``price_cents * quantity * (100 - discount_percent)``. Summing those longs is
exact, fast inside whole-stage codegen (no BigDecimal), and independent of how
rows are split across partitions, so a report gives the same cents on one
core or a thousand. Totals are turned into decimals only for the final
rounding, half away from zero as in SQL. ANSI mode makes an overflowing sum
fail loudly instead of wrapping; a long holds about 9e14 currency units.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS_PER_CURRENCY = 10_000


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _hundredths(c) -> Column:
    return F.round(as_col(c) * 100).cast("long")


def discount_percent(discount="discount") -> Column:
    """The discount as whole hundredths, NULL meaning no discount."""
    return F.coalesce(_hundredths(discount), F.lit(0).cast("long"))


def net_units(unit_price="unit_price", quantity="quantity", discount="discount") -> Column:
    """unit_price * quantity * (1 - discount) in 1/10000 units (NULL discount = 0)."""
    return (_hundredths(unit_price) * as_col(quantity).cast("long")
            * (F.lit(100) - discount_percent(discount)))


def discount_units(unit_price="unit_price", quantity="quantity", discount="discount") -> Column:
    """unit_price * quantity * discount in 1/10000 units: the money given away."""
    return _hundredths(unit_price) * as_col(quantity).cast("long") * discount_percent(discount)


def cost_units(quantity="quantity", unit_cost="unit_cost") -> Column:
    """quantity * unit_cost in 1/10000 units; NULL when the cost is unknown."""
    return _hundredths(unit_cost) * as_col(quantity).cast("long") * F.lit(100)


def to_money(units) -> Column:
    """1/10000 units as an exact DECIMAL(29, 4)."""
    return as_col(units).cast("decimal(24,0)") / F.lit(UNITS_PER_CURRENCY)


def cents(units) -> Column:
    """1/10000 units rounded half away from zero to cents, as a double."""
    return F.round(to_money(units), 2).cast("double")


def cents_units(units) -> Column:
    """1/10000 units rounded half away from zero to whole cents, still in units."""
    return (F.round(to_money(units), 2) * UNITS_PER_CURRENCY).cast("long")


def units_double(units) -> Column:
    """1/10000 units as a double amount (exact decimal first, then double)."""
    return to_money(units).cast("double")


def to_double(c) -> Column:
    return as_col(c).cast("double")


def safe_ratio(num, den) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    return F.try_divide(as_col(num).cast("double"), as_col(den).cast("double"))
