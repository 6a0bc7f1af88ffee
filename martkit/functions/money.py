"""Monetary expressions. Amounts are decimals so that totals don't depend on summation order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from martkit.functions import ColumnOrName, as_column

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
WIDE_MONEY_TOTAL = "decimal(38,2)"


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return coalesce(as_column(value), lit(0))


def money_sum(amount: ColumnOrName) -> Column:
    """Sum `amount`, returning zero for empty or all-null input."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL)


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to an exact decimal amount."""
    return as_column(cents) * Decimal("0.01")


def line_amount(
    price: ColumnOrName, discount: ColumnOrName, quantity: ColumnOrName
) -> Column:
    """Return the order line total, or null if price or quantity is null. A null discount is 0."""
    return (as_column(price) - zero_if_null(discount)) * as_column(quantity)
