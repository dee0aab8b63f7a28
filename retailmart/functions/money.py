"""Exact money arithmetic. Amounts are decimals, so sums do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"


def line_amount() -> Column:
    """Return ``quantity * price`` for an order line, or null if either is null."""
    return F.col("quantity") * F.col("price")


def to_cents(dollars: Column) -> Column:
    """Convert dollars to cents."""
    return (dollars * 100).cast(MONEY_TYPE)


def sum_amount(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TYPE)


def sum_amount_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TYPE)
