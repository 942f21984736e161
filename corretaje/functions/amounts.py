"""Monetary amounts as exact decimals. Casting to a smaller scale rounds half away from zero, as accounting requires."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from corretaje.functions import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"
RATE_TYPE = "decimal(9,4)"
APPLIED_RATE_TYPE = "decimal(20,4)"
WIDE_DECIMAL_TYPE = "decimal(25,10)"


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round the amount to the nearest cent."""
    return as_column(amount).cast(MONEY_TYPE)


def to_money_total(amount: ColumnOrName) -> Column:
    """Round a monetary total to the nearest cent, replacing null with 0."""
    return F.coalesce(
        as_column(amount).cast(MONEY_TOTAL_TYPE), F.lit(0).cast(MONEY_TOTAL_TYPE)
    )


def total(amount: ColumnOrName) -> Column:
    """Aggregate function: sum the amounts, returning 0 if there are no non-null values."""
    return to_money_total(F.sum(amount))
