"""Strict parsers for typed fields in inbound files. Text that does not match the expected format parses to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from corretaje.functions.amounts import MONEY_TYPE, RATE_TYPE
from corretaje.functions.text import fits


def read_integer(text: Column) -> Column:
    return F.when(fits(text, "[0-9]{1,18}"), text.try_cast("bigint"))


def read_money(text: Column) -> Column:
    return F.when(
        fits(text, r"-?[0-9]{1,12}(\.[0-9]{1,2})?"), text.try_cast(MONEY_TYPE)
    )


def read_rate(text: Column) -> Column:
    return F.when(fits(text, r"[0-9](\.[0-9]{1,4})?"), text.try_cast(RATE_TYPE))


def read_date(text: Column) -> Column:
    """Parse a yyyyMMdd date, returning null if it is invalid or before 1900."""
    return F.when(
        fits(text, "(19|[2-9][0-9])[0-9]{6}"), F.try_to_date(text, "yyyyMMdd")
    )
