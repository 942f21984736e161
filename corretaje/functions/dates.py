"""Calendar months, and date filters that compare typed values to allow predicate pushdown."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from corretaje.codes import OPEN_END_DATE
from corretaje.functions import ColumnOrName, any_of, as_column

# Spanish month names, as used in period names.
MONTH_NAMES = "Enero Febrero Marzo Abril Mayo Junio Julio Agosto Septiembre Octubre Noviembre Diciembre".split()


@dataclass(frozen=True, order=True)
class Month:
    year: int
    number: int

    @classmethod
    def parse(cls, text: str) -> Month:
        """Parse a month in YYYY-MM format, such as 2024-09."""
        first_day = datetime.strptime(text, "%Y-%m")
        return cls(first_day.year, first_day.month)

    @classmethod
    def of_period(cls, period_name: str) -> Month:
        """The month of a commission period, from a name such as Septiembre 2024."""
        month_name, year = period_name.split(" ")
        return cls(int(year), MONTH_NAMES.index(month_name) + 1)

    @property
    def first_day(self) -> date:
        return date(self.year, self.number, 1)

    @property
    def following(self) -> Month:
        return (
            Month(self.year + 1, 1)
            if self.number == 12
            else Month(self.year, self.number + 1)
        )

    @property
    def name(self) -> str:
        return MONTH_NAMES[self.number - 1]

    @property
    def period_name(self) -> str:
        """The name of this month's commission period, such as Septiembre 2024."""
        return f"{self.name} {self.year}"

    def __sub__(self, other: Month) -> int:
        return 12 * (self.year - other.year) + self.number - other.number

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.number:02d}"


Months = Sequence[Month] | None


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal, which is unaffected by the session time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def in_range(date_col: ColumnOrName, start: date, end: date) -> Column:
    """Check whether a date or timestamp is in the half-open range [start, end)."""
    date_col = as_column(date_col)
    return (date_col >= F.lit(start)) & (date_col < F.lit(end))


def in_months(date_col: ColumnOrName, months: Months) -> Column:
    """Check whether a date or timestamp is in any of `months`. None matches every row, including null dates."""
    if months is None:
        return F.lit(True)
    return any_of(
        in_range(date_col, month.first_day, month.following.first_day)
        for month in months
    )


def is_not_removed(remove_date: ColumnOrName = "removedate") -> Column:
    """Check that a record version has not been soft-deleted."""
    return as_column(remove_date) == F.lit(OPEN_END_DATE)


def is_effective_on(as_of: Column) -> Column:
    """Check whether a record version is effective on the given date (start inclusive, end exclusive)."""
    return (F.col("effectivestartdate") <= as_of) & (as_of < F.col("effectiveenddate"))
