"""Column expressions. All use built-in Spark functions, so they run in the JVM."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def map_codes(code: ColumnOrName, mapping: Mapping) -> Column:
    """Look up the code in a small mapping, returning null for unmapped codes."""
    return F.coalesce(
        *(F.when(as_column(code) == key, value) for key, value in mapping.items())
    )
