"""Update, delete and comparison operators, implemented as pure functions that write nothing to storage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje.functions import is_true


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop the rows matching `condition`. As in SQL DELETE, a row is kept if the condition is null."""
    return df.where(~is_true(condition))


def update_where(
    df: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    flag: str | None = None,
) -> DataFrame:
    """Apply `assignments` to the rows matching `condition`, preserving column types.

    The condition and assignments are evaluated against the original row. If given, `flag` names a new boolean column
    that marks the updated rows.
    """
    dtypes = dict(df.dtypes)
    updates = {
        name: F.when(condition, value.cast(dtypes[name])).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    return df.withColumns({**updates, flag: is_true(condition)} if flag else updates)


def except_distinct(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of `left` that are not in `right`, comparing `columns` with null-safe equality.

    Aggregating the union of both sides takes a single shuffle, and partial aggregation deduplicates rows before it.
    """
    union_df = left.select(*columns, F.lit(False).alias("_on_right")).union(
        right.select(*columns, F.lit(True))
    )
    return (
        union_df.groupBy(*columns)
        .agg(F.max("_on_right").alias("_on_right"))
        .where(~F.col("_on_right"))
        .select(*columns)
    )


def row_hash(columns: Sequence[str]) -> Column:
    """Hash the given columns. Null indicators are included because Spark's `xxhash64` skips nulls."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def table_checksum(df: DataFrame) -> str:
    """Compute a checksum that is independent of row order, so a job can distinguish a retry from a new request."""
    hashes = row_hash(df.columns).cast("decimal(20,0)")
    return f"{int(df.agg(F.sum(hashes)).first()[0] or 0) % 2**64:016x}"
