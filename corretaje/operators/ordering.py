"""Row numbers, running totals and lead values, without sorting a whole table or a large group in one task.

Large inputs are range-partitioned into ordered slices, which are processed in parallel and then adjusted using
aggregates from the other slices. Spark picks range boundaries by sampling, so the slices are first materialized to
shared storage: every downstream step and retry must see the same partitioning.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corretaje.functions import ColumnOrName
from corretaje.operators.joins import attach
from corretaje.sources.workspace import materialize

# Groups with up to this many rows are sorted in a single task.
MAX_GROUP_ROWS = 1_000_000

_SLOT_BITS = 16
_SLICE_COLUMN = "_slice"
_POSITION_COLUMN = "_place"


def add_row_number(
    rows: DataFrame, order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add column `name` with consecutive 1-based row numbers, sorted by `order`. The ordering must have no ties."""
    indexed_df = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                _SLICE_COLUMN: F.spark_partition_id(),
                _POSITION_COLUMN: F.monotonically_increasing_id(),
            }
        )
    )
    # Collects one row per shuffle partition. IDs are consecutive within a slice, so one offset per slice is enough.
    slice_stats = sorted(
        indexed_df.groupBy(_SLICE_COLUMN)
        .agg(F.count("*"), F.min(_POSITION_COLUMN))
        .collect()
    )
    offsets = [0] * (slice_stats[-1][_SLICE_COLUMN] + 1 if slice_stats else 1)
    next_row_number = 1
    for slice_id, row_count, min_position in slice_stats:
        offsets[slice_id] = next_row_number - min_position
        next_row_number += row_count
    # Spark constant-folds this JSON string into an array, which is much faster than building one literal per slice.
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col(_SLICE_COLUMN)]
    return indexed_df.withColumn(name, F.col(_POSITION_COLUMN) + offset).drop(
        _SLICE_COLUMN, _POSITION_COLUMN
    )


def get_max_key(*existing_keys: DataFrame) -> int:
    """Return the maximum value across the given single-column DataFrames, or 0 if there is none."""
    keys_df = reduce(DataFrame.union, existing_keys).toDF("key")
    return keys_df.agg(F.max("key")).first()[0] or 0


def allocate_keys(
    rows: DataFrame, order: Sequence[ColumnOrName], name: str, *existing_keys: DataFrame
) -> DataFrame:
    """Add column `name` with consecutive surrogate keys, assigned in `order`.

    Keys start right after the maximum value in `existing_keys`, which are single-column DataFrames.
    """
    return add_row_number(rows, order, name).withColumn(
        name, F.col(name) + F.lit(get_max_key(*existing_keys))
    )


def page(numbered_df: DataFrame, name: str, number: int, size: int) -> DataFrame:
    """Return page `number` (1-based) of rows numbered by `add_row_number` in column `name`. Other pages are not read."""
    return numbered_df.where(
        F.col(name).between((number - 1) * size + 1, number * size)
    ).orderBy(name)


def top_row_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order` values in each group, with nulls ranked lowest.

    The remaining columns break ties, so the result is deterministic across retries.
    """
    sort_cols = [
        *order,
        *(name for name in rows.columns if name not in {*group_cols, *order}),
    ]
    top_df = rows.groupBy(*group_cols).agg(
        F.max(F.struct(*sort_cols)).alias("_greatest")
    )
    return top_df.select(
        *(name if name in group_cols else f"_greatest.{name}" for name in rows.columns)
    )


def _split_by_group_size(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[ColumnOrName]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into small groups and potentially large groups, range-partitioning the latter into slices.

    The second result is None if there are no large groups. Rows are counted per hash bucket rather than per group,
    which minimizes the shuffle and bounds the data collected to the driver. A small group that shares a bucket with a
    large one is simply sliced along with it.
    """
    bucket = F.shiftrightunsigned(F.xxhash64(*group_cols), 64 - _SLOT_BITS)
    large_buckets = (
        rows.groupBy(bucket.alias("slot"))
        .count()
        .where(F.col("count") > MAX_GROUP_ROWS)
        .collect()
    )
    if not large_buckets:
        return rows, None
    is_large = bucket.isin([row.slot for row in large_buckets])
    sliced_df = (
        rows.where(is_large)
        .repartitionByRange(*group_cols, *order)
        .withColumn(_SLICE_COLUMN, F.spark_partition_id())
    )
    return rows.where(~is_large), materialize(sliced_df)


def _cumulative_sum(
    value: ColumnOrName, group_cols: Sequence[str], order: Sequence[ColumnOrName]
) -> Column:
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(running_window)


def add_running_total(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    value: ColumnOrName,
    name: str,
) -> DataFrame:
    """Add column `name` with the running total of a non-null `value` per group. The ordering must have no ties."""
    small_df, large_df = _split_by_group_size(rows, group_cols, order)
    result = small_df.withColumn(name, _cumulative_sum(value, group_cols, order))
    if large_df is None:
        return result
    slice_keys = [*group_cols, _SLICE_COLUMN]
    slice_totals_df = large_df.groupBy(*slice_keys).agg(F.sum(value).alias("_total"))
    offsets_df = slice_totals_df.select(
        *slice_keys,
        (
            _cumulative_sum("_total", group_cols, [_SLICE_COLUMN]) - F.col("_total")
        ).alias("_carried"),
    )
    within_slice_df = large_df.withColumn(
        name, _cumulative_sum(value, slice_keys, order)
    )
    joined_df = attach(within_slice_df, offsets_df, slice_keys, nulls_equal=True)
    adjusted_df = joined_df.withColumn(name, F.col(name) + F.col("_carried"))
    return result.unionByName(adjusted_df.drop(_SLICE_COLUMN, "_carried"))


def add_group_row_number(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add column `name` with the 1-based row number within each group. Null keys form their own group."""
    return add_running_total(rows, group_cols, order, F.lit(1), name)


def add_next_value(
    rows: DataFrame, group_cols: Sequence[str], order_col: str, name: str
) -> DataFrame:
    """Add column `name` with the next higher value of `order_col` in the group, or null for the last row.

    `order_col` must be unique and non-null.
    """
    small_df, large_df = _split_by_group_size(rows, group_cols, [order_col])
    result = small_df.withColumn(
        name, F.lead(order_col).over(Window.partitionBy(*group_cols).orderBy(order_col))
    )
    if large_df is None:
        return result
    slice_keys = [*group_cols, _SLICE_COLUMN]
    slice_min_df = large_df.groupBy(*slice_keys).agg(F.min(order_col).alias("_first"))
    next_slice_min_df = slice_min_df.select(
        *slice_keys,
        F.lead("_first")
        .over(Window.partitionBy(*group_cols).orderBy(_SLICE_COLUMN))
        .alias("_beyond"),
    )
    within_slice_df = large_df.withColumn(
        name, F.lead(order_col).over(Window.partitionBy(*slice_keys).orderBy(order_col))
    )
    adjusted_df = attach(
        within_slice_df, next_slice_min_df, slice_keys, nulls_equal=True
    ).withColumn(name, F.coalesce(name, "_beyond"))
    return result.unionByName(adjusted_df.drop(_SLICE_COLUMN, "_beyond"))
