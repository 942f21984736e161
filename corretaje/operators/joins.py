"""Skew-tolerant equi-joins.

This package uses no broadcast hints. Spark broadcasts a side when its measured size is under
`spark.sql.autoBroadcastJoinThreshold`, and otherwise shuffles and splits the skewed partitions.
"""

from collections.abc import Collection, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje.functions import ColumnOrName, all_of, as_column, is_true
from corretaje.sources.workspace import materialize

# Column names shared by both sides, or a mapping from each lookup key column to the expression it must equal.
JoinKeys = Sequence[str] | Mapping[str, ColumnOrName]

# Maximum number of copies of a row that a task generates at a time.
COPIES_PER_CHUNK = 1000


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    on: JoinKeys,
    how: str = "left",
    *,
    where: Column | None = None,
    nulls_equal: bool = False,
) -> DataFrame:
    """Join `lookup` to `rows` so that adaptive query execution (AQE) can split a hot key of `rows` across tasks.

    Spark splits a skewed partition only if both sides read directly from their own shuffle and no downstream operator
    relies on the join's partitioning. A lookup that was just aggregated by the join key violates the first condition,
    and the hot key silently ends up in one task. Joining on a derived copy of the first key satisfies both conditions.

    The result has the columns of `rows`, then the non-key columns of `lookup`. `where` is an extra join predicate.
    """
    join_keys = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    key_aliases = {name: f"_lookup_{name}" for name in join_keys}
    first_right_key, *other_right_keys = key_aliases.values()
    first_left_key, *other_left_keys = join_keys.values()

    left = rows.withColumn("_row_key", F.greatest(first_left_key, first_left_key))
    right = lookup.withColumnsRenamed(key_aliases).withColumn(
        first_right_key, F.greatest(first_right_key, first_right_key)
    )
    key_pairs = zip(
        map(as_column, ["_row_key", *other_left_keys]),
        map(F.col, [first_right_key, *other_right_keys]),
    )
    condition = all_of(
        left_key.eqNullSafe(right_key) if nulls_equal else left_key == right_key
        for left_key, right_key in key_pairs
    )
    if where is not None:
        condition &= where
    return left.join(right, condition, how).drop("_row_key", *key_aliases.values())


def _distinct_keys(other: DataFrame, on: JoinKeys) -> DataFrame:
    """Deduplicate join keys before the shuffle, since Spark cannot split skew on the right of a semi or anti join."""
    return other.select(*on).distinct()


def materialize_keys(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Materialize the distinct keys of `rows`, excluding any that contain a null.

    Spark starts shuffling both sides of a join before it learns that one is small. Materialized keys have a known size,
    so Spark broadcasts them if they fit, which avoids shuffling a wide table when only a few keys change.
    """
    return materialize(rows.select(*key_cols).dropna().distinct())


def filter_to_key_range(rows: DataFrame, other: DataFrame, key_col: str) -> DataFrame:
    """Filter `rows` to the min/max range of `key_col` in `other`. The bounds are computed eagerly.

    No potential match is dropped. When keys increase over time, the literal bounds let the scan skip most of the table.
    """
    min_key, max_key = other.agg(F.min(key_col), F.max(key_col)).first()
    return rows.where(F.col(key_col).between(F.lit(min_key), F.lit(max_key)))


def semi_join(rows: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose key exists in `other`. Keys containing a null never match."""
    return attach(rows, _distinct_keys(other, on), on, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose key does not exist in `other`, including those whose key contains a null."""
    return attach(rows, _distinct_keys(other, on), on, "left_anti")


def flag_matches(
    rows: DataFrame, other: DataFrame, on: JoinKeys, flag_col: str
) -> DataFrame:
    """Add `flag_col`, a non-null boolean indicating whether the row's key exists in `other`."""
    flagged_keys_df = _distinct_keys(other, on).withColumn(flag_col, F.lit(True))
    return attach(rows, flagged_keys_df, on).withColumn(
        flag_col, is_true(F.col(flag_col))
    )


def replicate_rows(rows: DataFrame, count_col: str, spread_by: str) -> DataFrame:
    """Repeat each row `count_col` times, restoring duplicates that were collapsed into counts for a join.

    Counts must be positive. AQE detects skew by compressed size, and identical rows compress to almost nothing, so it
    never splits them. The duplicates are therefore generated last, in chunks that are repartitioned across all tasks.
    """
    chunks_df = rows.withColumn(
        "_made",
        F.explode(F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(COPIES_PER_CHUNK))),
    )
    chunk_size = F.least(
        F.col(count_col) - F.col("_made"), F.lit(COPIES_PER_CHUNK)
    ).cast("int")
    repartitioned_df = chunks_df.repartition(spread_by, "_made")
    return repartitioned_df.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(0), chunk_size))
    ).drop(count_col, "_made", "_copy")


def null_aware_anti_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], unknown_in: Collection[str]
) -> DataFrame:
    """Apply a multi-column SQL NOT IN, where a null on either side may match any value.

    Spark would plan this as a broadcast nested loop join over all of `other`. Instead, this runs one hash anti join
    per subset of `unknown_in`, the key columns that are nullable in `other`.
    """
    for null_count in range(len(unknown_in) + 1):
        for null_cols in combinations(unknown_in, null_count):
            non_null_cols = [name for name in on if name not in null_cols]
            null_pattern_df = other.where(
                all_of(F.col(name).isNull() == F.lit(name in null_cols) for name in on)
            )
            if non_null_cols:
                # The cube emits each key with every combination of nulls, so rows with null key columns also match.
                keys_df = null_pattern_df.cube(*non_null_cols).count().drop("count")
                rows = attach(
                    rows, keys_df, non_null_cols, "left_anti", nulls_equal=True
                )
            else:
                rows = rows.where(~null_pattern_df.exists())
    return rows
