"""Point-in-interval and interval overlap joins whose cost scales with the output, not the number of pairs per key.

Intervals are half-open date ranges: [`effectivestartdate`, `effectiveenddate`).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corretaje.functions import ColumnOrName
from corretaje.functions.dates import is_effective_on
from corretaje.operators.joins import attach
from corretaje.sources.workspace import materialize

# Keys with up to this many intervals use a single bin: checking them all is cheaper than a lookup at every level.
MAX_UNBINNED_INTERVALS = 16

START_COLUMN = "effectivestartdate"
END_COLUMN = "effectiveenddate"


def _leaf_bin(day: ColumnOrName) -> Column:
    """Return the leaf bin ID for a date. IDs follow binary heap indexing: halving one gives its parent, twice as wide."""
    return F.unix_date(day).cast("bigint") + 2**31 + 2**32


def _ancestor_bin(leaf: Column, level: Column) -> Column:
    return F.call_function("shiftright", leaf, level)


def _covering_bins(levels: Column) -> Column:
    """Return the minimal set of bins that exactly covers the interval, as in a segment tree.

    Each level contributes the boundary bins that the level above does not cover.
    """

    def bins_at_level(level: Column) -> Column:
        start_bin = _ancestor_bin(_leaf_bin(START_COLUMN) - 1, level) + 1
        end_bin = _ancestor_bin(_leaf_bin(END_COLUMN), level)
        boundary_bins = [
            (start_bin % 2 == 1, start_bin),
            (end_bin % 2 == 1, end_bin - 1),
        ]
        return F.array(
            *(
                F.when(is_uncovered & (start_bin < end_bin), bin_id)
                for is_uncovered, bin_id in boundary_bins
            )
        )

    return F.array_compact(F.flatten(F.transform(levels, bins_at_level)))


def assign_time_bins(
    df: DataFrame, intervals: DataFrame, on: Sequence[str], date_col: str
) -> tuple[DataFrame, DataFrame]:
    """Explode both sides into one row per `_bin`.

    For keys with many intervals, a row shares a bin only with the intervals that contain its date.
    """
    intervals = intervals.where(F.col(START_COLUMN) < F.col(END_COLUMN))
    max_level = F.length(F.bin(F.max(F.datediff(END_COLUMN, START_COLUMN)))) - 1
    key_stats_df = intervals.groupBy(*on).agg(
        F.count("*").alias("_terms"), F.sequence(F.lit(0), max_level).alias("_levels")
    )
    hot_keys_df = materialize(
        key_stats_df.where(F.col("_terms") > MAX_UNBINNED_INTERVALS).drop("_terms")
    )
    levels = F.col("_levels")

    def explode_bins(side_df: DataFrame, bins: Column) -> DataFrame:
        bin_id = F.explode(F.coalesce(bins, F.array(F.lit(0))))
        return (
            attach(side_df, hot_keys_df, on).withColumn("_bin", bin_id).drop("_levels")
        )

    date_bins = F.transform(
        levels, lambda level: _ancestor_bin(_leaf_bin(date_col), level)
    )
    return explode_bins(df, date_bins), explode_bins(intervals, _covering_bins(levels))


def interval_join(
    df: DataFrame, intervals: DataFrame, on: Sequence[str], date_col: str
) -> DataFrame:
    """Join each row to every interval with the same key that contains its date. The time bin is part of the join key."""
    df, intervals = assign_time_bins(df, intervals, on, date_col)
    return attach(
        df, intervals, [*on, "_bin"], "inner", where=is_effective_on(F.col(date_col))
    ).drop("_bin")


def _count_overlaps_by_running_totals(
    query_df: DataFrame, existing_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Count overlaps as the intervals started by the query interval's last day, minus those ended by its first day.

    Start and end events are pre-aggregated by date, so a task processes at most one row per key and calendar day.
    """
    zero = F.lit(0).cast("bigint")
    events_df = existing_df.select(
        *on,
        F.stack(F.lit(2), START_COLUMN, "count", zero, END_COLUMN, zero, "count").alias(
            "day", "in", "out"
        )
    )
    probes_df = query_df.select(
        *on, F.explode(F.array(START_COLUMN, F.date_sub(END_COLUMN, 1))), zero, zero
    )
    running_window = Window.partitionBy(*on).orderBy("day")
    totals = events_df.union(probes_df).groupBy(*on, "day")
    totals = totals.agg(
        *(F.sum(F.sum(name)).over(running_window).alias(name) for name in ("in", "out"))
    )
    join_keys = dict(zip(on, on))
    started_df = attach(
        query_df, totals.drop("out"), {**join_keys, "day": F.date_sub(END_COLUMN, 1)}
    )
    ended_df = attach(started_df, totals.drop("in"), {**join_keys, "day": START_COLUMN})
    return ended_df.select(
        *query_df.columns, (F.col("in") - F.col("out")).alias("count")
    )


def count_overlaps(
    df: DataFrame, intervals: DataFrame, on: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`, counting the same-key intervals that start before the row's end and end after its start.

    Running totals do not work for empty or inverted intervals (end <= start), so only those are compared pairwise.
    """
    query_df = df.select(*on, START_COLUMN, END_COLUMN).distinct()
    existing_df = intervals.groupBy(*on, START_COLUMN, END_COLUMN).count()
    is_valid = F.col(START_COLUMN) < F.col(END_COLUMN)

    def count_pairwise(left: DataFrame, right: DataFrame) -> DataFrame:
        overlaps = (F.col("_start") < F.col(END_COLUMN)) & (
            F.col("_end") > F.col(START_COLUMN)
        )
        pairs_df = attach(
            left,
            right.withColumnsRenamed({START_COLUMN: "_start", END_COLUMN: "_end"}),
            on,
            "inner",
            where=overlaps,
        )
        return pairs_df.select(*query_df.columns, "count")

    counts_df = _count_overlaps_by_running_totals(
        query_df.where(is_valid), existing_df.where(is_valid), on
    )
    counts_df = counts_df.union(count_pairwise(query_df, existing_df.where(~is_valid)))
    counts_df = counts_df.union(
        count_pairwise(query_df.where(~is_valid), existing_df.where(is_valid))
    )
    return attach(
        df,
        counts_df.groupBy(query_df.columns).agg(F.sum("count").alias(output_col)),
        query_df.columns,
    ).fillna({output_col: 0})
