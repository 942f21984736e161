"""Key and as-of lookups that expect exactly one match.

A plain join drops rows with no match and duplicates rows with several. These lookups return each input row once, with
a struct holding the match count (`matches`) and, if the match is unique, its values. The struct may be null when
nothing matches, so use `matches()` to read the count.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corretaje.functions import ColumnOrName, any_of, as_column
from corretaje.functions.dates import is_effective_on, is_not_removed
from corretaje.operators.joins import JoinKeys, attach

OK = "OK"
NOT_FOUND = "NOT_FOUND"
AMBIGUOUS = "AMBIGUOUS"

FOUND_COLUMN = "found"

_INTERVALS_PER_PAGE = 64


def filter_valid_on(versions: DataFrame, as_of_date: date) -> DataFrame:
    """Return the versions that are effective on `as_of_date` and not soft-deleted."""
    return versions.where(is_not_removed() & is_effective_on(F.lit(as_of_date)))


def _lookup_result(match_count: Column, values: dict[str, Column]) -> Column:
    value_fields = [
        F.when(match_count == 1, value).alias(name) for name, value in values.items()
    ]
    return F.struct(match_count.alias("matches"), *value_fields).alias(FOUND_COLUMN)


def lookup_one(
    df: DataFrame,
    candidates: DataFrame,
    on: JoinKeys,
    value_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Look up each row's key in `candidates` and add the result as the struct `output_col`."""
    lookup_df = candidates.groupBy(*on).agg(
        _lookup_result(F.count("*"), {name: F.max(name) for name in value_cols})
    )
    return attach(df, lookup_df.withColumnRenamed(FOUND_COLUMN, output_col), on)


def build_timeline(
    versions: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str] = (),
    *,
    start: ColumnOrName = "effectivestartdate",
    end: ColumnOrName = "effectiveenddate",
    copies: str | None = None,
) -> DataFrame:
    """Flatten possibly overlapping versions into contiguous date intervals.

    Returns the key columns, `valid_from`, `valid_to` and `found`. A version covers [start, end) and is ignored if that
    range is empty or has a null bound. `copies` optionally names a column with the number of times each version counts.
    A gap between versions becomes an interval with zero matches.

    Start and end events are aggregated by key and date before any window function, so a task processes at most one row
    per key and calendar day, regardless of the number of versions.
    """
    start, end = as_column(start), as_column(end)
    weight = F.col(copies) if copies else F.lit(1)
    is_start = F.col("_opens")
    events_df = (
        versions.where(start < end)
        .withColumn("_opens", F.explode(F.array(F.lit(True), F.lit(False))))
        .groupBy(*key_cols, F.when(is_start, start).otherwise(end).alias("valid_from"))
        .agg(
            F.sum(F.when(is_start, weight).otherwise(-weight)).alias("_step"),
            F.max(F.when(is_start, F.struct(end.alias("_end"), *value_cols))).alias(
                "_longest"
            ),
        )
    )
    date_window = Window.partitionBy(*key_cols).orderBy("valid_from")
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # If exactly one version is valid, all others that have started have also ended, so it has the latest end date.
    intervals_df = events_df.select(
        *key_cols,
        "valid_from",
        F.lead("valid_from").over(date_window).alias("valid_to"),
        F.sum("_step").over(running_window).alias("_count"),
        F.max("_longest").over(running_window).alias("_longest"),
    )
    result_struct = _lookup_result(
        F.col("_count"), {name: F.col("_longest")[name] for name in value_cols}
    )
    return intervals_df.dropna(subset="valid_to").select(
        *key_cols, "valid_from", "valid_to", result_struct
    )


def build_max_timeline(
    versions: DataFrame, key_cols: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Build a timeline like `build_timeline`, with `found` holding the maximum of each value over the valid versions.

    Avoids joining versions to the dates they cover. A version's first and last day fall in two adjacent aligned blocks
    of 2^level days, so it covers a suffix of one and a prefix of the other. The maximum within a block is therefore a
    forward or backward running maximum, and each date only needs to be looked up at the few levels in use.
    """
    start = F.col("effectivestartdate")
    end = F.col("effectiveenddate")

    def to_day_index(day: Column) -> Column:
        return F.unix_date(day).cast("bigint") + 2**31

    level = F.length(F.bin(to_day_index(start).bitwiseXOR(to_day_index(end) - 1))) - 1
    candidates_df = versions.where(start < end).select(
        *key_cols, start, end, level.alias("_own_level"), *_alias_columns(values)
    )
    is_forward = F.col("_forwards")
    is_own_level = F.col("_level") == F.col("_own_level")
    event_structs = [
        F.struct(day.alias("valid_from"), F.lit(is_candidate).alias("_is_offer"))
        for day, is_candidate in [
            (F.when(is_forward, start).otherwise(end - 1), True),
            (start, False),
            (end, False),
        ]
    ]
    events_df = (
        candidates_df.withColumn(
            "_levels", F.collect_set("_own_level").over(Window.partitionBy(*key_cols))
        )
        .withColumn("_level", F.explode("_levels"))
        .withColumn("_forwards", F.explode(F.array(F.lit(True), F.lit(False))))
        .select("*", F.inline(F.array(*event_structs)))
        .where(is_own_level | ~F.col("_is_offer"))
        .withColumn("_day", to_day_index(F.col("valid_from")))
    )
    block_window = Window.partitionBy(
        *key_cols, "_level", "_forwards", F.expr("shiftright(_day, _level)")
    )
    running_window = block_window.orderBy(
        F.when(is_forward, F.col("_day")).otherwise(-F.col("_day"))
    )
    running_maxima = {
        name: F.max(F.when(F.col("_is_offer"), F.col(name))).over(running_window)
        for name in values
    }
    grouped_by_date = (
        events_df.withColumns(running_maxima)
        .where(~F.col("_is_offer"))
        .groupBy(*key_cols, "valid_from")
    )
    intervals_df = grouped_by_date.agg(
        F.struct(*_alias_columns({name: F.max(name) for name in values})).alias(
            FOUND_COLUMN
        )
    )
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy(*key_cols).orderBy("valid_from")
    )
    return intervals_df.withColumn("valid_to", next_valid_from).dropna(
        subset="valid_to"
    )


def _alias_columns(values: Mapping[str, Column]) -> list[Column]:
    return [value.alias(name) for name, value in values.items()]


def lookup_as_of(
    df: DataFrame,
    timeline: DataFrame,
    on: JoinKeys,
    as_of_date: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Look up each row's key in `timeline` as of the row's date and add the result as the struct `output_col`.

    At most one interval can match, so this takes a single join and no aggregation afterwards. Intervals are grouped
    into pages before the join, so that rows of a key with a long history are not compared with every interval.
    """
    row_number = F.row_number().over(Window.partitionBy(*on).orderBy("valid_from"))
    page_entries = F.sort_array(
        F.collect_list(
            F.struct(F.date_sub("valid_to", 1).alias("last_day"), FOUND_COLUMN)
        )
    )
    pages_df = (
        timeline.withColumn("_page", F.ceil(row_number / _INTERVALS_PER_PAGE))
        .groupBy(*on, "_page")
        .agg(
            F.min("valid_from").alias("_from"),
            F.max("valid_to").alias("_to"),
            page_entries["last_day"].alias("_last_days"),
            page_entries[FOUND_COLUMN].alias("_found"),
        )
    )
    as_of_date = as_column(as_of_date)
    joined_df = attach(
        df,
        pages_df,
        on,
        where=(F.col("_from") <= as_of_date) & (as_of_date < F.col("_to")),
    )
    # The date's insertion point in the sorted `_last_days` is the index of the interval that contains it.
    index = (
        F.array_position(
            F.sort_array(F.array_append("_last_days", as_of_date)), as_of_date
        )
        - 1
    )
    return joined_df.select(
        *df.columns, F.get("_found", index.cast("int")).alias(output_col)
    )


def matches(lookup_col: str) -> Column:
    """Return the match count of a lookup result, or 0 if the struct is null."""
    return F.coalesce(F.col(lookup_col)["matches"], F.lit(0))


def lookup_status(*required: str, optional: Sequence[str] = ()) -> Column:
    """Return AMBIGUOUS if any lookup has multiple matches, else NOT_FOUND if a required one has none, else OK."""
    return (
        F.when(
            any_of(matches(lookup_col) > 1 for lookup_col in (*required, *optional)),
            AMBIGUOUS,
        )
        .when(any_of(matches(lookup_col) == 0 for lookup_col in required), NOT_FOUND)
        .otherwise(OK)
    )
