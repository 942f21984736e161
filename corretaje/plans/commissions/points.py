"""Rolling incentive points, computed from credits and the points detail feed.

Both sources are pre-aggregated per position before joining to the calendar. A policy's eligibility varies by month,
so each row is first enriched with its lapse date, `lapses_on`, which becomes part of the grouping key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje.functions import any_of, is_true
from corretaje.functions.amounts import to_money_total, total
from corretaje.functions.dates import is_effective_on, is_not_removed
from corretaje.functions.text import before, like
from corretaje.operators.joins import attach
from corretaje.sources.catalog import get_live_entries
from corretaje.sources.feeds import read_feed
from corretaje.sources.slots import select_credit_columns

# Products that earn no points: individual codes, and LIKE patterns for entire lines of business.
EXCLUDED_PRODUCTS = (
    "04_47",
    "04_72",
    "04_80",
    "04_81",
    "04_82",
    "04_83",
    "04_84",
    "04_85",
    "04_86",
)
EXCLUDED_LINES = ("37_%", "92_%", "93_%", "94_%")

# The `concepto` value that marks a points deduction in the detail feed.
DEDUCTION_CODE = "NMPRODUC"


def _first_lapse_dates(feed_lines: DataFrame) -> DataFrame:
    """Return the earliest date on which a cancellation or reduction was scheduled for each policy.

    Also includes one rollup row per line of business, with a null policy number.
    """
    scheduled = read_feed(feed_lines, "POLIZAS").where(
        F.coalesce("fec_prev_prox_anul", "fec_prev_prox_red").isNotNull()
    )
    grouped = scheduled.groupingSets(
        [["cod_ramo", "num_poliza"], ["cod_ramo"]], "cod_ramo", "num_poliza"
    )
    return grouped.agg(F.min("fec_inic_movim").alias("lapses_on"))


def _filter_point_earning(
    df: DataFrame, lapse_dates: DataFrame, unknown_policies_lapse: bool
) -> DataFrame:
    """Filter to products that earn points and add the `lapses_on` column."""
    is_excluded = F.col("producto").isin(*EXCLUDED_PRODUCTS) | any_of(
        like("producto", pattern) for pattern in EXCLUDED_LINES
    )
    join_keys = {"cod_ramo": before("producto", "_"), "num_poliza": "poliza"}
    return attach(
        df.where(~is_excluded),
        lapse_dates,
        join_keys,
        nulls_equal=unknown_policies_lapse,
    )


def _is_in_points_window(date_col: str, window_months: int, until: str) -> Column:
    """Return whether points dated `date_col` count toward `end_date`: within the window and not lapsed by the close."""
    in_window = (F.col(date_col) >= F.add_months("end_date", -window_months)) & (
        F.col(date_col) < F.col(until)
    )
    return in_window & ~is_true(F.col("lapses_on") <= F.col("close"))


def compute_rolling_points(
    credits: DataFrame,
    positions: DataFrame,
    feed_lines: DataFrame,
    catalog: DataFrame,
    window_months: int,
    *,
    corrected: bool = False,
) -> DataFrame:
    """Sum points over the `window_months` before each period's start (`end_date`), per position effective on that day.

    Policies with a cancellation or reduction scheduled by the period's close are excluded. Two legacy rules apply
    unless `corrected` is set:

    - The detail window extends as many months past `end_date` as the credits reach back, and is empty if there are
      no credits. When corrected, it ends where the credits begin.
    - A credit with no policy number lapses with any policy in its line of business. When corrected, it never lapses.
    """
    periods = get_live_entries(catalog, "PERIOD").where(F.col("startdate").isNotNull())
    close_dates = periods.groupBy(F.col("startdate").alias("end_date")).agg(
        F.max(F.coalesce("fec_real_cie", "fec_pre_cie")).alias("close")
    )
    # Expands to one row per month of the closing calendar.
    exploded_calendar = F.inline(
        close_dates.agg(F.collect_list(F.struct("end_date", "close"))).scalar()
    )
    lapse_dates = _first_lapse_dates(feed_lines)

    eligible_credits = _filter_point_earning(
        select_credit_columns(credits),
        lapse_dates,
        unknown_policies_lapse=not corrected,
    )
    period_points = eligible_credits.groupBy(
        "positionseq", "periodseq", "lapses_on"
    ).agg(F.sum("value").alias("points"))
    period_windows = periods.select(
        F.col("seq").alias("periodseq"), "startdate", exploded_calendar
    )
    window_points = (
        attach(
            period_points,
            period_windows,
            ["periodseq"],
            "inner",
            where=_is_in_points_window("startdate", window_months, until="end_date"),
        )
        .groupBy("positionseq", "end_date")
        .agg(F.sum("points").alias("points"), F.min("startdate").alias("since"))
    )

    effective_positions = (
        positions.where(is_not_removed())
        .select("*", exploded_calendar)
        .where(is_effective_on(F.col("end_date")))
    )
    first_credit_date = F.min("since")
    if corrected:
        detail_until = F.coalesce(first_credit_date, "end_date")
    else:
        detail_until = F.add_months(
            "end_date",
            F.timestamp_diff("MONTH", first_credit_date, "end_date").cast("int"),
        )
    credit_points = (
        attach(effective_positions, window_points, ["positionseq", "end_date"])
        .groupBy("name", "end_date", "close")
        .agg(total("points").alias("credit_points"), detail_until.alias("detail_until"))
    )

    detail = read_feed(feed_lines, "PUNTOS").withColumnRenamed("num_poliza", "poliza")
    signed_points = F.when(
        F.col("concepto") == DEDUCTION_CODE, -F.col("puntos")
    ).otherwise(F.col("puntos"))
    daily_detail_points = (
        _filter_point_earning(detail, lapse_dates, unknown_policies_lapse=not corrected)
        .groupBy("positionname", "fecha_compensacion", "lapses_on")
        .agg(F.sum(signed_points).alias("points"))
    )

    # Both sides are already aggregated by position and date, so hot positions no longer skew the join.
    join_condition = (F.col("name") == F.col("positionname")) & _is_in_points_window(
        "fecha_compensacion", window_months, until="detail_until"
    )
    return (
        credit_points.join(daily_detail_points, join_condition, "left")
        .groupBy(F.col("name").alias("positionname"), "end_date", "credit_points")
        .agg(total("points").alias("detail_points"))
        .withColumn(
            "points", to_money_total(F.col("credit_points") + F.col("detail_points"))
        )
    )
