"""Summary statistics, estimates and trends for credits. All of them aggregate before the shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corretaje.functions.amounts import to_money_total, total
from corretaje.functions.dates import Month, in_range
from corretaje.functions.keys import commission_kind, is_commission
from corretaje.operators.joins import attach
from corretaje.operators.ordering import add_running_total
from corretaje.sources.catalog import get_period_months
from corretaje.sources.slots import select_credit_columns
from corretaje.sources.workspace import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# HyperLogLog sketches with 2^15 buckets have a standard error of about 0.6% and stay compact for small groups.
SKETCH_BITS = 15


def filter_commissions(credits: DataFrame) -> DataFrame:
    """Return the credits that are commissions on premiums, with the commission kind in `tpo_comision`."""
    return select_credit_columns(credits.where(is_commission())).withColumn(
        "tpo_comision", commission_kind()
    )


def compute_monthly_totals(credits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate commissions by position and month, excluding credits whose period is not live."""

    def sum_for_kind(kind: str) -> Column:
        return total(F.when(F.col("tpo_comision") == kind, F.col("imp_comision")))

    with_month = attach(
        filter_commissions(credits), get_period_months(catalog), ["periodseq"], "inner"
    )
    return with_month.groupBy("positionseq", "mes").agg(
        F.count("*").alias("n_credits"),
        sum_for_kind("EMI").alias("new_business"),
        sum_for_kind("REN").alias("renewal"),
        total("imp_comision").alias("total"),
    )


def build_statements(monthly_totals: DataFrame) -> DataFrame:
    """Add the year-to-date total, month-over-month change and rank within the month to the monthly totals."""
    monthly_totals = materialize(monthly_totals)

    # A month contains every agent, so it is ranked in range partitions. Group ties first so none spans a boundary.
    tie_counts = monthly_totals.groupBy("mes", "total").agg(F.count("*").alias("tied"))
    running_counts = add_running_total(
        tie_counts, ["mes"], [F.col("total").desc()], "tied", "at_or_above"
    )
    ranks = running_counts.select(
        "mes", "total", (F.col("at_or_above") - F.col("tied") + 1).alias("month_rank")
    )

    # A position has one row per month, so these window partitions are small.
    position_window = Window.partitionBy("positionseq").orderBy("mes")
    ytd_window = Window.partitionBy("positionseq", F.year("mes")).orderBy("mes")
    prev_total = F.when(
        F.lag("mes").over(position_window) == F.add_months("mes", -1),
        F.lag("total").over(position_window),
    )
    trends = monthly_totals.withColumn(
        "month_change", to_money_total(F.col("total") - to_money_total(prev_total))
    )
    trends = trends.withColumn(
        "year_to_date", to_money_total(F.sum("total").over(ytd_window))
    )
    ranked = attach(trends, ranks, ["mes", "total"])
    return ranked.select(
        *monthly_totals.columns, "year_to_date", "month_change", "month_rank"
    )


def fit_trend_lines(
    monthly_totals: DataFrame, first_month: Month, last_month: Month
) -> DataFrame:
    """Fit a least-squares line per position from `first_month` (x = 0) to `last_month` and forecast the next month.

    A month without credits counts as 0. The sums in the closed-form solution are exact decimals, so the result does
    not depend on summation order.
    """
    n = last_month - first_month + 1
    if n < 2:
        raise ValueError("A trend needs at least two months")
    sum_x = sum(range(n))
    sum_xx = sum(x * x for x in range(n))
    determinant = n * sum_xx - sum_x**2

    x = F.months_between("mes", F.lit(first_month.first_day)).cast("int")
    points = monthly_totals.where(
        in_range("mes", first_month.first_day, last_month.following.first_day)
    ).withColumn("x", x)
    sum_y = F.sum("total")
    sum_xy = F.sum(F.col("x") * F.col("total"))
    trend_lines = points.groupBy("positionseq").agg(
        F.count("*").cast("int").alias("n_months"),
        ((n * sum_xy - sum_x * sum_y).cast("double") / determinant).alias("slope"),
        ((sum_xx * sum_y - sum_x * sum_xy).cast("double") / determinant).alias(
            "intercept"
        ),
        # At most n entries. Per-point residuals avoid the catastrophic cancellation of a difference of squares.
        F.map_from_entries(
            F.collect_list(F.struct("x", F.col("total").cast("double")))
        ).alias("y"),
    )

    def predict(month_index: Column) -> Column:
        return F.col("intercept") + F.col("slope") * month_index

    def add_squared_residual(acc: Column, month_index: Column) -> Column:
        return (
            acc
            + (F.coalesce(F.col("y")[month_index], F.lit(0.0)) - predict(month_index))
            ** 2
        )

    residual_sum_squares = F.aggregate(
        F.sequence(F.lit(0), F.lit(n - 1)), F.lit(0.0), add_squared_residual
    )
    return trend_lines.withColumns(
        {"forecast": predict(F.lit(n)), "rmse": F.sqrt(residual_sum_squares / n)}
    ).drop("y")


def estimate_amount_quantiles(credits: DataFrame) -> DataFrame:
    """Return the count, min, max and approximate quantiles of commission amounts by period and kind."""
    amounts = filter_commissions(credits).where(F.col("imp_comision").isNotNull())
    summary = amounts.groupBy("periodseq", "tpo_comision").agg(
        F.count("*").alias("n_credits"),
        F.min("imp_comision").alias("min_amount"),
        F.percentile_approx(
            "imp_comision", list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
        F.max("imp_comision").alias("max_amount"),
    )
    quantiles = [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return summary.select(
        "periodseq", "tpo_comision", "n_credits", "min_amount", *quantiles, "max_amount"
    )


def estimate_policy_counts(credits: DataFrame) -> DataFrame:
    """Estimate distinct policies per agent, per period and overall. The overall count merges the period sketches."""
    with_policy = select_credit_columns(credits).where(F.col("poliza").isNotNull())
    # HLL sketches skip empty strings, so hash the value first to count them too.
    measures = [
        F.count("*").alias("n_credits"),
        F.hll_sketch_agg(F.xxhash64("poliza"), SKETCH_BITS).alias("sketch"),
    ]
    by_agent = with_policy.groupBy("positionseq").agg(
        F.lit("AGENT").alias("grain"), *measures
    )
    by_period = with_policy.groupBy("periodseq").agg(
        F.lit("PERIOD").alias("grain"), *measures
    )
    overall = by_period.agg(
        F.lit("ALL").alias("grain"),
        F.coalesce(F.sum("n_credits"), F.lit(0)).alias("n_credits"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    grains = by_agent.unionByName(by_period, allowMissingColumns=True).unionByName(
        overall, allowMissingColumns=True
    )
    estimate = F.hll_sketch_estimate("sketch").alias("approx_policies")
    return grains.select("grain", "positionseq", "periodseq", "n_credits", estimate)
