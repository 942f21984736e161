"""Select the calculation run that applies to each period, and look up each run's context."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje.functions.dates import Month, Months, timestamp_literal
from corretaje.functions.text import like
from corretaje.operators.joins import attach
from corretaje.operators.lookups import lookup_one, lookup_status
from corretaje.sources.back_office import filter_by_kind
from corretaje.sources.catalog import get_live_entries, get_periods

# LIKE patterns for the stage in a run's parameters, and the substring that identifies a pay run by its description.
FINALIZE_PATTERN = "%[Sequence]Finalize%"
POST_PATTERN = "%[Sequence]Post%"
ANY_PAY_PATTERN = "%[Sequence]%Pay%"
FULL_PAY_PATTERN = "%[Sequence]CompensateAndPay%"
PAY_RUN_MARKER = "CompensateAndPay"


def find_definitive_runs(records: DataFrame, run_time: datetime) -> DataFrame:
    """Find each period's last pay run before the last posting that precedes finalisation.

    `run_time` is the cutoff for periods that have not been finalised. The main columns use the first finalisation and
    accept any pay stage. `pay_time_last_finalize` uses the last finalisation and accepts only a full compensate-and-pay.
    Each step is an aggregation, so the runs of a high-volume period are never collected into a single task.
    """
    succeeded = (F.col("command") == "PipelineRun") & (F.col("status") == "Successful")
    runs = filter_by_kind(records, "RUN").where(
        succeeded & F.col("periodseq").isNotNull()
    )

    def last_run_before(stage_pattern: str, cutoff_col: str) -> Column:
        return F.max(
            F.when(
                (F.col("fecha_hora") < F.col(cutoff_col))
                & like("runparameters", stage_pattern),
                F.col("fecha_hora"),
            )
        )

    finalized_at = F.when(like("runparameters", FINALIZE_PATTERN), F.col("fecha_hora"))
    finalize_times = runs.groupBy("periodseq").agg(
        F.coalesce(F.min(finalized_at), timestamp_literal(run_time)).alias(
            "finalize_time"
        ),
        F.coalesce(F.max(finalized_at), timestamp_literal(run_time)).alias(
            "last_finalize"
        ),
    )
    post_times = (
        attach(runs, finalize_times, ["periodseq"], "inner")
        .groupBy("periodseq", "finalize_time")
        .agg(
            last_run_before(POST_PATTERN, "finalize_time").alias("post_time"),
            last_run_before(POST_PATTERN, "last_finalize").alias("last_post"),
        )
    )
    return (
        attach(runs, post_times, ["periodseq"], "inner")
        .groupBy("periodseq", "finalize_time", "post_time")
        .agg(
            last_run_before(ANY_PAY_PATTERN, "post_time").alias("pay_time"),
            last_run_before(FULL_PAY_PATTERN, "last_post").alias(
                "pay_time_last_finalize"
            ),
        )
    )


def _filter_pay_runs(records: DataFrame) -> DataFrame:
    return filter_by_kind(records, "RUN").where(F.col("texto").contains(PAY_RUN_MARKER))


def get_pay_run_by_id(
    records: DataFrame, catalog: DataFrame, run_id: int
) -> tuple[Month, DataFrame]:
    """Return a pay run's month and one row with its `periodseq`, `run_id` and the period's `next_run` start time."""
    runs = _filter_pay_runs(records)
    run = (
        runs.where(F.col("id") == run_id)
        .join(get_periods(catalog), "periodseq")
        .orderBy("periodo")
        .first()
    )
    if run is None:
        raise LookupError(f"{run_id} is no pay run of a live period")
    is_later = F.struct("fecha_hora", "id") > F.struct(
        timestamp_literal(run.fecha_hora), F.lit(run_id).cast("bigint")
    )
    period_runs = runs.where(F.col("periodseq") == run.periodseq).groupBy("periodseq")
    next_run = F.min(F.when(is_later, F.col("fecha_hora"))).alias("next_run")
    return Month.of_period(run.periodo), period_runs.agg(
        F.lit(run_id).cast("bigint").alias("run_id"), next_run
    )


def get_latest_pay_runs(
    records: DataFrame, catalog: DataFrame, months: Months = None
) -> DataFrame:
    """Return the latest pay run and the pay run count for each live period. Pay runs are identified by description."""
    latest = F.max(F.struct("fecha_hora", "id"))
    runs = (
        _filter_pay_runs(records)
        .groupBy("periodseq")
        .agg(
            latest["id"].alias("run_id"),
            latest["fecha_hora"].alias("fecha_hora"),
            F.count("*").alias("n_runs"),
        )
    )
    return get_periods(catalog, months).distinct().join(runs, "periodseq")


def enrich_runs_with_names(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Look up each run's period, calendar and processing unit names. A period matches only if its calendar is live."""
    calendars = get_live_entries(catalog, "CALENDAR")
    periods = get_live_entries(catalog, "PERIOD").join(
        calendars.select(F.col("seq").alias("calendarseq")), "calendarseq"
    )
    lookups = {
        "periodo": (periods, {"seq": "periodseq", "calendarseq": "calendarseq"}),
        "calendario": (calendars, {"seq": "calendarseq"}),
        "unidad": (
            get_live_entries(catalog, "PROCESSINGUNIT"),
            {"seq": "processingunitseq"},
        ),
    }
    runs = filter_by_kind(records, "RUN")
    for name, (lookup_df, join_keys) in lookups.items():
        runs = lookup_one(runs, lookup_df, join_keys, ["name"], name)
    name_columns = [F.col(name)["name"].alias(name) for name in lookups]
    return runs.select(
        "id", *name_columns, lookup_status(*lookups).alias("lookup_status")
    )
