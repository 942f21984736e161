"""Lookups for the small dimensions stored in the catalog table: periods, currencies, products, switches and so on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corretaje.functions.dates import Months, is_not_removed
from corretaje.sources.back_office import filter_by_kind


def get_live_entries(catalog: DataFrame, kind: str) -> DataFrame:
    return filter_by_kind(catalog, kind).where(is_not_removed())


def get_periods(catalog: DataFrame, months: Months = None) -> DataFrame:
    """Return `periodseq` and `periodo` (the period name) of live periods, optionally filtered by month name."""
    periods = get_live_entries(catalog, "PERIOD")
    if months is not None:
        periods = periods.where(
            F.col("name").isin([month.period_name for month in months])
        )
    return periods.select(
        F.col("seq").alias("periodseq"), F.col("name").alias("periodo")
    )


def collect_period_keys(catalog: DataFrame, months: Months) -> list[int]:
    return sorted(
        {period.periodseq for period in get_periods(catalog, months).collect()}
    )


def filter_by_months(df: DataFrame, catalog: DataFrame, months: Months) -> DataFrame:
    """Keep rows whose `periodseq` is a live period named after one of the months, or all rows if `months` is None.

    The few keys are collected first because a literal IN list can be pushed down to the scan, unlike a join.
    """
    return (
        df
        if months is None
        else df.where(F.col("periodseq").isin(collect_period_keys(catalog, months)))
    )


def get_period_partitions(catalog: DataFrame, months: Months) -> list[str] | None:
    """Return the months' partition names in a table partitioned by `periodseq`, or None for all months."""
    return (
        None
        if months is None
        else [str(key) for key in collect_period_keys(catalog, months)]
    )


def get_period_months(catalog: DataFrame) -> DataFrame:
    """Map each live `periodseq` to `mes`, its earliest start date truncated to the month."""
    periods = get_live_entries(catalog, "PERIOD").where(F.col("startdate").isNotNull())
    return periods.groupBy(F.col("seq").alias("periodseq")).agg(
        F.trunc(F.min("startdate"), "month").alias("mes")
    )


def get_currencies(catalog: DataFrame, *, live_only: bool = True) -> DataFrame:
    """Map each `unittypeforvalue` to its currency name, `moneda`."""
    versions = (
        get_live_entries(catalog, "UNITTYPE")
        if live_only
        else filter_by_kind(catalog, "UNITTYPE")
    )
    return versions.select(
        F.col("seq").alias("unittypeforvalue"), F.col("name").alias("moneda")
    )


def get_unique_currency_names(catalog: DataFrame) -> DataFrame:
    """Return one `moneda` per `unittypeforvalue` (live, otherwise latest), so joins do not duplicate amounts."""
    versions = filter_by_kind(catalog, "UNITTYPE").groupBy(
        F.col("seq").alias("unittypeforvalue")
    )
    return versions.agg(F.max(F.struct("removedate", "name"))["name"].alias("moneda"))


def get_companies(catalog: DataFrame) -> DataFrame:
    """Return exactly one `sociedad` per `idpais`: the group's company in that country."""
    return (
        get_live_entries(catalog, "COMPANY")
        .groupBy("idpais")
        .agg(F.min("name").alias("sociedad"))
    )
