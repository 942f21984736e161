"""Commission rate resolution, in order of precedence: policy special rate, agent plan, product default."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje.functions import is_true
from corretaje.functions.amounts import APPLIED_RATE_TYPE
from corretaje.functions.fields import read_integer
from corretaje.functions.keys import build_position_name, product_family
from corretaje.operators.intervals import interval_join
from corretaje.operators.joins import attach
from corretaje.operators.lookups import FOUND_COLUMN, build_max_timeline, lookup_as_of
from corretaje.plans.commissions.statistics import filter_commissions
from corretaje.sources.catalog import get_live_entries
from corretaje.sources.slots import TRANSACTION_SLOTS
from corretaje.sources.workspace import materialize

# Column name suffixes of the new-business and renewal rates.
RATE_TYPES = ("emision", "renovacion")

_PLAN_KEY = ["positionname", "idproduct"]
_TERM_COLUMNS = ["effectivestartdate", "effectiveenddate"]
_COVER_KEY = ["num_poliza", "num_anualidad", "num_fianza"]


def _build_plan_timeline(plans: DataFrame) -> DataFrame:
    """Return the effective rates per position, product and date interval.

    The latest start date takes precedence, then the highest rate. Overlaps are resolved here, on the plan's distinct
    terms, so the later join never fans out the rows being priced.
    """
    terms = (
        plans.dropna(subset=_PLAN_KEY)
        .groupBy(*_PLAN_KEY, *_TERM_COLUMNS)
        .agg(*(F.max(f"p_{rate}").alias(rate) for rate in RATE_TYPES))
    )
    candidates = {
        rate: F.when(F.col(rate).isNotNull(), F.struct("effectivestartdate", rate))
        for rate in RATE_TYPES
    }
    effective_rates = F.struct(
        *(F.col(FOUND_COLUMN)[rate][rate].alias(rate) for rate in RATE_TYPES)
    )
    return materialize(
        build_max_timeline(terms, _PLAN_KEY, candidates).withColumn(
            FOUND_COLUMN, effective_rates
        )
    )


def resolve_rates(
    df: DataFrame, plans: DataFrame, catalog: DataFrame, date_column: str
) -> DataFrame:
    """Add `rate_<rate>` and `source_<rate>` columns, resolving each rate type independently.

    `df` must contain `positionname`, `idproduct`, the date column and the special rate columns. A plan for the exact
    product takes precedence over one for its product family.
    """
    timeline = _build_plan_timeline(plans)
    family_key = {
        "positionname": "positionname",
        "idproduct": product_family("idproduct"),
    }
    default_rates = (
        get_live_entries(catalog, "TARIFF")
        .groupBy("codigo")
        .agg(
            F.struct(*(F.max(f"p_{rate}").alias(rate) for rate in RATE_TYPES)).alias(
                "tariff"
            )
        )
    )
    priced = lookup_as_of(df, timeline, _PLAN_KEY, date_column, "product_plan")
    priced = lookup_as_of(priced, timeline, family_key, date_column, "family_plan")
    priced = attach(priced, default_rates, {"codigo": "idproduct"})

    rate_columns = []
    for rate in RATE_TYPES:
        tiers = {
            "SPECIAL": F.col(f"p_especial_{rate}"),
            "PLAN": F.coalesce(f"product_plan.{rate}", f"family_plan.{rate}"),
            "DEFAULT": F.col(f"tariff.{rate}"),
        }
        source = F.coalesce(
            *(F.when(value.isNotNull(), tier) for tier, value in tiers.items()),
            F.lit("NONE"),
        )
        rate_columns += [
            F.coalesce(*tiers.values()).alias(f"rate_{rate}"),
            source.alias(f"source_{rate}"),
        ]
    return priced.select(*df.columns, *rate_columns)


def resolve_portfolio_rates(
    portfolio: DataFrame, plans: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Resolve both rates for each portfolio row as of its cover's effective date."""
    special_rate_columns = [f"p_especial_{rate}" for rate in RATE_TYPES]
    position = build_position_name().alias("positionname")
    rows = portfolio.select(
        "ramo",
        *_COVER_KEY,
        "idproduct",
        position,
        "fecha_efecto",
        *special_rate_columns,
    )
    return resolve_rates(rows, plans, catalog, "fecha_efecto").drop(
        *special_rate_columns
    )


def compare_applied_to_expected_rates(
    credits: DataFrame,
    transactions: DataFrame,
    agents: DataFrame,
    portfolio: DataFrame,
    plans: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """Compare each commission's applied rate with the expected rate on its compensation date.

    Commissions without a matching transaction or an agent position name are excluded.
    """
    position_names = (
        agents.dropna(subset="positionname")
        .groupBy("positionseq")
        .agg(F.min("positionname").alias("positionname"))
    )
    sales = transactions.select(
        "salestransactionseq",
        F.col("productid").alias("idproduct"),
        F.to_date("compensationdate").alias("day"),
        read_integer(F.col(TRANSACTION_SLOTS["num_poliza"])).alias("num_poliza"),
        F.col(TRANSACTION_SLOTS["anualidad"]).alias("num_anualidad"),
        read_integer(F.coalesce(TRANSACTION_SLOTS["num_fianza"], F.lit("0"))).alias(
            "num_fianza"
        ),
    )
    special_rate_columns = [f"p_especial_{rate}" for rate in RATE_TYPES]
    special_rates = (
        portfolio.dropna(how="all", subset=special_rate_columns)
        .groupBy(*_COVER_KEY, build_position_name().alias("positionname"))
        .agg(*(F.max(name).alias(name) for name in special_rate_columns))
    )
    commissions = attach(
        filter_commissions(credits).join(sales, "salestransactionseq"),
        position_names,
        ["positionseq"],
        "inner",
    )
    priced = resolve_rates(
        attach(commissions, special_rates, [*_COVER_KEY, "positionname"]),
        plans,
        catalog,
        "day",
    )

    def select_by_commission_type(prefix: str) -> Column:
        new_business, renewal = (F.col(f"{prefix}_{rate}") for rate in RATE_TYPES)
        return F.when(F.col("tpo_comision") == "EMI", new_business).otherwise(renewal)

    applied = F.col("por_comision").cast(APPLIED_RATE_TYPE)
    expected = select_by_commission_type("rate")
    return priced.select(
        "creditseq",
        "positionname",
        applied.alias("applied_rate"),
        expected.alias("expected_rate"),
        select_by_commission_type("source").alias("rate_source"),
        is_true(applied != expected).alias("differs"),
    )


def find_candidate_plan_rows(transactions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the distinct plan rows that match each transaction and assigned position.

    A plan row matches if it is valid on the compensation date for the product or its family. Both sides are
    deduplicated before the join, so the result needs no extra shuffle to remove duplicates.
    """
    plan_columns = ["idproduct", *_TERM_COLUMNS, "p_emision", "p_renovacion"]
    lookup_keys = transactions.select(
        "salestransactionseq",
        "productid",
        F.to_date("compensationdate").alias("day"),
        F.explode(F.array_distinct("assignments.positionname")).alias("positionname"),
    ).withColumn(
        "idproduct",
        F.explode(F.array_distinct(F.array("productid", product_family("productid")))),
    )
    candidates = plans.select("positionname", *plan_columns).distinct()
    match_type = F.when(F.col("idproduct") == F.col("productid"), "EXACT").otherwise(
        "FAMILY"
    )
    matches = interval_join(lookup_keys, candidates, _PLAN_KEY, "day")
    return matches.select(
        "salestransactionseq", "positionname", match_type.alias("fit"), *plan_columns
    )
