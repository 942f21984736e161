"""Data quality checks for the portfolio.

Group-level checks aggregate and join the result back. A window function would cause skew by sending all rows of the
largest policy to a single task.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corretaje import codes
from corretaje.operators.joins import attach, semi_join, anti_join
from corretaje.plans.portfolio.loading import filter_by_line
from corretaje.plans.portfolio.repairs import get_unmatched_receipts

# The movement type of a renewal.
RENEWAL = 2

# Join keys for matching renewals to the portfolio, per line of business: portfolio column -> movement column.
_RENEWAL_JOIN_KEYS = {
    codes.CREDIT_LINE: {"num_poliza": "num_poliza"},
    codes.SURETY_LINE: {"num_poliza": "num_poliza", "num_fianza": "num_aval_fianza"},
}

_ORPHAN_COLUMNS = """
    ramo reason fecha_datos num_poliza num_aval_fianza idpais idmodalidad fecha_efecto fecha_vencimiento
    idmediador idsubclave batchname estadoreg
""".split()

_TRACE_COLUMNS = """
    num_poliza n_unmatched origen ramo num_anualidad num_fianza fecha_efecto fecha_vencimiento
    mediador subclave activo situacion fichero createdate
""".split()

_AGENT_KEY = ["cod_mediador", "cod_subclave"]


def find_unknown_agents(
    portfolio: DataFrame, agents: DataFrame, as_of_date: date
) -> DataFrame:
    """Return the sorted (agent, sub-key) pairs of policies in force on `as_of_date` that are not in the agent table."""
    in_force = (F.col("fecha_efecto") <= F.lit(as_of_date)) & (
        F.col("fecha_vencimiento") > F.lit(as_of_date)
    )
    brokered_rows = portfolio.where(
        in_force & (F.col("cod_mediador") != codes.DIRECT_CHANNEL)
    )
    agent_counts = brokered_rows.groupBy(*_AGENT_KEY).agg(F.count("*").alias("n_rows"))
    return anti_join(
        agent_counts,
        agents,
        {"cod_mediador": "cod_mediador", "subclave": "cod_subclave"},
    ).orderBy(*_AGENT_KEY)


def find_orphaned_renewals(
    movements: DataFrame, portfolio: DataFrame, line: str, since: date
) -> DataFrame:
    """Find the line's renewals that match no portfolio row, or that match rows with a null `activo`.

    An unmatched renewal appears once; any other appears once per matching row with a null `activo`.
    """
    join_keys = _RENEWAL_JOIN_KEYS[line]
    renewals = filter_by_line(movements, line).where(
        (F.col("idtipo_mov") == RENEWAL) & (F.col("fecha_datos") >= F.lit(since))
    )
    # Valid rows only need to show that the policy exists, so deduplicate them on the join key.
    valid_keys = (
        portfolio.where(F.col("activo").isNotNull())
        .select(*join_keys, F.lit("SOUND").alias("reason"))
        .distinct()
    )
    invalid_keys = portfolio.where(F.col("activo").isNull()).select(
        *join_keys, F.lit("NULL_ACTIVO").alias("reason")
    )
    with_reason = attach(renewals, valid_keys.union(invalid_keys), join_keys).fillna(
        {"reason": "NO_ROW"}
    )
    return with_reason.where(F.col("reason") != "SOUND").select(_ORPHAN_COLUMNS)


def find_duplicate_agents(portfolio: DataFrame) -> DataFrame:
    """Return all rows of covers with a duplicate agent. `n_same` is the row count for that cover and agent."""
    cover_key = ["idproduct", "num_poliza", "num_fianza", "num_anualidad"]
    duplicates = (
        portfolio.groupBy(*cover_key, *_AGENT_KEY)
        .agg(F.count("*").alias("n_same"))
        .where(F.col("n_same") > 1)
    )
    details = portfolio.select(
        *cover_key,
        *_AGENT_KEY,
        "fecha_efecto",
        "p_intermediacion",
        "activo",
        "modif_source",
    )
    return attach(
        semi_join(details, duplicates, cover_key),
        duplicates,
        [*cover_key, *_AGENT_KEY],
        nulls_equal=True,
    ).fillna({"n_same": 1})


def find_conflicting_subkeys(portfolio: DataFrame) -> DataFrame:
    """Return all rows of policy years whose active credit rows have more distinct sub-keys than agents."""
    policy_year_key = ["idmodalidad", "num_poliza", "num_anualidad"]
    active_rows = filter_by_line(portfolio, codes.CREDIT_LINE).where(
        F.col("activo") == 1
    )
    counts = active_rows.groupBy(*policy_year_key).agg(
        F.count_distinct("cod_mediador").alias("agents"),
        F.count_distinct("cod_subclave").alias("subkeys"),
    )
    conflicts = counts.where(
        (F.col("agents") > 0) & (F.col("agents") < F.col("subkeys"))
    )
    details = portfolio.select(
        *policy_year_key,
        "fecha_efecto",
        *_AGENT_KEY,
        "fecha_inicio",
        "fecha_fin",
        "activo",
    )
    return semi_join(details, conflicts, policy_year_key)


def find_sole_agents_not_principal(portfolio: DataFrame) -> DataFrame:
    """Find rows not marked as principal in covers that have exactly one active row."""
    cover_key = [
        "idmodalidad",
        "num_poliza",
        "num_fianza",
        "fecha_efecto",
        "num_anualidad",
    ]
    single_agent_covers = (
        portfolio.where(F.col("activo") == 1)
        .groupBy(*cover_key)
        .count()
        .where(F.col("count") == 1)
    )
    non_principal_rows = portfolio.where(F.col("mediador_principal_cic") == 0)
    return semi_join(
        non_principal_rows.select(
            *cover_key, *_AGENT_KEY, "p_intermediacion", "activo"
        ),
        single_agent_covers,
        cover_key,
    )


def find_terms_after_expiry(portfolio: DataFrame) -> DataFrame:
    invalid_rows = filter_by_line(portfolio, codes.CREDIT_LINE).where(
        F.col("fecha_inicio") > F.col("fecha_vencimiento")
    )
    date_columns = ["fecha_efecto", "fecha_vencimiento", "fecha_inicio", "fecha_fin"]
    return invalid_rows.select(
        "num_poliza", *date_columns, *_AGENT_KEY, "p_intermediacion"
    )


def trace_policies(
    receipts: DataFrame,
    portfolio: DataFrame,
    movements: DataFrame,
    policies: Sequence[int] | None = None,
) -> DataFrame:
    """Union portfolio rows and feed movements under a common schema.

    Includes only `policies` if given, otherwise every policy with unmatched receipts.
    """
    unmatched_counts = (
        get_unmatched_receipts(receipts)
        .groupBy("num_poliza")
        .agg(F.count("*").alias("n_unmatched"))
    )
    common_columns = [
        "num_poliza",
        "ramo",
        "num_anualidad",
        "fecha_efecto",
        "fecha_vencimiento",
        "createdate",
    ]
    portfolio_rows = portfolio.select(
        *common_columns,
        F.lit("CARTERA").alias("origen"),
        "num_fianza",
        F.col("cod_mediador").alias("mediador"),
        F.col("cod_subclave").alias("subclave"),
        F.col("modif_source").alias("fichero"),
        "activo",
    )
    movement_rows = movements.select(
        *common_columns,
        F.lit("MOVIMIENTO").alias("origen"),
        F.col("num_aval_fianza").alias("num_fianza"),
        F.col("idmediador").alias("mediador"),
        F.col("idsubclave").alias("subclave"),
        F.col("batchname").alias("fichero"),
        F.concat("id_sit_anualidad", F.lit(" "), "desc_sit_anualidad").alias(
            "situacion"
        ),
    )
    combined = portfolio_rows.unionByName(movement_rows, allowMissingColumns=True)
    policy_filter = (
        F.col("n_unmatched") > 0
        if policies is None
        else F.col("num_poliza").isin(list(policies))
    )
    return (
        attach(combined, unmatched_counts, ["num_poliza"])
        .where(policy_filter)
        .fillna({"n_unmatched": 0})
        .select(_TRACE_COLUMNS)
    )
