"""Organisation-wide reports: team totals, user listings and data quality checks."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corretaje.functions.amounts import to_money_total
from corretaje.functions.dates import is_not_removed
from corretaje.functions.keys import principal_of
from corretaje.functions.text import full_name
from corretaje.operators.forest import aggregate_hierarchy
from corretaje.operators.joins import attach, flag_matches, anti_join
from corretaje.operators.lookups import (
    FOUND_COLUMN,
    matches,
    build_timeline,
    filter_valid_on,
)
from corretaje.operators.ordering import top_row_per_group
from corretaje.plans.commissions.statistics import filter_commissions

# Substring of the payee id that identifies an agent's additional users.
ADDITIONAL_USER_MARK = "US"


def compute_team_totals(
    positions: DataFrame, credits: DataFrame, as_of_date: date
) -> DataFrame:
    """Compute the hierarchy root, depth, team size and commission rollup for each position valid on `as_of_date`.

    If versions overlap, the one with the latest start date determines the manager. Managers that are not valid on
    that date are ignored.
    """
    valid_versions = filter_valid_on(positions, as_of_date).select(
        "positionseq", "effectivestartdate", "managerseq"
    )
    latest_versions = top_row_per_group(
        valid_versions, ["positionseq"], ["effectivestartdate", "managerseq"]
    )
    commissions = (
        filter_commissions(credits)
        .groupBy("positionseq")
        .agg(F.sum("imp_comision").alias("commission"))
    )
    with_manager_flag = flag_matches(
        latest_versions.join(commissions, "positionseq", "left"),
        valid_versions,
        {"positionseq": "managerseq"},
        "managed",
    )
    nodes = with_manager_flag.select(
        F.col("positionseq").alias("node"),
        F.when(F.col("managed"), F.col("managerseq")).alias("parent"),
        F.lit(1).cast("bigint").alias("size"),
        to_money_total("commission").alias("commission"),
    )
    return aggregate_hierarchy(nodes, ["size", "commission"]).select(
        F.col("node").alias("positionseq"),
        F.col("root").alias("root_positionseq"),
        F.col("depth").cast("int").alias("depth"),
        "in_loop",
        F.col("total_size").alias("team_size"),
        F.col("commission").alias("own_commission"),
        to_money_total("total_commission").alias("team_commission"),
    )


def users_by_principal(positions: DataFrame, agents: DataFrame) -> DataFrame:
    """Return the distinct current users that have an email address, joined to their principal agent by payee id."""
    is_additional = F.col("payeeid").contains(ADDITIONAL_USER_MARK)
    users = positions.where(
        is_not_removed()
        & (F.col("islast") == 1)
        & F.col("participantemail").isNotNull()
    ).select(
        F.when(is_additional, "ADICIONAL").otherwise("PRINCIPAL").alias("tipo_usuario"),
        F.col("payeeid").alias("cod_usuario"),
        "userid",
        F.col("participantemail").alias("email"),
        full_name("firstname", "lastname").alias("usuario"),
        "effectivestartdate",
        "effectiveenddate",
    )
    principals = agents.select(
        "payeeid",
        F.col("positionname").alias("codmediador"),
        full_name("nombre", "apellido_razon_social").alias("mediador"),
        F.col("businessunit").alias("pais"),
    )
    joined = attach(
        users.distinct(),
        principals.distinct(),
        {"payeeid": principal_of("cod_usuario")},
        "inner",
    )
    return joined.select("codmediador", "mediador", *users.columns, "pais")


def find_unknown_positions(transactions: DataFrame, agents: DataFrame) -> DataFrame:
    """Find assigned positions missing from the agent table. A null name represents unassigned transactions."""
    assignments = transactions.select(
        F.explode_outer(F.array_distinct("assignments.positionname")).alias(
            "positionname"
        )
    )
    counts = assignments.groupBy("positionname").agg(
        F.count("*").alias("n_transactions")
    )
    return anti_join(counts, agents, ["positionname"])


def find_gaps_and_overlaps(positions: DataFrame, plans: DataFrame) -> DataFrame:
    """Find the maximal date ranges covered by no version (GAP) or by several (OVERLAP), per position and per plan."""
    key_columns = ["origen", "positionname", "idproduct"]
    date_columns = ["effectivestartdate", "effectiveenddate"]
    plan_versions = (
        plans.withColumn("origen", F.lit("PLAN"))
        .select(*key_columns, *date_columns)
        .dropna()
    )
    position_versions = positions.where(is_not_removed()).select(
        F.lit("POSITION"), "name", F.lit(""), *date_columns
    )
    intervals = build_timeline(plan_versions.union(position_versions), key_columns)

    problem = F.when(matches(FOUND_COLUMN) == 0, "GAP").when(
        matches(FOUND_COLUMN) > 1, "OVERLAP"
    )
    # A timeline has at most one interval per day, which bounds the size of each window partition.
    window = Window.partitionBy(*key_columns).orderBy("valid_from")
    is_run_start = ~F.col("problem").eqNullSafe(F.lag("problem").over(window))
    runs = intervals.withColumn("problem", problem).withColumn(
        "run", F.count_if(is_run_start).over(window)
    )
    return (
        runs.dropna(subset="problem")
        .groupBy(*key_columns, "problem", "run")
        .agg(
            F.min("valid_from").alias("from_date"),
            F.max("valid_to").alias("to_date"),
            F.max(matches(FOUND_COLUMN)).alias("max_versions"),
        )
        .select(*key_columns, "from_date", "to_date", "problem", "max_versions")
    )
