"""Load, copy and check commission plans so that every agent has one."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corretaje import codes
from corretaje.functions.dates import timestamp_literal
from corretaje.functions.keys import principal_of
from corretaje.operators.edits import except_distinct
from corretaje.operators.intervals import count_overlaps
from corretaje.operators.joins import attach, anti_join
from corretaje.plans.portfolio.loading import filter_by_line, audit_columns
from corretaje.sources.schemas import RATE_PLANS, Table, identity_mapping
from corretaje.sources.workspace import materialize

# The product family that every surety plan has a rate for, and the `modif_source` value of copied plan rows.
SURETY_FAMILY = "091"
COPY_SOURCE = "COPIA"

_PLAN_CONTENT_COLUMNS = "idproduct productname effectivestartdate effectiveenddate p_emision p_renovacion ramo".split()

# A commission sheet has the plan table's schema without the audit columns.
RATE_SHEET = Table(
    "sheet",
    {name: RATE_PLANS.types[name] for name in ["positionname", *_PLAN_CONTENT_COLUMNS]},
)


def _build_plan_rows(
    rows: DataFrame, user: str, source: str, run_time: datetime
) -> DataFrame:
    column_mapping = {
        **identity_mapping("positionname", *_PLAN_CONTENT_COLUMNS),
        **audit_columns(user, run_time),
        "createdate": timestamp_literal(run_time),
        "modif_source": F.lit(source),
    }
    return RATE_PLANS.shape(rows, column_mapping)


def _build_copied_rows(rows: DataFrame, run_time: datetime) -> DataFrame:
    return _build_plan_rows(rows, codes.ADMIN_USER, COPY_SOURCE, run_time)


def build_plan_rows_from_sheet(
    sheet: DataFrame, sheet_name: str, plans: DataFrame, run_time: datetime
) -> DataFrame:
    """Build plan rows from a commission sheet, skipping rows already loaded from that sheet.

    `n_overlaps` counts the existing rows for the same position and product whose date range overlaps the new row's.
    """
    already_loaded = (
        plans.where(F.col("modif_source") == sheet_name)
        .select(RATE_SHEET.columns)
        .distinct()
    )
    new_rows = attach(
        RATE_SHEET.conform(sheet),
        already_loaded,
        RATE_SHEET.columns,
        "left_anti",
        nulls_equal=True,
    )
    plan_rows = _build_plan_rows(new_rows, codes.SPREADSHEET_USER, sheet_name, run_time)
    return count_overlaps(
        materialize(plan_rows), plans, ["positionname", "idproduct"], "n_overlaps"
    )


def copy_plans_to_subkeys(
    plans: DataFrame, agents: DataFrame, run_time: datetime
) -> DataFrame:
    """Build plan rows for each position without a plan by copying its principal's distinct rows, even expired ones."""
    positions_without_plan = anti_join(
        agents.select("positionname").distinct(), plans, ["positionname"]
    )
    source_rows = plans.select("positionname", *_PLAN_CONTENT_COLUMNS).distinct()
    return _build_copied_rows(
        attach(
            positions_without_plan,
            source_rows,
            {"positionname": principal_of("positionname")},
            "inner",
        ),
        run_time,
    )


def copy_missing_plan_rows(
    plans: DataFrame, source: str, target: str, run_time: datetime
) -> DataFrame:
    """Build plan rows for the target position by copying the distinct source rows that it does not already have."""
    source_rows, target_rows = (
        plans.where(F.col("positionname") == position) for position in (source, target)
    )
    return _build_copied_rows(
        except_distinct(source_rows, target_rows, _PLAN_CONTENT_COLUMNS).withColumn(
            "positionname", F.lit(target)
        ),
        run_time,
    )


def find_agents_without_surety_plan(
    agents: DataFrame, plans: DataFrame, as_of: date, house_broker: str
) -> DataFrame:
    """Return domestic agents, except the house broker, with no surety plan in force on `as_of` (end date inclusive).

    `hidden_by_null` is true if such a plan has a null position, which makes the equivalent SQL NOT IN return no rows.
    """
    in_force = (F.col("effectivestartdate") <= F.lit(as_of)) & (
        F.col("effectiveenddate") >= F.lit(as_of)
    )
    surety_plans = filter_by_line(plans, codes.SURETY_LINE).where(
        (F.col("idproduct") == SURETY_FAMILY) & in_force
    )
    position = F.col("positionname")
    domestic_agents = agents.where(
        (F.col("cod_pais") == codes.DOMESTIC_COUNTRY)
        & position.contains("-")
        & ~position.startswith(house_broker)
    )
    has_null_position = surety_plans.agg(F.count_if(position.isNull()) > 0).scalar()
    output_columns = [
        "positionseq",
        "positionname",
        "cod_mediador",
        "subclave",
        "tipo_mediador",
    ]
    return anti_join(domestic_agents, surety_plans, ["positionname"]).select(
        *output_columns, has_null_position.alias("hidden_by_null")
    )
