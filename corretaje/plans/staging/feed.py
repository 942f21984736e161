"""Validation, staging rows and per-line outcomes for the transaction feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corretaje.codes import TRANSACTION_KEY
from corretaje.functions import map_codes
from corretaje.operators.joins import attach
from corretaje.operators.lookups import lookup_as_of, matches, build_timeline
from corretaje.plans.organisation.resolving import (
    AGENT_CODE_COLUMN,
    filter_unit_members,
)
from corretaje.plans.staging import tables
from corretaje.plans.staging.resolving import with_load_switch, with_product
from corretaje.plans.staging.tables import (
    STAGE_KEY,
    STAGED_ASSIGNMENTS,
    STAGED_TRANSACTIONS,
)
from corretaje.sources.schemas import identity_mapping

OFF = "OFF"
SUPERSEDED = "SUPERSEDED"
STAGED = "STAGED"

STAGE_STATUSES = {
    OFF: tables.STAGE_WAITING,
    "INVALID": tables.STAGE_ERROR,
    "NO_PRODUCT": tables.STAGE_ERROR,
    "NO_POSITION": tables.STAGE_ERROR,
    SUPERSEDED: tables.STAGE_DUPLICATE,
    STAGED: tables.STAGE_OK,
}


def validate_transaction_lines(
    lines: DataFrame, catalog: DataFrame, positions: DataFrame
) -> DataFrame:
    """Add product and position to typed TXN lines, and set `reason` to the first failed check (null if valid)."""
    agents = build_timeline(
        filter_unit_members(positions), [AGENT_CODE_COLUMN], ["name", "titlename"]
    )
    resolved = with_product(with_load_switch(lines, catalog), catalog)
    resolved = lookup_as_of(
        resolved, agents, {AGENT_CODE_COLUMN: "codigo"}, "fecha", "agent"
    )
    violation = tables.first_violation(
        STAGED_TRANSACTIONS, tables.TRANSACTION_LINE_MAPPING
    )
    reason = (
        F.when(~F.col("switched_on"), OFF)
        .when(violation.isNotNull(), "INVALID")
        .when(matches("product") != 1, "NO_PRODUCT")
        .when(matches("agent") != 1, "NO_POSITION")
    )
    return resolved.withColumn("reason", reason).select(
        *dict.fromkeys(tables.TRANSACTION_LINE_MAPPING.values()),
        "reason",
        # Only quarantined lines need their raw text.
        F.when(F.col("reason") != OFF, F.col("linea")).alias("linea"),
        F.col("product.codigo").alias("productid"),
        F.col("agent.name").alias("positionname"),
        "agent.titlename",
    )


def filter_valid_lines(validated_lines: DataFrame) -> DataFrame:
    return validated_lines.where(F.col("reason").isNull()).drop("reason", "linea")


def build_staging_rows(staged_lines: DataFrame) -> dict[str, DataFrame]:
    """Build one transaction and one 100%-share assignment per line with a stage key. Returns the rows by table name."""
    transaction_mapping = {
        **tables.TRANSACTION_LINE_MAPPING,
        **identity_mapping(STAGE_KEY, "productid"),
    }
    assignment_mapping = {
        **tables.ASSIGNMENT_LINE_MAPPING,
        **identity_mapping(STAGE_KEY, "titlename"),
        "setnumber": F.lit(1),
        "genericnumber1": F.lit(1),
    }
    return {
        STAGED_TRANSACTIONS.name: STAGED_TRANSACTIONS.shape(
            staged_lines, transaction_mapping
        ),
        STAGED_ASSIGNMENTS.name: STAGED_ASSIGNMENTS.shape(
            staged_lines, assignment_mapping
        ),
    }


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    return tables.format_rejects(validated_lines.where(F.col("reason") != OFF))


def build_line_outcomes(
    validated_lines: DataFrame, staged_lines: DataFrame, latest_lines: DataFrame
) -> DataFrame:
    """Return each line's status, with its staged values or, if superseded, the file of the latest line for its key."""
    staged_values = staged_lines.select(
        "id",
        "productid",
        "positionname",
        "replaces",
        F.col(STAGE_KEY).alias("stageseq"),
    )
    latest_by_key = latest_lines.withColumnsRenamed(
        {"id": "last_id", "batchname": "superseded_in"}
    )
    is_superseded = F.isnull("reason") & (F.col("id") < F.col("last_id"))
    lines = validated_lines.select("id", "batchname", "reason", *TRANSACTION_KEY)
    lines = attach(lines, latest_by_key, TRANSACTION_KEY, where=is_superseded)
    status = F.coalesce(
        "reason", F.when(F.col("stageseq").isNull(), SUPERSEDED).otherwise(STAGED)
    )
    outcomes = lines.join(staged_values, "id", "left").withColumn("status", status)
    stage_status = map_codes("status", STAGE_STATUSES).alias("stage_status")
    return outcomes.select(
        "id",
        "batchname",
        "status",
        stage_status,
        *staged_values.drop("id").columns,
        "superseded_in",
    )


def count_statuses_by_file(outcomes: DataFrame) -> DataFrame:
    """Count the lines in each file, in total and by status."""
    status_counts = [
        F.count_if(F.col("status") == status).alias(f"n_{status.lower()}")
        for status in STAGE_STATUSES
    ]
    return outcomes.groupBy("batchname").agg(
        F.count("*").alias("n_lines"), *status_counts
    )
