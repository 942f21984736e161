"""History of the special rates applied to the portfolio, used to roll back the rates from a bad file.

Two tables are maintained: the applied rate lines, and each portfolio row's values before any line was applied.
A rollback restores those former values and then reapplies the remaining lines.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje.functions.dates import timestamp_literal
from corretaje.operators.edits import row_hash, update_where
from corretaje.operators.joins import attach, semi_join, materialize_keys, anti_join
from corretaje.operators.ordering import add_group_row_number
from corretaje.operators.partitions import TABLE_LAYOUTS, PartitionSelection
from corretaje.plans.rates.special import (
    INSTRUCTION_COLUMNS,
    SPECIAL_RATE_KEY,
    SPECIAL_RATE_USER,
)
from corretaje.sources.schemas import PORTFOLIO
from corretaje.sources.warehouse import TableChange, Warehouse, append
from corretaje.sources.workspace import materialize

APPLIED_RATES_TABLE = "special_rates_applied"
FORMER_RATES_TABLE = "special_rates_former"

_OVERWRITTEN_COLUMNS = [
    "p_especial_emision",
    "p_especial_renovacion",
    "fecha_fin",
    "modif_user",
    "modif_date",
]
# Portfolio rows have no ID. Within a special rate key they are identified by these columns, which no correction changes.
_IMMUTABLE_COLUMNS = [
    "ramo",
    "num_anualidad",
    "num_fianza",
    "fecha_efecto",
    "createdate",
    "modif_source",
]
_ROW_KEY = [*SPECIAL_RATE_KEY, "origin"]


def get_rate_history_tables(warehouse: Warehouse) -> list[PartitionSelection]:
    """Return the applied rates and former rates tables, both partitioned by policy like the portfolio."""
    return [
        PartitionSelection.of(warehouse, table, TABLE_LAYOUTS[PORTFOLIO.name])
        for table in (APPLIED_RATES_TABLE, FORMER_RATES_TABLE)
    ]


def _with_row_identity(portfolio: DataFrame) -> DataFrame:
    """Add `origin`, a stable hash of the immutable columns, and `rest`, a tiebreaker hash for near-duplicate rows."""
    other_columns = [
        name
        for name in PORTFOLIO.columns
        if name not in {*SPECIAL_RATE_KEY, *_IMMUTABLE_COLUMNS, *_OVERWRITTEN_COLUMNS}
    ]
    return portfolio.withColumns(
        {"origin": row_hash(_IMMUTABLE_COLUMNS), "rest": row_hash(other_columns)}
    )


def _append_if_absent(
    partitions: PartitionSelection, rows: DataFrame, key: list[str]
) -> TableChange:
    return append(
        partitions.table,
        anti_join(rows, partitions.near(rows).rows, key) if partitions.names else rows,
    )


def record_rate_history(
    portfolio: PartitionSelection,
    rates: DataFrame,
    accepted: DataFrame,
    run_time: datetime,
) -> list[TableChange]:
    """Return the history changes to publish with the `accepted` instructions. Each line or row is recorded once."""
    (applied_rates, former_rates), line_columns = get_rate_history_tables(
        portfolio.warehouse
    ), [*SPECIAL_RATE_KEY, *INSTRUCTION_COLUMNS, "line_id", "batchname"]
    metadata_columns = row_hash(line_columns).alias("content"), timestamp_literal(
        run_time
    ).alias("applied_at")
    lines = semi_join(rates, accepted, SPECIAL_RATE_KEY).select(
        *line_columns, *metadata_columns
    )
    former_values = _with_row_identity(
        semi_join(portfolio.rows, accepted, SPECIAL_RATE_KEY)
    ).select(*_ROW_KEY, "rest", *_OVERWRITTEN_COLUMNS)
    return [
        _append_if_absent(applied_rates, lines, ["line_id", "content"]),
        _append_if_absent(former_rates, former_values, _ROW_KEY),
    ]


def get_latest_remaining_lines(
    applied_rates: PartitionSelection, is_reverted: Column
) -> DataFrame:
    """Return the latest remaining lines for each key that has a reverted line.

    `last` is the latest remaining line and `last_end` the latest that sets an end date; each is null if none exists.
    """
    affected_keys = materialize_keys(
        applied_rates.rows.where(is_reverted), SPECIAL_RATE_KEY
    )

    def latest_where(condition: Column, *columns: str) -> Column:
        return F.max(
            F.when(
                condition & ~is_reverted, F.struct("applied_at", "line_id", *columns)
            )
        )

    aggregations = latest_where(F.lit(True), "p_emision", "p_renovacion"), latest_where(
        ~F.col("keeps_end"), "fec_fin"
    )
    lines = semi_join(
        applied_rates.near(affected_keys).rows, affected_keys, SPECIAL_RATE_KEY
    )
    return materialize(
        lines.groupBy(*SPECIAL_RATE_KEY)
        .agg(*aggregations)
        .toDF(*SPECIAL_RATE_KEY, "last", "last_end")
    )


def _build_rerated_values() -> dict[str, Column]:
    def resolve_value(name: str, line_column: str, line_value: Column) -> Column:
        return F.when(F.isnotnull(line_column), line_value).otherwise(
            F.col("former")[name]
        )

    # Rows manually corrected since the rate was applied keep their audit values, which a reload uses to preserve them.
    def resolve_audit_value(name: str, line_value: Column) -> Column:
        return F.when(
            F.col("modif_user") == SPECIAL_RATE_USER,
            resolve_value(name, "last", line_value),
        ).otherwise(F.col(name))

    return {
        "p_especial_emision": resolve_value(
            "p_especial_emision", "last", F.col("last.p_emision")
        ),
        "p_especial_renovacion": resolve_value(
            "p_especial_renovacion", "last", F.col("last.p_renovacion")
        ),
        "fecha_fin": resolve_value("fecha_fin", "last_end", F.col("last_end.fec_fin")),
        "modif_user": resolve_audit_value("modif_user", F.lit(SPECIAL_RATE_USER)),
        "modif_date": resolve_audit_value("modif_date", F.col("last.applied_at")),
    }


def recompute_special_rates(
    portfolio: DataFrame, former_rates: DataFrame, remaining_lines: DataFrame
) -> DataFrame:
    """Return the portfolio with only `remaining_lines` applied to their keys. `is_rerated` flags the changed rows."""

    def number_affected_rows(rows: DataFrame) -> DataFrame:
        return add_group_row_number(
            semi_join(rows, remaining_lines, SPECIAL_RATE_KEY),
            _ROW_KEY,
            ["rest", *_OVERWRITTEN_COLUMNS],
            "copy",
        )

    rate_values = F.struct(*_OVERWRITTEN_COLUMNS)
    join_key = [*_ROW_KEY, "copy"]
    joined = attach(
        number_affected_rows(_with_row_identity(portfolio)),
        number_affected_rows(former_rates).select(
            *join_key, rate_values.alias("former")
        ),
        join_key,
    )
    updated = update_where(
        attach(joined, remaining_lines, SPECIAL_RATE_KEY).withColumn(
            "old", rate_values
        ),
        F.isnotnull("former"),
        _build_rerated_values(),
    )
    flagged = updated.select(
        *portfolio.columns, (F.col("old") != rate_values).alias("is_rerated")
    )
    return flagged.unionByName(
        anti_join(portfolio, remaining_lines, SPECIAL_RATE_KEY).withColumn(
            "is_rerated", F.lit(False)
        )
    )
