"""Rollback of portfolio loads: removes the rows created by a file's policy movements and reverts its special rates.

Only partitions containing affected rows are rewritten, and only movements of the affected policies are reloaded.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corretaje import codes
from corretaje.functions import is_true
from corretaje.operators.joins import semi_join, materialize_keys, anti_join
from corretaje.operators.partitions import PartitionSelection, get_partitions
from corretaje.plans.operations.loads import matches_file_patterns
from corretaje.plans.portfolio.loading import build_latest_rows
from corretaje.plans.rates import history
from corretaje.plans.rates.special import SPECIAL_RATE_KEY
from corretaje.sources.back_office import BackOffice
from corretaje.sources.schemas import PORTFOLIO
from corretaje.sources.warehouse import TableChange
from corretaje.sources.workspace import materialize

DELETE = "DELETE"
INSERT = "INSERT"
RERATE = "RERATE"

# Identifies a holding: an agent's share of a policy year or bond.
HOLDING_KEY = [
    "num_poliza",
    "ramo",
    "num_anualidad",
    "num_fianza",
    "cod_mediador",
    "cod_subclave",
]


class PortfolioRollback(NamedTuple):
    """The `changes` to publish together and the affected `rows`, with DELETE, INSERT or RERATE in `accion`."""

    changes: list[TableChange]
    rows: DataFrame


def _build_replacement_rows(
    office: BackOffice,
    affected_partitions: PartitionSelection,
    patterns: Sequence[str],
    run_time: datetime,
) -> DataFrame:
    """Rebuild the holdings whose rows are all deleted, as a reload without the matching files would."""
    should_delete = is_true(matches_file_patterns(patterns, "modif_source"))
    deleted_keys = materialize_keys(
        affected_partitions.rows.where(should_delete), HOLDING_KEY
    )
    remaining_rows = semi_join(
        get_partitions(office, PORTFOLIO).near(deleted_keys).rows.where(~should_delete),
        deleted_keys,
        HOLDING_KEY,
    )
    keys_to_rebuild = materialize(anti_join(deleted_keys, remaining_rows, HOLDING_KEY))
    movements = semi_join(
        office.movements.where(~is_true(matches_file_patterns(patterns))),
        keys_to_rebuild,
        ["num_poliza", "ramo"],
    )
    rows_by_line = (
        build_latest_rows(movements, office.catalog, line, run_time)
        for line in (codes.CREDIT_LINE, codes.SURETY_LINE)
    )
    return materialize(
        semi_join(DataFrame.union(*rows_by_line), keys_to_rebuild, HOLDING_KEY)
    )


def plan_portfolio_rollback(
    office: BackOffice, patterns: Sequence[str], run_time: datetime
) -> PortfolioRollback:
    """Plan the rollback of files whose name matches a LIKE pattern, in the portfolio and its special rate history."""
    partitions = get_partitions(office, PORTFOLIO)
    should_delete = is_true(matches_file_patterns(patterns, "modif_source"))
    affected_partitions = partitions.where(should_delete)
    history_changes = []
    inserted = _build_replacement_rows(office, affected_partitions, patterns, run_time)

    if history.APPLIED_RATES_TABLE in office.warehouse:
        (applied_rates, former_rates), is_reverted = history.get_rate_history_tables(
            office.warehouse
        ), is_true(matches_file_patterns(patterns))
        remaining_lines = history.get_latest_remaining_lines(applied_rates, is_reverted)
        affected_partitions |= partitions.holding(remaining_lines, SPECIAL_RATE_KEY)
        rows = materialize(
            history.recompute_special_rates(
                affected_partitions.rows,
                former_rates.near(remaining_lines).rows,
                remaining_lines,
            )
        )
        history_changes = [
            applied_rates.deleted(is_reverted),
            former_rates.taken_out(
                remaining_lines.where(F.isnull("last")), SPECIAL_RATE_KEY
            )[0],
        ]
    else:
        rows = affected_partitions.rows.withColumn("is_rerated", F.lit(False))

    action = (
        F.when(should_delete, DELETE).when(F.col("is_rerated"), RERATE).alias("accion")
    )
    changed_rows = rows.select(action, *PORTFOLIO.columns).dropna(subset="accion")
    return PortfolioRollback(
        [
            *history_changes,
            affected_partitions.replaced_by(rows.where(~should_delete)),
            partitions.appended(inserted),
        ],
        changed_rows.unionByName(inserted.withColumn("accion", F.lit(INSERT))),
    )
