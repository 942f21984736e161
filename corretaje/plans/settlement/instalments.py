"""Subsidy and loan instalments paid or charged to agents."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje.functions import is_true
from corretaje.operators.edits import update_where
from corretaje.operators.ordering import top_row_per_group
from corretaje.operators.partitions import PartitionLayout
from corretaje.sources.feeds import read_feed

INSTALMENTS_TABLE = "instalments"
INSTALMENT_LAYOUT = PartitionLayout(["id_cuota"])

# Instalment statuses: not yet paid, and queued for the next load.
UNPAID = "PENDIENTE"
TO_BE_PAID = "PTE_PAGO"

INSTALMENT_DETAIL_COLUMNS = [
    "id_cuota",
    "positionname",
    "importe",
    "fecha_pago",
    "fecha_pago_real",
]


def get_latest_instalments(lines: DataFrame) -> DataFrame:
    """Return the latest CUOTAS feed record for each instalment."""
    records = (
        read_feed(lines, "CUOTAS")
        .dropna(subset="id_cuota")
        .select("id", *INSTALMENT_DETAIL_COLUMNS, "estado", "batchname")
    )
    return top_row_per_group(records, ["id_cuota"], ["id"]).drop("id")


def is_overdue(due_before: date) -> Column:
    return (F.col("estado") == UNPAID) & (F.col("fecha_pago") < F.lit(due_before))


def reopen_instalments(
    instalments: DataFrame, paid_on: date, due_before: date
) -> DataFrame:
    """Reopen the instalments paid on `paid_on` and return all rows. `old_estado` and `overdue` hold the prior state."""
    with_prior_state = instalments.withColumns(
        {"old_estado": F.col("estado"), "overdue": is_true(is_overdue(due_before))}
    )
    return update_where(
        with_prior_state,
        F.col("fecha_pago_real") == F.lit(paid_on),
        {"estado": F.lit(TO_BE_PAID)},
    )
