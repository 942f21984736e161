"""Identify the current record for each key, and the line that superseded each older record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corretaje.codes import TRANSACTION_KEY
from corretaje.functions.text import is_blank
from corretaje.operators.ordering import add_next_value
from corretaje.sources.feeds import LAYOUTS

PROCESS_ID_COLUMN = "id_proceso"

RECEIPT_VERSION_KEY = ["id_poliza", "id_recibo", "vers_recibo"]
VERSION_COLUMNS = ["line_id", *LAYOUTS["RECIBOS"], "batchname"]


def explode_assignments(transactions: DataFrame) -> DataFrame:
    """Return one row per assignment, preceded by its transaction's keys, compensation date and batch name."""
    parent_columns = [
        "salestransactionseq",
        *TRANSACTION_KEY,
        "compensationdate",
        "batchname",
    ]
    return transactions.select(*parent_columns, F.inline("assignments"))


def get_latest_lines(
    lines: DataFrame, previously_staged: DataFrame | None
) -> DataFrame:
    """Return the `id` and `batchname` of the latest line per transaction key, across new and previously staged lines."""
    candidates = lines.select(*TRANSACTION_KEY, "id", "batchname")
    if previously_staged is not None:
        candidates = candidates.union(
            previously_staged.select(*TRANSACTION_KEY, "line_id", "batchname")
        )
    latest = candidates.groupBy(*TRANSACTION_KEY).agg(
        F.max(F.struct("id", "batchname")).alias("last")
    )
    return latest.select(*TRANSACTION_KEY, "last.*")


def receipt_versions(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split RECIBOS lines into typed records with a complete key and rejected lines kept as raw text."""
    records = lines.withColumnRenamed("id", "line_id")
    has_incomplete_key = (
        is_blank("id_poliza") | is_blank("id_recibo") | F.col("vers_recibo").isNull()
    )
    rejected = records.where(has_incomplete_key).select(
        "line_id", "batchname", "linea", F.lit("INCOMPLETE_KEY").alias("reason")
    )
    return records.where(~has_incomplete_key).select(VERSION_COLUMNS), rejected


def with_successor(versions: DataFrame) -> DataFrame:
    """Prepend the ID of the line that superseded each receipt version record, or null for the current record."""
    return add_next_value(
        versions, RECEIPT_VERSION_KEY, "line_id", PROCESS_ID_COLUMN
    ).select(PROCESS_ID_COLUMN, *versions.columns)
