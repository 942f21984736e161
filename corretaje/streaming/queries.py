"""Entry points that backfill the streaming jobs from stored tables, in `batches` batches, and return the final tables.

When rerun with the same `out_dir`, they resume after the last stored batch and process the rows added since.
"""

from pyspark.sql import DataFrame, SparkSession

from corretaje.codes import RECEIPT_KEY
from corretaje.plans.operations.chains import EVENT_COLUMNS
from corretaje.sources.back_office import BackOffice
from corretaje.sources.slots import CREDIT_SLOTS
from corretaje.sources.workspace import new_temp_path
from corretaje.streaming import jobs
from corretaje.streaming.runner import backfill


def _open_job_context(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[BackOffice, str]:
    return BackOffice(spark, data_dir, out_dir), out_dir or new_temp_path(
        spark, "output"
    )


def daily_load_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Return the total, unmatched and late counts and the amount of the receipts loaded so far, per data date."""
    back_office, out_dir = _open_job_context(spark, data_dir, out_dir)
    columns = ["fecha_datos", "estadoreg", "createdate", "importe_mvto_riesgo"]
    receipts_df = backfill(
        back_office.receipts, columns, out_dir, "daily_load_backfill", batches
    )
    jobs.watch_daily_loads(receipts_df, out_dir).awaitTermination()
    return jobs.read_table_state(spark, out_dir, jobs.DAILY_LOADS)


def receipt_upsert_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Return the latest version of each receipt movement and the number of copies received."""
    back_office, out_dir = _open_job_context(spark, data_dir, out_dir)
    receipts_df = backfill(
        back_office.receipts,
        back_office.receipts.columns,
        out_dir,
        "receipt_backfill",
        batches,
    )
    jobs.upsert_receipts(receipts_df, out_dir).awaitTermination()
    latest_df = jobs.read_table_state(spark, out_dir, jobs.CURRENT_RECEIPTS)
    return latest_df.select(
        "id", *RECEIPT_KEY, "importe_mvto_riesgo", "estadoreg", "batchname", "n_copies"
    )


def credit_match_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Return the match status per transaction key: credited, sent but uncredited, not sent, or orphaned credit."""
    (back_office, out_dir), key_col = (
        _open_job_context(spark, data_dir, out_dir),
        "salestransactionseq",
    )
    transactions_df = backfill(
        back_office.transactions,
        [key_col, "estado"],
        out_dir,
        "transaction_backfill",
        batches,
    )
    credits_df = backfill(
        back_office.credits,
        [key_col, CREDIT_SLOTS["imp_comision"]],
        out_dir,
        "credit_backfill",
        batches,
    )
    jobs.match_credits(transactions_df, credits_df, out_dir).awaitTermination()
    return jobs.read_table_state(spark, out_dir, jobs.CREDIT_MATCHES).select(
        key_col, "status", "n_credits", "commission"
    )


def load_chain_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Return the progress of each load chain, with late events applied in event-time order."""
    back_office, out_dir = _open_job_context(spark, data_dir, out_dir)
    records_df = backfill(
        back_office.records,
        ["tipo", *EVENT_COLUMNS],
        out_dir,
        "chain_event_backfill",
        batches,
    )
    jobs.track_load_chains(records_df, out_dir).awaitTermination()
    return jobs.read_table_state(spark, out_dir, jobs.CHAIN_CONTROL)
