"""Streaming jobs. Each takes streaming DataFrames with the back office table columns and returns its running query.

Running aggregates live in Spark's state store. Each micro-batch writes only the rows it changed; read the resulting
table with `read_table_state`.
"""

from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corretaje import codes
from corretaje.codes import RECEIPT_KEY
from corretaje.functions import any_of
from corretaje.functions.amounts import total
from corretaje.plans.operations import chains
from corretaje.sources.slots import select_credit_columns
from corretaje.streaming.chain_store import ChainStore
from corretaje.streaming.runner import start_upsert_stream, state_partitions
from corretaje.streaming.sinks import BatchTable, KeyedTable

DAILY_LOADS = "daily_loads"
CURRENT_RECEIPTS = "current_receipts"
CREDIT_MATCHES = "credit_matches"
CHAIN_CONTROL = "streamed_chain_control"

# A receipt is late if it is loaded more than this many days after its data date (`fecha_datos`).
LATE_AFTER_DAYS = 2

_NULL_KEY_ROW_ID = "lone_id"
_TABLE_KEYS = {
    DAILY_LOADS: ["fecha_datos"],
    CURRENT_RECEIPTS: [*RECEIPT_KEY, _NULL_KEY_ROW_ID],
    CREDIT_MATCHES: ["salestransactionseq"],
    CHAIN_CONTROL: ["cadena"],
}


def _open_keyed_table(spark: SparkSession, out_dir: str, name: str) -> KeyedTable:
    return KeyedTable(spark, out_dir, name, _TABLE_KEYS[name])


def read_table_state(
    spark: SparkSession, out_dir: str, table: str, as_of_batch: float = inf
) -> DataFrame:
    """Read the latest state of one of the four output tables, or its state as of an earlier batch."""
    return (
        _open_keyed_table(spark, out_dir, table)
        .read(as_of_batch)
        .drop(_NULL_KEY_ROW_ID)
    )


def watch_daily_loads(
    receipts_df: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert daily receipt totals into `daily_loads`. Spark's state store holds one row per calendar day."""
    daily_totals_df = (
        receipts_df.where(F.col("fecha_datos").isNotNull())
        .groupBy("fecha_datos")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("estadoreg") == codes.UNMATCHED).alias("n_no_cartera"),
            F.count_if(F.datediff("createdate", "fecha_datos") > LATE_AFTER_DAYS).alias(
                "n_late"
            ),
            total("importe_mvto_riesgo").alias("amount"),
            F.max("createdate").alias("last_loaded"),
        )
    )
    # Every state partition writes files on each batch, and one row per day needs few partitions at any input volume.
    with state_partitions(receipts_df.sparkSession, 2):
        return start_upsert_stream(
            daily_totals_df,
            _open_keyed_table(daily_totals_df.sparkSession, out_dir, DAILY_LOADS),
            every,
        )


def upsert_receipts(
    receipts_df: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each receipt movement into `current_receipts`, regardless of arrival order.

    Rows with a null in any key column are not deduplicated.
    """
    null_key_id = F.when(
        any_of(F.col(name).isNull() for name in RECEIPT_KEY), F.col("id")
    ).alias(_NULL_KEY_ROW_ID)
    order_cols = ["createdate", "id"]
    value_cols = receipts_df.drop(*RECEIPT_KEY, *order_cols).columns
    latest_df = (
        receipts_df.groupBy(*RECEIPT_KEY, null_key_id)
        .agg(
            F.max(F.struct(*order_cols, *value_cols)).alias("latest"),
            F.count("*").alias("n_copies"),
        )
        .select("*", "latest.*")
        .select(*receipts_df.columns, "n_copies", _NULL_KEY_ROW_ID)
    )
    return start_upsert_stream(
        latest_df,
        _open_keyed_table(latest_df.sparkSession, out_dir, CURRENT_RECEIPTS),
        every,
    )


def _aggregate_match_states(events_df: DataFrame) -> DataFrame:
    """Aggregate a union of transactions and credits into one row per transaction key, with its match status."""
    aggregated_df = events_df.groupBy("salestransactionseq").agg(
        F.bool_or("is_stored").alias("is_stored"),
        F.bool_or("is_sent").alias("is_sent"),
        F.sum("n_credits").alias("n_credits"),
        total("commission").alias("commission"),
    )
    status = (
        F.when(~F.col("is_stored"), "ORPHAN")
        .when(F.col("n_credits") > 0, "CREDITED")
        .when(F.col("is_sent"), "UNCREDITED")
        .otherwise("NOT_SENT")
    )
    return aggregated_df.withColumn("status", status)


def match_credits(
    transactions_df: DataFrame,
    credits_df: DataFrame,
    out_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Match credits to transactions and upsert the results into `credit_matches`.

    A stream-stream join would have to buffer every row of both sides indefinitely. Aggregating their union needs only
    one small state row per transaction, and works whichever side arrives first.
    """
    transaction_events_df = transactions_df.select(
        "salestransactionseq",
        F.lit(True).alias("is_stored"),
        (F.col("estado") == codes.SENT).alias("is_sent"),
    )
    credit_events_df = select_credit_columns(credits_df).select(
        "salestransactionseq",
        F.lit(1).alias("n_credits"),
        F.col("imp_comision").alias("commission"),
    )
    union_df = transaction_events_df.unionByName(
        credit_events_df, allowMissingColumns=True
    )
    events_df = union_df.fillna({"is_stored": False, "is_sent": False, "n_credits": 0})
    match_states_df = _aggregate_match_states(
        events_df.dropna(subset="salestransactionseq")
    )
    return start_upsert_stream(
        match_states_df,
        _open_keyed_table(match_states_df.sparkSession, out_dir, CREDIT_MATCHES),
        every,
    )


def track_load_chains(
    records_df: DataFrame, out_dir: str, every: str | None = None, num_buckets: int = 8
) -> StreamingQuery:
    """Upsert load chain progress into `streamed_chain_control`, using the same rules as the batch job.

    Each chain resumes from its stored summary, and is replayed only if a late event invalidates the events after it.
    Summaries and events are hash-partitioned by chain into `num_buckets` buckets. A micro-batch reads only the
    partitions that hold its own chains, regardless of how long the history is.
    """
    spark = records_df.sparkSession
    store = ChainStore(spark, out_dir, num_buckets)
    table = _open_keyed_table(spark, out_dir, CHAIN_CONTROL)
    indexed_df = store.indexed(chains.extract_chain_events(records_df))
    return start_upsert_stream(
        indexed_df,
        table,
        every,
        lambda batch_df: chains.build_control_rows(store.take_in(batch_df)),
    )
