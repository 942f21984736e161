"""Audit trail from collected premiums through transactions and commissions to settlement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corretaje import codes
from corretaje.functions.amounts import to_money_total
from corretaje.functions.keys import is_commission, build_order_id, order_line_number
from corretaje.sources.back_office import filter_by_kind
from corretaje.sources.slots import select_credit_columns

_RECEIPT_KEY = ["cod_operacion", "cod_aval", "num_recibo"]
_COUNT_COLUMNS = ["n_transactions", "n_credits", "n_lines"]


def trace_collected_receipts(
    receipts: DataFrame,
    transactions: DataFrame,
    credits: DataFrame,
    documents: DataFrame,
) -> DataFrame:
    """Return one row per collected receipt line, with its earned and settled amounts and its audit status.

    Each table is aggregated to one row per join key first, so a high-volume policy cannot fan out the joins.
    """
    is_collection = (
        F.col("eventtypeid") == codes.MOVEMENT_EVENTS[codes.COLLECTION_MOVEMENT]
    )
    collected_receipts = (
        receipts.where(F.col("tipo_mvto") == codes.COLLECTION_MOVEMENT)
        .dropna(subset=_RECEIPT_KEY)
        .groupBy(*_RECEIPT_KEY, order_line_number().alias("linenumber"))
        .agg(F.max("id").alias("receipt_id"))
    )
    settled_totals = (
        filter_by_kind(documents, codes.ITEM_LINE)
        .where(is_collection)
        .groupBy(*_RECEIPT_KEY, "linenumber")
        .agg(F.count("*").alias("n_lines"), F.sum("importe").alias("settled"))
    )
    credit_totals = (
        select_credit_columns(credits.where(is_commission()))
        .groupBy("salestransactionseq")
        .agg(F.count("*").alias("n_credits"), F.sum("imp_comision").alias("earned"))
    )
    earned_totals = (
        transactions.where(is_collection)
        .join(credit_totals, "salestransactionseq", "left")
        .groupBy("orderid", "linenumber")
        .agg(
            F.count("*").alias("n_transactions"),
            F.bool_and(F.col("estado").eqNullSafe(codes.WITHOUT_AGENT)).alias(
                "is_direct"
            ),
            F.sum("n_credits").alias("n_credits"),
            F.sum("earned").alias("earned"),
        )
    )
    audit_trail = (
        collected_receipts.join(settled_totals, [*_RECEIPT_KEY, "linenumber"], "left")
        .withColumn("orderid", build_order_id())
        .join(earned_totals, ["orderid", "linenumber"], "left")
        .fillna(0, _COUNT_COLUMNS)
        .withColumns({name: to_money_total(name) for name in ("earned", "settled")})
    )
    status = (
        F.when(F.col("n_transactions") == 0, "NO_TRANSACTION")
        .when(
            F.col("n_credits") == 0,
            F.when(F.col("is_direct"), "DIRECT").otherwise("NO_CREDIT"),
        )
        .when(F.col("n_lines") == 0, "UNSETTLED")
        .when(F.col("earned") != F.col("settled"), "DIFFERENT")
        .otherwise("OK")
    )
    return audit_trail.select(
        *_RECEIPT_KEY,
        "linenumber",
        "receipt_id",
        *_COUNT_COLUMNS,
        "earned",
        "settled",
        status.alias("status")
    )
