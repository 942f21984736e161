"""Load receipt files into the history table and place holds on receipts that must not be paid yet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje.codes import RECEIPT_KEY
from corretaje.functions import is_true
from corretaje.functions.amounts import total
from corretaje.functions.keys import policy_number
from corretaje.operators.edits import update_where
from corretaje.operators.joins import flag_matches, materialize_keys
from corretaje.sources.schemas import RECEIPTS

# Collection movement type, status of an unissued receipt, and the record states before and during a hold.
COLLECTION = "13"
NOT_ISSUED = "12"
SENT_AS_ORDER = "ENV_ORDER"
AWAITING_ISSUE = "PTE_EMIS"

# Metadata columns added to each source line at load time.
_LOAD_COLUMNS = ["id", "estadoreg", "createdate"]

MOVEMENT_KEY = ["cod_operacion", "num_recibo", "num_mvto"]


def deduplicate_and_validate_lines(receipts: DataFrame) -> DataFrame:
    """Deduplicate the lines of each file, keeping the lowest id, and check for missing required values.

    Adds `n_copies`, the line's number of occurrences in the file, and `reason`, which lists the missing values
    (null if there are none).
    """
    content_columns = [name for name in RECEIPTS.columns if name not in _LOAD_COLUMNS]
    first_metadata = F.min(F.struct(*_LOAD_COLUMNS)).alias("first")
    lines = receipts.groupBy(*content_columns).agg(
        first_metadata, F.count("*").alias("n_copies")
    )
    required = {
        name: F.col(name)
        for name in (*RECEIPT_KEY, "fecha_datos", "importe_mvto_riesgo")
    }
    required["num_poliza"] = policy_number("cod_operacion")
    missing = F.concat_ws(
        ", ", *(F.when(value.isNull(), name) for name, value in required.items())
    )
    reason = F.concat(F.lit("missing "), F.nullif(missing, F.lit("")))
    return lines.select("*", "first.*").select(
        *RECEIPTS.columns, "n_copies", reason.alias("reason")
    )


def summarize_load(lines: DataFrame) -> DataFrame:
    """Return the total, duplicate, rejected and loaded row counts and the loaded amount for each file."""
    is_valid = F.col("reason").isNull()
    return lines.groupBy("batchname").agg(
        F.sum("n_copies").alias("n_rows"),
        F.sum(F.col("n_copies") - 1).alias("n_repeated"),
        F.count_if(~is_valid).alias("n_rejected"),
        F.count_if(is_valid).alias("n_loaded"),
        total(F.when(is_valid, F.col("importe_mvto_riesgo"))).alias("amount_loaded"),
    )


def is_collected_before_issued() -> Column:
    is_collection = (F.col("estadoreg") == SENT_AS_ORDER) & (
        F.col("tipo_mvto") == COLLECTION
    )
    return is_collection & (F.col("situacion_recibo") == NOT_ISSUED)


def find_early_collections(receipts: DataFrame) -> DataFrame:
    """Return the keys of movements collected before their receipt was issued."""
    return materialize_keys(receipts.where(is_collected_before_issued()), MOVEMENT_KEY)


def apply_holds(receipts: DataFrame, early_collections: DataFrame) -> DataFrame:
    """Return the receipts with every row of the movements in `early_collections` placed on hold.

    Adds `old_estadoreg`, `is_trigger` (true for the rows that record the early collection) and `held`.
    """
    extra_columns = {
        "old_estadoreg": F.col("estadoreg"),
        "is_trigger": is_true(is_collected_before_issued()),
    }
    flagged = flag_matches(
        receipts.withColumns(extra_columns), early_collections, MOVEMENT_KEY, "held"
    )
    # Check `is_trigger` too: a trigger row with a null in its movement key does not match itself in the join.
    return update_where(
        flagged,
        F.col("held") | F.col("is_trigger"),
        {"estadoreg": F.lit(AWAITING_ISSUE)},
        flag="held",
    )


def count_by_month(receipts: DataFrame) -> DataFrame:
    """Count rows by calendar month of `fecha_datos`, movement type and description, across all years."""
    grouped = receipts.groupBy(
        F.month("fecha_datos").alias("mes"), "tipo_mvto", "desc_mvto"
    )
    return grouped.agg(F.count("*").alias("n_rows"))
