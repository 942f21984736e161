"""Reprocess unmatched receipts after the portfolio has been repaired.

Each receipt movement becomes one transaction, assigned to the agents on its cover in proportion to their shares.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje import codes
from corretaje.codes import TRANSACTION_KEY
from corretaje.functions import any_of, map_codes
from corretaje.functions.amounts import WIDE_DECIMAL_TYPE
from corretaje.functions.keys import (
    is_bond,
    build_order_id,
    order_line_number,
    policy_number,
    build_position_name,
)
from corretaje.operators.edits import update_where
from corretaje.operators.joins import attach, flag_matches, semi_join
from corretaje.operators.ordering import allocate_keys
from corretaje.sources.schemas import TIMESTAMP, TRANSACTIONS, identity_mapping
from corretaje.sources.slots import TRANSACTION_SLOTS
from corretaje.sources.workspace import materialize

REPROCESSED_TABLE = "reprocessed_receipts"

INVALID = "INVALID"
DUPLICATE = "DUPLICATE"
PROCESSED = "PROCESADO"

_REQUIRED_COLUMNS = [*TRANSACTION_KEY, "value", "compensationdate"]
# A cover is either a bond (matched regardless of country) or a policy year in a specific country.
_COVER_KEY = ["num_poliza", "fecha_efecto", "is_bond", "cover", "country"]


def get_queued_receipts(receipts: DataFrame, queue: DataFrame | None) -> DataFrame:
    """Return the unmatched receipts with their cover key and required transaction columns.

    If `queue` is given, only receipts whose id appears in it are returned.
    """
    unmatched = receipts.where(F.col("estadoreg") == codes.UNMATCHED)
    is_bond_receipt = is_bond("cod_operacion")
    return (
        unmatched if queue is None else semi_join(unmatched, queue, ["id"])
    ).withColumns(
        {
            "num_poliza": policy_number("cod_operacion"),
            "fecha_efecto": F.col("fecha_efecto_anualidad"),
            "is_bond": is_bond_receipt,
            "cover": F.when(is_bond_receipt, F.col("cod_aval")).otherwise(
                F.col("num_periodo")
            ),
            "country": F.when(is_bond_receipt, 0).otherwise(F.col("idpais")),
            "orderid": build_order_id(),
            "linenumber": order_line_number(),
            "sublinenumber": F.col("num_mvto").cast("bigint"),
            "eventtypeid": map_codes("tipo_mvto", codes.MOVEMENT_EVENTS),
            "value": F.col("importe_mvto_riesgo").try_cast(WIDE_DECIMAL_TYPE),
            "compensationdate": F.col("fecha_datos").cast(TIMESTAMP),
        }
    )


def _get_assignments_by_cover(portfolio: DataFrame, queued: DataFrame) -> DataFrame:
    """Return the product and `assignments` for each queued cover and `fecha_datos` that matches the portfolio.

    There is one assignment per position that earns commission.
    """
    cover_variants = F.stack(
        F.lit(2), F.lit(True), "num_fianza", F.lit(0), F.lit(False), "year", "idpais"
    )
    position_name = F.when(
        F.col("cod_mediador") != codes.DIRECT_CHANNEL, build_position_name()
    ).alias("positionname")
    active_rows = (
        portfolio.where(F.col("activo") == 1)
        .withColumns(
            {
                "year": F.col("num_anualidad").cast("bigint"),
                "codes": F.struct("cod_mediador", "cod_subclave"),
            }
        )
        .select("*", position_name, cover_variants.alias("is_bond", "cover", "country"))
    )
    aggregations = [F.min(name).alias(name) for name in ("idproduct", "codes")]
    aggregations.append(F.max("p_intermediacion").alias("p_intermediacion"))
    terms = (
        semi_join(active_rows, queued, _COVER_KEY)
        .groupBy(*_COVER_KEY, "positionname", "fecha_inicio")
        .agg(*aggregations)
    )
    lookup_keys = queued.select(*_COVER_KEY, "fecha_datos").distinct()
    started_terms = attach(
        lookup_keys,
        terms,
        _COVER_KEY,
        "inner",
        where=F.col("fecha_inicio") <= F.col("fecha_datos"),
    )

    def build_assignment(position: Column, index: Column) -> Column:
        agent_code = position["codes"]["cod_mediador"]
        subkey = position["codes"]["cod_subclave"]
        return F.struct(
            index + 1,
            position["positionname"],
            agent_code,
            subkey,
            position["p_intermediacion"] / 100,
        )

    payable_position = F.when(
        F.col("positionname").isNotNull(),
        F.struct("positionname", "codes", "p_intermediacion"),
    )
    assignments = F.transform(
        F.sort_array(F.collect_list(payable_position)), build_assignment
    ).cast(TRANSACTIONS.types["assignments"])
    grouped_by_cover = (
        started_terms.groupBy(*lookup_keys.columns, "positionname")
        .agg(*aggregations)
        .groupBy(*lookup_keys.columns)
    )
    return grouped_by_cover.agg(
        F.min("idproduct").alias("productid"), assignments.alias("assignments")
    )


def rematch_receipts(
    queued: DataFrame, portfolio: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Match the queued receipts against the portfolio, adding their product, assignments and status (`estado`).

    The status is the first that applies: INVALID (missing key, date or amount), NO_CARTERA (still no active portfolio
    row), DUPLICATE (a stored transaction or a later receipt has the same key), ENVIADA (has an agent) or SIN MEDIADOR.
    """
    failure_status = F.when(any_of(map(F.isnull, _REQUIRED_COLUMNS)), INVALID).when(
        F.isnull("assignments"), codes.UNMATCHED
    )
    rows = attach(
        queued,
        _get_assignments_by_cover(portfolio, queued),
        [*_COVER_KEY, "fecha_datos"],
    )
    rows = materialize(rows.withColumn("estado", failure_status))
    latest_ids = (
        rows.where(F.isnull("estado"))
        .groupBy(*TRANSACTION_KEY)
        .agg(F.max("id").alias("latest_id"))
    )
    rows = flag_matches(
        attach(rows, latest_ids, TRANSACTION_KEY),
        transactions,
        TRANSACTION_KEY,
        "stored",
    )
    match_status = (
        F.when(F.col("stored") | (F.col("id") != F.col("latest_id")), DUPLICATE)
        .when(F.size("assignments") > 0, codes.SENT)
        .otherwise(codes.WITHOUT_AGENT)
    )
    return rows.withColumn("estado", F.coalesce("estado", match_status)).drop(
        "latest_id", "stored"
    )


def build_new_transactions(
    rematched: DataFrame, allocated_keys: Sequence[DataFrame]
) -> DataFrame:
    """Build a transaction for each matched, non-duplicate receipt, with a surrogate key above all `allocated_keys`."""
    accepted = rematched.where(F.col("estado").isin(codes.SENT, codes.WITHOUT_AGENT))
    slot_values = {
        **identity_mapping("num_recibo", "tipo_mvto", "cod_riesgo"),
        "num_poliza": F.substring("cod_operacion", 4, 8),
        "num_fianza": F.when(F.col("is_bond"), F.col("cod_aval")),
        "anualidad": "num_periodo",
        "estado_txn_recibo": map_codes("tipo_mvto", codes.MOVEMENT_STATES),
        "id_situacion": "situacion_recibo",
        "cia": "idcompania",
        "sucursal": "idpais",
        "tomador": "nombre_empresa",
        "divisa": "iddivisa",
        "tpo_prima": "desc_tipo_recibo",
        "ambito": F.when(
            F.col("cod_riesgo") == codes.EXPORT_RISK, "EXTERIOR"
        ).otherwise("INTERIOR"),
        "fec_emisrec": "fecha_emision",
        "fec_cobro": "fecha_cobro",
        "fec_efecanua": "fecha_efecto_anualidad",
        "fec_cobro_situacion": "fecha_datos",
    }
    column_mapping = {
        **identity_mapping(
            "salestransactionseq",
            *_REQUIRED_COLUMNS,
            "productid",
            "batchname",
            "estado",
            "assignments"
        ),
        **{TRANSACTION_SLOTS[name]: value for name, value in slot_values.items()},
    }
    return TRANSACTIONS.shape(
        allocate_keys(accepted, ["id"], "salestransactionseq", *allocated_keys),
        column_mapping,
    )


def get_resolved_receipts(rematched: DataFrame) -> DataFrame:
    """Return the receipts that now have a transaction or are duplicates."""
    return rematched.where(~F.col("estado").isin(INVALID, codes.UNMATCHED))


def mark_processed(receipts: DataFrame, resolved: DataFrame) -> DataFrame:
    """Return all receipts, with those in `resolved` marked as processed."""
    flagged = flag_matches(receipts, resolved, ["id"], "settled")
    return update_where(
        flagged, F.col("settled"), {"estadoreg": F.lit(PROCESSED)}
    ).drop("settled")


def find_orphaned_duplicates(
    duplicates: DataFrame, transactions: DataFrame, is_withdrawn: Column
) -> DataFrame:
    """Return the duplicate receipts whose matching transactions are all withdrawn."""
    transactions_by_key = semi_join(transactions, duplicates, TRANSACTION_KEY).groupBy(
        *TRANSACTION_KEY
    )
    return semi_join(
        duplicates,
        transactions_by_key.agg(F.bool_and(is_withdrawn).alias("all_go")).where(
            "all_go"
        ),
        TRANSACTION_KEY,
    )


def build_reprocessing_outcomes(rematched: DataFrame) -> DataFrame:
    """Return each receipt's status, with one row per assignment of its new transaction (a single row if none)."""
    assignment = F.explode_outer(
        F.when(F.col("estado") == codes.SENT, F.col("assignments"))
    )
    exploded = rematched.withColumn("assignment", assignment)
    share = F.col("assignment.genericnumber1").alias("cuota")
    return exploded.select(
        "id",
        "estado",
        *_REQUIRED_COLUMNS,
        "assignment.positionname",
        share,
        "batchname"
    )
