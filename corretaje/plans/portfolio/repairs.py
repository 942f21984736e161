"""Diagnosis of receipts with no matching portfolio row, and the three repairs that can be applied automatically."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje import codes
from corretaje.functions.dates import Months, in_months
from corretaje.functions.keys import is_bond, extract_modality, policy_number
from corretaje.functions.text import replace_commas
from corretaje.operators.edits import update_where
from corretaje.operators.joins import attach, flag_matches, semi_join
from corretaje.operators.ordering import top_row_per_group
from corretaje.plans.portfolio.loading import (
    filter_by_line,
    build_portfolio_rows,
    audit_columns,
)

INSERT_YEAR = "INSERT_YEAR"
FIX_DATE = "FIX_DATE"
REACTIVATE = "REACTIVATE"
MANUAL = "MANUAL"

POLICY_YEAR_KEY = ["num_poliza", "num_anualidad"]

# Join key for the cover that a receipt pays for: a bond of a surety policy or a year of a credit policy.
COVER_KEY = ["num_poliza", "is_bond", "cover"]

DIAGNOSIS_COLUMNS = """
    id motivo modalidad num_poliza num_recibo num_periodo cod_aval idcompania idpais iddivisa tomador
    fecha_efecto_anualidad importe_mvto_riesgo fecha_datos batchname
""".split()


def get_unmatched_receipts(receipts: DataFrame) -> DataFrame:
    """Return receipts with no matching portfolio row, adding the COVER_KEY columns."""
    is_bond_receipt = is_bond("cod_operacion")
    cover = F.when(is_bond_receipt, F.col("cod_aval")).otherwise(F.col("num_periodo"))
    unmatched = receipts.where(F.col("estadoreg") == codes.UNMATCHED)
    return unmatched.withColumns(
        {
            "num_poliza": policy_number("cod_operacion"),
            "is_bond": is_bond_receipt,
            "cover": cover,
        }
    )


def explode_by_cover(portfolio: DataFrame) -> DataFrame:
    """Explode each portfolio row into a bond row and a policy year row, so one join handles both receipt types."""
    exploded = portfolio.withColumn(
        "is_bond", F.explode(F.array(F.lit(True), F.lit(False)))
    )
    return exploded.withColumn(
        "cover",
        F.when(F.col("is_bond"), F.col("num_fianza")).otherwise(F.col("num_anualidad")),
    )


def _with_unmatched_cause(receipts: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Return unmatched receipts with a `cause` struct: the message and repair action for the first failed check."""
    cover_summary = (
        explode_by_cover(portfolio)
        .groupBy(*COVER_KEY)
        .agg(
            F.count("*").alias("held_rows"),
            F.max("fecha_efecto").alias("held_start"),
            F.min("activo").alias("held_active"),
            F.max("idpais").alias("held_country"),
        )
    )

    def build_cause(
        action: str, message: str, detail_column: str | None = None
    ) -> Column:
        reason = (
            F.concat(F.lit(message), F.col(detail_column).cast("string"))
            if detail_column
            else F.lit(message)
        )
        return F.struct(
            reason.alias("motivo"),
            F.when(F.col("is_bond"), MANUAL).otherwise(action).alias("accion"),
        )

    is_policy_year = ~F.col("is_bond")
    is_missing = F.col("held_rows").isNull()
    date_mismatch = F.col("held_start") != F.col("fecha_efecto_anualidad")
    is_cancelled = is_policy_year & (F.col("held_active") == 0)
    country_mismatch = is_policy_year & (F.col("held_country") != F.col("idpais"))
    first_cause = (
        F.when(
            is_missing & is_policy_year,
            build_cause(INSERT_YEAR, "No hay polizas para esa anualidad"),
        )
        .when(is_missing, build_cause(MANUAL, "No hay poliza/aval"))
        .when(
            date_mismatch,
            build_cause(FIX_DATE, "Fecha Efecto no coincide: ", "held_start"),
        )
        .when(
            is_cancelled,
            build_cause(REACTIVATE, "Poliza anulada para anualidad ", "num_periodo"),
        )
        .when(
            country_mismatch,
            build_cause(
                MANUAL, "Pais Poliza no coincide con pais de Recibo ", "idpais"
            ),
        )
        .otherwise(build_cause(MANUAL, "Pte. Revisión manual"))
    )
    return attach(
        get_unmatched_receipts(receipts), cover_summary, COVER_KEY
    ).withColumn("cause", first_cause)


def diagnose_unmatched_receipts(
    receipts: DataFrame, portfolio: DataFrame, months: Months = None
) -> DataFrame:
    """Return one row per unmatched receipt, with the reason in `motivo`. Inactive portfolio rows are also checked."""
    diagnosed = _with_unmatched_cause(
        receipts.where(in_months("fecha_datos", months)), portfolio
    )
    derived_columns = {
        "motivo": F.col("cause.motivo"),
        "modalidad": extract_modality("cod_operacion"),
        "tomador": replace_commas("nombre_empresa"),
    }
    return diagnosed.withColumns(derived_columns).select(DIAGNOSIS_COLUMNS)


def build_repair_requests(receipts: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Return one row per unmatched receipt, with its `id`, policy year, effective date and repair in `accion`."""
    return _with_unmatched_cause(receipts, portfolio).select(
        "id",
        "num_poliza",
        F.col("num_periodo").alias("num_anualidad"),
        F.col("fecha_efecto_anualidad").alias("fecha_efecto"),
        "cause.accion",
        "cause.motivo",
        "batchname",
    )


def filter_by_action(requests: DataFrame, *actions: str) -> DataFrame:
    return requests.where(F.col("accion").isin(*actions))


def build_rows_to_insert(
    requests: DataFrame, movements: DataFrame, catalog: DataFrame, run_time: datetime
) -> DataFrame:
    """Build one open-ended portfolio row per missing or misdated policy year from its latest dated credit movement."""
    dated_movements = filter_by_line(movements, codes.CREDIT_LINE).where(
        F.col("fecha_efecto").isNotNull()
    )
    candidates = semi_join(
        dated_movements,
        filter_by_action(requests, INSERT_YEAR, FIX_DATE),
        POLICY_YEAR_KEY,
    )
    order_columns = [
        "createdate",
        "fecha_efecto",
        "porc_intermediacion",
        "idmediador",
        "idsubclave",
    ]
    rows = build_portfolio_rows(
        top_row_per_group(candidates, POLICY_YEAR_KEY, order_columns),
        catalog,
        codes.CREDIT_LINE,
        run_time,
    )
    return rows.withColumn("fecha_fin", F.lit(codes.OPEN_END_DATE))


def reactivate_policy_years(
    portfolio: DataFrame, requests: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the portfolio with all rows of the requested policy years reactivated and flagged as `repaired`."""
    flagged = flag_matches(
        portfolio, filter_by_action(requests, REACTIVATE), POLICY_YEAR_KEY, "repaired"
    )
    return update_where(
        flagged,
        F.col("repaired"),
        {"activo": F.lit(1), **audit_columns(codes.MANUAL_USER, run_time)},
    )


def deactivate_superseded_rows(
    portfolio: DataFrame, corrected_rows: DataFrame, run_time: datetime
) -> DataFrame:
    """Deactivate portfolio rows whose effective date differs from that of their policy year in `corrected_rows`.

    Returns all rows, with `accion` set to DEACTIVATE on the updated ones.
    """
    corrected_dates = corrected_rows.select(
        *POLICY_YEAR_KEY, F.col("fecha_efecto").alias("right_date")
    )
    date_mismatch = F.col("fecha_efecto") != F.col("right_date")
    updates = {"activo": F.lit(0), **audit_columns(codes.MANUAL_USER, run_time)}
    updated = update_where(
        attach(portfolio, corrected_dates, POLICY_YEAR_KEY), date_mismatch, updates
    )
    return updated.withColumn("accion", F.when(date_mismatch, "DEACTIVATE")).drop(
        "right_date"
    )


def mark_unfulfilled_as_manual(requests: DataFrame, inserted: DataFrame) -> DataFrame:
    """Set the action to MANUAL for requests that need a new row but have no matching feed movement."""
    flagged = flag_matches(requests, inserted, POLICY_YEAR_KEY, "supplied")
    is_unfulfilled = F.col("accion").isin(INSERT_YEAR, FIX_DATE) & ~F.col("supplied")
    return update_where(flagged, is_unfulfilled, {"accion": F.lit(MANUAL)}).drop(
        "supplied"
    )


def build_repair_outcomes(
    requests: DataFrame, repaired_portfolio: DataFrame
) -> DataFrame:
    """Report for each receipt whether its repair resulted in an active row with the receipt's effective date."""
    flagged = flag_matches(
        requests,
        repaired_portfolio.where(F.col("activo") == 1),
        [*POLICY_YEAR_KEY, "fecha_efecto"],
        "covered",
    )
    is_resolved = F.col("covered") & (F.col("accion") != MANUAL)
    year = F.col("num_anualidad").alias("num_periodo")
    return flagged.select(
        "id", "num_poliza", year, "accion", is_resolved.alias("resolved"), "batchname"
    )


def aggregate_receipt_ids(queue: DataFrame) -> DataFrame:
    """Aggregate each policy year's queued receipt IDs into `receipt_ids`, a comma-separated list in ascending order.

    IDs are first aggregated in buckets of at most 2^16 consecutive values, which spreads the sort for a skewed policy
    year across tasks. The result is for display only; jobs read the queue table, which has one row per receipt.
    """

    def concat_sorted(sort_column: str, text: Column) -> Column:
        sorted_items = F.sort_array(
            F.collect_list(F.struct(sort_column, text.alias("text")))
        )
        return F.array_join(sorted_items["text"], ",").alias("receipt_ids")

    id_bucket = F.shiftright("id", 16).alias("run")
    ids_by_bucket = queue.groupBy(*POLICY_YEAR_KEY, id_bucket).agg(
        concat_sorted("id", F.col("id").cast("string"))
    )
    return ids_by_bucket.groupBy(*POLICY_YEAR_KEY).agg(
        concat_sorted("run", F.col("receipt_ids"))
    )
