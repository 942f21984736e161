"""Special rates: overrides agreed for one agent on one policy, received as COMESP lines."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje.functions import any_of, is_true
from corretaje.operators.edits import update_where
from corretaje.operators.joins import attach, anti_join
from corretaje.plans.portfolio.loading import audit_columns
from corretaje.sources.feeds import LAYOUTS, raw_field, read_feed

# Audit user recorded on rows updated with a special rate.
SPECIAL_RATE_USER = "OP_ESP"

SPECIAL_RATE_KEY = ["idmodalidad", "num_poliza", "cod_mediador", "cod_subclave"]
INSTRUCTION_COLUMNS = ["p_emision", "p_renovacion", "keeps_end", "fec_fin"]

_PREVIEW_COLUMNS = """
    line_id idmodalidad num_poliza num_anualidad num_fianza cod_mediador cod_subclave
    fecha_vencimiento fecha_inicio fecha_fin fec_ini new_fin
    p_especial_emision p_especial_renovacion p_emision p_renovacion modif_source
""".split()


def parse_rate_lines(lines: DataFrame) -> DataFrame:
    """Parse COMESP lines into typed columns.

    An end date field that is present but empty sets `keeps_end`, which preserves the agent's current end date.
    """
    keeps_end = is_true(raw_field(LAYOUTS["COMESP"], "fec_fin") == "")
    parsed = read_feed(lines, "COMESP").withColumnsRenamed(
        {"id": "line_id", "modalidad": "idmodalidad"}
    )
    return parsed.withColumn("keeps_end", keeps_end)


def _new_end_date() -> Column:
    return F.when(F.col("keeps_end"), F.col("fecha_fin")).otherwise(F.col("fec_fin"))


def build_rate_instructions(rate_lines: DataFrame) -> DataFrame:
    """Return one row per complete key whose lines all agree on the rates and end date."""
    instruction = F.struct(*INSTRUCTION_COLUMNS)
    bounds = (
        rate_lines.dropna(subset=SPECIAL_RATE_KEY)
        .groupBy(*SPECIAL_RATE_KEY)
        .agg(F.min(instruction).alias("least"), F.max(instruction).alias("most"))
    )
    return bounds.where(F.col("least") == F.col("most")).select(
        *SPECIAL_RATE_KEY, "most.*"
    )


def get_rejected_rate_lines(
    rate_lines: DataFrame, instructions: DataFrame
) -> DataFrame:
    """Return the lines that produced no instruction, with the rejection reason."""
    reason = F.when(
        any_of(F.col(name).isNull() for name in SPECIAL_RATE_KEY), "INCOMPLETE_KEY"
    ).otherwise("CONFLICTING_LINES")
    return anti_join(rate_lines, instructions, SPECIAL_RATE_KEY).select(
        "line_id", "batchname", "linea", reason.alias("reason")
    )


def with_special_rates(
    portfolio: DataFrame, instructions: DataFrame, run_time: datetime
) -> DataFrame:
    """Apply each instruction to every policy year and bond with its key, flagging those rows as `updated`."""
    updates = {
        "p_especial_emision": F.col("p_emision"),
        "p_especial_renovacion": F.col("p_renovacion"),
        "fecha_fin": _new_end_date(),
        **audit_columns(SPECIAL_RATE_USER, run_time),
    }
    rows = update_where(
        attach(portfolio, instructions, SPECIAL_RATE_KEY),
        F.col("keeps_end").isNotNull(),
        updates,
        flag="updated",
    )
    return rows.select(*portfolio.columns, "updated")


def side_by_side(portfolio: DataFrame, rate_lines: DataFrame) -> DataFrame:
    """Join each rate line to its matching portfolio rows, including conflicting lines."""
    return (
        attach(portfolio, rate_lines, SPECIAL_RATE_KEY, "inner")
        .withColumn("new_fin", _new_end_date())
        .select(_PREVIEW_COLUMNS)
    )
