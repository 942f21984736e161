"""Build portfolio rows from the credit and surety policy feeds."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje import codes
from corretaje.functions import ColumnOrName
from corretaje.functions.dates import timestamp_literal
from corretaje.functions.keys import agent_code, to_country_code, build_position_name
from corretaje.functions.text import after, before
from corretaje.operators.edits import except_distinct
from corretaje.operators.joins import attach, semi_join, anti_join
from corretaje.operators.ordering import top_row_per_group
from corretaje.sources.catalog import get_live_entries
from corretaje.sources.schemas import PORTFOLIO, identity_mapping

# Deduplication key for loaded rows.
IDENTIFYING_COLUMNS = """
    ramo num_poliza num_anualidad num_fianza cod_mediador cod_subclave idpais p_intermediacion
    fecha_efecto fecha_vencimiento activo modif_source
""".split()

# Columns populated from the credit feed that the back office is not expected to change.
COMPARED_COLUMNS = """
    num_poliza idmodalidad num_anualidad fecha_emision fecha_efecto fecha_vencimiento idpais
    prima_provisional_int prima_provisional_ext iddivisa_int iddivisa_ext prima_min_int prima_min_ext
    cod_mediador fecha_inicio nif_tomador activo
""".split()


def _shared_values() -> dict[str, ColumnOrName]:
    return {
        **identity_mapping(
            "ramo", "num_poliza", "idmodalidad", "fecha_efecto", "fecha_vencimiento"
        ),
        "fecha_inicio": "fecha_efecto",
        "nif_tomador": "idfiscal_tomador",
        "mediador_principal_cic": F.lit(1),
        "activo": F.lit(1),
        "modif_source": "batchname",
    }


def _credit_values() -> dict[str, ColumnOrName]:
    return {
        **_shared_values(),
        **identity_mapping(
            "num_anualidad",
            "fecha_emision",
            "prima_provisional_int",
            "prima_provisional_ext",
            "fecha_fin",
        ),
        "idpais": to_country_code("idpais"),
        "iddivisa_int": "iddivisa_mercado_int",
        "iddivisa_ext": "iddivisa_mercado_ext",
        "prima_min_int": "prima_min_mercado_int",
        "prima_min_ext": "prima_min_mercado_ext",
        "cod_mediador": agent_code("idmediador"),
        "cod_subclave": agent_code("idsubclave"),
        "p_intermediacion": F.col("porc_intermediacion") * 100,
        "nombre_tomador": F.lit(""),
    }


def _surety_values() -> dict[str, ColumnOrName]:
    return {
        **_shared_values(),
        **identity_mapping(
            "idsubmodalidad",
            "num_expediente",
            "num_aval_host",
            "idpais",
            "iddivisa_cobertura",
            "nombre_tomador",
        ),
        "num_fianza": "num_aval_fianza",
        "fecha_emision": "fecha_efecto",
        "cod_mediador": agent_code(before("idmediador", "-")),
        "cod_subclave": agent_code(after("idmediador", "-")),
        "p_intermediacion": F.lit(100),
        "fecha_fin": "fecha_vencimiento",
    }


@dataclass(frozen=True)
class _FeedConfig:
    """Feed settings specific to one line of business."""

    values: Callable[[], dict[str, ColumnOrName]]
    user: str
    # Movements that share this key are versions of the same portfolio row.
    version_key: tuple[str, ...]
    # Fixed sub-modality for the product lookup, for lines whose movements do not provide one.
    submodality: str | None = None

    def portfolio_values(self) -> dict[str, ColumnOrName]:
        """Return the column mapping. A cover is a policy year or a bond; the column the line does not use is set to 0."""
        return {"num_anualidad": F.lit(0), "num_fianza": F.lit(0), **self.values()}


_FEED_CONFIGS = {
    codes.CREDIT_LINE: _FeedConfig(
        _credit_values,
        codes.MANUAL_USER,
        ("num_poliza", "num_anualidad", "idmediador", "idsubclave"),
        submodality="0",
    ),
    codes.SURETY_LINE: _FeedConfig(
        _surety_values, "MANUAL_CIC", ("num_poliza", "num_aval_fianza", "idmediador")
    ),
}


def filter_by_line(df: DataFrame, line: str) -> DataFrame:
    return df.where(F.col("ramo") == line)


def audit_columns(user: str, run_time: datetime) -> dict[str, Column]:
    """Return the audit columns that record who modified a row and when."""
    return {"modif_user": F.lit(user), "modif_date": timestamp_literal(run_time)}


def build_portfolio_rows(
    movements: DataFrame, catalog: DataFrame, line: str, run_time: datetime
) -> DataFrame:
    """Build one active portfolio row per movement of the line. If several tariffs match, use the lowest product code."""
    config = _FEED_CONFIGS[line]
    tariff_keys = {
        "idmodalidad": "idmodalidad",
        "idsubmodalidad": (
            F.lit(config.submodality) if config.submodality else "idsubmodalidad"
        ),
        "idpais": to_country_code("idpais"),
    }
    products = (
        get_live_entries(catalog, "TARIFF")
        .groupBy(*tariff_keys)
        .agg(F.min("codigo").alias("idproduct"))
    )
    extra_columns = {
        "idproduct": "idproduct",
        "createdate": timestamp_literal(run_time),
        **audit_columns(config.user, run_time),
    }
    return PORTFOLIO.shape(
        attach(filter_by_line(movements, line), products, tariff_keys),
        {**config.portfolio_values(), **extra_columns},
    )


def extract_movement_keys(movements: DataFrame) -> DataFrame:
    """Return each movement's cover key, country and position in portfolio format, plus its raw agent and batch fields."""
    raw_columns = ["idmediador", "idsubclave", "batchname"]
    credit_rows, surety_rows = (
        PORTFOLIO.shape(
            filter_by_line(movements, line), config.portfolio_values(), keep=raw_columns
        )
        for line, config in _FEED_CONFIGS.items()
    )
    cover_key = ["ramo", "idmodalidad", "num_poliza", "num_anualidad", "num_fianza"]
    return credit_rows.union(surety_rows).select(
        *cover_key, "idpais", build_position_name().alias("positionname"), *raw_columns
    )


def find_rows_without_movement(portfolio: DataFrame, movements: DataFrame) -> DataFrame:
    """Find the distinct credit rows that no credit movement would produce, comparing on COMPARED_COLUMNS."""
    expected_rows = PORTFOLIO.shape(
        filter_by_line(movements, codes.CREDIT_LINE), _credit_values()
    )
    return except_distinct(
        filter_by_line(portfolio, codes.CREDIT_LINE), expected_rows, COMPARED_COLUMNS
    )


def find_manual_fixes(portfolio: DataFrame, line: str) -> DataFrame:
    """Return all rows of the line's policies that have at least one manually corrected or entered row."""
    line_rows = filter_by_line(portfolio, line)
    return semi_join(
        line_rows,
        line_rows.where(
            F.col("modif_user").isin(codes.MANUAL_USER, _FEED_CONFIGS[line].user)
        ),
        ["num_poliza"],
    )


def get_fixed_policies(fixes: DataFrame, line: str) -> DataFrame:
    """Return the keys (`num_poliza`, `ramo`) of the line's policies that `fixes` replaces."""
    return fixes.select("num_poliza", F.lit(line).alias("ramo"))


def replace_policies(portfolio: DataFrame, fixes: DataFrame, line: str) -> DataFrame:
    """Drop the line's portfolio rows for the policies in `fixes`, then append all rows of `fixes`."""
    policy_keys = get_fixed_policies(fixes, line)
    return anti_join(portfolio, policy_keys, policy_keys.columns).unionByName(fixes)


def build_latest_rows(
    movements: DataFrame, catalog: DataFrame, line: str, run_time: datetime
) -> DataFrame:
    """Build deduplicated portfolio rows from the line's latest movements.

    Rows are attributed to the reload user so that later reloads do not mistake them for manual fixes.
    """
    version_key = _FEED_CONFIGS[line].version_key
    line_movements = filter_by_line(movements, line)
    latest_load_times = line_movements.groupBy(*version_key).agg(
        F.max("createdate").alias("createdate")
    )
    latest_movements = attach(
        line_movements,
        latest_load_times,
        [*version_key, "createdate"],
        "left_semi",
        nulls_equal=True,
    )
    portfolio_rows = build_portfolio_rows(
        latest_movements, catalog, line, run_time
    ).withColumns(audit_columns(codes.RELOAD_USER, run_time))
    return top_row_per_group(portfolio_rows, IDENTIFYING_COLUMNS, ["fecha_fin"])


def reload_line(
    portfolio: DataFrame,
    fixes: DataFrame,
    movements: DataFrame,
    catalog: DataFrame,
    line: str,
    run_time: datetime,
) -> DataFrame:
    """Rebuild one line of the portfolio from the latest movements in its feed, then reapply `fixes`.

    `origen` records each row's source: KEPT (other lines), LOADED or FIX.
    """
    loaded_rows = build_latest_rows(movements, catalog, line, run_time)

    def with_origin(df: DataFrame, origin: str) -> DataFrame:
        return df.withColumn("origen", F.lit(origin))

    rebuilt_rows = replace_policies(
        with_origin(loaded_rows, "LOADED"), with_origin(fixes, "FIX"), line
    )
    return with_origin(portfolio.where(F.col("ramo") != line), "KEPT").unionByName(
        rebuilt_rows
    )
