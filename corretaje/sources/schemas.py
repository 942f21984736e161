"""Table schemas (column types, required columns and maximum string lengths) and the checks that enforce them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje.functions import ColumnOrName, as_column
from corretaje.functions.amounts import MONEY_TYPE, RATE_TYPE, WIDE_DECIMAL_TYPE

TEXT = "string"
DATE = "date"
TIMESTAMP = "timestamp_ntz"
FLAG = "smallint"
INT = "int"
LONG = "bigint"

# Column comment that marks a stored column as non-nullable. Spark preserves it across Parquet files, DDL and renames.
NOT_NULL = "NOT NULL"


class SchemaError(ValueError):
    """Raised when a DataFrame's columns do not match the table's schema."""


def columns_of_type(data_type: str | int, names: str) -> dict:
    """Map each of the whitespace-separated column names to `data_type`."""
    return dict.fromkeys(names.split(), data_type)


def assert_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Fail the job that evaluates `df` if any of `columns` contains a null. The check needs no extra pass."""
    return df.withColumns(
        {
            name: F.coalesce(name, F.raise_error(f"{name} must not be null"))
            for name in columns
        }
    )


def with_not_null_constraints(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Apply `assert_not_null` and record the constraint in the column metadata, so it is stored with the table."""
    for name in columns:
        df = assert_not_null(df, [name]).withMetadata(name, {"comment": NOT_NULL})
    return df


def inherit_constraints(df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Apply the NOT NULL constraints of `stored_df` to the new rows in `df`."""
    return with_not_null_constraints(
        df,
        [
            column.name
            for column in stored_df.schema
            if column.metadata.get("comment") == NOT_NULL
        ],
    )


@dataclass(frozen=True)
class Table:
    name: str
    types: Mapping[str, str]
    required: tuple[str, ...] = ()
    lengths: Mapping[str, int] = field(default_factory=dict)
    # An optional table may be missing from the data directory, in which case it is read as empty.
    optional: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    def check(self, df: DataFrame) -> None:
        """Raise SchemaError if a declared column is missing or has the wrong type."""
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{name} is {actual_types.get(name, 'missing')}, expected {data_type}"
            for name, data_type in self.types.items()
            if actual_types.get(name) != data_type
        ]
        if mismatches:
            raise SchemaError(f"{self.name}: {'; '.join(mismatches)}")

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate external data and return it in this table's column order. Missing or extra columns are rejected."""
        self.check(df)
        return assert_not_null(
            self.shape(df, identity_mapping(*df.columns)), self.required
        )

    def shape(
        self,
        df: DataFrame,
        column_mapping: Mapping[str, ColumnOrName],
        keep: Iterable[str] = (),
    ) -> DataFrame:
        """Project `df` onto this table's column order and types, followed by the `keep` columns.

        Columns missing from `column_mapping` are set to null.
        """
        if unknown_columns := sorted(set(column_mapping) - set(self.types)):
            raise SchemaError(f"{self.name} has no columns {unknown_columns}")

        def build_column(name: str, data_type: str) -> Column:
            if name in column_mapping:
                return as_column(column_mapping[name]).cast(data_type).alias(name)
            return F.expr(f"CAST(NULL AS {data_type}) AS {name}")

        return df.select(
            *(build_column(name, data_type) for name, data_type in self.types.items()),
            *keep,
        )


def identity_mapping(*names: str) -> dict[str, str]:
    """Return a column mapping for `Table.shape` that maps each column to the source column of the same name."""
    return {name: name for name in names}


_VERSIONING_FIELDS = columns_of_type(
    DATE, "effectivestartdate effectiveenddate removedate"
)

CREDITS = Table(
    "cs_credit",
    {
        **columns_of_type(LONG, "creditseq periodseq positionseq salestransactionseq"),
        "name": TEXT,
        "value": WIDE_DECIMAL_TYPE,
        "unittypeforvalue": LONG,
        **columns_of_type(
            TEXT, "genericattribute3 genericattribute5 genericattribute9"
        ),
        **columns_of_type(WIDE_DECIMAL_TYPE, "genericnumber1 genericnumber3"),
        "genericboolean1": FLAG,
    },
    required=("creditseq", "periodseq", "positionseq"),
)

TRANSACTIONS = Table(
    "cs_salestransaction",
    {
        "salestransactionseq": LONG,
        "orderid": TEXT,
        **columns_of_type(LONG, "linenumber sublinenumber"),
        **columns_of_type(TEXT, "eventtypeid productid"),
        "value": WIDE_DECIMAL_TYPE,
        "compensationdate": TIMESTAMP,
        **{
            f"genericattribute{slot}": TEXT
            for slot in (1, 2, 3, 5, 9, 10, 11, 12, 15, 16, 18, 20, 21)
        },
        "genericnumber3": WIDE_DECIMAL_TYPE,
        **{f"genericdate{slot}": TIMESTAMP for slot in (1, 2, 5, 6)},
        **columns_of_type(TEXT, "estado batchname"),
        "assignments": (
            "array<struct<setnumber:int,positionname:string,"
            f"genericattribute2:string,genericattribute3:string,genericnumber1:{WIDE_DECIMAL_TYPE}>>"
        ),
    },
    required=("salestransactionseq",),
)

RECEIPTS = Table(
    "movimiento_recibos",
    {
        "id": LONG,
        "cod_operacion": TEXT,
        "cod_aval": LONG,
        **columns_of_type(INT, "num_recibo num_mvto"),
        **columns_of_type(TEXT, "cod_gravamen cod_riesgo tipo_mvto desc_mvto"),
        "num_periodo": INT,
        "idcompania": TEXT,
        "idpais": INT,
        **columns_of_type(TEXT, "iddivisa nombre_empresa"),
        **columns_of_type(
            DATE, "fecha_datos fecha_efecto_anualidad fecha_emision fecha_cobro"
        ),
        **columns_of_type(TEXT, "desc_tipo_recibo situacion_recibo"),
        **columns_of_type(MONEY_TYPE, "importe_total_recibo importe_mvto_riesgo"),
        **columns_of_type(TEXT, "estadoreg batchname"),
        "createdate": TIMESTAMP,
    },
    required=("id", "batchname", "createdate"),
)

PORTFOLIO = Table(
    "cartera",
    {
        **columns_of_type(TEXT, "ramo idproduct"),
        "num_poliza": LONG,
        "idmodalidad": INT,
        "idsubmodalidad": TEXT,
        "num_fianza": LONG,
        **columns_of_type(TEXT, "num_expediente num_aval_host"),
        "num_anualidad": INT,
        **columns_of_type(DATE, "fecha_emision fecha_efecto fecha_vencimiento"),
        "idpais": INT,
        **columns_of_type(MONEY_TYPE, "prima_provisional_int prima_provisional_ext"),
        **columns_of_type(TEXT, "iddivisa_int iddivisa_ext iddivisa_cobertura"),
        **columns_of_type(MONEY_TYPE, "prima_min_int prima_min_ext"),
        **columns_of_type(TEXT, "cod_mediador cod_subclave"),
        "p_intermediacion": RATE_TYPE,
        **columns_of_type(DATE, "fecha_inicio fecha_fin"),
        **columns_of_type(RATE_TYPE, "p_especial_emision p_especial_renovacion"),
        **columns_of_type(TEXT, "nif_tomador nombre_tomador"),
        "fecha_efecto_traspaso": DATE,
        **columns_of_type(FLAG, "mediador_principal_cic activo"),
        **columns_of_type(TIMESTAMP, "createdate modif_date"),
        **columns_of_type(TEXT, "modif_user modif_source"),
    },
    required=("ramo",),
)

MOVEMENTS = Table(
    "movimiento_polizas",
    {
        "num_poliza": LONG,
        "ramo": TEXT,
        **columns_of_type(INT, "idmodalidad idpais idtipo_mov"),
        **columns_of_type(DATE, "fecha_datos fecha_efecto fecha_vencimiento"),
        **columns_of_type(TEXT, "idmediador idfiscal_tomador batchname"),
        "createdate": TIMESTAMP,
        "estadoreg": TEXT,
        "num_anualidad": INT,
        **columns_of_type(TEXT, "id_sit_anualidad desc_sit_anualidad"),
        **columns_of_type(DATE, "fecha_emision fecha_fin"),
        "idsubclave": TEXT,
        "porc_intermediacion": "decimal(7,4)",
        **columns_of_type(
            MONEY_TYPE,
            "prima_provisional_int prima_provisional_ext prima_min_mercado_int prima_min_mercado_ext",
        ),
        **columns_of_type(TEXT, "iddivisa_mercado_int iddivisa_mercado_ext"),
        "num_pol_o": LONG,
        **columns_of_type(TEXT, "fecha_traspaso_pol_o desc_sit_pol_o"),
        "num_aval_fianza": LONG,
        **columns_of_type(
            TEXT,
            "idsubmodalidad num_expediente num_aval_host iddivisa_cobertura nombre_tomador",
        ),
    },
    required=("ramo", "batchname", "createdate"),
)

AGENTS = Table(
    "modificar_mediador",
    {
        "positionseq": LONG,
        **columns_of_type(
            TEXT,
            "positionname payeeid cod_mediador subclave nom_subclave tipo_mediador",
        ),
        **columns_of_type(TEXT, "nombre apellido_razon_social businessunit"),
        "cod_pais": INT,
        "forma_pago": TEXT,
        "fact_propia": FLAG,
        **columns_of_type(TEXT, "num_identificacion tipo_id_fiscal iban"),
    },
    required=("positionseq",),
)

RATE_PLANS = Table(
    "plan_comisionamiento",
    {
        **columns_of_type(TEXT, "positionname idproduct productname"),
        **columns_of_type(DATE, "effectivestartdate effectiveenddate"),
        **columns_of_type(RATE_TYPE, "p_emision p_renovacion"),
        **columns_of_type(TIMESTAMP, "createdate modif_date"),
        **columns_of_type(TEXT, "modif_user modif_source ramo"),
    },
)

POSITIONS = Table(
    "cs_position",
    {
        "positionseq": LONG,
        **columns_of_type(TEXT, "name titlename"),
        **columns_of_type(LONG, "managerseq businessunitmap"),
        "genericattribute1": TEXT,
        **columns_of_type(DATE, "genericdate5 genericdate6"),
        "payeeseq": LONG,
        **columns_of_type(
            TEXT, "payeeid nif userid participantemail firstname lastname"
        ),
        "islast": FLAG,
        "relations": (
            "array<struct<relationtype:string,childpositionname:string,"
            "effectivestartdate:date,effectiveenddate:date,removedate:date>>"
        ),
        **_VERSIONING_FIELDS,
    },
    required=("positionseq", "name", *_VERSIONING_FIELDS),
)

DOCUMENTS = Table(
    "liquidaciones",
    {
        "iddoc": LONG,
        "tipo": TEXT,
        "periodseq": LONG,
        **columns_of_type(TEXT, "positionname concepto"),
        "importe": MONEY_TYPE,
        "createdate": TIMESTAMP,
        **columns_of_type(
            TEXT,
            "moneda estado nombre_mediador num_identificacion businessunitname sociedad",
        ),
        "idlinea": INT,
        "cod_operacion": TEXT,
        "cod_aval": LONG,
        "num_recibo": INT,
        "linenumber": LONG,
        **columns_of_type(TEXT, "productid eventtypeid"),
        **columns_of_type(LONG, "positionseq unittypeforvalue"),
        "genericattribute1": TEXT,
    },
    required=("iddoc", "tipo"),
)

LINES = Table(
    "lineas_fichero",
    {
        "id": LONG,
        "tipo": TEXT,
        "batchname": TEXT,
        "createdate": TIMESTAMP,
        "linea": TEXT,
    },
    required=("id", "tipo", "batchname", "createdate"),
)

RECORDS = Table(
    "registro_procesos",
    {
        "id": LONG,
        "tipo": TEXT,
        "fecha_hora": TIMESTAMP,
        "id_proceso": LONG,
        **columns_of_type(TEXT, "proceso nivel texto userid eventtype"),
        **columns_of_type(LONG, "periodseq calendarseq processingunitseq"),
        **columns_of_type(TEXT, "command status runparameters cadena raiz"),
        "estado": INT,
    },
    required=("id", "tipo", "fecha_hora"),
)

CATALOG = Table(
    "catalogo",
    {
        "seq": LONG,
        **columns_of_type(TEXT, "tipo name codigo"),
        "calendarseq": LONG,
        **columns_of_type(DATE, "startdate fec_pre_cie fec_real_cie"),
        "mask": LONG,
        **columns_of_type(INT, "idpais idmodalidad"),
        "idsubmodalidad": TEXT,
        **columns_of_type(RATE_TYPE, "p_emision p_renovacion"),
        **columns_of_type(
            TEXT, "genericattribute1 genericattribute2 genericattribute3"
        ),
        "genericboolean1": FLAG,
        **_VERSIONING_FIELDS,
    },
    required=("seq", "tipo", "name", *_VERSIONING_FIELDS),
)

ACCOUNTS = Table(
    "cuentas_contables",
    {
        "accountseq": LONG,
        **columns_of_type(TEXT, "sociedad concepto uso cuenta"),
        "removedate": DATE,
    },
    required=("accountseq", "removedate"),
)

INVOICE_REGISTER = Table(
    "registro_facturas",
    {**columns_of_type(LONG, "iddoc periodseq"), "positionname": TEXT},
    required=("periodseq",),
    optional=True,
)

TABLES = {
    table.name: table
    for table in (
        CREDITS,
        TRANSACTIONS,
        RECEIPTS,
        PORTFOLIO,
        MOVEMENTS,
        AGENTS,
        RATE_PLANS,
        POSITIONS,
        DOCUMENTS,
        LINES,
        RECORDS,
        CATALOG,
        ACCOUNTS,
        INVOICE_REGISTER,
    )
}
