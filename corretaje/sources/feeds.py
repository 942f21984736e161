"""Record layouts of the inbound files, and the reader that parses their raw lines into typed columns."""

import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje.functions.fields import read_date, read_integer, read_money, read_rate
from corretaje.sources.back_office import filter_by_kind

# Maps field names, in line order, to their parsers; None leaves the field as a string.
Layout = Mapping[str, Callable[[Column], Column] | None]

SEPARATOR = ";"
FIELDS_COLUMN = "fields"

_TRANSACTION_KEY = {
    "orderid": None,
    "linenumber": read_integer,
    "sublinenumber": read_integer,
    "eventtypeid": None,
}

LAYOUTS: Mapping[str, Layout] = {
    "TXN": {
        **_TRANSACTION_KEY,
        "fecha": read_date,
        "fecha_jerarquia": read_date,
        "importe": read_money,
        **dict.fromkeys(
            ["moneda", "ramo", "confon", "conplan", "cosubp", "nif", "codigo"]
        ),
        **dict.fromkeys(["cod_sociedad", "cod_agencia", "unidad", "comentario"]),
    },
    "ASIG": {**_TRANSACTION_KEY, "positionname": None, "cuota": read_rate},
    "COMESP": {
        "modalidad": read_integer,
        "num_poliza": read_integer,
        "cod_mediador": None,
        "cod_subclave": None,
        "p_emision": read_rate,
        "p_renovacion": read_rate,
        "fec_ini": read_date,
        "fec_fin": read_date,
    },
    "PUNTOS": {
        **dict.fromkeys(["positionname", "producto", "num_poliza", "concepto"]),
        "puntos": read_money,
        "fecha_compensacion": read_date,
    },
    "POLIZAS": {
        "cod_ramo": None,
        "num_poliza": None,
        "fec_inic_movim": read_date,
        "fec_prev_prox_anul": read_date,
        "fec_prev_prox_red": read_date,
    },
    "RECIBOS": {
        "id_poliza": None,
        "id_recibo": None,
        "vers_recibo": read_integer,
        "estado": None,
        "importe": read_money,
    },
    "CUOTAS": {
        "id_cuota": read_integer,
        "positionname": None,
        "importe": read_money,
        "estado": None,
        "fecha_pago": read_date,
        "fecha_pago_real": read_date,
    },
    "CLASIF": {"modalidad": None, "poliza": None},
}

# Record types whose last field may be omitted.
KINDS_WITH_OPTIONAL_LAST_FIELD = ("COMESP",)


def split_fields(lines: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Add a `fields` array by splitting `linea` on every separator, with no quote handling or trimming."""
    fields = F.split("linea", re.escape(separator), -1)
    # Exploding a one-element array keeps Spark from inlining the split into every filter on a field.
    return lines.withColumn(FIELDS_COLUMN, F.explode(F.array(fields)))


def raw_field(layout: Layout, name: str) -> Column:
    """Return the unparsed value of a field in a split line, or null if the line has too few fields."""
    return F.get(FIELDS_COLUMN, list(layout).index(name))


def split_records(
    lines: DataFrame, layout: Layout, separator: str = SEPARATOR
) -> DataFrame:
    """Add `fields` and one column per field of the layout. Extra fields are ignored."""
    raw_fields = {name: raw_field(layout, name) for name in layout}
    parsed_fields = {
        name: parser(raw_fields[name]) if parser else raw_fields[name]
        for name, parser in layout.items()
    }
    return split_fields(lines, separator).withColumns(parsed_fields)


def read_feed(lines: DataFrame, kind: str) -> DataFrame:
    """Parse the lines of one record type into typed columns, keeping the raw columns."""
    return split_records(filter_by_kind(lines, kind), LAYOUTS[kind])
