"""Helpers for building and inspecting small test tables. All names, codes and amounts are synthetic."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corretaje.codes import OPEN_END_DATE
from corretaje.functions.dates import Month
from corretaje.sources.feeds import LAYOUTS
from corretaje.sources.schemas import TABLES

_VALIDITY_DEFAULTS = {
    "effectivestartdate": date(2000, 1, 1),
    "effectiveenddate": OPEN_END_DATE,
    "removedate": OPEN_END_DATE,
}
_LOAD_DEFAULTS = {"batchname": "file", "createdate": datetime(2024, 1, 1)}
_TABLE_DEFAULTS = {
    "cs_credit": {"periodseq": 1, "positionseq": 1, "name": "CD_SP_Comision_Emision"},
    "movimiento_recibos": _LOAD_DEFAULTS,
    "cartera": {"ramo": "CREDITO"},
    "movimiento_polizas": {"ramo": "CREDITO", **_LOAD_DEFAULTS},
    "plan_comisionamiento": _VALIDITY_DEFAULTS,
    "cs_position": _VALIDITY_DEFAULTS,
    "lineas_fichero": _LOAD_DEFAULTS,
    "registro_procesos": {"fecha_hora": datetime(2024, 1, 1)},
    "catalogo": {"name": "entry", **_VALIDITY_DEFAULTS},
}
_AUTO_INCREMENT_COLUMNS = {
    "id",
    "seq",
    "creditseq",
    "salestransactionseq",
    "positionseq",
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from partial rows.

    Omitted columns are null, except required ones, which get defaults. A leading key column auto-increments from 1.
    """
    table = TABLES[name]
    key = table.columns[0]
    filled_rows = [
        {
            key: n if key in _AUTO_INCREMENT_COLUMNS else None,
            **_TABLE_DEFAULTS.get(name, {}),
            **row,
        }
        for n, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        filled_rows, to_arrow_schema(StructType.fromDDL(table.ddl))
    )


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, rows.pop(name, [])), data_dir / f"{name}.parquet"
        )
    assert not rows, "unknown tables"
    return str(data_dir)


def make_feed_line(kind: str, **fields) -> dict:
    """Build a raw feed line, leaving omitted fields empty."""
    return {
        "tipo": kind,
        "linea": ";".join(str(fields.get(name, "")) for name in LAYOUTS[kind]),
    }


def make_transaction_key(order: str) -> dict:
    return {
        "orderid": order,
        "linenumber": 1,
        "sublinenumber": 1,
        "eventtypeid": "COBRO",
    }


def sale(order: str, **fields) -> dict:
    """Build a complete transaction feed line."""
    defaults = {"fecha": 20240101, "importe": 5, "ramo": 11, "codigo": "C1"}
    return make_feed_line(
        "TXN", **{**make_transaction_key(order), **defaults, **fields}
    )


def stored(order: str, *setnumbers: int) -> dict:
    """Build an existing transaction row with one assignment per set number."""
    return {
        **make_transaction_key(order),
        "assignments": [{"setnumber": n, "positionname": "old"} for n in setnumbers],
    }


def receipt(number: int, **more) -> dict:
    """Build a receipt row for a payment collection, with all key columns populated."""
    key = {
        "cod_operacion": "21500000001",
        "cod_aval": 0,
        "num_mvto": 1,
        "cod_gravamen": "G0",
        "cod_riesgo": "RI",
    }
    defaults = {"fecha_datos": date(2024, 1, 1), "importe_mvto_riesgo": Decimal(10)}
    return {**key, "num_recibo": number, "tipo_mvto": "13", **defaults, **more}


def make_period(seq: int, month: Month, **overrides) -> dict:
    return {
        "seq": seq,
        "tipo": "PERIOD",
        "name": month.period_name,
        "startdate": month.first_day,
        **overrides,
    }


def values(rows: DataFrame, *columns: str) -> list:
    """Collect sorted values, nulls first: scalars if exactly one column is given, otherwise tuples."""
    collected = [tuple(row) for row in rows.select(*columns or rows.columns).collect()]
    collected.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in collected] if len(columns) == 1 else collected


def to_multiset(rows: DataFrame) -> Counter:
    """Count the occurrences of each row, for order-independent table comparison."""
    return Counter(repr(row) for row in rows.toArrow().to_pylist())


def count_rows_written(out_dir: str, *tables: str) -> int:
    """Count all rows ever written to the given tables in an output directory, including superseded rows."""
    return sum(
        pq.read_metadata(file).num_rows
        for table in tables
        for file in Path(out_dir, table).rglob("*.parquet")
    )


def max_values_per_task(out_dir: str, table: str) -> int:
    """Return the most values (rows times columns) any task wrote to a table. Tasks are identified by file name."""
    values_per_task = Counter()
    for file in Path(out_dir, table).rglob("*.parquet"):
        write_dir = file.parents[1]
        task_id = file.name.split("-")[1]
        values_per_task[write_dir, task_id] += pq.read_metadata(file).num_rows * len(
            pq.read_schema(file)
        )
    return max(values_per_task.values())
