"""Generate fuzzed copies of the tables for tests. All values are synthetic.

Fuzzing preserves the table constraints (required columns, unique ids, no duplicate versions) while injecting nulls,
duplicate rows, values copied from other rows, edge-case strings, half-cent amounts, and skewed keys that cover a third
of their table.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from corretaje.sources.schemas import TABLES, Table

UNIQUE_ID_COLUMNS = {
    "cs_credit": "creditseq",
    "cs_salestransaction": "salestransactionseq",
    "movimiento_recibos": "id",
    "lineas_fichero": "id",
    "registro_procesos": "id",
}
DUPLICATE_FREE_TABLES = ("cs_position", "catalogo")

# Columns set to the same hot key in about a third of the rows of each record type.
SKEWED_COLUMNS = {
    "cs_credit": ["positionseq"],
    "cs_salestransaction": ["orderid", "linenumber", "sublinenumber"],
    "movimiento_recibos": ["cod_operacion", "cod_aval", "num_recibo", "num_periodo"],
    "movimiento_polizas": ["num_poliza"],
    "cartera": ["num_poliza"],
    "registro_procesos": ["id_proceso", "cadena", "periodseq"],
}
SKEWED_FIELD_COUNT = 3

TEXT_SUFFIXES = [
    " ",
    "\n",
    "\r\n",
    "\t",
    "\\",
    '"',
    ";",
    ",",
    "-",
    "_",
    "%",
    "\u00a0",
    "ñ",
    "😀",
    "x" * 300,
]
EDGE_CASE_NUMBERS = ["-1", "+1", "1,5", "1.", "1.234", "0" * 19, "007", "٣"]
EDGE_CASE_FIELDS = [
    "",
    "NULL",
    *EDGE_CASE_NUMBERS,
    "20230230",
    "18991231",
    "99991231",
    " 1",
]


class TableFuzzer:
    def __init__(self, seed: int, rate: float):
        self.random = random.Random(seed)
        self.rate = rate

    def _sometimes(self, factor: float = 1) -> bool:
        return self.random.random() < self.rate * factor

    def _nudge(self, value):
        choice = self.random.choice
        if isinstance(value, str):
            return choice(
                [
                    value + choice(TEXT_SUFFIXES),
                    choice(TEXT_SUFFIXES) + value,
                    value.swapcase(),
                    value[:3],
                    "",
                ]
            )
        if isinstance(value, Decimal):
            edge_value = Decimal(
                choice(
                    [
                        "0",
                        "0.005",
                        "-0.005",
                        "-0.004",
                        "0.00005",
                        "-0.00004",
                        "1.5",
                        "-2.675",
                    ]
                )
            )
            return edge_value.quantize(value)
        if isinstance(value, datetime):
            return choice(
                [
                    value.replace(day=1, hour=0, minute=0, second=0),
                    value + timedelta(microseconds=1),
                ]
            )
        if isinstance(value, date):
            return value + timedelta(days=choice([-400, -31, -1, 1, 14, 30]))
        if isinstance(value, list):
            items = [
                {
                    name: None if self._sometimes(5) else field_value
                    for name, field_value in item.items()
                }
                for item in value
            ]
            return choice([[], items, items + value, [*value, None]])
        return value if value is None else choice([value + 1, 0, -value])

    def _row(
        self,
        row: dict,
        group_rows: list[dict],
        preserved_columns: set[str],
        required_columns: tuple[str, ...],
    ) -> dict:
        fuzzed_row = dict(row)
        for name in row:
            if name in preserved_columns:
                continue
            if self._sometimes(2):
                fuzzed_row[name] = self.random.choice(group_rows)[name]
            elif self._sometimes():
                fuzzed_row[name] = self._nudge(row[name])
            elif self._sometimes() and name not in required_columns:
                fuzzed_row[name] = None
        return fuzzed_row

    def _line(self, row: dict, group_rows: list[dict], hot_key_row: dict) -> str | None:
        if row["linea"] is None:
            return None
        fields = row["linea"].split(";")
        if self.random.random() < 1 / 3:
            fields[:SKEWED_FIELD_COUNT] = (hot_key_row["linea"] or "").split(";")[
                :SKEWED_FIELD_COUNT
            ]
        for i, field in enumerate(fields):
            other_fields = (self.random.choice(group_rows)["linea"] or "").split(";")
            if self._sometimes() and i < len(other_fields):
                fields[i] = other_fields[i]
            elif self._sometimes():
                fields[i] = self.random.choice(
                    [self._nudge(field), self.random.choice(EDGE_CASE_FIELDS)]
                )
        return ";".join(fields[:-1] if self._sometimes() else fields)

    def table(self, table: Table, source_data: pa.Table) -> pa.Table:
        rows = source_data.to_pylist()
        id_column = UNIQUE_ID_COLUMNS.get(table.name)
        rows_by_type: dict[str | None, list[dict]] = {}
        for row in rows:
            rows_by_type.setdefault(row.get("tipo", row.get("ramo")), []).append(row)

        result = []
        for group_rows in rows_by_type.values():
            hot_key_row = self.random.choice(group_rows)
            for row in group_rows:
                for _ in range(2 if self._sometimes(4) else 1):
                    fuzzed_row = self._row(row, group_rows, {id_column}, table.required)
                    if self.random.random() < 1 / 3:
                        fuzzed_row |= {
                            name: hot_key_row[name]
                            for name in SKEWED_COLUMNS.get(table.name, [])
                        }
                    if "linea" in row:
                        fuzzed_row["linea"] = self._line(
                            fuzzed_row, group_rows, hot_key_row
                        )
                    result += [fuzzed_row] * (2 if self._sometimes(2) else 1)

        if table.name in DUPLICATE_FREE_TABLES:
            result = list({repr(row): row for row in result}.values())
        if id_column:
            result = _with_unique_ids(result, id_column)
        self.random.shuffle(result)
        return pa.Table.from_pylist(result, source_data.schema)


def _with_unique_ids(rows: list[dict], id_column: str) -> list[dict]:
    seen_ids = set()
    max_id = max(row[id_column] for row in rows)
    unique_rows = []
    for row in rows:
        if row[id_column] in seen_ids:
            max_id += 1
            row = {**row, id_column: max_id}
        seen_ids.add(row[id_column])
        unique_rows.append(row)
    return unique_rows


def write_fuzzed_tables(
    source_dir: str, target_dir: Path, seed: int = 1, rate: float = 0.02
) -> None:
    fuzzer = TableFuzzer(seed, rate)
    for name, table in TABLES.items():
        source_data = pq.read_table(Path(source_dir, f"{name}.parquet"))
        pq.write_table(fuzzer.table(table, source_data), target_dir / f"{name}.parquet")
