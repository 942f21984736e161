"""Schemas of the two staging tables that the commission system imports, and the mappings from feed lines to them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje.codes import TRANSACTION_KEY
from corretaje.functions import ColumnOrName, as_column
from corretaje.functions.amounts import WIDE_DECIMAL_TYPE
from corretaje.functions.text import is_blank
from corretaje.operators.joins import attach
from corretaje.operators.ordering import add_group_row_number
from corretaje.sources.schemas import (
    FLAG,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    Table,
    identity_mapping,
    columns_of_type,
)

# Pre-staging and staging status codes of a feed line.
PRESTAGE_ERROR = 3
STAGE_WAITING = 0
STAGE_ERROR = 1
STAGE_OK = 3
STAGE_DUPLICATE = 4

STAGE_KEY = "stagesalestransactionseq"

# In the layouts below, an integer denotes a string column with that maximum length.
_Layout = dict[str, str | int]

_HEADER_FIELDS: _Layout = {
    **columns_of_type(90, "file_name_out file_name_in"),
    "tenantid": 4,
    STAGE_KEY: LONG,
    "batchname": 90,
    "orderid": 40,
    **columns_of_type(LONG, "linenumber sublinenumber"),
    "eventtypeid": 40,
    "salestransactionseq": LONG,
}

_ADDRESS_FIELDS: _Layout = {
    "custid": 50,
    "contact": 127,
    "company": 90,
    "areacode": 5,
    **columns_of_type(35, "phone fax"),
    **columns_of_type(255, "address1 address2 address3"),
    **columns_of_type(90, "city state country"),
    "postalcode": 40,
    **columns_of_type(100, "industry geography"),
}


def _build_generic_fields(n_attributes: int) -> _Layout:
    fields: _Layout = {f"genericattribute{i}": 255 for i in range(1, n_attributes + 1)}
    for i in range(1, 7):
        fields |= {
            f"genericnumber{i}": WIDE_DECIMAL_TYPE,
            f"unittypeforgenericnumber{i}": 40,
        }
    for prefix, data_type in [("genericdate", TIMESTAMP), ("genericboolean", FLAG)]:
        fields |= {f"{prefix}{i}": data_type for i in range(1, 7)}
    return fields


def _define_staging_table(
    name: str, layout: _Layout, required: tuple[str, ...]
) -> Table:
    """Define a table with the import layout's columns followed by `line_id`, the ID of the source feed line."""
    max_lengths = {
        column: size for column, size in layout.items() if isinstance(size, int)
    }
    return Table(
        name,
        {**layout, **dict.fromkeys(max_lengths, TEXT), "line_id": LONG},
        required,
        max_lengths,
    )


STAGED_TRANSACTIONS = _define_staging_table(
    "staged_transactions",
    {
        **_HEADER_FIELDS,
        "salesorderseq": LONG,
        "accountingdate": TIMESTAMP,
        **columns_of_type(127, "productid productname productdescription"),
        "value": WIDE_DECIMAL_TYPE,
        "unittypeforvalue": 255,
        **columns_of_type(WIDE_DECIMAL_TYPE, "numberofunits unitvalue"),
        "unittypeforunitvalue": 40,
        "compensationdate": TIMESTAMP,
        "paymentterms": 10,
        "ponumber": 30,
        "channel": 20,
        "alternateordernumber": 40,
        "datasource": 20,
        "nativecurrency": 40,
        **columns_of_type(WIDE_DECIMAL_TYPE, "nativecurrencyamount discountpercent"),
        "discounttype": 20,
        **{
            party + name: size
            for party in ("billto", "shipto", "otherto")
            for name, size in _ADDRESS_FIELDS.items()
        },
        "reasonid": 40,
        "comments": 255,
        "stageprocessdate": TIMESTAMP,
        "stageprocessflag": FLAG,
        "businessunitname": 255,
        "businessunitmap": LONG,
        **_build_generic_fields(32),
        "stageerrorcode": LONG,
        "compensationdate_old": TIMESTAMP,
        "puseq_old": LONG,
    },
    required=(*TRANSACTION_KEY, "compensationdate", "value"),
)

STAGED_ASSIGNMENTS = _define_staging_table(
    "staged_assignments",
    {
        **_HEADER_FIELDS,
        # No length limit here, so an assignment is not rejected for a long file name.
        **columns_of_type(TEXT, "file_name_out file_name_in batchname"),
        "setnumber": INT,
        **columns_of_type(40, "payeeid payeetype"),
        **columns_of_type(127, "positionname titlename"),
        **_build_generic_fields(16),
    },
    required=(*TRANSACTION_KEY, "positionname"),
)

# Mappings from staging column to source feed field.
_COMMON_LINE_MAPPING = {
    **identity_mapping(*TRANSACTION_KEY),
    **dict.fromkeys(["file_name_out", "file_name_in", "batchname"], "batchname"),
    "line_id": "id",
}
TRANSACTION_LINE_MAPPING = {
    **_COMMON_LINE_MAPPING,
    "value": "importe",
    "unittypeforvalue": "moneda",
    "compensationdate": "fecha",
    "comments": "comentario",
}
ASSIGNMENT_LINE_MAPPING = {
    **_COMMON_LINE_MAPPING,
    "positionname": "positionname",
    "genericnumber1": "cuota",
}


def first_violation(table: Table, values: Mapping[str, ColumnOrName]) -> Column:
    """Return the message of the first violated constraint, or null for a valid row. Values are never truncated."""
    violations = []
    for name in table.required:
        is_missing = (
            is_blank(values[name])
            if table.types[name] == TEXT
            else as_column(values[name]).isNull()
        )
        violations.append(F.when(is_missing, f"{name} is missing"))
    for name, value in values.items():
        if max_length := table.lengths.get(name):
            violations.append(
                F.when(
                    F.length(value) > max_length, f"{name} is longer than {max_length}"
                )
            )
    return F.coalesce(*violations)


def split_valid_and_rejected(
    lines: DataFrame, table: Table, mapping: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Validate lines against the table. Return the valid lines, with only the mapped fields, and the rejects."""
    checked = lines.withColumn("reason", first_violation(table, mapping))
    is_valid = F.col("reason").isNull()
    return checked.where(is_valid).select(
        *dict.fromkeys(mapping.values())
    ), format_rejects(checked.where(~is_valid))


def format_rejects(lines: DataFrame) -> DataFrame:
    """Format lines that have a `reason` as reject records, with their raw text and both error statuses."""
    statuses = [
        F.lit(PRESTAGE_ERROR).alias("prestage_status"),
        F.lit(STAGE_ERROR).alias("stage_status"),
    ]
    return lines.select(
        F.col("id").alias("line_id"), "batchname", "linea", "reason", *statuses
    )


def build_stored_assignment_rows(transactions: DataFrame) -> DataFrame:
    """Explode the assignments of stored transactions into rows of the assignment staging table."""
    exploded = transactions.select(
        "salestransactionseq", *TRANSACTION_KEY, "batchname", F.inline("assignments")
    )
    return STAGED_ASSIGNMENTS.shape(exploded, identity_mapping(*exploded.columns))


def number_assignments(lines: DataFrame, existing: DataFrame) -> DataFrame:
    """Build staging rows for accepted assignment lines, continuing from each transaction's maximum `setnumber`."""
    max_setnumbers = existing.groupBy(*TRANSACTION_KEY).agg(
        F.max("setnumber").alias("highest")
    )
    ranked = attach(
        add_group_row_number(lines, TRANSACTION_KEY, ["id"], "rank"),
        max_setnumbers,
        TRANSACTION_KEY,
    )
    setnumber = F.coalesce("highest", F.lit(0)) + F.col("rank")
    return STAGED_ASSIGNMENTS.shape(
        ranked, {**ASSIGNMENT_LINE_MAPPING, "setnumber": setnumber}
    )
