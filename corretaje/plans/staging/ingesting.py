"""Validate raw inbound lines against the record layout for their kind."""

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corretaje.functions import map_codes
from corretaje.functions.text import is_blank
from corretaje.sources.feeds import (
    FIELDS_COLUMN,
    KINDS_WITH_OPTIONAL_LAST_FIELD,
    LAYOUTS,
    split_fields,
    split_records,
)
from corretaje.sources.schemas import LINES

OK = "OK"
QUARANTINE = "QUARANTINE"

VALIDATION_RESULT_COLUMNS = [
    "id",
    "tipo",
    "batchname",
    "n_fields",
    "status",
    "bad_field",
    "first_field",
    "last_field",
]


def _is_unparseable(text: Column, parser: Callable[[Column], Column]) -> Column:
    return (text != "") & parser(text).isNull()


def _first_unparseable_position() -> Column:
    """Return the 1-based position of the first non-empty field that cannot be parsed as its declared type.

    Kinds with the same type at the same position share one check, which keeps the generated code small enough for
    the JVM to compile.
    """
    kinds_by_check = defaultdict(list)
    for kind, layout in LAYOUTS.items():
        for index, parser in enumerate(layout.values()):
            if parser:
                kinds_by_check[index, parser].append(kind)
    failed_positions = [
        F.when(
            F.col("tipo").isin(kinds)
            & _is_unparseable(F.get(FIELDS_COLUMN, index), parser),
            index + 1,
        )
        for (index, parser), kinds in kinds_by_check.items()
    ]
    return F.least(*failed_positions)


def validate_line_layouts(lines: DataFrame) -> DataFrame:
    """Add each line's validation result and `destination`: its kind if it matches the layout, else QUARANTINE."""
    layout_width = map_codes(
        "tipo", {kind: len(layout) for kind, layout in LAYOUTS.items()}
    )
    split_lines = split_fields(lines).withColumns(
        {
            "width": layout_width,
            "n_fields": F.coalesce(F.array_size(FIELDS_COLUMN), F.lit(0)),
            "unreadable": _first_unparseable_position(),
        }
    )
    min_fields = F.col("width") - F.col("tipo").isin(
        *KINDS_WITH_OPTIONAL_LAST_FIELD
    ).cast("int")
    status = (
        F.when(F.col("width").isNull(), "UNKNOWN")
        .when(is_blank("linea"), "EMPTY")
        .when(F.col("n_fields") < min_fields, "SHORT")
        .when(F.col("unreadable").isNotNull(), "BAD_VALUE")
        .otherwise(OK)
    )
    detail_columns = {
        "bad_field": F.when(F.col("status") == "BAD_VALUE", F.col("unreadable")),
        "first_field": F.when(F.col("width").isNotNull(), F.get(FIELDS_COLUMN, 0)),
        "last_field": F.get(FIELDS_COLUMN, F.col("width") - 1),
        "destination": F.when(F.col("status") == OK, F.col("tipo")).otherwise(
            QUARANTINE
        ),
    }
    return (
        split_lines.withColumn("status", status)
        .withColumns(detail_columns)
        .drop(FIELDS_COLUMN, "width", "unreadable")
    )


def parse_accepted_lines(validated_lines: DataFrame, kind: str) -> DataFrame:
    """Parse the accepted lines of one kind into typed columns."""
    accepted = validated_lines.where(F.col("destination") == kind)
    return split_records(accepted, LAYOUTS[kind]).select(
        "id", "batchname", "createdate", *LAYOUTS[kind]
    )


def get_quarantined_lines(validated_lines: DataFrame) -> DataFrame:
    quarantined = validated_lines.where(F.col("destination") == QUARANTINE)
    return quarantined.select(
        *LINES.columns, F.col("status").alias("reason"), "bad_field"
    )
