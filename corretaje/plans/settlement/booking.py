"""Booking dates for settlement items. An item is booked on its issue date unless it has been backdated.

The `booked_items` table holds all item columns plus the booking date, `fecha_alta`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corretaje import codes
from corretaje.operators.edits import update_where
from corretaje.operators.joins import attach, anti_join
from corretaje.operators.partitions import PartitionLayout, PartitionSelection
from corretaje.sources.back_office import BackOffice, filter_by_kind
from corretaje.sources.schemas import DATE, LONG, Table
from corretaje.sources.warehouse import TableChange
from corretaje.sources.workspace import materialize

BOOKED_ITEMS_TABLE = "booked_items"
BOOKING_REQUEST = Table(
    "request", {"iddoc": LONG, "fecha_alta": DATE}, required=("iddoc", "fecha_alta")
)


def get_requested_dates(request: DataFrame) -> DataFrame:
    """Return one `requested` date per item, keeping the earliest if the item is listed more than once."""
    return materialize(
        BOOKING_REQUEST.conform(request)
        .groupBy("iddoc")
        .agg(F.min("fecha_alta").alias("requested"))
    )


def _apply_requested_dates(items: DataFrame, requested_dates: DataFrame) -> DataFrame:
    requested = F.col("requested")
    return update_where(
        attach(items, requested_dates, ["iddoc"]),
        requested.isNotNull(),
        {"fecha_alta": requested},
    )[items.columns]


def book_items(office: BackOffice, requested_dates: DataFrame) -> list[TableChange]:
    """Return the table changes that book the items issued since the last run and apply `requested_dates`."""
    booked = PartitionSelection.of(
        office.warehouse, BOOKED_ITEMS_TABLE, PartitionLayout(["iddoc"])
    )
    issued_items = filter_by_kind(office.documents, codes.ITEM).withColumn(
        "fecha_alta", F.to_date("createdate")
    )
    if BOOKED_ITEMS_TABLE not in office.warehouse:
        return [booked.appended(_apply_requested_dates(issued_items, requested_dates))]
    date_changed = ~F.col("requested").eqNullSafe(F.col("fecha_alta"))
    affected = booked.near(requested_dates).with_rows(
        lambda df: attach(
            df, requested_dates, ["iddoc"], "left_semi", where=date_changed
        )
    )
    unbooked_items = materialize(anti_join(issued_items, booked.rows, ["iddoc"]))
    return [
        affected.replaced_by(_apply_requested_dates(affected.rows, requested_dates)),
        booked.appended(_apply_requested_dates(unbooked_items, requested_dates)),
    ]
