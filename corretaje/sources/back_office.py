"""Read the back-office tables with their declared schemas."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corretaje.sources import schemas
from corretaje.sources.files import Folder
from corretaje.sources.schemas import Table, inherit_constraints, assert_not_null
from corretaje.sources.warehouse import TableChange, Warehouse, append, replace
from corretaje.sources.workspace import new_temp_path


def filter_by_kind(df: DataFrame, *kinds: str) -> DataFrame:
    """Filter a table with multiple record types to the rows whose `tipo` is one of `kinds`."""
    return df.where(F.col("tipo").isin(*kinds))


def _table_property(table: Table) -> property:
    return property(lambda office: office.read(table))


class BackOffice:
    """Reads the extract in `data_dir`, one `<table>.parquet` per table, and publishes to `out_dir`.

    The extract is read-only. Once a job has published a new version of a table, to `out_dir` or to `data_dir`
    itself, that version takes precedence, so jobs can be chained. Without an `out_dir`, results are written to a
    temporary folder under the cluster's checkpoint directory, which exists for the lifetime of the application.
    """

    credits = _table_property(schemas.CREDITS)
    transactions = _table_property(schemas.TRANSACTIONS)
    receipts = _table_property(schemas.RECEIPTS)
    portfolio = _table_property(schemas.PORTFOLIO)
    movements = _table_property(schemas.MOVEMENTS)
    agents = _table_property(schemas.AGENTS)
    rate_plans = _table_property(schemas.RATE_PLANS)
    positions = _table_property(schemas.POSITIONS)
    documents = _table_property(schemas.DOCUMENTS)
    lines = _table_property(schemas.LINES)
    records = _table_property(schemas.RECORDS)
    catalog = _table_property(schemas.CATALOG)
    accounts = _table_property(schemas.ACCOUNTS)
    invoice_register = _table_property(schemas.INVOICE_REGISTER)

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self._beside_extract = Warehouse(spark, data_dir)
        self._out_dir = out_dir
        self._published = [self._beside_extract]
        if out_dir:
            self._published.insert(0, Warehouse(spark, out_dir))

    @cached_property
    def warehouse(self) -> Warehouse:
        """The output warehouse that jobs publish to."""
        if not self._out_dir:
            self._published.insert(
                0, Warehouse(self.spark, new_temp_path(self.spark, "output"))
            )
        return self._published[0]

    def read(self, table: Table) -> DataFrame:
        if warehouse := self._publisher(table):
            return warehouse.read(table.name)
        is_absent = table.optional and not Folder(
            self.spark, self._beside_extract.root
        ).has(f"{table.name}.parquet")
        return self.spark.read.load(
            [] if is_absent else self._extract(table), "parquet", table.ddl
        )

    def published(self, table: str) -> list[DataFrame]:
        """Return the published versions of a table from the output folder and from `data_dir`."""
        return [
            warehouse.read(table) for warehouse in self._published if table in warehouse
        ]

    def check(self, *tables: Table) -> None:
        """Raise SchemaError unless the tables are stored with all their declared columns and types."""
        for table in tables:
            table.check(
                self.read(table)
                if self._publisher(table)
                else self.spark.read.parquet(self._extract(table))
            )

    def extend(self, table: Table, rows: DataFrame) -> list[TableChange]:
        """Return the changes that append rows to a table, first copying it to the warehouse if it is not there yet."""
        existing = self.read(table)
        initial_copy = (
            [] if table.name in self.warehouse else [replace(table.name, existing)]
        )
        return [
            *initial_copy,
            append(
                table.name,
                inherit_constraints(assert_not_null(rows, table.required), existing),
            ),
        ]

    def _publisher(self, table: Table) -> Warehouse | None:
        return next(
            (warehouse for warehouse in self._published if table.name in warehouse),
            None,
        )

    def _extract(self, table: Table) -> str:
        return f"{self._beside_extract.root}/{table.name}.parquet"
