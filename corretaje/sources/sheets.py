"""CSV export for spreadsheets that use the Spanish locale."""

from collections.abc import Collection, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField

from corretaje.sources.files import Folder

# CSV options that round-trip any text unchanged, including line breaks and leading or trailing whitespace.
SHEET_OPTIONS = {
    "format": "csv",
    "encoding": "UTF-8",
    "header": "true",
    "sep": ";",
    "lineSep": "\n",
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_PERIOD_COLUMN = "period"
_FILE_NAME_TEMPLATE = "sheet-{:05d}.csv"


def _format_cell(field: StructField) -> Column:
    text = F.col(field.name).cast("string")
    if isinstance(field.dataType, DecimalType):
        text = F.replace(text, F.lit("."), F.lit(","))
    return F.coalesce(text, F.lit(""))


def format_as_sheet(
    report_df: DataFrame, layout: Sequence[str] | None = None, keys: Sequence[str] = ()
) -> DataFrame:
    """Format a report's columns as strings, with decimal commas, ISO dates and empty strings for nulls.

    Decimals keep the full scale of their type. `layout` lists the output columns; any that the report lacks become
    empty placeholders. The `keys` columns come first and keep their types.
    """
    fields_by_name = {field.name: field for field in report_df.schema}
    cells = [
        (
            _format_cell(fields_by_name[name]) if name in fields_by_name else F.lit("")
        ).alias(name)
        for name in layout or fields_by_name
    ]
    return report_df.select(*keys, *cells)


def _publish_staged_files(
    target_dir: Folder, staging_dir: Folder, header: str
) -> list[str]:
    """Move staged files to numbered names and return their paths. Stale files are replaced with header-only files."""
    file_names = sorted(name for name in staging_dir.names() if name.endswith(".csv"))
    while target_dir.has(stale_name := _FILE_NAME_TEMPLATE.format(len(file_names))):
        staging_dir.create(stale_name, header)
        file_names.append(stale_name)
    for index, name in enumerate(file_names):
        target_dir.put_in_place(
            f"{staging_dir.path}/{name}", _FILE_NAME_TEMPLATE.format(index)
        )
    return [
        f"{target_dir.path}/{_FILE_NAME_TEMPLATE.format(index)}"
        for index in range(len(file_names))
    ]


def write_sheets(
    sheet_df: DataFrame, root: str, period_col: Column, periods: Collection[str] | None
) -> DataFrame:
    """Export `periods` (all if None) to one fixed directory per period under `root`, and return the rows read back.

    File names are deterministic, so a later export overwrites them. Directories are never cleared, so any other files
    that users keep there are preserved.
    """
    spark = sheet_df.sparkSession
    staging_dir = Folder(spark, f"{root}/_draft-{uuid4().hex}")
    sheet_df.withColumn(_PERIOD_COLUMN, period_col).write.save(
        staging_dir.path, partitionBy=_PERIOD_COLUMN, **SHEET_OPTIONS
    )
    dirs_to_overwrite = (
        Folder(spark, root).names()
        if periods is None
        else [f"{_PERIOD_COLUMN}={name}" for name in periods]
    )
    header = SHEET_OPTIONS["sep"].join(sheet_df.columns) + SHEET_OPTIONS["lineSep"]
    paths = []
    for name in {*staging_dir.names(), *dirs_to_overwrite}:
        if name.startswith(f"{_PERIOD_COLUMN}="):
            paths += _publish_staged_files(
                Folder(spark, f"{root}/{name}"),
                Folder(spark, f"{staging_dir.path}/{name}"),
                header,
            )
    staging_dir.remove()
    # Spark reads an empty cell as null.
    return spark.read.load(paths, schema=sheet_df.schema, **SHEET_OPTIONS).fillna("")
