"""Run a report or job from the command line: `corretaje QUERY DATA_DIR [options]`."""

import inspect
from argparse import (
    SUPPRESS,
    ArgumentParser,
    BooleanOptionalAction,
    RawDescriptionHelpFormatter,
)
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from types import UnionType
from typing import get_args, get_origin

from corretaje.functions.dates import Month
from corretaje.registry import QUERIES, Query
from corretaje.session import build_session
from corretaje.sources.sheets import SHEET_OPTIONS, format_as_sheet

_ARG_PARSERS = {
    str: str,
    int: int,
    float: float,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Month: Month.parse,
}


def _argparse_kwargs(annotation) -> dict | None:
    """Return the `add_argument` kwargs for a type annotation, or None if the CLI does not support the type."""
    if isinstance(annotation, UnionType):
        annotation = get_args(annotation)[0]
    if annotation is bool:
        return {"action": BooleanOptionalAction}
    if get_origin(annotation) is Sequence:
        return {"type": _ARG_PARSERS[get_args(annotation)[0]], "nargs": "+"}
    return {"type": _ARG_PARSERS[annotation]} if annotation in _ARG_PARSERS else None


def _add_query_options(parser: ArgumentParser, query: Query) -> None:
    parser.add_argument("data_dir", help="folder with the back office's tables")
    for parameter in list(inspect.signature(query).parameters.values())[2:]:
        if kwargs := _argparse_kwargs(parameter.annotation):
            # Jobs run from the command line require an explicit output directory.
            required = (
                parameter.default is parameter.empty or parameter.name == "out_dir"
            )
            defaults = (
                parameter.default
                if isinstance(parameter.default, tuple)
                else [parameter.default]
            )
            help_text = (
                None
                if required
                else "default: " + " ".join(map(str, defaults)).replace("%", "%%")
            )
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                flag, required=required, default=SUPPRESS, help=help_text, **kwargs
            )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new folder instead of a preview",
    )
    parser.add_argument(
        "--sheet",
        action="store_true",
        help="save as text for spreadsheets instead of Parquet",
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="corretaje", description=__doc__)
    subparsers = parser.add_subparsers(dest="query", metavar="QUERY", required=True)
    for name, query in QUERIES.items():
        doc = inspect.getdoc(query)
        summary = doc.splitlines()[0]
        command = subparsers.add_parser(
            name,
            help=summary,
            description=doc,
            formatter_class=RawDescriptionHelpFormatter,
        )
        _add_query_options(command, query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    query = QUERIES[options.pop("query")]
    save_dir = options.pop("save")
    as_sheet = options.pop("sheet")
    result_df = query(build_session(), **options)
    if save_dir is None:
        result_df.show(truncate=False)
    elif as_sheet:
        format_as_sheet(result_df).write.save(save_dir, **SHEET_OPTIONS)
    else:
        result_df.write.parquet(save_dir)
