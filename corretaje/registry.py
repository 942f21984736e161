"""Registry of entry points by name, for the CLI and any other caller that selects a query at run time."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from corretaje.plans.commissions import queries as commissions
from corretaje.plans.operations import queries as operations
from corretaje.plans.organisation import queries as organisation
from corretaje.plans.portfolio import queries as portfolio
from corretaje.plans.rates import queries as rates
from corretaje.plans.receipts import queries as receipts
from corretaje.plans.settlement import queries as settlement
from corretaje.plans.staging import queries as staging
from corretaje.streaming import queries as streaming

Query = Callable[..., DataFrame]

AREAS = (
    commissions,
    portfolio,
    rates,
    receipts,
    settlement,
    staging,
    organisation,
    operations,
    streaming,
)


def get_entry_points(module: ModuleType) -> dict[str, Query]:
    """Return the module's public functions whose first two parameters are `spark` and `data_dir`."""
    functions = {
        name: value for name, value in vars(module).items() if inspect.isfunction(value)
    }
    return {
        name: function
        for name, function in functions.items()
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


QUERIES = {
    name: query for area in AREAS for name, query in get_entry_points(area).items()
}
