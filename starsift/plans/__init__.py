"""Named queries over a warehouse folder (see `sources.tables`).

Every public function in `MODULES` takes a SparkSession and the warehouse path, and returns a DataFrame.
Queries that write results also take an `output` folder. Queries that can be expressed in SQL have an
equivalent DuckDB statement of the same name in the corresponding `*_sql` module.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

MODULES = (
    "deliveries",
    "ratings",
    "recommendations",
    "text",
    "associations",
    "payments",
    "algebra",
    "streams",
    "models",
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{name}") for name in MODULES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
