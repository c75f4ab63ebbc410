"""Named queries over a directory containing the standard tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write files also take
an ``output_base``; if it is omitted, their output lasts only as long as the Spark application.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyfence.plans import (
    audits,
    exports,
    flags,
    intake,
    learning,
    ledger,
    migration,
    quartiles,
    runs,
    streams,
    updates,
)

_MODULES = (
    runs,
    ledger,
    quartiles,
    flags,
    audits,
    migration,
    intake,
    exports,
    updates,
    streams,
    learning,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in this package's query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
