"""Registry of the named queries that the CLI can list and run."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from clickworth.queries import (
    attribution,
    diagnostics,
    jobs,
    learning,
    reports,
    stages,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (attribution, reports, diagnostics, learning, jobs, streams, stages)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
