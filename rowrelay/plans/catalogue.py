"""Registry of jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rowrelay.plans import (
    crud,
    history,
    merges,
    monitoring,
    repairs,
    replication,
    streams,
    topics,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        replication,
        topics,
        merges,
        history,
        crud,
        repairs,
        monitoring,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
