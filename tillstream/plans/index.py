"""Plan discovery for the CLI."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from tillstream.plans import (
    analysis,
    dashboard,
    estimates,
    events,
    insights,
    loads,
    marts,
    monitoring,
    streams,
)

_PLAN_MODULES = (
    events,
    marts,
    dashboard,
    insights,
    monitoring,
    analysis,
    estimates,
    loads,
    streams,
)


def discover_plans(
    modules: Iterable[ModuleType] = _PLAN_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
