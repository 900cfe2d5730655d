"""Plan discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlake import plans


@dataclass(frozen=True)
class Plan:
    """A plan function and its equivalent SQL query, if one exists."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        """The first line of the plan function's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]


def discover_plans() -> dict[str, Plan]:
    """Index this package's public ``(spark, data_dir) -> DataFrame`` functions by name."""
    plans_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module_info.name and _is_plan(function):
                plans_by_name[name] = Plan(
                    function, getattr(module, f"{name.upper()}_SQL", None)
                )
    return dict(sorted(plans_by_name.items()))


def _is_plan(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
