"""Discover plans and index them by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from typing import NamedTuple

from pyspark.sql import DataFrame

from rollcall import plans


class Plan(NamedTuple):
    """A plan function, the first line of its docstring, and its reference SQL query, if any."""

    run: Callable[..., DataFrame]
    summary: str
    sql: str | None


def all_plans() -> dict[str, Plan]:
    """Return this package's public functions whose first parameters are `(spark, data_dir)`."""
    plans_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        members = vars(import_module(f"{plans.__name__}.{module_info.name}"))
        for name, member in members.items():
            if _is_plan(name, member) and member.__module__ == members["__name__"]:
                summary = inspect.getdoc(member).splitlines()[0]
                plans_by_name[name] = Plan(
                    member, summary, members.get(f"{name.upper()}_SQL")
                )
    return plans_by_name


def _is_plan(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
