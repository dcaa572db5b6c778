"""Entry points for all jobs and reports, each a function of ``(spark, data_dir)``.

A plan never modifies the input dataset. Jobs write to a new scratch directory, working on a copy
of any table they would modify, and the plan returns that output.

If a plan's result can be expressed in SQL, a constant next to it holds a DuckDB reference query.
These queries favor clarity over scalability, and the tests compare plan output against them.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (
    "deliveries",
    "warehouse",
    "ridership",
    "stations",
    "durations",
    "forecasts",
    "streams",
)


def find_plans() -> dict[str, Plan]:
    """Return all plans by name: the public functions defined in ``PLAN_MODULES``."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in PLAN_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
