"""Discover the available plans and index them by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from receiptflow import plans

PlanFunction = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, PlanFunction]:
    """Find all public functions in this package that return a DataFrame, keyed by name."""
    plans_by_name = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        plans_by_name.update(inspect.getmembers(import_module(module.name), _is_plan))
    return plans_by_name


def _is_plan(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    is_defined_in_package = member.__module__.startswith(plans.__name__)
    return (
        is_defined_in_package
        and inspect.signature(member).return_annotation is DataFrame
    )
