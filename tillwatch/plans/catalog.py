"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans import (
    detection,
    estimates,
    landing,
    learning,
    networks,
    processing,
    reports,
    streams,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    processing,
    detection,
    landing,
    upkeep,
    reports,
    streams,
    estimates,
    networks,
    learning,
)

PLANS: dict[str, Plan] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
