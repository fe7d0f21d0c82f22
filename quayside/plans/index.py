"""Registry of all plans by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.plans import (
    analytics,
    curated,
    files,
    guarded_loads,
    landing,
    quality,
    raw_loads,
    schemas,
    streams,
    table_states,
    upkeep,
)

_PLAN_MODULES = (
    raw_loads,
    files,
    landing,
    schemas,
    guarded_loads,
    table_states,
    upkeep,
    quality,
    curated,
    analytics,
    streams,
)

# Every public function defined in these modules is registered as a plan.
PLAN_REGISTRY: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _PLAN_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and not name.startswith("_")
}
