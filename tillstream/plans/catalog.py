"""Look up plans by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillstream.plans import (
    activity,
    ingest,
    invoices,
    predictions,
    sales,
    topics,
    user_stats,
    windows,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (
    ingest,
    topics,
    windows,
    user_stats,
    activity,
    invoices,
    sales,
    predictions,
)


def get_all_plans() -> dict[str, Plan]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
