"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickweir.plans import (
    attribution,
    audience,
    batch_jobs,
    conversion,
    estimates,
    journeys,
    live_jobs,
    navigation,
    patterns,
    predictions,
    quality,
    sessions,
    traffic,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    traffic,
    conversion,
    journeys,
    sessions,
    patterns,
    navigation,
    audience,
    attribution,
    estimates,
    predictions,
    quality,
    batch_jobs,
    live_jobs,
)

PLANS: dict[str, Plan] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(plan_name: str) -> str | None:
    """Return a plan's DuckDB reference query, or None if it has no exact SQL equivalent."""
    return getattr(
        inspect.getmodule(PLANS[plan_name]), f"{plan_name.upper()}_SQL", None
    )
