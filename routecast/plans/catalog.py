"""Catalog of all named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from routecast.plans import (
    deliveries,
    features,
    flight_table,
    reports,
    scoring,
    streams,
    topics,
    training,
)

Plan = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Plan]:
    """Return the public functions of the plan modules, keyed by name."""
    return {
        name: plan
        for module in (
            flight_table,
            deliveries,
            features,
            training,
            scoring,
            topics,
            reports,
            streams,
        )
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_description(plan: Plan) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(plan).splitlines()[0]
