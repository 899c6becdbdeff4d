"""Expressions to assign, name and count the four flight status classes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    nanvl,
    when,
)

from routecast.schema import (
    CLASS_COUNT_COLUMNS,
    CLASS_NAMES,
    DELAYED_15,
    DELAYED_60,
    DISRUPTED,
    ON_TIME,
)

# Minimum delay in minutes for class 1 and class 2.
DELAY_THRESHOLDS = (15, 60)


def is_disrupted() -> Column:
    """Check whether the flight was cancelled or diverted. Never returns null."""
    return col("cancelled").eqNullSafe(1) | col("diverted").eqNullSafe(1)


def status(
    late_is_positive: bool = False, bounds: tuple[float, float] = DELAY_THRESHOLDS
) -> Column:
    """Classify a flight by its disruption flags and the worse of its two delays. Missing delays count as on time.

    The saved models and the published counts use the convention that a *negative* delay is late, so that is
    the default. ``late_is_positive`` interprets delays as minutes after schedule instead.
    """
    sign = 1 if late_is_positive else -1
    max_delay = greatest(
        *(sign * nanvl(delay, lit(None)) for delay in ("arrdelay", "depdelay"))
    )
    minor, major = bounds
    return (
        when(is_disrupted(), DISRUPTED)
        .when(max_delay >= major, DELAYED_60)
        .when(max_delay >= minor, DELAYED_15)
        .otherwise(ON_TIME)
    )


def describe_status(late_is_positive: bool = False) -> str:
    """Return a human-readable description of the ``status`` rule."""
    minor, major = (
        f">= {threshold}" if late_is_positive else f"<= {-threshold}"
        for threshold in DELAY_THRESHOLDS
    )
    return f"3 if cancelled or diverted, else 2 if arrdelay or depdelay {major}, else 1 if either {minor}, else 0"


def class_name(column: str) -> Column:
    """Map the class number in ``column`` to its published name, or null if it is unknown."""
    value = col(column)
    return coalesce(
        *(when(value == number, name) for number, name in enumerate(CLASS_NAMES))
    )


def class_number(column: str) -> Column:
    """Map the class name in ``column`` to its number, or null if there is no exact match."""
    value = col(column)
    return coalesce(
        *(when(value == name, number) for number, name in enumerate(CLASS_NAMES))
    )


def class_counts(column: str) -> list[Column]:
    """Return the five published aggregates. ``flight_count`` counts only rows with a non-null origin."""
    value = col(column)
    per_class = (
        count_if(value == number).alias(name)
        for name, number in CLASS_COUNT_COLUMNS.items()
    )
    return [count("origin").alias("flight_count"), *per_class]
