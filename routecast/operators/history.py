"""Reports on historical flight performance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    isnan,
    lit,
    nvl,
    percentile_approx,
    try_divide,
    unix_date,
)

from routecast.functions.dates import flight_date
from routecast.functions.status import DELAY_THRESHOLDS, class_counts
from routecast.operators.frames import union_all
from routecast.operators.joins import join_lookup_table
from routecast.schema import CLASSES, COUNT_COLUMNS, ON_TIME, ROUTE
from routecast.workspace import checkpoint_dataframe

_DELAY_CAUSES = {
    "carrier_minutes": "carrierdelay",
    "weather_minutes": "weatherdelay",
    "nas_minutes": "nasdelay",
    "security_minutes": "securitydelay",
    "late_aircraft_minutes": "lateaircraftdelay",
}
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def carrier_rollup(labelled: DataFrame) -> DataFrame:
    """Roll up class counts by carrier, year and month. Subtotal rows have null in the rolled-up columns."""
    levels = ("uniquecarrier", "year", "month")
    # Pre-aggregate by month to avoid replicating every flight once per grouping set.
    monthly = labelled.groupBy(*levels).agg(*class_counts("status"))
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in COUNT_COLUMNS]
    subtotals = monthly.groupingSets([levels, levels[:2], levels[:1]], *levels).agg(
        *sums
    )
    # Add the grand total separately because Spark's rollup omits it for an empty table.
    return union_all([subtotals, monthly.agg(*sums)])


def delay_causes(
    flights: DataFrame, min_delay: float = DELAY_THRESHOLDS[0]
) -> DataFrame:
    """Count late arrivals by carrier and year, and sum their delay minutes overall and by recorded cause."""
    late_flights = flights.filter((col("arrdelay") >= min_delay) & ~isnan("arrdelay"))
    by_carrier = late_flights.fillna(0, list(_DELAY_CAUSES.values())).groupBy(
        "uniquecarrier", "year"
    )
    return by_carrier.agg(
        count("*").alias("late_flights"),
        F.sum("arrdelay").alias("delay_minutes"),
        *(F.sum(cause).alias(name) for name, cause in _DELAY_CAUSES.items()),
    )


def delay_quantiles(flights: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate arrival delay percentiles per origin, using bounded-size sketches."""
    estimates = percentile_approx(
        "arrdelay", list(_QUANTILES.values()), int(1 / rank_error)
    )
    return (
        flights.filter("arrdelay IS NOT NULL AND NOT isnan(arrdelay)")
        .groupBy("origin")
        .agg(
            count("*").alias("flight_count"),
            *(estimates[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def recent_route_performance(labelled: DataFrame, lookback_days: int = 28) -> DataFrame:
    """For each flight with a valid date, compute its route's on-time rate over the preceding ``lookback_days``."""
    dated = labelled.withColumn("flight_date", flight_date()).filter(
        "flight_date IS NOT NULL"
    )
    # The window runs over one row per route and day, regardless of the route's flight volume.
    window = (
        Window.partitionBy(*ROUTE)
        .orderBy(unix_date("flight_date"))
        .rangeBetween(-lookback_days, -1)
    )
    route_history = (
        dated.groupBy(*ROUTE, "flight_date")
        .agg(
            count("*").alias("prior_flights"),
            count_if(col("status") == ON_TIME).alias("prior_ontime"),
        )
        .withColumns(
            {
                name: nvl(F.sum(name).over(window), lit(0))
                for name in ("prior_flights", "prior_ontime")
            }
        )
    )
    return join_lookup_table(
        dated, route_history, [*ROUTE, "flight_date"], ["flight_id"]
    ).select(
        "flight_id",
        "flight_date",
        "prior_flights",
        "prior_ontime",
        try_divide("prior_ontime", "prior_flights").alias("prior_ontime_share"),
    )


def predict_majority_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """Predict each test flight as its route's majority class in ``train``, falling back to the global majority."""
    count_cols = [f"class_{label}" for label in CLASSES]
    by_route = checkpoint_dataframe(
        train.groupBy(*ROUTE).agg(
            count("*").alias("route_flights"),
            *(
                count_if(col("status") == label).alias(count_cols[label])
                for label in CLASSES
            ),
        )
    )
    global_majority = by_route.agg(
        _majority_class([F.sum(name) for name in count_cols])
    ).scalar()
    route_majorities = by_route.select(
        *ROUTE, "route_flights", _majority_class(count_cols).alias("route_class")
    )
    return join_lookup_table(test, route_majorities, ROUTE, ["flight_id"]).select(
        "flight_id",
        "status",
        nvl("route_flights", lit(0)).alias("route_flights"),
        coalesce("route_class", global_majority).alias("baseline_class"),
    )


def _majority_class(count_cols: list[str] | list[Column]) -> Column:
    """Return the most frequent class (the lowest on ties), or null if all counts are null."""
    counts = array(*count_cols)
    return (array_position(counts, array_max(counts)) - 1).cast("int")
