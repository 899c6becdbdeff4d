"""Route-level aggregations. A route is an exact (origin, dest) pair, with null treated as a distinct value."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lead,
    row_number,
    size,
    sort_array,
    struct,
)

from routecast.functions.dates import to_utc_date
from routecast.functions.status import class_counts
from routecast.operators.frames import get_latest_by_key, scalar_sum
from routecast.operators.labelling import drop_incomplete
from routecast.operators.running import with_running_aggregates
from routecast.schema import COUNT_COLUMNS, MESSAGE_ID, MESSAGE_ORDER, ON_TIME, ROUTE
from routecast.workspace import checkpoint_dataframe


def count_routes(df: DataFrame, class_column: str = "predicted_class") -> DataFrame:
    """Count flights per route, in total and by class. Supports batch and streaming DataFrames."""
    return df.groupBy(*ROUTE).agg(*class_counts(class_column))


def rank_disrupted_routes(predictions: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each origin's ``top_n`` destinations by number of flights predicted not to be on time."""
    route_counts = (
        drop_incomplete(predictions, ROUTE)
        .groupBy(*ROUTE)
        .agg(
            count("*").alias("flight_count"),
            count_if(col("predicted_class") != ON_TIME).alias("disrupted_count"),
        )
    )
    rank = row_number().over(
        Window.partitionBy("origin").orderBy(desc("disrupted_count"), "dest")
    )
    return (
        route_counts.filter("disrupted_count > 0")
        .select(
            "origin",
            rank.alias("route_rank"),
            "dest",
            "flight_count",
            "disrupted_count",
        )
        .filter(col("route_rank") <= top_n)
    )


def find_busiest_routes(df: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of the rows with a non-null origin and dest.

    Counts are exact: partial counts merge across all reducers, whereas sketches would merge in a single task.
    """
    counts = (
        drop_incomplete(df, ROUTE)
        .groupBy(*ROUTE)
        .agg(count("*").alias("message_count"))
    )
    with_total = counts.withColumn(
        "total_messages", scalar_sum(counts, "message_count")
    )
    return with_total.filter(col("message_count") / col("total_messages") >= min_share)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest count update for each route, ordered by timestamp, partition and offset."""
    return get_latest_by_key(updates, ROUTE, MESSAGE_ORDER)


def compute_daily_totals(updates: DataFrame) -> DataFrame:
    """Return each route's end-of-day totals, forward-filled over the UTC days on which any route was updated."""
    dated = updates.withColumn("day", to_utc_date("msg_time"))
    daily = checkpoint_dataframe(
        get_latest_by_key(dated, [*ROUTE, "day"], MESSAGE_ORDER)
    )
    # The array of days and each route's window partition are bounded to one entry per calendar day.
    active_days = daily.agg(sort_array(collect_set("day"))).scalar()
    next_start = coalesce(
        lead("start").over(Window.partitionBy(*ROUTE).orderBy("start")),
        size(active_days) + 1,
    )
    return (
        daily.withColumn("start", array_position(active_days, col("day")).cast("int"))
        .withColumn(
            "days_in_force",
            F.slice(active_days, col("start"), next_start - col("start")),
        )
        .withColumn("as_of_date", explode("days_in_force"))
        .select(
            "as_of_date", *ROUTE, *COUNT_COLUMNS, col("msg_time").alias("updated_at")
        )
    )


def find_count_decreases(updates: DataFrame) -> DataFrame:
    """Return the updates whose ``flight_count`` is lower than in the route's previous update."""
    counts = checkpoint_dataframe(
        updates.select(*ROUTE, *MESSAGE_ORDER, "flight_count")
    )
    latest_update_agg = (F.max, struct(*MESSAGE_ORDER, "flight_count"))
    with_previous = with_running_aggregates(
        counts, ROUTE, MESSAGE_ORDER, {"previous": latest_update_agg}
    )
    previous_count = col("previous.flight_count")
    return with_previous.filter(col("flight_count") < previous_count).select(
        *MESSAGE_ID,
        "msg_time",
        *ROUTE,
        previous_count.alias("previous_count"),
        "flight_count"
    )
