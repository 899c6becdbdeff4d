"""Counts and reports by route, airport and carrier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from routecast.jobs.republish import publish_count_snapshot
from routecast.operators import history, messages, routes
from routecast.operators.evaluation import published_vs_actual
from routecast.operators.labelling import label_schedules, build_training_rows
from routecast.schema import ROUTE, ROUTE_COUNT_SCHEMA
from routecast.sources.dataset import Dataset
from routecast.sources.topics import FolderTopic
from routecast.workspace import new_work_folder


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prediction messages per route, in total and by predicted class."""
    return routes.count_routes(_read_predictions(spark, data_dir))


def route_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new count topic from the full prediction topic and return the published messages."""
    count_topic = FolderTopic(spark, new_work_folder(spark, "count-topic"))
    publish_count_snapshot(Dataset(spark, data_dir).prediction_topic(), count_topic)
    return messages.parse(count_topic.read(), ROUTE_COUNT_SCHEMA).select(
        *ROUTE, col("msg_value").cast("string")
    )


def route_counts_as_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day snapshots of each route's totals from the count topic."""
    return routes.compute_daily_totals(_read_count_updates(spark, data_dir))


def route_count_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates where a route's running count decreases, which suggests lost state or a stale redelivery."""
    return routes.find_count_decreases(_read_count_updates(spark, data_dir))


def route_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per route by actual class, as the historical counterpart of ``route_counts``."""
    return routes.count_routes(
        label_schedules(Dataset(spark, data_dir).flights()), class_column="status"
    )


def route_predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest published predictions with actual outcomes by route and class."""
    return published_vs_actual(
        _read_predictions(spark, data_dir), Dataset(spark, data_dir).flights()
    )


def top_disrupted_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three destinations with the most predicted disruptions for each origin airport."""
    return routes.rank_disrupted_routes(_read_predictions(spark, data_dir))


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.5% of flight messages. ``count_estimate`` is an exact count."""
    flights = messages.parse_flights(
        Dataset(spark, data_dir).flight_topic().read(), ROUTE
    )
    return routes.find_busiest_routes(flights).withColumnRenamed(
        "message_count", "count_estimate"
    )


def status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up class counts of complete flight records by carrier, year and month, with subtotals and a grand total."""
    return history.carrier_rollup(
        build_training_rows(Dataset(spark, data_dir).flights())
    )


def delay_cause_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate late arrivals by carrier and year, with delay minutes for each of the five recorded causes."""
    return history.delay_causes(Dataset(spark, data_dir).flights())


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay percentiles per origin airport for comparison with the class thresholds."""
    return history.delay_quantiles(Dataset(spark, data_dir).flights())


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.parse_predictions(
        Dataset(spark, data_dir).prediction_topic().read(), ROUTE
    )


def _read_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.parse_count_updates(Dataset(spark, data_dir).count_topic().read())
