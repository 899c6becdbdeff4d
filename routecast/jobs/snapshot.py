"""Snapshot a running system to a dataset, so the named queries can analyse it without adding load to its servers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from routecast.schema import CSV_LINE_SCHEMA, KEYED_FLIGHT_SCHEMA, MESSAGE_SCHEMA
from routecast.sources.csv_folder import CsvFolder
from routecast.sources.dataset import CSV_LINES, FLIGHTS, Dataset
from routecast.sources.locations import Topics
from routecast.sources.model_registry import ModelRegistry


def write_snapshot(
    flights: DataFrame,
    csv_source: CsvFolder,
    topics: Topics,
    registry: ModelRegistry,
    dataset: Dataset,
) -> None:
    """Write a new dataset. If ``flight_id`` is missing, generate negative ids, which no message key refers to."""
    if "flight_id" not in flights.columns:
        flights = flights.withColumn("flight_id", -1 - monotonically_increasing_id())
    flights.select(*KEYED_FLIGHT_SCHEMA.names).write.parquet(dataset.path_of(FLIGHTS))

    csv_source.lines().select(*CSV_LINE_SCHEMA.names).write.parquet(
        dataset.path_of(CSV_LINES)
    )

    for topic, topic_dump in (
        (topics.flights, dataset.flight_topic()),
        (topics.predictions, dataset.prediction_topic()),
        (topics.counts, dataset.count_topic()),
    ):
        topic.read().select(*MESSAGE_SCHEMA.names).write.parquet(topic_dump.path)

    for saved_model in registry.history():
        dataset.models().save(
            saved_model.model,
            saved_model.version,
            saved_model.saved_at_micros,
            registry.report(saved_model.version),
        )
