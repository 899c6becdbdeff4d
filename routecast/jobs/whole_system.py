"""Run the end-to-end pipeline, from CSV ingestion to route counts."""

from routecast.jobs.ingest import (
    LoadReport,
    get_line_quarantine,
    load_lines,
    publish_lines,
)
from routecast.jobs.training import TrainingReport, train
from routecast.models.fitting import FitSettings
from routecast.sources.csv_folder import CsvFolder
from routecast.sources.flight_tables import FlightTable
from routecast.sources.locations import Topics
from routecast.sources.model_registry import ModelRegistry
from routecast.streaming.chain import run_chain
from routecast.streaming.runner import Run


def run_end_to_end(
    csv_source: CsvFolder,
    table: FlightTable,
    registry: ModelRegistry,
    topics: Topics,
    state_folder: str,
    settings: FitSettings = FitSettings(),
) -> tuple[LoadReport, TrainingReport]:
    """Load and publish the flights, train and save a model, score the flights and count them by route.

    ``state_folder`` stores the skipped lines, the dead letters and the checkpoints of both streams. If the table
    yields no training rows, the streams are not started and the flights remain unconsumed in their topic.
    """
    validated = csv_source.checked()
    load_report = load_lines(
        validated,
        table,
        get_line_quarantine(csv_source.spark, f"{state_folder}/skipped-lines"),
    )
    publish_lines(validated.lines, topics.flights)
    _, training_report = train(table.read(), registry, settings)
    topics.counts.create_if_absent()
    if training_report.model_version is not None:
        run_chain(topics, registry, Run(state_folder))
    return load_report, training_report
