"""Ingest CSV exports into the flight table or publish them to the flight topic."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from routecast.operators import csv_lines
from routecast.operators.messages import encode_flights
from routecast.schema import FLIGHT_COLUMNS, KEYED_FLIGHT_SCHEMA
from routecast.sources.batch_log import BatchLog
from routecast.sources.csv_folder import ValidatedLines, CsvFolder
from routecast.sources.flight_tables import FlightTable
from routecast.sources.keyed_table import KeyedTable
from routecast.sources.topics import Topic

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Counts of loaded lines and of skipped lines by reason."""

    accepted_lines: int
    skipped_lines: dict[str, int]


def get_line_quarantine(spark: SparkSession, path: str) -> BatchLog:
    """Return the quarantine log that stores skipped lines with their location and rejection reason."""
    return BatchLog(spark, path, csv_lines.REJECTED_LINE_SCHEMA)


def load_csv(source: CsvFolder, table: FlightTable, quarantine: BatchLog) -> LoadReport:
    """Append valid lines from the CSV exports to the table, and quarantine invalid lines."""
    return load_lines(source.checked(), table, quarantine)


def load_lines(
    validated: ValidatedLines, table: FlightTable, quarantine: BatchLog
) -> LoadReport:
    """Append valid lines to the table, creating it if needed, and quarantine invalid lines."""
    table.create_if_absent()
    quarantine.append(csv_lines.select_rejections(validated.faulty))
    table.append(csv_lines.parse_flight_lines(validated.sound))
    skipped_counts = dict(quarantine.read_last().groupBy("reason").count().collect())
    report = LoadReport(
        validated.data_line_count - sum(skipped_counts.values()), skipped_counts
    )
    for reason, count in skipped_counts.items():
        logger.warning(
            "skipped %s lines for %s; they are in %s", count, reason, quarantine.path
        )
    if not report.accepted_lines:
        logger.warning("no line was loaded; check the folder and the file name")
    return report


def publish_csv(source: CsvFolder, topic: Topic) -> None:
    """Publish the schedules from the CSV exports."""
    publish_lines(source.lines(), topic)


def publish_lines(lines: DataFrame, topic: Topic) -> None:
    """Publish the schedule of every data line of a ``CsvFolder``, keyed by the line's position in its file."""
    topic.publish(
        encode_flights(
            csv_lines.parse_schedules_lenient(lines, "position"), key="position"
        )
    )


def upsert_flights(flights: DataFrame, table: KeyedTable) -> int:
    """Upsert flights into a ``keyed_flight_table`` and return its new version. Flight ids must be unique."""
    version = table.version() + 1
    versioned_df = flights.withColumns(
        {"inserted_in": lit(version), "changed_in": lit(version)}
    )
    # Each flight has at most two rows, existing and incoming; the existing row has the lower version.
    by_version = struct("changed_in", struct(*FLIGHT_COLUMNS).alias("flight"))
    old, new = F.min(by_version), F.max(by_version)
    changed_in = when(new["flight"] == old["flight"], old["changed_in"]).otherwise(
        new["changed_in"]
    )
    merged_row = (
        new["flight"]
        .withField("inserted_in", F.min("inserted_in"))
        .withField("changed_in", changed_in)
    )
    table.upsert(versioned_df, merged_row)
    return version


def merge_lines(lines: DataFrame, table: KeyedTable, quarantine: BatchLog) -> DataFrame:
    """Upsert CSV lines by their row index, and return the table with each flight's ``outcome``.

    The merge is idempotent for flight data, so an interrupted merge can safely be rerun.
    """
    quarantine.append(csv_lines.find_rejected_lines(lines, need_index=True))
    version = upsert_flights(csv_lines.get_latest_flights(lines), table)
    outcome = (
        when(col("inserted_in") == version, "inserted")
        .when(col("changed_in") == version, "updated")
        .otherwise("kept")
    )
    return table.read().select(*KEYED_FLIGHT_SCHEMA.names, outcome.alias("outcome"))
