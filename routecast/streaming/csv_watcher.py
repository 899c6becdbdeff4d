"""Ingest CSV exports as they arrive in the download folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from routecast.operators import csv_lines
from routecast.schema import FLIGHT_SCHEMA, TEXT, build_schema
from routecast.sources.batch_log import BatchLog
from routecast.sources.csv_folder import CsvFolder
from routecast.streaming.runner import Run, start_foreach_batch


def open_flight_batch_log(spark: SparkSession, path: str) -> BatchLog:
    """Open a flight table that also records each row's source file."""
    return BatchLog(spark, path, build_schema(*FLIGHT_SCHEMA, file_path=TEXT))


def start_csv_watcher(
    source: CsvFolder, table: BatchLog, quarantine: BatchLog, run: Run
) -> StreamingQuery:
    """Append the valid lines of each new file exactly once. Files must arrive atomically, e.g. via a rename.

    A running query can't discover new hidden folders (names starting with a dot or an underscore). If an export
    arrives in one, the next batch fails with an error naming the folder. Restart the query to ingest it.
    """
    watched = source.hidden_folders()

    def process_batch(batch_df: DataFrame, token: str) -> None:
        if unwatched := [
            folder for folder in source.hidden_folders() if folder not in watched
        ]:
            raise RuntimeError(
                f"start the watcher again to load the exports in {', '.join(unwatched)}"
            )
        validation_result = source.checked(batch_df)
        quarantine.append(csv_lines.select_rejections(validation_result.faulty), token)
        table.append(
            csv_lines.parse_flight_lines(validation_result.sound, "file_path"), token
        )

    return start_foreach_batch(source.scan_stream(watched), process_batch, run)
