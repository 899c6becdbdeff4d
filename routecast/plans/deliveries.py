"""Validate, load and publish the CSV files in the download folder.

The dataset stores that folder as a table of lines. Plans that only need the lines read the table directly; those
that run a file-based job first restore the folder from it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from routecast.jobs import ingest
from routecast.jobs.whole_system import run_end_to_end
from routecast.operators import csv_lines
from routecast.operators.messages import parse_flights
from routecast.schema import ROUTE_COUNT_SCHEMA, SCHEDULE_FIELDS
from routecast.sources.csv_archive import RestoredFiles, RestoredFolder
from routecast.sources.dataset import Dataset
from routecast.sources.flight_tables import ParquetFlightTable, keyed_flight_table
from routecast.sources.locations import Topics
from routecast.sources.model_registry import ModelRegistry
from routecast.sources.topics import FolderTopic
from routecast.streaming.counter import read_published_totals
from routecast.streaming.csv_watcher import open_flight_batch_log, start_csv_watcher
from routecast.streaming.runner import Run
from routecast.workspace import new_work_folder


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV export, with value counts by type."""
    return csv_lines.infer_column_types(_read_export_lines(spark, data_dir))


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines that cannot be loaded into the flight table, and return them."""
    quarantine = ingest.get_line_quarantine(
        spark, new_work_folder(spark, "skipped-lines")
    )
    quarantine.append(
        csv_lines.find_rejected_lines(_read_export_lines(spark, data_dir))
    )
    return quarantine.read().drop("batch_no")


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each CSV export with the flight table, counting rejected, missing, equal and differing lines."""
    return csv_lines.reconcile(
        _read_export_lines(spark, data_dir), Dataset(spark, data_dir).flights()
    )


def load_csv_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into a new flight table, skipping invalid lines, and return the table."""
    work_dir = new_work_folder(spark, "load")
    table = ParquetFlightTable(spark, f"{work_dir}/flights")
    quarantine = ingest.get_line_quarantine(spark, f"{work_dir}/skipped-lines")
    ingest.load_csv(_restore_downloads(spark, data_dir), table, quarantine)
    return table.read()


def merge_csv_into_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV exports into a copy of the flight table, and return it with each row's merge outcome."""
    work_dir = new_work_folder(spark, "merge")
    table = keyed_flight_table(spark, f"{work_dir}/flights")
    ingest.upsert_flights(Dataset(spark, data_dir).flights(), table)
    quarantine = ingest.get_line_quarantine(spark, f"{work_dir}/skipped-lines")
    return ingest.merge_lines(_read_export_lines(spark, data_dir), table, quarantine)


def publish_csv_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV exports to a new flight topic, and return its messages with their parsed fields."""
    topic = FolderTopic(spark, new_work_folder(spark, "flight-topic"))
    ingest.publish_csv(_restore_downloads(spark, data_dir), topic)
    return parse_flights(topic.read()).select(
        col("msg_key").cast("string"), col("msg_value").cast("string"), *SCHEDULE_FIELDS
    )


def csv_folder_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the files in two batches, restarting the watcher for each, and aggregate by file and month."""
    work_dir = new_work_folder(spark, "watch")
    num_batches = 2
    source_files = RestoredFiles(Dataset(spark, data_dir).csv_lines())
    downloads = RestoredFolder(spark, f"{work_dir}/downloads")
    table = open_flight_batch_log(spark, f"{work_dir}/flights")
    quarantine = ingest.get_line_quarantine(spark, f"{work_dir}/skipped-lines")
    for batch_index in range(num_batches):
        source_files.deliver(downloads, batch_index, num_batches)
        start_csv_watcher(
            downloads, table, quarantine, Run(work_dir)
        ).awaitTermination()
    by_month = table.read().groupBy("file_path", "year", "month")
    return by_month.agg(
        count("*").alias("flight_count"), F.sum("distance").alias("total_distance")
    )


def csv_to_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the CSV exports, and return the final published route counts."""
    work_dir = new_work_folder(spark, "whole-system")
    topics = Topics.at(spark, f"{work_dir}/topics")
    table = ParquetFlightTable(spark, f"{work_dir}/flights")
    registry = ModelRegistry(spark, f"{work_dir}/models")
    run_end_to_end(
        _restore_downloads(spark, data_dir),
        table,
        registry,
        topics,
        f"{work_dir}/state",
    )
    return read_published_totals(topics.counts).select(*ROUTE_COUNT_SCHEMA.names)


def _read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.filter_by_file_name(Dataset(spark, data_dir).csv_lines())


def _restore_downloads(spark: SparkSession, data_dir: str) -> RestoredFolder:
    downloads = RestoredFolder(spark, new_work_folder(spark, "downloads"))
    RestoredFiles(Dataset(spark, data_dir).csv_lines()).deliver(downloads)
    return downloads
