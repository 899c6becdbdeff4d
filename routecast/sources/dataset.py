"""Access to a dataset: a folder containing a Parquet dump of all the system's data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from routecast.schema import CSV_LINE_SCHEMA
from routecast.sources.flight_tables import ParquetFlightTable
from routecast.sources.model_registry import ModelRegistry
from routecast.sources.topics import FolderTopic

FLIGHTS, CSV_LINES = "flights", "flight_csv_lines"


@dataclass(frozen=True)
class Dataset:
    """The six tables under ``folder``, each stored as a file or folder named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def flights(self) -> DataFrame:
        """Read the flight table, including its unique key ``flight_id``."""
        return ParquetFlightTable(
            self.spark, self.path_of(FLIGHTS), with_ids=True
        ).read()

    def csv_lines(self) -> DataFrame:
        """Read the archived lines of all files in the download folder."""
        return self.spark.read.schema(CSV_LINE_SCHEMA).parquet(self.path_of(CSV_LINES))

    def flight_topic(self) -> FolderTopic:
        """Return the topic of flights to be scored."""
        return FolderTopic(self.spark, self.path_of("flight_messages"))

    def prediction_topic(self) -> FolderTopic:
        """Return the topic of published predictions."""
        return FolderTopic(self.spark, self.path_of("prediction_messages"))

    def count_topic(self) -> FolderTopic:
        """Return the topic of published route count updates."""
        return FolderTopic(self.spark, self.path_of("route_count_messages"))

    def models(self) -> ModelRegistry:
        """Return the registry of saved models."""
        return ModelRegistry(self.spark, self.path_of("saved_models"))

    def path_of(self, table: str) -> str:
        """Return the Parquet path of ``table``."""
        return f"{self.folder}/{table}.parquet"
