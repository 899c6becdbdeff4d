"""Resolve addresses (paths, JDBC URLs and Kafka URLs) to tables and topics.

Addresses do not include credentials. Those come from the Spark session config, which ``spark-submit`` can load
from a properties file: ``spark.routecast.jdbc.*`` for databases and ``spark.routecast.kafka.*`` for brokers.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from routecast.schema import (
    COUNT_TOPIC,
    DATABASE_TABLE,
    FLIGHT_TOPIC,
    KEYED_FLIGHT_SCHEMA,
    PREDICTION_TOPIC,
)
from routecast.sources.flight_tables import (
    DATABASE_CONNECTIONS,
    DatabaseFlightTable,
    FlightTable,
    ParquetFlightTable,
    keyed_flight_table,
)
from routecast.sources.topics import FolderTopic, KafkaTopic, Topic

DATABASE_SETTING = "spark.routecast.database"
BROKER_SETTING = "spark.routecast.broker"
TOPIC_SETTINGS = "spark.routecast.topics."

_JDBC_SCHEME, _KAFKA_SCHEME = "jdbc:", "kafka://"


@dataclass(frozen=True)
class Topics:
    """The three topics used by the streaming pipeline."""

    flights: Topic
    predictions: Topic
    counts: Topic

    @classmethod
    def at(cls, spark: SparkSession, address: str) -> "Topics":
        """Open the topics under a folder or on the broker at ``kafka://host:port``.

        The settings ``spark.routecast.topics.flights``, ``.predictions`` and ``.counts`` override the default names.
        """
        names = {
            "flights": FLIGHT_TOPIC,
            "predictions": PREDICTION_TOPIC,
            "counts": COUNT_TOPIC,
        }
        names |= _get_settings_with_prefix(spark, TOPIC_SETTINGS)
        return cls(
            **{
                role: open_topic(spark, f"{address.rstrip('/')}/{name}")
                for role, name in names.items()
            }
        )


def open_flight_table(
    spark: SparkSession,
    address: str,
    name: str = DATABASE_TABLE,
    with_ids: bool = False,
    connections: int = DATABASE_CONNECTIONS,
) -> FlightTable:
    """Open database table ``name`` if ``address`` is a JDBC URL, otherwise the Parquet table at that path."""
    if not address.startswith(_JDBC_SCHEME):
        return ParquetFlightTable(spark, address, with_ids)
    properties = _get_settings_with_prefix(spark, "spark.routecast.jdbc.")
    return DatabaseFlightTable(spark, address, name, properties, with_ids, connections)


def read_flight_table(
    spark: SparkSession,
    address: str,
    name: str = DATABASE_TABLE,
    with_ids: bool = False,
    connections: int = DATABASE_CONNECTIONS,
) -> DataFrame:
    """Read the keyed table at ``address`` (always with IDs) if it exists, otherwise use ``open_flight_table``."""
    keyed_table = keyed_flight_table(spark, address)
    if not address.startswith(_JDBC_SCHEME) and keyed_table.version():
        return keyed_table.read().select(*KEYED_FLIGHT_SCHEMA.names)
    table = open_flight_table(spark, address, name, with_ids, connections)
    table.check_columns()
    return table.read()


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open the Kafka topic at ``kafka://host:port[,host:port]/name``, or a file-based topic for any other address."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(spark, address)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not (servers and name):
        raise ValueError(f"expected {_KAFKA_SCHEME}host:port/topic, not {address}")
    return KafkaTopic(
        spark, servers, name, _get_settings_with_prefix(spark, "spark.routecast.kafka.")
    )


def _get_settings_with_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    settings = spark.conf.getAll
    return {
        name.removeprefix(prefix): value
        for name, value in settings.items()
        if name.startswith(prefix)
    }
