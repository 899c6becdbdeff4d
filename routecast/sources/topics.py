"""Message topics backed by Kafka, or by Parquet files when no broker is available."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, monotonically_increasing_id

from routecast.schema import LONG, MESSAGE_KEY, MESSAGE_SCHEMA, build_schema
from routecast.sources import files
from routecast.sources.batch_log import BatchLog

# Optional headers identifying a prediction's source message and the model that produced it.
HEADERS = ("source_partition", "source_offset", "model_version")

_SCHEMA = build_schema(*MESSAGE_SCHEMA, **dict.fromkeys(HEADERS, LONG))


class Topic(Protocol):
    """Interface for a message topic. Reads return the columns in ``MESSAGE_SCHEMA`` and ``HEADERS``."""

    spark: SparkSession

    def create_if_absent(self) -> None:
        """Create the topic if needed, so it can be read before any message is published."""

    def read(self) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""

    def read_stream(self) -> DataFrame:
        """Stream messages from the earliest offset, or resume from the query's checkpoint."""

    def publish(self, messages: DataFrame, token: str | None = None) -> bool:
        """Publish ``msg_value``, along with ``msg_key`` or ``raw_key`` and headers if present.

        Returns False without publishing if the topic recognises the idempotency ``token`` of an earlier batch.
        """


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic with exactly-once delivery. It can also read a Kafka topic dump.

    Each published batch is assigned the next ``msg_partition``.
    """

    spark: SparkSession
    path: str
    max_batch_bytes: int | None = 256 << 30

    def create_if_absent(self) -> None:
        files.make_folder(self.spark, self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_stream(self) -> DataFrame:
        rate_limit = (
            {"maxBytesPerTrigger": self.max_batch_bytes} if self.max_batch_bytes else {}
        )
        reader = self.spark.readStream.schema(_SCHEMA).options(
            maxFileAge=files.UNLIMITED_FILE_AGE, **rate_limit
        )
        return reader.parquet(self.path, recursiveFileLookup=True)

    def publish(self, messages: DataFrame, token: str | None = None) -> bool:
        metadata_columns = {
            "msg_offset": monotonically_increasing_id(),
            "msg_time": current_timestamp(),
        }
        if "raw_key" in messages.columns and "msg_key" not in messages.columns:
            metadata_columns["msg_key"] = col("raw_key").cast("string").try_cast(LONG)
        return self._log.append(messages.withColumns(metadata_columns), token)

    def batch_count(self) -> int:
        """Return the number of published batches, which is also the next batch's ``msg_partition``."""
        return self._log.batch_count()

    @property
    def _log(self) -> BatchLog:
        data_schema = build_schema(
            *(column for column in _SCHEMA if column.name != "msg_partition")
        )
        return BatchLog(
            self.spark, self.path, data_schema, number_column="msg_partition"
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector.

    ``options`` are passed to the connector, e.g. ``maxOffsetsPerTrigger`` or ``kafka.security.protocol``.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def create_if_absent(self) -> None:
        """No-op: Kafka topics are created by the broker or its administrator."""

    def read(self) -> DataFrame:
        return _from_kafka_records(
            self.spark.read.format(self.connector)
            .options(**self._read_options())
            .load()
        )

    def read_stream(self) -> DataFrame:
        return _from_kafka_records(
            self.spark.readStream.format(self.connector)
            .options(**self._read_options())
            .load()
        )

    def publish(self, messages: DataFrame, token: str | None = None) -> bool:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }
        _to_kafka_records(messages).write.format(self.connector).options(
            **options
        ).mode("append").save()
        return True

    def _read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            # Allow a skewed Kafka partition to be split across multiple tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }


def _from_kafka_records(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "bigint(partition) AS msg_partition",
        "offset AS msg_offset",
        "timestamp AS msg_time",
        "try_cast(string(key) AS bigint) AS msg_key",
        "value AS msg_value",
        "key AS raw_key",
        *(
            f"try_cast(string(get(filter(headers, h -> h.key = '{name}'), 0).value) AS bigint) AS {name}"
            for name in HEADERS
        ),
    )


def _to_kafka_records(messages: DataFrame) -> DataFrame:
    columns = messages.columns
    headers = [
        f"struct('{name}' AS key, binary(string({name})) AS value)"
        for name in HEADERS
        if name in columns
    ]
    msg_key, raw_key = (name if name in columns else "NULL" for name in MESSAGE_KEY)
    return messages.selectExpr(
        f"coalesce({raw_key}, binary(string({msg_key}))) AS key",
        "msg_value AS value",
        *(
            [
                f"filter(array({', '.join(headers)}), h -> h.value IS NOT NULL) AS headers"
            ]
            if headers
            else []
        ),
    )
