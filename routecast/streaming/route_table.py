"""Maintain a table of the latest totals per route from the unkeyed count topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from routecast.operators.messages import parse
from routecast.operators.routes import get_latest_updates
from routecast.schema import (
    COUNT_COLUMNS,
    MESSAGE_ORDER,
    MESSAGE_SCHEMA,
    ROUTE,
    ROUTE_COUNT_SCHEMA,
    build_schema,
)
from routecast.sources.keyed_table import KeyedTable
from routecast.sources.topics import Topic
from routecast.streaming.runner import Run, start_validated

_SCHEMA = build_schema(
    *ROUTE_COUNT_SCHEMA, *(MESSAGE_SCHEMA[name] for name in MESSAGE_ORDER)
)


def open_route_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a table with one row per route: its totals and the source update's timestamp, partition and offset."""
    return KeyedTable(
        spark, path, _SCHEMA, ROUTE, "xxhash64(origin, dest)", bucket_count=8
    )


def start_route_table(counts: Topic, table: KeyedTable, run: Run) -> StreamingQuery:
    """Upsert each micro-batch, keeping the latest update per route so late and replayed batches are safe."""
    latest_update = F.max(struct(*MESSAGE_ORDER, *COUNT_COLUMNS))

    def upsert_batch(updates: DataFrame, _token: str) -> None:
        table.upsert(
            get_latest_updates(updates.select(*_SCHEMA.names)), survivor=latest_update
        )

    return start_validated(
        parse(counts.read_stream(), ROUTE_COUNT_SCHEMA),
        COUNT_COLUMNS,
        upsert_batch,
        run,
    )
