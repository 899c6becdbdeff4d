"""Helpers for running streaming queries."""

import logging
import time
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from routecast.operators import messages
from routecast.sources.batch_log import BatchLog
from routecast.workspace import cached

logger = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class Run:
    """Streaming query settings: the ``folder`` for its checkpoint and dead letters, and its trigger ``interval``.

    Without an ``interval``, the query processes the input available at startup and terminates. With one, such as
    ``"10 seconds"``, it polls for new input at that interval until stopped.
    """

    folder: str
    interval: str | None = None

    def part(self, name: str) -> "Run":
        """Return a copy of these settings that uses the subfolder ``name``, for one of several queries."""
        return replace(self, folder=f"{self.folder}/{name}")

    def dead_letters(self, spark: SparkSession) -> BatchLog:
        """Open the dead-letter log, which holds rejected messages with their raw payload and rejection reason."""
        return BatchLog(
            spark, f"{self.folder}/dead-letters", messages.DEAD_LETTER_SCHEMA
        )


def start_foreach_batch(
    df: DataFrame, handler: BatchHandler, run: Run, output_mode: str = "append"
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, token)`` for each micro-batch.

    The idempotency token stays the same when a batch is retried after a crash. It differs between queries and after
    a restart with a new checkpoint, so a sink never mistakes a new batch for a duplicate.
    """
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        handler(batch_df, f"{query_id.result()}-{batch_id}")
        logger.info(
            "%s: delivered batch %s in %.1f s",
            run.folder,
            batch_id,
            time.monotonic() - start_time,
        )

    trigger = (
        {"processingTime": run.interval} if run.interval else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    query = writer.start(checkpointLocation=f"{run.folder}/progress")
    query_id.set_result(str(query.id))
    return query


def start_validated(
    parsed_df: DataFrame,
    required_fields: Sequence[str],
    handler: BatchHandler,
    run: Run,
    keep_bytes: bool = False,
) -> StreamingQuery:
    """Pass messages that have all ``required_fields`` to ``handler``, and send the rest to the dead-letter log.

    Each batch is parsed once and cached for both outputs. ``msg_value`` is null for valid messages unless
    ``keep_bytes`` is set.
    """
    dead_letter_log = run.dead_letters(parsed_df.sparkSession)
    validated_df = messages.with_validation_errors(parsed_df, required_fields)
    if not keep_bytes:
        validated_df = validated_df.withColumn(
            "msg_value", when(col("reason").isNotNull(), col("msg_value"))
        )

    def process_batch(batch_df: DataFrame, token: str) -> None:
        with cached(batch_df):
            valid_df, rejected_df = messages.split_valid(batch_df)
            dead_letter_log.append(rejected_df, token)
            handler(valid_df, token)

    return start_foreach_batch(validated_df, process_batch, run)


def start_aggregate(
    aggregated_df: DataFrame,
    write_batch: Callable[[DataFrame, str], bool],
    run: Run,
    output_mode: str = "update",
) -> StreamingQuery:
    """Write the groups of a streaming aggregation updated by each micro-batch, or all groups in ``complete`` mode.

    ``write_batch`` returns False for a batch it has already written. The number of state partitions is permanently
    fixed by ``spark.sql.shuffle.partitions`` when the query first starts.
    """

    def process_batch(batch_df: DataFrame, token: str) -> None:
        if not write_batch(batch_df, token):
            # Force evaluation: Spark only commits a batch's state when its rows are consumed.
            batch_df.write.format("noop").mode("append").save()

    return start_foreach_batch(aggregated_df, process_batch, run, output_mode)


def await_pending_batches(query: StreamingQuery) -> None:
    """Block until a running query has processed everything published before this call."""
    # The first wait can be satisfied by a source poll that began before this call; the second can't.
    query.processAllAvailable()
    query.processAllAvailable()
