"""Monitor the scorer's accuracy and lag."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from routecast.functions.dates import MICROS_PER_HOUR, to_utc_date
from routecast.functions.status import status
from routecast.operators.answers import (
    ENVELOPE_SCHEMA,
    count_answers_within,
    extract_envelopes,
)
from routecast.operators.joins import join_lookup_table, build_key_prefilter
from routecast.operators.messages import parse_predictions
from routecast.schema import DATE, LONG, MESSAGE_ID, build_schema
from routecast.sources.batch_log import BatchLog
from routecast.sources.model_registry import ModelRegistry
from routecast.sources.topics import Topic
from routecast.streaming.runner import Run, start_foreach_batch
from routecast.streaming.totals import RunningTotals
from routecast.workspace import cached

_DAILY_ACCURACY_SCHEMA = build_schema(
    msg_date=DATE, message_count=LONG, matched_count=LONG, correct_count=LONG
)
_LAG_SCHEMA = build_schema(
    msg_partition=LONG, msg_offset=LONG, msg_key=LONG, answer_count=LONG, lag_ms=LONG
)


class AccuracyMonitor:
    """Accuracy of published predictions against actual flight outcomes by UTC day, stored in ``folder``.

    If ``registry`` is given, messages with a model version are evaluated using that model's labelling rule instead
    of the default.
    """

    def __init__(
        self, spark: SparkSession, folder: str, registry: ModelRegistry | None = None
    ) -> None:
        self._folder, self._registry = folder, registry
        self._totals = RunningTotals(
            BatchLog(spark, f"{folder}/totals", _DAILY_ACCURACY_SCHEMA), ["msg_date"]
        )

    def start(
        self,
        predictions: Topic,
        read_flights: Callable[[], DataFrame],
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start monitoring. A message is matched if it has a predicted class and its key equals a ``flight_id``.

        ``read_flights`` is called for every micro-batch to pick up newly added flights.
        """
        messages = parse_predictions(predictions.read_stream(), fields=())
        stream = messages.select(
            to_utc_date("msg_time").alias("msg_date"),
            "msg_key",
            "predicted_class",
            "model_version",
        )
        run = Run(self._folder, interval)
        return start_foreach_batch(
            stream,
            lambda batch_df, token: self._add(batch_df, read_flights(), token),
            run,
        )

    def read(self) -> DataFrame:
        """Return the daily total, matched and correct message counts, along with accuracy."""
        return self._totals.read().withColumn(
            "accuracy", try_divide("correct_count", "matched_count")
        )

    def _add(self, batch_df: DataFrame, flights: DataFrame, token: str) -> None:
        labels = flights.select(
            "flight_id", status(), status(late_is_positive=True)
        ).toDF("msg_key", "usual", "late")
        late_versions = (
            self._registry.late_is_positive_versions() if self._registry else []
        )
        true_class = when(
            col("model_version").isin(late_versions), col("late")
        ).otherwise(col("usual"))
        # Null if either the true or the predicted class is null.
        is_correct = true_class == col("predicted_class")
        metrics = {
            "message_count": col("count"),
            "matched_count": when(is_correct.isNotNull(), col("count")).otherwise(0),
            "correct_count": when(is_correct, col("count")).otherwise(0),
        }
        # Pre-aggregate so that hot keys don't skew the join.
        with cached(batch_df.groupBy(*batch_df.columns).count()) as counts:
            metrics_df = counts.join(
                labels.filter(build_key_prefilter(counts, "msg_key")), "msg_key", "left"
            ).withColumns(metrics)
            self._totals.add(metrics_df.select(*_DAILY_ACCURACY_SCHEMA.names), token)


class LagMonitor:
    """Prediction count and lag for each keyed flight message, stored in ``folder``.

    A stream-stream join would require a watermark, drop late messages and produce a Cartesian product for hot keys.
    Instead, message envelopes are logged in time partitions of length ``max_wait_micros``. Each micro-batch reads
    only its own and adjacent partitions, and recomputes only the requests it can affect.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_wait_micros: int = MICROS_PER_HOUR
    ) -> None:
        self._folder = folder
        self._max_wait = max_wait_micros
        partition_expr = f"sent_micros div {max_wait_micros}"
        self._envelopes = BatchLog(
            spark, f"{folder}/envelopes", ENVELOPE_SCHEMA, part_by=partition_expr
        )
        self._findings = BatchLog(spark, f"{folder}/findings", _LAG_SCHEMA)

    def start(
        self, flights: Topic, predictions: Topic, interval: str | None = None
    ) -> StreamingQuery:
        """Start monitoring both topics. Message payloads are not read."""
        envelopes = extract_envelopes(flights.read_stream(), predictions.read_stream())
        return start_foreach_batch(envelopes, self._handle, Run(self._folder, interval))

    def read(self) -> DataFrame:
        """Return the latest metrics per request. The response count can only increase and the lag only decrease."""
        by_request = self._findings.read().groupBy(*MESSAGE_ID, "msg_key")
        return by_request.agg(
            F.max("answer_count").alias("answer_count"), F.min("lag_ms").alias("lag_ms")
        )

    def _handle(self, batch_df: DataFrame, token: str) -> None:
        with cached(batch_df):
            # Write the metrics first, so that until they are committed the envelope log holds only earlier batches.
            if not self._findings.holds(token):
                affected = (
                    batch_df.unionByName(self._related(batch_df))
                    if self._envelopes.batch_count()
                    else batch_df
                )
                self._findings.append(
                    count_answers_within(affected, self._max_wait), token
                )
            self._envelopes.append(batch_df, token)

    def _related(self, batch_df: DataFrame) -> DataFrame:
        """Return earlier requests the batch may respond to, and earlier responses to those or to its own requests.

        Other requests may be included with only some of their responses; ``read`` keeps their previous metrics.
        """
        partitions = {
            partition + offset
            for partition in self._envelopes.parts_of(batch_df)
            for offset in (-1, 0, 1)
        }
        candidates_df = self._envelopes.read_parts(partitions)
        keys_df = batch_df.select("msg_key").distinct()
        return join_lookup_table(
            candidates_df, keys_df, ["msg_key"], MESSAGE_ID, how="semi"
        ).select(*batch_df.columns)
