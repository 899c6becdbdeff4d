"""Additional streaming aggregations over the prediction topic. Each logs the groups updated per micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from routecast.functions.status import class_counts
from routecast.operators.frames import get_latest_by_key
from routecast.operators.labelling import drop_incomplete
from routecast.operators.messages import parse_predictions
from routecast.schema import COUNT_COLUMNS, LONG, ROUTE, TEXT, TIMESTAMP, build_schema
from routecast.sources.batch_log import BatchLog
from routecast.sources.topics import Topic
from routecast.streaming.runner import Run, start_aggregate

# 2^13 HyperLogLog registers give a 1.2% standard error using at most 8 KiB per route.
_SKETCH_BITS = 13


class HourlyOriginCounts:
    """Predicted class counts by origin airport and UTC hour of the message timestamp, stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = build_schema(
            hour_start=TIMESTAMP, origin=TEXT, **dict.fromkeys(COUNT_COLUMNS, LONG)
        )
        self._folder = folder
        self._changes = BatchLog(spark, f"{folder}/changes", schema)

    def start(self, predictions: Topic, interval: str | None = None) -> StreamingQuery:
        """Start counting messages with a non-null origin. Late messages are never dropped."""
        messages = parse_predictions(predictions.read_stream(), ["origin"]).filter(
            isnotnull("origin")
        )
        counts = messages.groupBy(window("msg_time", "1 hour"), "origin").agg(
            *class_counts("predicted_class")
        )
        hourly_counts = counts.withColumn("hour_start", col("window.start"))
        return start_aggregate(
            hourly_counts, self._changes.append, Run(self._folder, interval)
        )

    def read(self) -> DataFrame:
        """Return the latest counts for each origin and hour."""
        return get_latest_by_key(
            self._changes.read(), ["hour_start", "origin"], ["batch_no"]
        ).drop("batch_no")


class RouteKeyEstimates:
    """Message counts and approximate distinct key counts by route, stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = build_schema(
            origin=TEXT, dest=TEXT, message_count=LONG, distinct_estimate=LONG
        )
        self._folder = folder
        self._changes = BatchLog(spark, f"{folder}/changes", schema)

    def start(self, predictions: Topic, interval: str | None = None) -> StreamingQuery:
        """Start aggregating messages that have a key, origin and dest, using one HyperLogLog sketch per route."""
        messages = drop_incomplete(
            parse_predictions(predictions.read_stream(), ROUTE), (*ROUTE, "msg_key")
        )
        estimates = messages.groupBy(*ROUTE).agg(
            count("*").alias("message_count"),
            hll_sketch_estimate(hll_sketch_agg("msg_key", _SKETCH_BITS)).alias(
                "distinct_estimate"
            ),
        )
        return start_aggregate(
            estimates, self._changes.append, Run(self._folder, interval)
        )

    def read(self) -> DataFrame:
        """Return the latest message count and distinct key estimate for each route."""
        return get_latest_by_key(self._changes.read(), ROUTE, ["batch_no"]).drop(
            "batch_no"
        )
