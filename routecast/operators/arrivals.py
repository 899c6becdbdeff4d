"""Metrics for out-of-order messages in a topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    shiftright,
    unix_micros,
)

from routecast.operators.running import with_running_aggregates

# Offsets are unique within a partition, so a block has at most 2^14 messages.
_BLOCK_BITS = 14


def compute_partition_lateness(messages_df: DataFrame) -> DataFrame:
    """Return the message count, offset range, late message count and maximum lateness per ``topic`` and partition.

    Lateness is how far a message's timestamp falls behind the latest timestamp at any lower offset.
    """
    partition_keys = ("topic", "msg_partition")
    sent_at = unix_micros("msg_time")
    running_df = with_running_aggregates(
        messages_df.select(*partition_keys, "msg_offset", "msg_time"),
        keys=partition_keys,
        order=["msg_offset"],
        measures={"newest_before": (F.max, sent_at)},
        block=shiftright("msg_offset", _BLOCK_BITS),
    )
    return (
        running_df.withColumn(
            "lateness", greatest(col("newest_before") - sent_at, lit(0))
        )
        .groupBy(*partition_keys)
        .agg(
            count("*").alias("message_count"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count_if(col("lateness") > 0).alias("late_messages"),
            expr("max(lateness) div 1000").alias("max_lateness_ms"),
        )
    )
