"""Match requests to subsequent answers without a range join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    posexplode,
    unix_micros,
    when,
)

from routecast.operators.running import with_running_aggregates
from routecast.schema import BOOLEAN, LONG, MESSAGE_ID, build_schema

# Store the time as a long, because Spark writes timestamps in a format that prevents Parquet data skipping.
ENVELOPE_SCHEMA = build_schema(
    msg_partition=LONG,
    msg_offset=LONG,
    msg_key=LONG,
    sent_micros=LONG,
    is_answer=BOOLEAN,
)


def extract_envelopes(requests_df: DataFrame, answers_df: DataFrame) -> DataFrame:
    """Extract the partition, offset, key and time of keyed messages in both topics. Supports batch and streaming."""

    def to_envelopes(messages_df: DataFrame, is_answer: bool) -> DataFrame:
        new_columns = {
            "sent_micros": unix_micros("msg_time"),
            "is_answer": lit(is_answer),
        }
        return (
            messages_df.filter(isnotnull("msg_key"))
            .withColumns(new_columns)
            .select(*ENVELOPE_SCHEMA.names)
        )

    return to_envelopes(requests_df, is_answer=False).union(
        to_envelopes(answers_df, is_answer=True)
    )


def count_answers_within(envelopes_df: DataFrame, max_wait_micros: int) -> DataFrame:
    """For each request, count answers with the same key within the wait window and compute the lag to the first.

    Both window bounds are inclusive. A range join would pair every request of a hot key with every answer.
    Instead, each request emits a probe row at the start of its window and one just past the end. A running count
    gives the number of answers at or after each probe, and the difference is the number within the window.
    """
    sent_at = col("sent_micros")
    is_answer = col("is_answer")
    is_start = col("probe") == 0
    timestamps = when(is_answer, array(sent_at)).otherwise(
        array(sent_at, sent_at + max_wait_micros + 1)
    )
    running_df = with_running_aggregates(
        envelopes_df.select(
            *MESSAGE_ID,
            "msg_key",
            is_answer,
            posexplode(timestamps).alias("probe", "micros")
        ),
        keys=["msg_key"],
        order=[desc("micros"), is_answer.desc(), *MESSAGE_ID],
        measures={
            "later_answers": (F.sum, when(is_answer, 1)),
            "next_answer": (F.min, when(is_answer, col("micros"))),
        },
    )
    later_answers = coalesce("later_answers", lit(0))
    lag = col("next_answer") - col("micros")
    return (
        running_df.filter(~is_answer)
        .groupBy(*MESSAGE_ID, "msg_key")
        .agg(
            F.sum(when(is_start, later_answers).otherwise(-later_answers)).alias(
                "answer_count"
            ),
            F.min(when(is_start & (lag <= max_wait_micros), lag)).alias("lag_micros"),
        )
        .selectExpr(
            *MESSAGE_ID, "msg_key", "answer_count", "lag_micros div 1000 AS lag_ms"
        )
    )
