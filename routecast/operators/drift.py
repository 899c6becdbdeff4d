"""Measure feature drift between the training data and the flights being scored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    lit,
    posexplode,
    shiftright,
    struct,
    try_divide,
)

from routecast.operators.frames import union_all, pad_with_null_rows
from routecast.operators.running import with_running_aggregates
from routecast.schema import CODE_FIELDS, LONG, SCHEDULE_FIELDS
from routecast.workspace import checkpoint_dataframe

# Splits the 32-bit integer range into at most 2^16 blocks of at most 2^16 distinct values.
_BLOCK_BITS = 16


def compute_schedule_drift(table_df: DataFrame, topic_df: DataFrame) -> DataFrame:
    """Compare the per-field distributions of two DataFrames of complete schedules.

    ``total_variation`` is half the sum of absolute differences in relative frequency. ``max_cdf_gap`` is the
    Kolmogorov-Smirnov distance, for numeric fields only. Both are null if either input is empty.
    """
    schedules_df = union_all(
        df.select(*SCHEDULE_FIELDS, lit(in_table).alias("in_table"))
        for df, in_table in ((table_df, True), (topic_df, False))
    )
    unpivoted_df = _unpivot_fields(schedules_df)
    counts_df = checkpoint_dataframe(
        unpivoted_df.groupBy("field", "code", "number").agg(
            count_if("in_table").alias("table_count"),
            count_if(~col("in_table")).alias("topic_count"),
        )
    )
    table_count = col("table_count")
    topic_count = col("topic_count")
    totals = (
        counts_df.filter(col("field") == 0)
        .agg(F.sum(table_count), F.sum(topic_count))
        .first()
    )
    table_rows, topic_rows = (lit(total or 0).cast(LONG) for total in totals)

    def abs_proportion_diff(table_freq: Column, topic_freq: Column) -> Column:
        return F.abs(
            try_divide(table_freq, table_rows) - try_divide(topic_freq, topic_rows)
        )

    is_code = col("field").isin([SCHEDULE_FIELDS.index(name) for name in CODE_FIELDS])
    numeric_df = (
        with_running_aggregates(
            counts_df.filter(~is_code),
            keys=["field"],
            order=["number"],
            measures={
                "table_below": (F.sum, table_count),
                "topic_below": (F.sum, topic_count),
            },
            block=shiftright("number", _BLOCK_BITS),
        )
        .fillna(0, ["table_below", "topic_below"])
        .withColumn(
            "cdf_gap",
            abs_proportion_diff(
                col("table_below") + table_count, col("topic_below") + topic_count
            ),
        )
    )
    return (
        pad_with_null_rows(
            union_all([numeric_df, counts_df.filter(is_code)]),
            "field",
            len(SCHEDULE_FIELDS),
        )
        .groupBy(get(lit(list(SCHEDULE_FIELDS)), "field").alias("column_name"))
        .agg(
            table_rows.alias("table_rows"),
            topic_rows.alias("topic_rows"),
            (F.sum(abs_proportion_diff(table_count, topic_count)) / 2).alias(
                "total_variation"
            ),
            F.max("cdf_gap").alias("max_cdf_gap"),
        )
    )


def _unpivot_fields(schedules_df: DataFrame) -> DataFrame:
    """Unpivot to one row per flight and ``field`` index, with the value in either ``code`` or ``number``.

    The unused column holds an empty string or 0 instead of null, since Spark groups by null keys far more slowly.
    """
    value_structs = (
        (
            struct(col(name).alias("code"), lit(0).alias("number"))
            if name in CODE_FIELDS
            else struct(lit("").alias("code"), col(name).alias("number"))
        )
        for name in SCHEDULE_FIELDS
    )
    exploded_df = schedules_df.select(
        "in_table", posexplode(array(*value_structs)).alias("field", "cell")
    )
    return exploded_df.select("field", "cell.*", "in_table")
