"""Build labelled training data from the flight table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from routecast.functions.splits import TRAIN, is_train
from routecast.functions.status import status
from routecast.operators.frames import scalar_sum
from routecast.schema import SCHEDULE_FIELDS


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return df.toDF(*(name.lower() for name in df.columns))


def drop_incomplete(
    df: DataFrame, fields: Sequence[str] = SCHEDULE_FIELDS
) -> DataFrame:
    """Drop rows with a null in any of ``fields``. Unlike ``dropna``, this filter is pushed down to the scan."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in fields))


def label_schedules(flights: DataFrame, late_is_positive: bool = False) -> DataFrame:
    """Select each flight's ``flight_id`` (if the column exists), schedule fields and status label."""
    flights = lowercase_column_names(flights)
    id_cols = ["flight_id"] if "flight_id" in flights.columns else []
    return flights.select(
        *id_cols, *SCHEDULE_FIELDS, status(late_is_positive).alias("status")
    )


def build_training_rows(
    flights: DataFrame, late_is_positive: bool = False
) -> DataFrame:
    """Label the flights that have all schedule fields. Flights with a null delay or flag are retained."""
    return drop_incomplete(label_schedules(flights, late_is_positive))


def split_train_test_by_hash(flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split flights into train and test sets by hash."""
    return flights.filter(is_train()), flights.filter(~is_train())


def crosstab_delay_sign(flights: DataFrame) -> DataFrame:
    """Cross-tabulate flight classes under the two delay sign conventions."""
    by_status = flights.groupBy(
        status().alias("status"), status(late_is_positive=True).alias("late_status")
    )
    counts = by_status.agg(count("*").alias("flight_count"))
    return counts.withColumn(
        "share", col("flight_count") / scalar_sum(counts, "flight_count")
    )


def compute_class_balance(labelled: DataFrame) -> DataFrame:
    """Count flights by ``split`` and ``status``, with class shares per split and each split's share of the total."""
    counts = labelled.groupBy("split", "status").agg(count("*").alias("flight_count"))
    split_size = F.sum("flight_count").over(Window.partitionBy("split"))
    return counts.withColumns(
        {
            "class_share": col("flight_count") / split_size,
            "split_share": split_size / scalar_sum(counts, "flight_count"),
        }
    )


def compute_split_sizes(labelled: DataFrame) -> DataFrame:
    """Return one row with the total flight count and the training set's count and share."""
    sizes = labelled.agg(
        count("*").alias("flight_count"),
        count_if(col("split") == TRAIN).alias("train_flights"),
    )
    return sizes.withColumn("train_share", try_divide("train_flights", "flight_count"))
