"""Evaluation metrics for model predictions.

A *scored* DataFrame has the true ``status``, the ``prediction`` and the class probabilities ``p0`` to ``p3``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from routecast.functions.status import status
from routecast.operators.frames import get_latest_by_key, pad_with_null_rows
from routecast.schema import CLASSES, CODE_FIELDS, MESSAGE_ORDER, ROUTE

PROBABILITY_COLUMNS = tuple(f"p{label}" for label in CLASSES)

_PROBABILITY_FLOOR = 1e-15


def is_correct() -> Column:
    """Return whether the predicted class matches the true class."""
    return col("status") == col("prediction")


def outcome() -> Column:
    """Build a struct of ``correct`` and ``loss``, the negative log probability of the true class."""
    true_class_prob = get(array(*PROBABILITY_COLUMNS), "status")
    loss = -log(greatest(true_class_prob, lit(_PROBABILITY_FLOOR)))
    return struct(is_correct().alias("correct"), loss.alias("loss"))


def compute_quality_metrics(outcomes_df: DataFrame, *group_columns: str) -> DataFrame:
    """Compute accuracy and mean log loss from the ``outcome`` column, per group or over all rows."""
    totals_df = outcomes_df.groupBy(*group_columns).agg(
        count("*").alias("flight_count"),
        count_if("outcome.correct").alias("correct_count"),
        avg("outcome.loss").alias("log_loss"),
    )
    accuracy = try_divide("correct_count", "flight_count").alias("accuracy")
    return totals_df.select(
        *group_columns, "flight_count", "correct_count", accuracy, "log_loss"
    )


def compute_confusion_matrix(scored_df: DataFrame) -> DataFrame:
    """Return one row per true class with counts by predicted class, plus precision, recall and F1."""
    cells_df = scored_df.groupBy(
        col("status").alias("actual"), col("prediction").cast("int").alias("predicted")
    ).count()
    # Each cell contributes to the recall of its true class and the precision of its predicted class.
    by_class_df = cells_df.withColumn(
        "status", explode(array_distinct(array("actual", "predicted")))
    )

    def count_flights(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_actual = col("actual") == col("status")
    is_predicted = col("predicted") == col("status")
    actual = count_flights(is_actual)
    predicted = count_flights(is_predicted)
    true_positives = count_flights(is_actual & is_predicted)
    return (
        pad_with_null_rows(by_class_df, "status", len(CLASSES))
        .groupBy("status")
        .agg(
            *(
                count_flights(is_actual & (col("predicted") == label)).alias(
                    f"predicted_{label}"
                )
                for label in CLASSES
            ),
            try_divide(true_positives, predicted).alias("class_precision"),
            try_divide(true_positives, actual).alias("class_recall"),
            try_divide(2 * true_positives, predicted + actual).alias("f1"),
        )
    )


def sliced_accuracy(
    scored_df: DataFrame, columns: Sequence[str] = (*CODE_FIELDS, "month")
) -> DataFrame:
    """Compute accuracy and the majority-class baseline for each value of each of ``columns``."""
    by_class_df = (
        scored_df.select(
            "status",
            is_correct().alias("correct"),
            *(col(name).cast("string") for name in columns),
        )
        .unpivot(["status", "correct"], list(columns), "slice_column", "slice_value")
        .groupBy("slice_column", "slice_value", "status")
        .agg(count("*").alias("flights"), count_if("correct").alias("hits"))
    )
    return by_class_df.groupBy("slice_column", "slice_value").agg(
        F.sum("flights").alias("flight_count"),
        F.sum("hits").alias("correct_count"),
        (F.sum("hits") / F.sum("flights")).alias("accuracy"),
        (F.max("flights") / F.sum("flights")).alias("majority_share"),
    )


def one_vs_rest_auc(scored_df: DataFrame, id_column: str = "flight_id") -> DataFrame:
    """Compute the exact ROC AUC for each class using rank sums instead of pairwise comparisons.

    Each positive is ranked twice, before and after the negatives it ties with, so a tie counts as one half.
    """
    positive_rows = col("stands").cast("double")
    concordant_in_block = (
        col("place_sum")
        - positive_rows * col("first_place")
        - positive_rows * (positive_rows - 1) / 2
    )
    negatives_before = F.sum("negatives").over(
        Window.partitionBy("class_no").orderBy("block")
    ) - col("negatives")
    blocks_df = _summarise_sorted_blocks(scored_df, id_column).withColumn(
        "pairs_won", concordant_in_block + positive_rows * negatives_before
    )
    return (
        pad_with_null_rows(blocks_df, "class_no", len(CLASSES))
        .fillna(0)
        .groupBy("class_no")
        .agg(
            expr("sum(stands) div 2").alias("positives"),
            F.sum("negatives").alias("negatives"),
            try_divide(
                F.sum("pairs_won"), F.sum(positive_rows) * F.sum("negatives")
            ).alias("auc"),
        )
    )


def calibration(scored_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the mean predicted probability and observed frequency for each class and probability bin."""
    bin_no = least(floor(col("probability") * num_bins), lit(num_bins - 1)).cast("int")
    return (
        _explode_by_class(scored_df)
        .groupBy("class_no", bin_no.alias("bin_no"))
        .agg(
            count("*").alias("flight_count"),
            avg("probability").alias("mean_probability"),
            (count_if("is_class") / count("*")).alias("observed_share"),
        )
    )


def published_vs_actual(predictions_df: DataFrame, flights_df: DataFrame) -> DataFrame:
    """Count predicted, actual and correct flights by route and class, using each one's latest published prediction."""
    valid_df = predictions_df.filter(
        "msg_key IS NOT NULL AND predicted_class IS NOT NULL"
    ).select(col("msg_key").alias("flight_id"), *MESSAGE_ORDER, "predicted_class")
    matched_df = get_latest_by_key(valid_df, ["flight_id"], MESSAGE_ORDER).join(
        flights_df.select("flight_id", *ROUTE, status().alias("status")), "flight_id"
    )
    is_predicted = col("predicted_class") == col("class_no")
    is_actual = col("status") == col("class_no")
    return (
        matched_df.withColumn(
            "class_no", explode(array_distinct(array("predicted_class", "status")))
        )
        .groupBy(*ROUTE, "class_no")
        .agg(
            count_if(is_predicted).alias("predicted_count"),
            count_if(is_actual).alias("actual_count"),
            count_if(is_predicted & is_actual).alias("correct_count"),
        )
    )


def _summarise_sorted_blocks(scored_df: DataFrame, id_column: str) -> DataFrame:
    """Sort each class's probabilities with one range shuffle and aggregate each sorted block into one row.

    ``id_column`` is a tiebreaker that lets long runs of equal probabilities be split across partitions.
    """
    tie_offsets = when(col("is_class"), lit([-1, 1])).otherwise(lit([0]))
    is_positive = col("side") != 0
    # Equivalent to ordering by class first, but Spark sorts faster with a high-cardinality leading key.
    sort_keys = (2 * col("class_no") + col("probability"), "probability", "side")
    # The low 33 bits of a generated ID are the row's position within its partition.
    position = monotonically_increasing_id() % (1 << 33)
    return (
        _explode_by_class(scored_df, id_column)
        .select(
            id_column, "class_no", "probability", explode(tie_offsets).alias("side")
        )
        .repartitionByRange(*sort_keys, id_column)
        .sortWithinPartitions(*sort_keys)
        .withColumns({"block": spark_partition_id(), "place": position})
        .groupBy("class_no", "block")
        .agg(
            count_if(is_positive).alias("stands"),
            count_if(~is_positive).alias("negatives"),
            F.sum(when(is_positive, col("place")).otherwise(0)).alias("place_sum"),
            F.min("place").alias("first_place"),
        )
    )


def _explode_by_class(scored_df: DataFrame, *extra_columns: str) -> DataFrame:
    probabilities = posexplode(array(*PROBABILITY_COLUMNS)).alias(
        "class_no", "probability"
    )
    return scored_df.select("status", probabilities, *extra_columns).withColumn(
        "is_class", col("status") == col("class_no")
    )
