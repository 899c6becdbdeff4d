"""Explain a linear model's predictions by each feature's contribution to the margin over the runner-up class."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    lit,
    struct,
    when,
)

from routecast.models.codes import FEATURE_COLUMNS
from routecast.models.linear import StatusModel
from routecast.operators.frames import with_struct_fields
from routecast.schema import CLASSES, DOUBLE, SCHEDULE_FIELDS


def explain(flights: DataFrame, model: StatusModel) -> DataFrame:
    """Add ``prediction``, ``runner_up`` and a breakdown of the margin between them to complete flights.

    ``base_margin`` is the margin at the feature means of all ``flights``. ``contributions`` lists what each feature's
    deviation from its mean adds to the margin, and ``top_field`` names the largest contributor. Ties go to the first
    class or field.
    """
    encoded = model.codes.encode(flights)
    classifier = model.classifier
    means = [mean or 0.0 for mean in encoded.agg(*map(avg, FEATURE_COLUMNS)).first()]
    base_scores = [
        intercept + sum(weight * mean for weight, mean in zip(weights, means))
        for intercept, weights in zip(classifier.intercepts, classifier.coefficients)
    ]

    def compute_margin(class_values: list[float]) -> Column:
        return lit(class_values)[col("winner")] - lit(class_values)[col("second")]

    contributions = [
        compute_margin(list(weights)) * (col(name) - mean) + 0.0
        for name, mean, weights in zip(
            FEATURE_COLUMNS, means, zip(*classifier.coefficients)
        )
    ]
    other_scores = array(
        *(
            when(col("winner") != class_id, col("scores")[class_id])
            for class_id in CLASSES
        )
    )
    return (
        with_struct_fields(encoded, struct(array(*classifier.scores()).alias("scores")))
        .withColumn("winner", _index_of_highest(col("scores")))
        .withColumn("second", _index_of_highest(other_scores))
        .withColumn("contributions", array(*contributions))
        .select(
            *flights.columns,
            col("winner").cast(DOUBLE).alias("prediction"),
            col("second").cast(DOUBLE).alias("runner_up"),
            compute_margin(base_scores).alias("base_margin"),
            "contributions",
            lit(list(SCHEDULE_FIELDS))[_index_of_highest(col("contributions"))].alias(
                "top_field"
            ),
        )
    )


def _index_of_highest(values: Column) -> Column:
    return (array_position(values, array_max(values)) - 1).cast("int")
