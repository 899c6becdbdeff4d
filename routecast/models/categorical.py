"""A logistic regression that treats carriers, airports, months and hours as unordered categories.

The ridge penalty is equivalent to a normal prior on each category's effect on the log odds. Effects vary far more by
hour than by month, so every field has its own prior, whose scale is estimated from the training data. Rare
categories are shrunk towards zero, and the regularisation weakens as the training set grows.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    greatest,
    lit,
    posexplode,
    when,
)

from routecast.functions.dates import hhmm_to_hour
from routecast.operators.evaluation import PROBABILITY_COLUMNS
from routecast.schema import CLASSES, CODE_FIELDS
from routecast.workspace import checkpoint_dataframe

CATEGORY_FIELDS = (*CODE_FIELDS, "month", "hour")

# Coefficients are held on the driver and sent to every task, so input with more categories than this is rejected.
MAX_CATEGORIES = 1_000_000

# A minimum scale lets an individual category have an effect even when its field has little effect overall.
_MIN_PRIOR_SCALE = 0.1

# A prior scale of 1 per this many miles leaves the distance coefficient effectively unregularised.
_MILES_PER_UNIT = 100


@dataclass(frozen=True)
class CategoricalModel:
    """The classes seen in training and the fitted pipeline, which is ``None`` if there were fewer than two."""

    classes: tuple[int, ...]
    stages: PipelineModel | None

    def score(self, flights: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``p0`` to ``p3``. A category unseen in training has no effect."""
        if self.stages is None:
            scored = flights
            seen_class_probs = lit([1 / len(self.classes)] * len(self.classes))
        else:
            scored = self.stages.transform(_with_inputs(_with_hour(flights)))
            seen_class_probs = vector_to_array("probability")
        probabilities = (
            (
                col("seen")[self.classes.index(class_id)]
                if class_id in self.classes
                else lit(0.0)
            ).alias(name)
            for class_id, name in enumerate(PROBABILITY_COLUMNS)
        )
        predicted_class = (
            array_position(array(*PROBABILITY_COLUMNS), greatest(*PROBABILITY_COLUMNS))
            - 1
        )
        return (
            scored.withColumn("seen", seen_class_probs)
            .select(*flights.columns, *probabilities)
            .withColumn("prediction", predicted_class.cast("double"))
        )


def fit_categorical(labelled: DataFrame) -> CategoricalModel:
    """Fit a model that predicts ``status`` from the distance and one-hot encoded categories.

    Flights with identical features and label are aggregated into one weighted row, so the cost of an iteration
    scales with the size of the timetable rather than the number of flights.
    """
    grouped = _with_hour(labelled).groupBy(*CATEGORY_FIELDS, "distance", "status")
    weighted_rows = _with_inputs(
        checkpoint_dataframe(grouped.agg(F.count("*").alias("flights")))
    )
    class_sizes = dict(sorted(weighted_rows.groupBy("status").sum("flights").collect()))
    if len(class_sizes) < 2:
        return CategoricalModel(tuple(class_sizes) or CLASSES, None)

    regression = LogisticRegression(
        family="multinomial",
        weightCol="flights",
        standardization=False,
        regParam=1 / sum(class_sizes.values()),
        tol=1e-5,
    )
    pipeline = Pipeline(
        stages=[
            *_build_feature_stages(_estimate_prior_scales(weighted_rows, class_sizes)),
            regression,
        ]
    )
    label = array_position(lit(list(class_sizes)), col("status")) - 1
    return CategoricalModel(
        tuple(class_sizes), pipeline.fit(weighted_rows.withColumn("label", label))
    )


def _estimate_prior_scales(
    weighted_rows: DataFrame, class_sizes: Mapping[int, int]
) -> dict[str, float]:
    """Map each category in the training data to the estimated prior scale of its field."""
    total = sum(class_sizes.values())
    class_counts = (
        F.sum(when(col("status") == class_id, col("flights")).otherwise(0))
        for class_id in class_sizes
    )
    category_counts = sorted(
        weighted_rows.select(
            "status", "flights", posexplode("categories").alias("field", "category")
        )
        .groupBy("field", "category")
        .agg(F.sum("flights").alias("size"), array(*class_counts).alias("by_class"))
        .limit(MAX_CATEGORIES + 1)
        .collect()
    )
    if len(category_counts) > MAX_CATEGORIES:
        raise ValueError(
            f"the flights have over {MAX_CATEGORIES} categories; consolidate their codes first"
        )
    class_proportions = [size / total for size in class_sizes.values()]
    field_scales = {
        field: _estimate_effect_scale(
            [row for row in category_counts if row.field == field], class_proportions
        )
        for field in {row.field for row in category_counts}
    }
    return {
        row.category: max(field_scales[row.field], _MIN_PRIOR_SCALE)
        for row in category_counts
    }


def _estimate_effect_scale(
    category_counts: Sequence[Row], class_proportions: Sequence[float]
) -> float:
    """Estimate the scale of one field's category effects from the excess of chi-squared over its null expectation."""
    chi_squared = sum(
        (count - row.size * proportion) ** 2 / (row.size * proportion)
        for row in category_counts
        for count, proportion in zip(row.by_class, class_proportions, strict=True)
    )
    excess = max(0.0, chi_squared - len(category_counts) * (len(class_proportions) - 1))
    impurity = 1 - sum(proportion**2 for proportion in class_proportions)
    return math.sqrt(excess / (impurity * sum(row.size for row in category_counts)))


def _build_feature_stages(prior_scales: Mapping[str, float]) -> list[Transformer]:
    """Build stages that multiply each one-hot feature by its prior scale, so one ridge penalty suits all fields."""
    return [
        CountVectorizerModel.from_vocabulary(
            list(prior_scales), inputCol="categories", outputCol="indicators"
        ),
        VectorAssembler(inputCols=["indicators", "length"], outputCol="unscaled"),
        ElementwiseProduct(
            scalingVec=Vectors.dense([*prior_scales.values(), 1]),
            inputCol="unscaled",
            outputCol="features",
        ),
    ]


def _with_hour(flights: DataFrame) -> DataFrame:
    return flights.withColumn("hour", hhmm_to_hour("crsdeptime"))


def _with_inputs(flights: DataFrame) -> DataFrame:
    def format_category(name: str) -> Column:
        return concat(lit(f"{name}="), col(name).cast("string"))

    categories = array(*map(format_category, CATEGORY_FIELDS))
    return flights.withColumns(
        {"categories": categories, "length": col("distance") / _MILES_PER_UNIT}
    )
