"""Fit logistic regressions on encoded flights."""

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, col, count_if, expr, get, lit

from routecast.models.codes import FEATURE_COLUMNS, feature_array
from routecast.models.linear import ABSENT_CLASS_LOGIT, LinearClassifier
from routecast.schema import CLASSES

Task, Result = TypeVar("Task"), TypeVar("Result")

_MAX_CONCURRENT_FITS = 8


@dataclass(frozen=True)
class FitSettings:
    """Regularisation of the standardised coefficients, and stopping criteria. The defaults match the training job."""

    max_iter: int = 10
    reg_param: float = 0.3
    elastic_net: float = 0.8
    tolerance: float = 1e-6


# Weak regularisation, with enough iterations for the predictions to converge.
CONVERGED_FIT_SETTINGS = FitSettings(max_iter=500, reg_param=0.01)


class TrainingSet:
    """Encoded flights with a label from 0 to ``class_count - 1``, reusable across fits.

    A single pass finds the observed classes and the non-constant features. Only those are passed to the optimiser:
    an absent class's intercept would diverge to negative infinity, and a constant feature cannot be standardised.
    """

    def __init__(
        self,
        encoded: DataFrame,
        label: str = "status",
        class_count: int = len(CLASSES),
        balanced: bool = False,
    ) -> None:
        self._encoded = encoded
        self._label = label
        self._balanced = balanced
        sizes = (count_if(col(label) == class_id) for class_id in range(class_count))
        stddevs = (
            expr(f"if(min({name}) < max({name}), stddev_samp({name}), 0)")
            for name in FEATURE_COLUMNS
        )
        self.class_sizes, self.deviations = encoded.agg(
            array(*sizes), array(*stddevs)
        ).first()

    @property
    def size(self) -> int:
        """The number of flights."""
        return sum(self.class_sizes)

    @property
    def classes(self) -> tuple[int, ...]:
        """The classes present in the training set."""
        return tuple(class_id for class_id, size in enumerate(self.class_sizes) if size)

    @property
    def class_weights(self) -> list[float | None]:
        """The sample weight for each class. In a balanced set, all classes have the same total weight."""
        if not self._balanced:
            return [1.0 if size else None for size in self.class_sizes]
        return [
            self.size / (len(self.classes) * size) if size else None
            for size in self.class_sizes
        ]

    def weight(self) -> Column:
        """Return a flight's sample weight based on its label, or null if its class is absent from the training set."""
        return get(lit(self.class_weights), self._label).cast("double")

    def fit(self, settings: FitSettings) -> LinearClassifier:
        """Fit a logistic regression with unpenalised intercepts on the standardised features."""
        features = tuple(
            name for name, stddev in zip(FEATURE_COLUMNS, self.deviations) if stddev
        )
        if len(self.classes) < 2 or not features:
            sizes_and_weights = zip(self.class_sizes, self.class_weights)
            return LinearClassifier.constant(
                [
                    math.log(size * weight) if size else ABSENT_CLASS_LOGIT
                    for size, weight in sizes_and_weights
                ]
            )

        instances = self._encoded.select(
            (array_position(lit(list(self.classes)), col(self._label)) - 1).alias(
                "label"
            ),
            self.weight().alias("weight"),
            array_to_vector(feature_array(features)).alias("features"),
        )
        mllib_model = LogisticRegression(
            family="binomial" if len(self.class_sizes) == 2 else "multinomial",
            weightCol="weight",
            maxIter=settings.max_iter,
            regParam=settings.reg_param,
            elasticNetParam=settings.elastic_net,
            tol=settings.tolerance,
        ).fit(instances)
        return LinearClassifier.from_mllib(
            mllib_model, len(self.class_sizes), self.classes, features
        )


def run_fits(
    fit: Callable[[Task], Result], tasks: Sequence[Task], flights: DataFrame
) -> list[Result]:
    """Apply ``fit`` to each task, concurrently if a single fit on ``flights`` would leave cores idle."""
    spark = flights.sparkSession
    concurrency = (
        2
        * spark.sparkContext.defaultParallelism
        // max(1, flights.rdd.getNumPartitions())
    )
    with ThreadPoolExecutor(max(1, min(concurrency, _MAX_CONCURRENT_FITS))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), task) for task in tasks
        ]
        return [future.result() for future in futures]
