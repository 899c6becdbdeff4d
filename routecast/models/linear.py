"""Fitted models as plain values that score batches and streams."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest, struct

from routecast.models.codes import FEATURE_COLUMNS, Codes
from routecast.operators.frames import with_struct_fields
from routecast.schema import CLASSES

# The intercept of a class that had no training flights: finite, yet low enough that it never wins.
ABSENT_CLASS_LOGIT = -1e30


@dataclass(frozen=True)
class LinearClassifier:
    """A logistic regression: per class, an intercept and one coefficient for each of the nine features."""

    intercepts: tuple[float, ...]
    coefficients: tuple[tuple[float, ...], ...]

    @classmethod
    def constant(cls, intercepts: list[float]) -> "LinearClassifier":
        """The model that gives every flight the same scores."""
        return cls(
            tuple(intercepts), ((0.0,) * len(FEATURE_COLUMNS),) * len(intercepts)
        )

    @classmethod
    def from_mllib(
        cls,
        fitted: LogisticRegressionModel,
        class_count: int = len(CLASSES),
        classes: tuple[int, ...] = CLASSES,
        features: tuple[str, ...] = FEATURE_COLUMNS,
    ) -> "LinearClassifier":
        """Take over the weights of an MLlib model whose labels and inputs stand for ``classes`` and ``features``."""
        intercepts, rows = (
            fitted.interceptVector.toArray().tolist(),
            fitted.coefficientMatrix.toArray().tolist(),
        )
        if len(rows) == 1:
            # A binomial fit scores the second class against a first one that is fixed at zero.
            intercepts, rows = [0.0, *intercepts], [[0.0] * len(features), *rows]
        intercept_of = dict(zip(classes, intercepts))
        weights_of = {
            number: dict(zip(features, row, strict=True))
            for number, row in zip(classes, rows)
        }
        return cls(
            tuple(
                intercept_of.get(number, ABSENT_CLASS_LOGIT)
                for number in range(class_count)
            ),
            tuple(
                tuple(
                    weights_of.get(number, {}).get(name, 0.0)
                    for name in FEATURE_COLUMNS
                )
                for number in range(class_count)
            ),
        )

    def scores(self) -> list[Column]:
        """An encoded flight's score for each class."""
        return [
            _linear_score(*weights)
            for weights in zip(self.intercepts, self.coefficients, strict=True)
        ]

    def predict(self, encoded: DataFrame) -> DataFrame:
        """Add the probabilities ``p0``, ``p1``, ... and the likeliest class, the lowest on ties, as ``prediction``.

        This is plain column arithmetic, so it is compiled with the scan and unused outputs cost nothing.
        """
        scores = {
            f"_score{number}": score for number, score in enumerate(self.scores())
        }
        # Taking the top score off all of them keeps the exponentials from overflowing.
        odds = [f"exp({name} - _top)" for name in scores]
        probabilities = {
            f"p{number}": expr(f"{share} / ({' + '.join(odds)})")
            for number, share in enumerate(odds)
        }
        winner = " ".join(
            f"WHEN {name} THEN {number}D" for number, name in enumerate(scores)
        )
        return (
            with_struct_fields(
                encoded, struct(*(score.alias(name) for name, score in scores.items()))
            )
            .withColumn("_top", greatest(*scores))
            .withColumns(
                {**probabilities, "prediction": expr(f"CASE _top {winner} END")}
            )
            .drop("_top", *scores)
        )


@dataclass(frozen=True)
class StatusModel:
    """A classifier with the code indexes that it was trained on, and the sign that made a delay late in its labels."""

    codes: Codes
    classifier: LinearClassifier
    late_is_positive: bool = False

    def score(self, flights: DataFrame) -> DataFrame:
        """Add code indexes, class probabilities and ``prediction`` to complete flights."""
        return self.classifier.predict(self.codes.encode(flights))


@dataclass(frozen=True)
class SavedModel:
    """A model as the registry holds it."""

    version: int
    saved_at_micros: int
    model: StatusModel


def _linear_score(intercept: float, weights: tuple[float, ...]) -> Column:
    terms = " + ".join(
        f"{weight!r}D * {name}"
        for weight, name in zip(weights, FEATURE_COLUMNS, strict=True)
    )
    return expr(f"{intercept!r}D + ({terms})")
