"""A shallow decision tree on the nine features, for use when an interpretable model is needed."""

import re
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from routecast.functions.splits import SPLIT_SEED
from routecast.models.codes import FEATURE_COLUMNS, feature_array
from routecast.schema import DOUBLE, INT
from routecast.workspace import cached

_MAX_BINS = 128


@dataclass(frozen=True)
class StatusTree:
    """A fitted decision tree; ``fitted`` is None if the training set was empty."""

    fitted: DecisionTreeClassificationModel | None

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add each flight's ``leaf_id`` and ``prediction``; both are null if no tree was fitted."""
        if self.fitted is None:
            scored_df = encoded_df.withColumns(
                {"leaf_id": lit(None), "prediction": lit(None)}
            )
        else:
            scored_df = self.fitted.transform(_with_feature_vector(encoded_df))
        return scored_df.select(
            *encoded_df.columns,
            col("leaf_id").cast(INT),
            col("prediction").cast(DOUBLE)
        )

    def rules(self) -> str:
        """Format the tree as indented if/else rules using feature names."""
        if self.fitted is None:
            return ""
        _, body = self.fitted.toDebugString.split("\n", 1)
        return re.sub(
            r"feature (\d+)", lambda match: FEATURE_COLUMNS[int(match[1])], body
        )


def fit_tree(encoded_df: DataFrame, max_depth: int = 5) -> StatusTree:
    """Fit a decision tree that predicts ``status``."""
    if encoded_df.isEmpty():
        return StatusTree(None)
    estimator = DecisionTreeClassifier(
        labelCol="status",
        leafCol="leaf_id",
        maxDepth=max_depth,
        maxBins=_MAX_BINS,
        seed=SPLIT_SEED,
    )
    # Cache the input because MLlib scans it four times before building the first level.
    with cached(encoded_df.select(*FEATURE_COLUMNS, "status")) as train_df:
        return StatusTree(estimator.fit(_with_feature_vector(train_df)))


def _with_feature_vector(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.withColumn("features", array_to_vector(feature_array()))
