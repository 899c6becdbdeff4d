"""Serve and monitor saved models. All inputs must have values for all nine schedule fields."""

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    timestamp_micros,
    when,
)

from routecast.functions.status import class_name
from routecast.models.codes import INDEX_COLUMNS, Codes
from routecast.models.linear import SavedModel, StatusModel
from routecast.operators.evaluation import outcome
from routecast.operators.frames import union_all
from routecast.schema import INT, LONG, TEXT


def answer(flights: DataFrame, saved: SavedModel) -> DataFrame:
    """Score flights, adding the predicted class name as ``predict`` and the ``model_version`` used."""
    return saved.model.score(flights).select(
        *flights.columns,
        class_name("prediction").alias("predict"),
        lit(saved.version).cast(LONG).alias("model_version"),
    )


def predict_as_of(messages_df: DataFrame, models: Sequence[SavedModel]) -> DataFrame:
    """Score each message with the latest model as of its ``msg_time``, or add nulls if none had been saved yet."""
    sorted_models = sorted(
        models, key=lambda saved: (saved.saved_at_micros, saved.version)
    )
    was_saved = [
        col("msg_time") >= timestamp_micros(lit(saved.saved_at_micros))
        for saved in sorted_models
    ]
    no_model_df, *per_model_dfs = (
        messages_df.filter(started & ~ended)
        for started, ended in pairwise([lit(True), *was_saved, lit(False)])
    )
    unscored_df = no_model_df.withColumns(
        {"predict": lit(None).cast(TEXT), "model_version": lit(None).cast(LONG)}
    )
    return union_all([unscored_df, *map(answer, per_model_dfs, sorted_models)])


def find_corrections(predictions_df: DataFrame, saved: SavedModel) -> DataFrame:
    """Rescore published predictions with ``saved`` and return those where ``predict`` differs from ``old_predict``."""
    rescored_df = answer(
        predictions_df.withColumnRenamed("predict", "old_predict"), saved
    )
    return rescored_df.filter(~col("old_predict").eqNullSafe(col("predict")))


def outcomes_by_model(
    labelled_df: DataFrame, models: Mapping[int | str, Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Return one ``outcome`` row per flight and ``model`` (the key of its scoring function), in a single scan."""
    if not models:
        raise LookupError("there is no model to judge")
    df = labelled_df
    result_columns = [f"_result{i}" for i in range(len(models))]
    for column, (name, score_fn) in zip(result_columns, models.items()):
        result = struct(lit(name).alias("model"), outcome().alias("outcome")).alias(
            column
        )
        # A generator over all columns makes Spark's codegen emit the downstream code as a separate method.
        # A single method for all models would be too large for the JVM to optimise.
        df = score_fn(df).select(*df.columns, result).select(inline(array(struct("*"))))
    return df.select(*labelled_df.columns, inline(array(*result_columns)))


def find_unseen_codes(messages_df: DataFrame, codes: Codes) -> DataFrame:
    """Return codes missing from the model's vocabulary, with their message count and first-seen time."""
    unseen_columns = (
        when(col(index) == codes.sizes[name], col(name)).alias(name)
        for name, index in INDEX_COLUMNS.items()
    )
    return (
        codes.encode(messages_df)
        .select("msg_time", *unseen_columns)
        .unpivot("msg_time", None, "column_name", "code")
        .filter(col("code").isNotNull())
        .groupBy("column_name", "code")
        .agg(count("*").alias("message_count"), F.min("msg_time").alias("first_seen"))
    )


def measure_zero_index_impact(messages_df: DataFrame, model: StatusModel) -> DataFrame:
    """Count messages by the class predicted with the model's code indexes and with every index set to 0.

    The latter simulates a scorer that refits the indexer on each individual message.
    """
    predicted_class = col("prediction").cast(INT)
    baseline_df = model.score(messages_df).withColumn("saved_class", predicted_class)
    zero_index_df = model.classifier.predict(
        baseline_df.withColumns(dict.fromkeys(INDEX_COLUMNS.values(), lit(0.0)))
    )
    by_class_pair = zero_index_df.groupBy(
        "saved_class", predicted_class.alias("zero_index_class")
    )
    return by_class_pair.agg(count("*").alias("message_count"))
