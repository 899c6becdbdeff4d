"""Score complete flight records with the saved models and evaluate the predictions."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from routecast.functions.splits import TEST, is_train
from routecast.functions.status import class_name
from routecast.models.explanation import explain
from routecast.models.linear import SavedModel
from routecast.models.serving import answer, outcomes_by_model
from routecast.operators import evaluation
from routecast.plans.features import training_frame
from routecast.schema import ON_TIME, PREDICTION_SCHEMA, SCHEDULE_FIELDS
from routecast.sources.dataset import Dataset
from routecast.sources.model_registry import MODEL_BATCH_SIZE
from routecast.workspace import checkpoint_dataframe


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's class probabilities, predicted class and class name from the current model."""
    return _score_with_current_model(spark, data_dir).select(
        "flight_id",
        *evaluation.PROBABILITY_COLUMNS,
        "prediction",
        class_name("prediction").alias("predict"),
    )


def prediction_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-field record that the scorer would publish for each flight in the table."""
    predictions = answer(
        training_frame(spark, data_dir), Dataset(spark, data_dir).models().current()
    )
    return predictions.select("flight_id", *PREDICTION_SCHEMA.names)


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's contribution to the margin between a flight's predicted class and the runner-up."""
    explanations = explain(
        training_frame(spark, data_dir),
        Dataset(spark, data_dir).models().current().model,
    )
    return explanations.select(
        "flight_id",
        "prediction",
        "runner_up",
        "base_margin",
        "contributions",
        "top_field",
    )


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and log loss for every saved model, on all flights and on the hash-based test split."""
    scopes = when(is_train(), lit(["all"])).otherwise(lit(["all", TEST]))
    labelled = training_frame(spark, data_dir).withColumn("scopes", scopes)

    def evaluate_models(models: list[SavedModel]) -> DataFrame:
        outcomes = outcomes_by_model(
            labelled, {saved.version: saved.model.score for saved in models}
        ).select(
            col("model").cast("bigint").alias("model_version"),
            explode("scopes").alias("scope"),
            "outcome",
        )
        return evaluation.compute_quality_metrics(outcomes, "model_version", "scope")

    model_history = Dataset(spark, data_dir).models().history()
    metrics = evaluate_models(list(islice(model_history, MODEL_BATCH_SIZE)))
    while model_batch := list(islice(model_history, MODEL_BATCH_SIZE)):
        metrics = checkpoint_dataframe(metrics).union(evaluate_models(model_batch))
    return metrics


def correct_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights that the current model classifies correctly."""
    correct = _score_with_current_model(spark, data_dir).filter(evaluation.is_correct())
    return correct.select("flight_id", *SCHEDULE_FIELDS, "status")


def wrong_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights that the current model misclassifies."""
    misclassified = _score_with_current_model(spark, data_dir).filter(
        ~evaluation.is_correct()
    )
    return misclassified.select("flight_id", *SCHEDULE_FIELDS, "status", "prediction")


def correct_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights that the current model correctly classifies as on time, with the predicted probability."""
    on_time = training_frame(spark, data_dir).filter(col("status") == ON_TIME)
    scored = Dataset(spark, data_dir).models().current().model.score(on_time)
    return scored.filter(evaluation.is_correct()).select(
        "flight_id", *SCHEDULE_FIELDS, "p0"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's confusion matrix with per-class precision, recall and F1."""
    return evaluation.compute_confusion_matrix(
        _score_with_current_model(spark, data_dir)
    )


def accuracy_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current model's accuracy with the majority-class baseline by carrier, airport and month."""
    return evaluation.sliced_accuracy(_score_with_current_model(spark, data_dir))


def class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's one-vs-rest ROC AUC for each class."""
    return evaluation.one_vs_rest_auc(_score_with_current_model(spark, data_dir))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current model's predicted probabilities with observed class frequencies."""
    return evaluation.calibration(_score_with_current_model(spark, data_dir))


def _score_with_current_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Dataset(spark, data_dir)
        .models()
        .current()
        .model.score(training_frame(spark, data_dir))
    )
