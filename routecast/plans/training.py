"""Train and compare models. All but the standard training job hold out the test set of the hash split."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from routecast.functions.splits import assign_hash_split, is_train
from routecast.jobs.training import promote_if_better, load_training_report, train
from routecast.models import selection
from routecast.models.categorical import fit_categorical
from routecast.models.codes import fit_codes
from routecast.models.fitting import CONVERGED_FIT_SETTINGS, TrainingSet
from routecast.models.tree import fit_tree
from routecast.operators.evaluation import PROBABILITY_COLUMNS
from routecast.operators.frames import create_small_dataframe
from routecast.operators.history import predict_majority_baseline
from routecast.operators.labelling import split_train_test_by_hash, build_training_rows
from routecast.plans.features import training_frame
from routecast.schema import DISRUPTED, DOUBLE, LONG, TEXT, build_schema
from routecast.sources import files
from routecast.sources.dataset import Dataset
from routecast.sources.model_registry import ModelRegistry
from routecast.workspace import new_work_folder

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = build_schema(
    column_name=TEXT,
    **dict.fromkeys(
        (
            "missing_values",
            "missing_after_drop",
            "total_rows",
            "used_rows",
            "train_rows",
        ),
        LONG,
    ),
    train_share=DOUBLE,
    correct_count=LONG,
    test_correct_count=LONG,
)


def train_status_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job with a new model registry and return predictions for all complete flight records."""
    registry = ModelRegistry(spark, new_work_folder(spark, "models"))
    scored_df, _ = train(Dataset(spark, data_dir).flights(), registry)
    return scored_df.select(
        "flight_id", "status", "split", "prediction", *PROBABILITY_COLUMNS
    )


def training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return the report saved with the model, with one row per retained column."""
    registry = ModelRegistry(spark, new_work_folder(spark, "models"))
    _, in_memory_report = train(Dataset(spark, data_dir).flights(), registry)
    # If there are no complete flight records, neither a model nor a report is saved.
    report = load_training_report(registry) or in_memory_report
    row_stats = (
        report.table_rows,
        report.used_rows,
        report.train_rows,
        report.train_share,
    )
    rows = [
        (
            name,
            missing,
            report.missing_after_drop[name],
            *row_stats,
            report.correct_rows,
            report.correct_test_rows,
        )
        for name, missing in report.missing_values.items()
    ]
    return create_small_dataframe(spark, rows, _REPORT_SCHEMA)


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a retrained model with a copy of the current model and select the one with the lower log loss."""
    dataset = Dataset(spark, data_dir)
    registry = ModelRegistry(spark, new_work_folder(spark, "models"))
    current = dataset.models().current()
    registry.save(current.model, current.version, current.saved_at_micros)
    return promote_if_better(dataset.flights(), registry)


def regularization_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features have non-zero coefficients as the regularization strength decreases."""
    train_df, _ = _encode_train_test(training_frame(spark, data_dir))
    return selection.compute_regularisation_path(train_df)


def tune_regularization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare six regularization settings using three-fold cross-validation."""
    labelled_df = training_frame(spark, data_dir)
    return selection.cross_validate(fit_codes(labelled_df).encode(labelled_df))


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the model on each year, training on the preceding years."""
    return selection.backtest_by_year(training_frame(spark, data_dir))


def train_late_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model that treats positive delays as late and score the test set."""
    train_df, test_df = split_train_test_by_hash(
        build_training_rows(Dataset(spark, data_dir).flights(), late_is_positive=True)
    )
    scored_df = fit_categorical(train_df).score(test_df)
    return scored_df.select(
        "flight_id",
        col("status").alias("late_status"),
        "prediction",
        *PROBABILITY_COLUMNS,
    )


def train_weighted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with balanced class weights, so that minority classes get predicted, and score the test set."""
    train_df, test_df = _encode_train_test(training_frame(spark, data_dir))
    train_set = TrainingSet(train_df, balanced=True)
    scored_df = (
        train_set.fit(CONVERGED_FIT_SETTINGS)
        .predict(test_df)
        .withColumn("class_weight", train_set.weight())
    )
    return scored_df.select(
        "flight_id", "status", "class_weight", "prediction", *PROBABILITY_COLUMNS
    )


def train_cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test flight's probability of cancellation or diversion with an unregularized binary classifier."""
    labelled_df = training_frame(spark, data_dir).withColumn(
        "disrupted", (col("status") == DISRUPTED).cast("int")
    )
    train_df, test_df = _encode_train_test(labelled_df)
    classifier = TrainingSet(train_df, label="disrupted", class_count=2).fit(
        replace(CONVERGED_FIT_SETTINGS, reg_param=0.0)
    )
    return classifier.predict(test_df).select(
        "flight_id", "disrupted", col("p1").alias("risk")
    )


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a depth-5 decision tree, write its rules to a text file and assign each complete flight to a leaf."""
    labelled_df = training_frame(spark, data_dir)
    encoder = fit_codes(labelled_df)
    tree = fit_tree(encoder.encode(labelled_df.filter(is_train())))
    rules_file = f"{new_work_folder(spark, 'tree')}/rules.txt"
    files.write_text(spark, rules_file, tree.rules())
    logger.info("the tree's rules are in %s", rules_file)
    scored_df = tree.predict(encoder.encode(labelled_df))
    return scored_df.select(
        "flight_id",
        assign_hash_split().alias("split"),
        "status",
        "leaf_id",
        "prediction",
    )


def route_majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the route's majority class for each test flight, as a baseline for model comparison."""
    return predict_majority_baseline(
        *split_train_test_by_hash(training_frame(spark, data_dir))
    )


def _encode_train_test(labelled_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the encoded train and test sets, with the categorical indexes fitted on both."""
    encoder = fit_codes(labelled_df)
    train_df, test_df = split_train_test_by_hash(labelled_df)
    return encoder.encode(train_df), encoder.encode(test_df)
