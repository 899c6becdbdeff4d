"""Hyperparameter tuning and validation for the four-class model."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from routecast.functions.splits import hash_bucket
from routecast.models.codes import FEATURE_COLUMNS, count_codes, fit_codes_from_counts
from routecast.models.fitting import CONVERGED_FIT_SETTINGS, FitSettings, run_fits
from routecast.models.linear import LinearClassifier
from routecast.models.newton import fit_grid_on_subsets
from routecast.models.serving import outcomes_by_model
from routecast.operators.evaluation import compute_quality_metrics
from routecast.operators.frames import create_small_dataframe
from routecast.schema import (
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    SCHEDULE_FIELDS,
    TEXT,
    build_schema,
)
from routecast.workspace import checkpoint_dataframe, materialize_to_parquet

REG_PARAMS = (0.3, 0.1, 0.01)
ELASTIC_NETS = (0.8, 0.0)

# Weights converge more slowly than predictions: shifting a feature's weight in all classes changes no probability.
_WEIGHT_TOLERANCE = 1e-10

_WEIGHT_SCHEMA = build_schema(
    reg_param=DOUBLE, status=INT, feature_name=TEXT, weight=DOUBLE, train_flights=LONG
)
_TRIAL_SCHEMA = build_schema(
    reg_param=DOUBLE,
    elastic_net=DOUBLE,
    flight_count=LONG,
    log_loss=DOUBLE,
    accuracy=DOUBLE,
    is_best=BOOLEAN,
)
_BACKTEST_SCHEMA = build_schema(
    test_year=INT,
    train_flights=LONG,
    test_flights=LONG,
    accuracy=DOUBLE,
    log_loss=DOUBLE,
)


class _EvaluationMetrics(NamedTuple):
    flight_count: int = 0
    log_loss: float | None = None
    accuracy: float | None = None


def compute_regularisation_path(
    encoded_df: DataFrame, reg_params: Sequence[float] = REG_PARAMS
) -> DataFrame:
    """Return the standardised weight for each feature and class at each regularisation strength."""
    grid = [
        replace(CONVERGED_FIT_SETTINGS, reg_param=value, tolerance=_WEIGHT_TOLERANCE)
        for value in reg_params
    ]
    train_df = materialize_to_parquet(
        encoded_df.select(*FEATURE_COLUMNS, "status"), "encoded"
    )
    ((train_stats, classifiers),) = fit_grid_on_subsets(train_df, [lit(True)], grid)
    weights = [
        (reg_param, label, name, coefficient * stddev, train_stats.class_sizes.sum())
        for reg_param, classifier in zip(reg_params, classifiers)
        for label in train_stats.class_sizes.nonzero()[0]
        for name, coefficient, stddev in zip(
            SCHEDULE_FIELDS, classifier.coefficients[label], train_stats.deviations
        )
    ]
    return create_small_dataframe(encoded_df.sparkSession, weights, _WEIGHT_SCHEMA)


def cross_validate(
    encoded_df: DataFrame,
    reg_params: Sequence[float] = REG_PARAMS,
    elastic_nets: Sequence[float] = ELASTIC_NETS,
    num_folds: int = 3,
) -> DataFrame:
    """Run k-fold cross-validation and return out-of-fold log loss and accuracy for each regularisation setting."""
    grid = [
        replace(CONVERGED_FIT_SETTINGS, reg_param=reg, elastic_net=l1_ratio)
        for reg, l1_ratio in product(reg_params, elastic_nets)
    ]
    df = materialize_to_parquet(
        encoded_df.select(
            *FEATURE_COLUMNS, "status", (hash_bucket() % num_folds).alias("fold")
        ),
        "folds",
    )
    fold_fits = fit_grid_on_subsets(
        df, [col("fold") != fold for fold in range(num_folds)], grid
    )
    fold_metrics = run_fits(
        lambda fold: _evaluate_classifiers(
            df.filter(col("fold") == fold), fold_fits[fold][1]
        ),
        range(num_folds),
        df,
    )
    metrics = {
        settings: _pool_fold_metrics(by_fold)
        for settings, by_fold in zip(grid, zip(*fold_metrics))
    }
    best = min(grid, key=lambda settings: metrics[settings].log_loss or 0.0)
    results = [
        (settings.reg_param, settings.elastic_net, *metrics[settings], settings is best)
        for settings in grid
    ]
    return create_small_dataframe(encoded_df.sparkSession, results, _TRIAL_SCHEMA)


def backtest_by_year(
    labelled_df: DataFrame, settings: FitSettings = CONVERGED_FIT_SETTINGS
) -> DataFrame:
    """Run an expanding-window backtest by year, fitting both the model and the code indexes on prior years only."""
    df = materialize_to_parquet(
        labelled_df.select(*SCHEDULE_FIELDS, "status").sortWithinPartitions("year"),
        "years",
    )
    counts_df = checkpoint_dataframe(count_codes(df, "year"))
    years = sorted(row.year for row in counts_df.select("year").distinct().collect())

    def evaluate_year(year: int) -> tuple:
        is_train = col("year") < year
        train_counts = counts_df.filter(is_train).groupBy("column_name", "code")
        codes = fit_codes_from_counts(
            train_counts.agg(F.sum("flight_count").alias("flight_count"))
        )
        ((train_stats, classifiers),) = fit_grid_on_subsets(
            codes.encode(df.filter(is_train)), [lit(True)], [settings]
        )
        (metrics,) = _evaluate_classifiers(
            codes.encode(df.filter(col("year") == year)), classifiers
        )
        return (
            year,
            train_stats.class_sizes.sum(),
            metrics.flight_count,
            metrics.accuracy,
            metrics.log_loss,
        )

    return create_small_dataframe(
        labelled_df.sparkSession,
        run_fits(evaluate_year, years[1:], df),
        _BACKTEST_SCHEMA,
    )


def _evaluate_classifiers(
    encoded_df: DataFrame, classifiers: Sequence[LinearClassifier]
) -> list[_EvaluationMetrics]:
    """Evaluate all classifiers in a single scan."""
    outcomes_df = outcomes_by_model(
        encoded_df, {i: classifier.predict for i, classifier in enumerate(classifiers)}
    )
    metrics_by_model = {
        row[0]: row[1:]
        for row in compute_quality_metrics(outcomes_df, "model")
        .select("model", *_EvaluationMetrics._fields)
        .collect()
    }
    return [
        _EvaluationMetrics(*metrics_by_model.get(i, ()))
        for i in range(len(classifiers))
    ]


def _pool_fold_metrics(
    fold_metrics: Sequence[_EvaluationMetrics],
) -> _EvaluationMetrics:
    non_empty_folds = [fold for fold in fold_metrics if fold.flight_count]
    if not non_empty_folds:
        return _EvaluationMetrics()
    flight_count = sum(fold.flight_count for fold in non_empty_folds)
    total_loss = sum(fold.log_loss * fold.flight_count for fold in non_empty_folds)
    correct_count = sum(fold.accuracy * fold.flight_count for fold in non_empty_folds)
    return _EvaluationMetrics(
        flight_count, total_loss / flight_count, correct_count / flight_count
    )
