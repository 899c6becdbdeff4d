"""Tests that compare fitted models with exact NumPy reference fits."""

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from routecast.plans import deliveries, deliveries_sql, scoring, training
from routecast.plans.features import random_split
from routecast.schema import SCHEDULE_FIELDS
from tests.exact_fit import (
    ReferenceLogisticRegression,
    accuracy,
    features,
    log_loss,
    read_flights,
)
from tests.support import collect_sorted_rows, run_sql

PROBABILITY_COLUMNS = ["p0", "p1", "p2", "p3"]
TRAINING_PLANS = (
    training.train_status_model,
    training.training_report,
    training.regularization_path,
    training.tune_regularization,
    training.yearly_backtest,
    training.retrain_and_promote,
    training.train_weighted_model,
    training.train_cancellation_model,
    training.train_decision_tree,
    deliveries.csv_to_route_counts,
)


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def flights(data_dir):
    return read_flights(data_dir)


@pytest.fixture(scope="module")
def x(flights):
    return features(flights)


@pytest.fixture(scope="module")
def train(flights):
    return (flights.bucket < 80).to_numpy()


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    """Yield a plan result lookup. Plans run concurrently because one fit on so little data leaves most cores idle."""
    with ThreadPoolExecutor(len(TRAINING_PLANS)) as pool:
        futures = {plan: pool.submit(plan, spark, data_dir) for plan in TRAINING_PLANS}
        yield lambda plan: futures[plan].result()


def to_pandas_by_flight_id(df):
    return df.toPandas().set_index("flight_id").sort_index()


def assert_valid_probabilities(scored_pdf):
    assert np.allclose(scored_pdf[PROBABILITY_COLUMNS].sum(axis=1), 1)
    assert (
        scored_pdf[PROBABILITY_COLUMNS].to_numpy().argmax(axis=1)
        == scored_pdf.prediction
    ).all()


def test_random_split_is_complete_proportional_and_deterministic(
    spark, data_dir, flights
):
    split_pdf = to_pandas_by_flight_id(random_split(spark, data_dir))
    assert split_pdf.status.to_dict() == flights.status.to_dict()
    assert abs(
        (split_pdf.split == "train").sum() - 0.8 * len(split_pdf)
    ) <= 2 * math.sqrt(len(split_pdf))
    assert split_pdf.equals(to_pandas_by_flight_id(random_split(spark, data_dir)))


def test_status_model_log_loss_is_close_to_reference(result_of, flights, x):
    scored_pdf = to_pandas_by_flight_id(result_of(training.train_status_model))
    assert scored_pdf.status.to_dict() == flights.status.to_dict()
    assert_valid_probabilities(scored_pdf)
    is_train = (scored_pdf.split == "train").to_numpy()
    assert abs(is_train.mean() - 0.8) <= 4 * math.sqrt(0.16 / len(is_train))
    expected_probs = ReferenceLogisticRegression(
        x[is_train], flights.status[is_train], 0.3
    ).probabilities(x[is_train])
    loss = log_loss(scored_pdf[PROBABILITY_COLUMNS][is_train], flights.status[is_train])
    assert loss == pytest.approx(
        log_loss(expected_probs, flights.status[is_train]), abs=0.02
    )


def test_training_report_matches_source_table_and_scored_flights(data_dir, result_of):
    scored_pdf = to_pandas_by_flight_id(result_of(training.train_status_model))
    is_train = scored_pdf.split == "train"
    is_correct = scored_pdf.status == scored_pdf.prediction
    null_counts_sql = ", ".join(f"count(*) - count({name})" for name in SCHEDULE_FIELDS)
    _, [(total, *null_counts)] = run_sql(
        data_dir, f"SELECT count(*), {null_counts_sql}, 0 FROM flights"
    )
    metrics = (
        0,
        total,
        len(scored_pdf),
        is_train.sum(),
        is_train.mean(),
        is_correct.sum(),
        is_correct[~is_train].sum(),
    )
    expected = [
        (name, count, *metrics)
        for name, count in zip((*SCHEDULE_FIELDS, "status"), null_counts)
    ]
    assert collect_sorted_rows(result_of(training.training_report)) == sorted(expected)


def test_regularization_path_weights_match_reference(result_of, flights, x, train):
    path_pdf = result_of(training.regularization_path).toPandas()
    assert set(path_pdf.train_flights) == {train.sum()}
    for reg_param in (0.3, 0.1, 0.01):
        actual_weights = path_pdf[path_pdf.reg_param == reg_param].pivot(
            index="status", columns="feature_name", values="weight"
        )
        expected_weights = ReferenceLogisticRegression(
            x[train], flights.status[train], reg_param
        ).weights
        assert (
            np.abs(
                actual_weights[list(SCHEDULE_FIELDS)].to_numpy() - expected_weights
            ).max()
            < 0.005
        )


def test_cross_validation(result_of, flights, x):
    trials = result_of(training.tune_regularization).collect()
    assert len(trials) == 6
    assert [trial.log_loss for trial in trials if trial.is_best] == [
        min(trial.log_loss for trial in trials)
    ]
    for trial in trials:
        expected_probs = np.zeros((len(flights), 4))
        for fold in range(3):
            is_holdout = (flights.bucket % 3 == fold).to_numpy()
            reference_model = ReferenceLogisticRegression(
                x[~is_holdout],
                flights.status[~is_holdout],
                trial.reg_param,
                trial.elastic_net,
            )
            expected_probs[is_holdout] = reference_model.probabilities(x[is_holdout])
        assert trial.flight_count == len(flights)
        assert trial.log_loss == pytest.approx(
            log_loss(expected_probs, flights.status), rel=0.005
        )
        assert trial.accuracy == pytest.approx(
            accuracy(expected_probs, flights.status), rel=0.02
        )


def test_backtest_trains_only_on_prior_years(result_of, flights):
    yearly_results = result_of(training.yearly_backtest).collect()
    assert [row.test_year for row in yearly_results] == sorted(set(flights.year))[1:]
    for row in yearly_results:
        train_pdf = flights[flights.year < row.test_year]
        test_pdf = flights[flights.year == row.test_year]
        expected_probs = ReferenceLogisticRegression(
            features(train_pdf), train_pdf.status, 0.01
        ).probabilities(features(test_pdf, train_pdf))
        assert (row.train_flights, row.test_flights) == (len(train_pdf), len(test_pdf))
        assert row.log_loss == pytest.approx(
            log_loss(expected_probs, test_pdf.status), rel=0.01
        )
        assert row.accuracy == pytest.approx(
            accuracy(expected_probs, test_pdf.status), rel=0.02
        )


def test_promotion_compares_candidate_and_saved_model_on_test_split(
    spark, data_dir, result_of, flights, x, train
):
    metrics_by_model = {
        row.model_name: row for row in result_of(training.retrain_and_promote).collect()
    }
    expected_probs = ReferenceLogisticRegression(
        x[train], flights.status[train], 0.01
    ).probabilities(x[~train])
    assert metrics_by_model["candidate"].log_loss == pytest.approx(
        log_loss(expected_probs, flights.status[~train]), rel=0.005
    )
    saved_metrics = (
        scoring.model_accuracy(spark, data_dir)
        .where("scope = 'test'")
        .orderBy("model_version")
        .tail(1)[0]
    )
    assert metrics_by_model["saved"][1:4] == pytest.approx(
        (saved_metrics.flight_count, saved_metrics.accuracy, saved_metrics.log_loss)
    )
    assert [name for name in metrics_by_model if metrics_by_model[name].chosen] == [
        min(metrics_by_model, key=lambda name: metrics_by_model[name].log_loss)
    ]


def test_weighted_model_uses_balanced_class_weights(result_of, flights, x, train):
    scored_pdf = to_pandas_by_flight_id(result_of(training.train_weighted_model))
    class_counts = flights.status[train].value_counts()
    sample_weights = flights.status.map(
        train.sum() / (len(class_counts) * class_counts)
    )
    expected_probs = ReferenceLogisticRegression(
        x[train], flights.status[train], 0.01, weights=sample_weights[train]
    ).probabilities(x[~train])
    assert_valid_probabilities(scored_pdf)
    assert np.allclose(scored_pdf.class_weight, sample_weights[~train])
    assert (
        np.abs(scored_pdf[PROBABILITY_COLUMNS].to_numpy() - expected_probs).mean()
        < 0.003
    )


def test_cancellation_risk_matches_maximum_likelihood_fit(result_of, flights, x, train):
    scored_pdf = to_pandas_by_flight_id(result_of(training.train_cancellation_model))
    disrupted = (flights.status == 3).astype(int)
    expected_risk = ReferenceLogisticRegression(
        x[train], disrupted[train], 0.0
    ).probabilities(x[~train])[:, 1]
    assert scored_pdf.disrupted.to_dict() == disrupted[~train].to_dict()
    assert np.abs(scored_pdf.risk - expected_risk).mean() < 0.0005


def test_decision_tree_accuracy_meets_decision_stump_baseline(
    result_of, flights, x, train
):
    scored_pdf = to_pandas_by_flight_id(result_of(training.train_decision_tree))
    assert ((scored_pdf.split == "train") == train).all()
    assert scored_pdf.leaf_id.nunique() == scored_pdf.leaf_id[train].nunique() <= 32
    for _, leaf_pdf in scored_pdf.groupby("leaf_id"):
        (predicted_class,) = set(leaf_pdf.prediction)
        assert predicted_class in set(leaf_pdf.status[leaf_pdf.split == "train"].mode())

    labels = flights.status[train].to_numpy()
    best_stump_correct_count = max(
        sum(
            np.bincount(labels[branch_mask], minlength=1).max()
            for branch_mask in (column <= threshold, column > threshold)
        )
        for column in x[train].T
        for threshold in np.unique(column)
    )
    assert (scored_pdf.prediction == scored_pdf.status)[
        train
    ].mean() >= best_stump_correct_count / len(labels) - 0.02


def test_late_model_categorical_features_outperform_index_encoding(spark, sample_dir):
    flights = read_flights(sample_dir)
    x = features(flights)
    is_train = (flights.bucket < 80).to_numpy()
    scored_pdf = to_pandas_by_flight_id(training.train_late_model(spark, sample_dir))
    assert scored_pdf.late_status.to_dict() == flights.late_status[~is_train].to_dict()
    assert_valid_probabilities(scored_pdf)
    baseline_probs = ReferenceLogisticRegression(
        x[is_train], flights.late_status[is_train], 0.01
    ).probabilities(x[~is_train])
    assert log_loss(scored_pdf[PROBABILITY_COLUMNS], scored_pdf.late_status) < log_loss(
        baseline_probs, scored_pdf.late_status
    )


def test_end_to_end_pipeline_counts_every_complete_csv_line(data_dir, result_of):
    route_counts = collect_sorted_rows(result_of(deliveries.csv_to_route_counts))
    _, expected = run_sql(data_dir, deliveries_sql.COMPLETE_LINES_BY_ROUTE)
    assert [row[:3] for row in route_counts] == expected
    assert all(sum(row[3:]) == row[2] for row in route_counts)
