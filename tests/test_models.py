"""Tests for feature encoding, model fitting and training jobs on small synthetic tables."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from routecast.jobs.training import (
    import_mllib_model,
    promote_if_better,
    load_training_report,
    train,
)
from routecast.models import newton
from routecast.models.categorical import fit_categorical
from routecast.models.codes import (
    FEATURE_COLUMNS,
    INDEX_COLUMNS,
    CodeLists,
    CodeTable,
    fit_codes,
)
from routecast.models.fitting import CONVERGED_FIT_SETTINGS, FitSettings, TrainingSet
from routecast.models.linear import LinearClassifier, StatusModel
from routecast.models.tree import fit_tree
from routecast.operators.labelling import split_train_test_by_hash, build_training_rows
from routecast.plans import deliveries, training
from routecast.sources.model_registry import ModelRegistry
from tests.support import (
    assert_same_rows,
    flight,
    create_flight_df,
    collect_sorted_rows,
)

OUTCOMES = [{}, {"arrdelay": -20.0}, {"depdelay": -70.0}, {"cancelled": 1}]


def create_separable_flights(spark, classes=(0, 1, 2, 3), count=240):
    """Create a DataFrame of flights whose classes are separable by distance."""
    rng = random.Random(3)
    rows = [
        flight(
            flight_id,
            distance=1000 * status + rng.randrange(300),
            origin=rng.choice("ABC"),
            **OUTCOMES[status],
        )
        for flight_id, status in enumerate(rng.choices(classes, k=count))
    ]
    return create_flight_df(spark, rows).coalesce(2)


def encode_flights(flights):
    labelled = build_training_rows(flights)
    return fit_codes(labelled).encode(labelled)


@pytest.fixture
def registry(spark, tmp_path):
    return ModelRegistry(spark, str(tmp_path / "models"))


def test_column_names_are_case_insensitive(spark):
    flights = create_flight_df(spark, [flight(1, arrdelay=-15.0), flight(2, dest=None)])
    labelled = build_training_rows(flights.toDF(*map(str.title, flights.columns)))
    assert labelled.columns == build_training_rows(flights).columns
    assert collect_sorted_rows(labelled.select("flight_id", "status")) == [(1, 1)]


@pytest.mark.parametrize(("max_listed", "form"), [(6, CodeLists), (5, CodeTable)])
def test_codes_are_indexed_by_frequency_then_alphabetically_with_unseen_last(
    spark, max_listed, form
):
    codes = fit_codes(
        create_flight_df(spark, [flight(origin=code) for code in "dbbaac"]), max_listed
    )
    indexed = codes.encode(
        create_flight_df(spark, [flight(origin=code) for code in "abcdZ"])
    )
    assert isinstance(codes, form)
    assert dict(collect_sorted_rows(indexed.select("origin", "origin_index"))) == {
        "a": 0,
        "b": 1,
        "c": 2,
        "d": 3,
        "Z": 4,
    }


def test_extreme_logits_do_not_overflow_and_ties_resolve_to_lowest_class(spark):
    scored = LinearClassifier.constant([-1e30, 5000.0, 5000.0, 0.0]).predict(
        encode_flights(create_separable_flights(spark, count=1))
    )
    assert collect_sorted_rows(scored.select("prediction", "p0", "p1", "p2", "p3")) == [
        (1.0, 0.0, 0.5, 0.5, 0.0)
    ]


@pytest.mark.parametrize("classes", [(0, 1, 2, 3), (1, 3), (2,)])
def test_models_learn_present_classes_and_never_predict_absent_classes(spark, classes):
    flights = encode_flights(create_separable_flights(spark, classes))
    absent_probability_sql = " + ".join(
        ["0", *(f"p{label}" for label in range(4) if label not in classes)]
    )
    for scored in (
        TrainingSet(flights).fit(CONVERGED_FIT_SETTINGS).predict(flights),
        fit_categorical(flights).score(flights.withColumn("dest", lit("unseen"))),
    ):
        assert (
            scored.filter(
                f"prediction <> status OR {absent_probability_sql} > 0"
            ).count()
            == 0
        )


def test_only_informative_features_affect_predictions(spark):
    rows = [
        flight(
            origin=origin,
            dest=dest,
            cancelled=int(i < (30 if origin == "STORMY" else 4)),
        )
        for origin in ("CALM", "STORMY")
        for dest in ("EAST", "WEST")
        for i in range(40)
    ]
    labelled = build_training_rows(create_flight_df(spark, rows))
    scored = fit_categorical(labelled).score(labelled)
    assert collect_sorted_rows(
        scored.select("origin", F.round("p3", 6)).distinct()
    ) == [
        ("CALM", pytest.approx(0.1, abs=0.02)),
        ("STORMY", pytest.approx(0.75, abs=0.02)),
    ]


def test_rare_categories_are_in_vocabulary_and_affect_predictions_when_informative(
    spark,
):
    base_df = (
        create_flight_df(spark, [flight()])
        .drop("origin", "cancelled")
        .join(spark.range(1_000_000))
    )
    origin_sql = "CASE WHEN id < 90 THEN 'STORMY' WHEN id = 90 THEN 'ONCE' ELSE 'HUB' END AS origin"
    model = fit_categorical(
        build_training_rows(
            base_df.selectExpr(
                "*", origin_sql, "int(id < 90 OR id % 10 = 1) AS cancelled"
            )
        )
    )

    assert "origin=ONCE" in model.stages.stages[0].vocabulary
    test_df = build_training_rows(
        create_flight_df(spark, [flight(origin=code) for code in ("HUB", "STORMY")])
    )
    cancel_probabilities = dict(
        collect_sorted_rows(model.score(test_df).select("origin", "p3"))
    )
    assert (
        cancel_probabilities["HUB"] == pytest.approx(0.1, abs=0.01)
        and cancel_probabilities["STORMY"] > 0.2
    )


def test_grid_fit_converges_in_few_passes_and_handles_absent_classes_and_empty_subsets(
    spark, monkeypatch
):
    flights = encode_flights(create_separable_flights(spark))
    passes = []
    original_derivative_sums = newton._derivative_sums
    monkeypatch.setattr(
        newton,
        "_derivative_sums",
        lambda *args: passes.append(1) or original_derivative_sums(*args),
    )
    conditions = [
        col("status").isin(classes) for classes in ([0, 1, 2, 3], [1, 3], [2], [9])
    ]
    fitted = newton.fit_grid_on_subsets(
        flights,
        conditions,
        [CONVERGED_FIT_SETTINGS, replace(CONVERGED_FIT_SETTINGS, elastic_net=0.5)],
    )

    assert len(passes) <= 10
    for condition, (_, (classifier, _)) in zip(conditions, fitted):
        mllib_classifier = TrainingSet(flights.filter(condition)).fit(
            replace(CONVERGED_FIT_SETTINGS, tolerance=1e-9)
        )
        actual, expected = (
            model.predict(flights).select("flight_id", "p1", "p2")
            for model in (classifier, mllib_classifier)
        )
        assert np.allclose(
            collect_sorted_rows(actual), collect_sorted_rows(expected), atol=0.005
        )


def test_model_predicts_class_priors_when_features_are_constant(spark):
    flights = encode_flights(
        create_flight_df(spark, [flight(), flight(), flight(), flight(cancelled=1)])
    )
    for balanced, priors in ((False, (0.75, 0.25)), (True, (0.5, 0.5))):
        scored = (
            TrainingSet(flights, balanced=balanced)
            .fit(CONVERGED_FIT_SETTINGS)
            .predict(flights)
        )
        assert tuple(scored.select("p0", "p3").first()) == pytest.approx(priors)


def test_tree_rules_use_feature_names(spark):
    rules = fit_tree(encode_flights(create_separable_flights(spark))).rules()
    assert "If (distance <=" in rules and "feature" not in rules


def test_train_reports_table_statistics_and_saves_model(spark, registry):
    flights = create_separable_flights(spark).union(
        create_flight_df(spark, [flight(dest=None), flight(dest=None, year=None)])
    )
    scored, report = train(flights.drop("flight_id"), registry, CONVERGED_FIT_SETTINGS)

    assert (
        report.model_version,
        report.table_rows,
        report.used_rows,
        report.correct_rows,
    ) == (1, 242, 240, 240)
    assert {name: n for name, n in report.missing_values.items() if n} == {
        "year": 1,
        "dest": 2,
    }
    assert (
        report.correct_test_rows
        == report.test_rows
        == scored.filter("split = 'test'").count()
    )
    assert report.train_share == pytest.approx(1 - report.test_rows / 240)
    rescored = registry.current().model.score(build_training_rows(flights))
    assert collect_sorted_rows(
        rescored.select("distance", "p1")
    ) == collect_sorted_rows(scored.select("distance", "p1"))


def test_promotion_uses_current_model_label_rule_and_saves_report(spark, registry):
    positive_delay_df = create_separable_flights(spark).withColumns(
        {name: -col(name) for name in ("arrdelay", "depdelay")}
    )
    _, report = train(
        positive_delay_df, registry, FitSettings(reg_param=5), late_is_positive=True
    )
    assert load_training_report(registry) == report
    assert ">= 15" in report.label_rule and report.fit_settings["reg_param"] == 5

    promote_if_better(positive_delay_df, registry)
    promoted = registry.current()
    assert promoted.version == 2 and promoted.model.late_is_positive
    assert (
        load_training_report(registry).model_version == 2
        and ">= 60" in load_training_report(registry).label_rule
    )
    assert (
        promoted.model.score(
            build_training_rows(positive_delay_df, late_is_positive=True)
        )
        .filter("prediction <> status")
        .count()
        == 0
    )


def test_no_model_is_saved_without_valid_training_rows(spark, registry):
    scored, report = train(create_flight_df(spark, [flight(origin=None)]), registry)
    assert (
        report.model_version is None
        and scored.count() == 0
        and not any(registry.history())
    )


def test_candidate_is_promoted_only_if_better(spark, registry):
    flights = create_separable_flights(spark)
    registry.save(StatusModel(fit_codes(flights), LinearClassifier.constant([0.0] * 4)))

    first_comparison = promote_if_better(flights, registry)
    assert collect_sorted_rows(first_comparison.select("model_name", "chosen")) == [
        ("candidate", True),
        ("saved", False),
    ]
    assert (
        registry.current()
        .model.score(build_training_rows(flights))
        .filter("prediction <> status")
        .count()
        == 0
    )

    second_comparison = promote_if_better(flights, registry, FitSettings(reg_param=0.3))
    assert collect_sorted_rows(second_comparison.select("model_name", "chosen")) == [
        ("candidate", False),
        ("saved", True),
    ]
    assert registry.current().version == 2


def test_candidate_with_empty_training_split_is_not_promoted(spark, registry):
    _, test_df = split_train_test_by_hash(create_separable_flights(spark))
    registry.save(
        StatusModel(fit_codes(test_df), LinearClassifier.constant([9.0, 0.0, 0.0, 0.0]))
    )
    comparison = promote_if_better(test_df, registry).select("model_name", "chosen")
    assert (
        collect_sorted_rows(comparison) == [("candidate", False), ("saved", True)]
        and registry.current().version == 1
    )


@pytest.mark.parametrize("classes", [(0, 1, 2, 3), (0, 1)])
def test_imported_model_matches_mllib_predictions(spark, registry, tmp_path, classes):
    flights = create_separable_flights(spark, classes)
    labelled = build_training_rows(flights)
    stages = [
        StringIndexer(
            inputCols=list(INDEX_COLUMNS), outputCols=list(INDEX_COLUMNS.values())
        ),
        VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features"),
        LogisticRegression(labelCol="status", maxIter=5, regParam=0.1),
    ]
    pipeline_model = Pipeline(stages=stages).fit(labelled)
    pipeline_model.stages[-1].save(str(tmp_path / "mllib"))

    import_mllib_model(str(tmp_path / "mllib"), flights, registry)

    actual = (
        registry.current().model.score(labelled).select("flight_id", "prediction", "p1")
    )
    expected = pipeline_model.transform(labelled).select(
        "flight_id", "prediction", vector_to_array("probability")[1]
    )
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


@pytest.mark.parametrize(
    ("plan", "rows"),
    [
        (training.train_status_model, 0),
        (training.training_report, 10),
        (training.retrain_and_promote, 2),
        (training.regularization_path, 0),
        (training.tune_regularization, 6),
        (training.yearly_backtest, 0),
        (training.train_late_model, 0),
        (training.train_weighted_model, 0),
        (training.train_cancellation_model, 0),
        (training.train_decision_tree, 0),
        (deliveries.csv_to_route_counts, 0),
    ],
)
def test_training_plans_handle_empty_table(spark, empty_dir, plan, rows):
    assert len(plan(spark, empty_dir).collect()) == rows
