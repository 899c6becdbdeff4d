"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from routecast.plans import features, reports, scoring
from routecast.schema import SCHEDULE_FIELDS


@pytest.fixture
def executed(spark, small_dir, capsys, set_conf):
    """Return a function that executes a query and returns its final physical plan."""
    set_conf("spark.sql.maxMetadataStringLength", "2000")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")

    def execute_and_explain(plan):
        result = plan(spark, small_dir)
        result.collect()
        result.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return execute_and_explain


def test_training_frame_uses_predicate_pushdown_and_column_pruning(executed):
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", executed(features.training_frame)
    ).groups()
    assert set(re.findall(r"IsNotNull\((\w+)\)", pushed_filters)) == set(
        SCHEDULE_FIELDS
    )
    required_columns = {
        "flight_id",
        *SCHEDULE_FIELDS,
        "arrdelay",
        "depdelay",
        "cancelled",
        "diverted",
    }
    assert set(re.findall(r"(\w+):", read_schema)) == required_columns


@pytest.mark.parametrize(
    ("plan", "shuffles"),
    [
        (features.feature_vectors, 0),
        (features.random_split, 0),
        (scoring.score_batch, 0),
        (reports.route_counts, 1),
        (scoring.model_accuracy, 1),
    ],
)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(
    executed, plan, shuffles
):
    physical_plan = executed(plan)
    assert (physical_plan.count("FileScan"), physical_plan.count("Exchange")) == (
        1,
        shuffles,
    )
    assert "Python" not in physical_plan


def test_route_counts_use_partial_aggregation_before_shuffle(executed):
    post_shuffle, pre_shuffle = executed(reports.route_counts).split("Exchange")
    assert "partial_count" in pre_shuffle and "HashAggregate" in post_shuffle
    assert "ReadSchema: struct<msg_value:binary>" in pre_shuffle


@pytest.mark.parametrize(
    "plan",
    [
        features.split_distribution,
        features.status_sign_crosstab,
        reports.approx_busiest_routes,
        reports.status_rollup,
    ],
)
def test_grand_total_reuses_exchange(executed, plan):
    assert "ReusedExchange" in executed(plan)


def test_filters_do_not_repeat_parsing_or_scoring(executed):
    assert executed(reports.top_disrupted_routes).count("from_json") == 1
    assert (
        len(re.findall(r"\* cast\(distance", executed(scoring.wrong_predictions))) == 4
    )
