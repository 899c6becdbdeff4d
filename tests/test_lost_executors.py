"""Tests that results depending on row order, ranges or random sampling are recomputed identically after executor loss."""

import pytest

from routecast.plans import features, reports, scoring, training
from routecast.schema import EXPORT_FILE_NAME
from routecast.sources.csv_folder import CsvFolder
from tests.support import assert_same_rows, collect_sorted_rows, write_lines


@pytest.fixture
def lose_executors(spark):
    """Return a function that simulates executor loss by dropping all shuffle outputs and cached blocks."""

    def simulate_executor_loss():
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    return simulate_executor_loss


@pytest.mark.parametrize(
    "plan",
    [
        features.random_split,
        reports.route_count_regressions,
        scoring.class_auc,
        training.train_status_model,
    ],
)
def test_recomputation_after_executor_loss_is_deterministic(
    spark, odd_dir, lose_executors, plan
):
    result = plan(spark, odd_dir)
    original_rows = result.collect()
    lose_executors()
    assert_same_rows(result.collect(), original_rows)


def test_line_numbers_are_stable_after_executor_loss(
    spark, tmp_path, set_conf, lose_executors
):
    write_lines(tmp_path / EXPORT_FILE_NAME, [str(number) for number in range(1, 1000)])
    set_conf("spark.sql.files.maxPartitionBytes", "500")
    lines = CsvFolder(spark, str(tmp_path)).lines()
    lose_executors()
    # With fewer executors, a new scan would partition the file differently.
    set_conf("spark.sql.files.maxPartitionBytes", "900")
    assert collect_sorted_rows(lines) == [
        (EXPORT_FILE_NAME, number, str(number), number - 2) for number in range(1, 1000)
    ]
