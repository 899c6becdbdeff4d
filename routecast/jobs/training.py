"""Train the four-class model and save it to the model registry used by the scorer."""

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, struct, try_divide

from routecast.functions.splits import (
    SPLIT_SEED,
    TEST,
    TRAIN,
    assign_hash_split,
    assign_random_split,
)
from routecast.functions.status import describe_status
from routecast.models.codes import fit_codes
from routecast.models.fitting import CONVERGED_FIT_SETTINGS, FitSettings, TrainingSet
from routecast.models.linear import LinearClassifier, StatusModel
from routecast.models.serving import outcomes_by_model
from routecast.operators.evaluation import is_correct, compute_quality_metrics
from routecast.operators.frames import create_small_dataframe
from routecast.operators.labelling import (
    drop_incomplete,
    split_train_test_by_hash,
    label_schedules,
    build_training_rows,
)
from routecast.schema import BOOLEAN, DOUBLE, LONG, SCHEDULE_FIELDS, TEXT, build_schema
from routecast.sources.model_registry import ModelRegistry
from routecast.workspace import materialize_to_parquet

logger = logging.getLogger(__name__)

_MODEL_COMPARISON_SCHEMA = build_schema(
    model_name=TEXT, test_flights=LONG, accuracy=DOUBLE, log_loss=DOUBLE, chosen=BOOLEAN
)


@dataclass(frozen=True)
class TrainingReport:
    """Settings, input statistics and evaluation results of a training run.

    ``model_version`` is None if there were no training rows. ``split_seed`` is None for a hash-based split.
    """

    model_version: int | None
    label_rule: str
    fit_settings: dict[str, float]
    split_seed: int | None
    table_rows: int
    missing_values: dict[str, int]
    missing_after_drop: dict[str, int]
    used_rows: int
    train_rows: int
    train_share: float | None
    correct_rows: int
    test_rows: int
    correct_test_rows: int

    def as_text(self) -> str:
        """Serialize the report to indented JSON, its storage format."""
        return json.dumps(asdict(self), indent=2) + "\n"


def load_training_report(registry: ModelRegistry) -> TrainingReport | None:
    """Load the current model's training report, or return None if the model was trained externally."""
    report_json = registry.report(registry.next_version() - 1)
    return TrainingReport(**json.loads(report_json)) if report_json else None


def train(
    flights: DataFrame,
    registry: ModelRegistry,
    settings: FitSettings = FitSettings(),
    seed: int = SPLIT_SEED,
    late_is_positive: bool = False,
) -> tuple[DataFrame, TrainingReport]:
    """Label, encode and randomly split the flights, then fit and save a model.

    Returns all complete flights with their scores, and a report that is also saved with the model. Scoring uses the
    model reloaded from the registry, so the results match what a scorer will produce.
    """
    with_split = label_schedules(flights, late_is_positive).withColumn(
        "split", assign_random_split(seed)
    )
    # Materialize so that a source database is read only once and every later step sees the same random split.
    schedules = materialize_to_parquet(with_split, "split")
    complete_schedules = drop_incomplete(schedules)

    codes = fit_codes(complete_schedules)
    training_set = TrainingSet(
        codes.encode(complete_schedules.filter(col("split") == TRAIN))
    )
    model = StatusModel(codes, training_set.fit(settings), late_is_positive)
    version = registry.next_version() if training_set.size else None
    counts = _compute_report_counts(schedules, model.score(complete_schedules))
    report = TrainingReport(
        version, describe_status(late_is_positive), asdict(settings), seed, **counts
    )
    logger.info("%s", report)
    if version is None:
        logger.warning(
            "no complete flight to train on; %s is left as it was", registry.path
        )
        return model.score(complete_schedules), report

    registry.save(model, version, report=report.as_text())
    return registry.current().model.score(complete_schedules), report


def promote_if_better(
    flights: DataFrame,
    registry: ModelRegistry,
    settings: FitSettings = CONVERGED_FIT_SETTINGS,
) -> DataFrame:
    """Fit a candidate, and save it only if its log loss on the held-out flights is below the current model's.

    Returns metrics for the ``candidate`` and ``saved`` models. The flights need a ``flight_id`` for the hash split,
    and are labelled with the current model's label rule. A promoted model is saved with its ``TrainingReport``.
    """
    models = {"saved": registry.current().model}
    late_is_positive = models["saved"].late_is_positive
    labelled = build_training_rows(flights, late_is_positive)
    codes = fit_codes(labelled)
    train_df, test_df = split_train_test_by_hash(labelled)
    training_set = TrainingSet(codes.encode(train_df))
    if training_set.size:
        models["candidate"] = StatusModel(
            codes, training_set.fit(settings), late_is_positive
        )

    outcomes = outcomes_by_model(
        test_df, {name: model.score for name, model in models.items()}
    )
    metrics_by_model = {
        row.model: row for row in compute_quality_metrics(outcomes, "model").collect()
    }
    is_better = (
        "candidate" in metrics_by_model
        and metrics_by_model["candidate"].log_loss < metrics_by_model["saved"].log_loss
    )
    if is_better:
        version = registry.next_version()
        candidate = models["candidate"]
        scored = candidate.score(labelled.withColumn("split", assign_hash_split()))
        counts = _compute_report_counts(
            label_schedules(flights, late_is_positive), scored
        )
        report = TrainingReport(
            version, describe_status(late_is_positive), asdict(settings), None, **counts
        )
        registry.save(candidate, version, report=report.as_text())
        logger.info("promoted the candidate to version %s", version)

    metric_values = {
        name: (row.flight_count, row.accuracy, row.log_loss)
        for name, row in metrics_by_model.items()
    }
    chosen_flags = {"saved": not is_better, "candidate": is_better}
    rows = [
        (name, *metric_values.get(name, (0, None, None)), is_chosen)
        for name, is_chosen in chosen_flags.items()
    ]
    return create_small_dataframe(flights.sparkSession, rows, _MODEL_COMPARISON_SCHEMA)


def import_mllib_model(
    model_path: str, flights: DataFrame, registry: ModelRegistry
) -> int:
    """Register an MLlib logistic regression that was saved without its category encodings, and return its version.

    The encodings are rebuilt from ``flights``, which must be the table the model was trained on.
    """
    classifier = LinearClassifier.from_mllib(LogisticRegressionModel.load(model_path))
    return registry.save(
        StatusModel(fit_codes(build_training_rows(flights)), classifier)
    )


def _compute_report_counts(schedules: DataFrame, scored: DataFrame) -> dict:
    """Compute the row, null and correct-prediction counts for a ``TrainingReport``."""
    required_columns = (*SCHEDULE_FIELDS, "status")
    is_test = col("split") == TEST
    null_counts = struct(
        *(count_if(isnull(name)).alias(name) for name in required_columns)
    )
    input_stats = schedules.agg(
        count("*").alias("table_rows"), null_counts.alias("missing_values")
    )
    scored_stats = scored.agg(
        null_counts.alias("missing_after_drop"),
        count("*").alias("used_rows"),
        count_if(~is_test).alias("train_rows"),
        try_divide(count_if(~is_test), count("*")).alias("train_share"),
        count_if(is_correct()).alias("correct_rows"),
        count_if(is_test).alias("test_rows"),
        count_if(is_test & is_correct()).alias("correct_test_rows"),
    )
    return input_stats.first().asDict(recursive=True) | scored_stats.first().asDict(
        recursive=True
    )
