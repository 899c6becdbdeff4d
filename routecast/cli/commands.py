"""CLI subcommands. Each resolves its options to tables and topics and passes them to a library job."""

import json
from argparse import Namespace
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from routecast.cli.options import (
    CSV_SOURCE_OPTIONS,
    FIT_OPTIONS,
    OUTPUT_OPTIONS,
    STREAM_OPTIONS,
    TABLE_OPTIONS,
)
from routecast.jobs import consolidation, ingest, recovery, republish, training
from routecast.jobs.snapshot import write_snapshot
from routecast.jobs.whole_system import run_end_to_end
from routecast.models import explanation
from routecast.models.fitting import FitSettings
from routecast.models.serving import answer
from routecast.operators import evaluation, profiling
from routecast.operators.labelling import build_training_rows
from routecast.plans.catalog import get_named_queries
from routecast.sources.csv_folder import CsvFolder
from routecast.sources.dataset import Dataset
from routecast.sources.flight_tables import FlightTable, keyed_flight_table
from routecast.sources.locations import (
    Topics,
    read_flight_table,
    open_flight_table,
    open_topic,
)
from routecast.sources.model_registry import ModelRegistry
from routecast.streaming import counter, csv_watcher, route_table, scorer
from routecast.streaming.chain import run_chain
from routecast.streaming.distinct_counter import DistinctCounter
from routecast.streaming.live_views import HourlyOriginCounts, RouteKeyEstimates
from routecast.streaming.monitors import AccuracyMonitor, LagMonitor
from routecast.streaming.runner import Run

Command = Callable[[SparkSession, Namespace], int | None]

COMMANDS: dict[Command, tuple[str, ...]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand named after it, with the given options and its docstring as help text."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = options
        return handler

    return register


@command(*TABLE_OPTIONS, "--rows")
def init_table(spark: SparkSession, args: Namespace) -> None:
    """Create the flight table if it does not exist, and show its contents."""
    table = _table(spark, args)
    table.create_if_absent()
    table.read().show(args.rows)


@command(*CSV_SOURCE_OPTIONS, *TABLE_OPTIONS, "--skipped")
def load_csv(spark: SparkSession, args: Namespace) -> None:
    """Append the CSV exports to the flight table."""
    quarantine = ingest.get_line_quarantine(spark, args.skipped)
    _print_reports(
        ingest.load_csv(_get_csv_source(spark, args), _table(spark, args), quarantine)
    )


@command(*CSV_SOURCE_OPTIONS, "--into", "--skipped")
def merge_csv(spark: SparkSession, args: Namespace) -> None:
    """Upsert the CSV exports by row index into a keyed flight table."""
    table = keyed_flight_table(spark, args.into)
    quarantine = ingest.get_line_quarantine(spark, args.skipped)
    ingest.merge_lines(_get_csv_source(spark, args).lines(), table, quarantine).groupBy(
        "outcome"
    ).count().show()


@command(*CSV_SOURCE_OPTIONS, "--into", "--skipped", *STREAM_OPTIONS)
def watch_csv(spark: SparkSession, args: Namespace) -> None:
    """Append each new CSV export to a table exactly once."""
    table = csv_watcher.open_flight_batch_log(spark, args.into)
    quarantine = ingest.get_line_quarantine(spark, args.skipped)
    csv_watcher.start_csv_watcher(
        _get_csv_source(spark, args), table, quarantine, _build_run_config(args)
    ).awaitTermination()


@command(*TABLE_OPTIONS, "--target", "--target-name", "--set-aside")
def consolidate(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate a table with flight ids into a new table with one current row per scheduled flight."""
    target = open_flight_table(
        spark,
        args.target,
        args.target_name,
        with_ids=True,
        connections=args.connections,
    )
    excluded_log = consolidation.get_excluded_rows_log(spark, args.set_aside)
    consolidation.consolidate(
        _load_flights(spark, args, with_ids=True), target, excluded_log
    ).groupBy("outcome").count().show()


@command(*TABLE_OPTIONS)
def profile(spark: SparkSession, args: Namespace) -> None:
    """Print the type, range and missing value count of each flight column."""
    flights = _load_flights(spark, args)
    profiling.describe_columns(flights).orderBy("column_no").show(len(flights.columns))
    profiling.count_missing_values(flights).show(len(flights.columns))


@command(*TABLE_OPTIONS, "--models", *FIT_OPTIONS, "--seed", "--late-is-positive")
def train(spark: SparkSession, args: Namespace) -> int:
    """Train the four-class model and save it as the current version."""
    flights = _load_flights(spark, args)
    registry = ModelRegistry(spark, args.models)
    _, report = training.train(
        flights, registry, _build_fit_settings(args), args.seed, args.late_is_positive
    )
    _print_reports(report)
    return 1 if report.model_version is None else 0


@command(*TABLE_OPTIONS, "--models")
def promote(spark: SparkSession, args: Namespace) -> None:
    """Train on a table with flight ids, and save the model only if it outperforms the current one."""
    training.promote_if_better(
        _load_flights(spark, args, with_ids=True), ModelRegistry(spark, args.models)
    ).show()


@command("--mllib-model", *TABLE_OPTIONS, "--models")
def adopt_model(spark: SparkSession, args: Namespace) -> None:
    """Import a saved MLlib model, rebuilding its category encodings from its training table."""
    registry = ModelRegistry(spark, args.models)
    print(
        "saved as version",
        training.import_mllib_model(
            args.mllib_model, _load_flights(spark, args), registry
        ),
    )


@command(*TABLE_OPTIONS, "--models", *OUTPUT_OPTIONS)
def score_table(spark: SparkSession, args: Namespace) -> None:
    """Output the actual and predicted class for each complete flight in the table."""
    saved_model = ModelRegistry(spark, args.models).current()
    _write_or_show(
        answer(
            build_training_rows(
                _load_flights(spark, args), saved_model.model.late_is_positive
            ),
            saved_model,
        ),
        args,
    )


@command(*TABLE_OPTIONS, "--models", *OUTPUT_OPTIONS)
def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Compute the current model's confusion matrix on the table."""
    model = ModelRegistry(spark, args.models).current().model
    scored = model.score(
        build_training_rows(_load_flights(spark, args), model.late_is_positive)
    )
    _write_or_show(evaluation.compute_confusion_matrix(scored).orderBy("status"), args)


@command(*TABLE_OPTIONS, "--models", *OUTPUT_OPTIONS)
def explain(spark: SparkSession, args: Namespace) -> None:
    """Show which features favor the predicted class over the runner-up for each complete flight."""
    model = ModelRegistry(spark, args.models).current().model
    _write_or_show(
        explanation.explain(
            build_training_rows(_load_flights(spark, args), model.late_is_positive),
            model,
        ),
        args,
    )


@command(*CSV_SOURCE_OPTIONS, "--flights")
def publish_csv(spark: SparkSession, args: Namespace) -> None:
    """Publish the schedules in the CSV exports to the flight topic."""
    ingest.publish_csv(_get_csv_source(spark, args), open_topic(spark, args.flights))


@command(*TABLE_OPTIONS, "--flights")
def publish_table(spark: SparkSession, args: Namespace) -> None:
    """Publish the schedules from a table with flight ids to the flight topic."""
    republish.replay_flights(
        _load_flights(spark, args, with_ids=True), open_topic(spark, args.flights)
    )


@command("--flights", "--valid", *STREAM_OPTIONS)
def gate(spark: SparkSession, args: Namespace) -> None:
    """Validate the flight topic, forwarding valid messages and dead-lettering the rest."""
    scorer.start_validator(
        open_topic(spark, args.flights),
        open_topic(spark, args.valid),
        _build_run_config(args),
    ).awaitTermination()


@command("--flights", "--predictions", "--models", *STREAM_OPTIONS, "--follow-models")
def score(spark: SparkSession, args: Namespace) -> None:
    """Score messages from the flight topic and publish to the prediction topic."""
    registry = ModelRegistry(spark, args.models)
    flights = open_topic(spark, args.flights)
    predictions = open_topic(spark, args.predictions)
    if args.follow_models:
        stream = scorer.start_switching_scorer(
            flights, registry, predictions, _build_run_config(args)
        )
    else:
        stream = scorer.start_scorer(
            flights, registry.current(), predictions, _build_run_config(args)
        )
    stream.awaitTermination()


@command("--state", *TABLE_OPTIONS, "--predictions", "--models")
def recover(spark: SparkSession, args: Namespace) -> None:
    """Repair a scorer's dead letters or backfill them from a table with flight ids, then score them."""
    flights = _load_flights(spark, args, with_ids=True)
    saved_model = ModelRegistry(spark, args.models).current()
    outcomes = recovery.recover(
        Run(args.state), flights, saved_model, open_topic(spark, args.predictions)
    )
    outcomes.groupBy("outcome").count().show()


@command("--predictions", "--models")
def rescore(spark: SparkSession, args: Namespace) -> None:
    """Rescore predictions with the current model and publish corrections for those that changed."""
    predictions = open_topic(spark, args.predictions)
    corrections = republish.publish_corrections(
        predictions, ModelRegistry(spark, args.models).current(), predictions
    )
    print(corrections.count(), "corrections published")


@command("--predictions", "--counts", *STREAM_OPTIONS, "--mode", "--keep-nulls")
def count(spark: SparkSession, args: Namespace) -> None:
    """Count predictions by route and publish to the count topic."""
    predictions = open_topic(spark, args.predictions)
    counts = open_topic(spark, args.counts)
    counter.start_counter(
        predictions, counts, _build_run_config(args), args.mode, args.keep_nulls
    ).awaitTermination()


@command("--predictions", *STREAM_OPTIONS, "--mode")
def show_counts(spark: SparkSession, args: Namespace) -> None:
    """Count predictions by route and print to the console."""
    predictions = open_topic(spark, args.predictions)
    counter.start_console_counter(
        predictions, _build_run_config(args), args.mode
    ).awaitTermination()


@command("--predictions", "--counts")
def recount(spark: SparkSession, args: Namespace) -> None:
    """Publish a full snapshot of the route counts, e.g. after losing a checkpoint."""
    republish.publish_count_snapshot(
        open_topic(spark, args.predictions), open_topic(spark, args.counts)
    )


@command("--counts", "--into", *STREAM_OPTIONS)
def fold_counts(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of the latest totals per route from the count topic."""
    table = route_table.open_route_table(spark, args.into)
    route_table.start_route_table(
        open_topic(spark, args.counts), table, _build_run_config(args)
    ).awaitTermination()


@command("--predictions", *STREAM_OPTIONS, *OUTPUT_OPTIONS)
def count_distinct(spark: SparkSession, args: Namespace) -> None:
    """Count predictions by route, using only the latest prediction per key."""
    job = DistinctCounter(spark, args.state)
    job.start(open_topic(spark, args.predictions), args.every).awaitTermination()
    _write_or_show(job.read(), args)


@command("--predictions", *STREAM_OPTIONS, *OUTPUT_OPTIONS)
def count_hourly(spark: SparkSession, args: Namespace) -> None:
    """Count predictions by departure airport and hour."""
    job = HourlyOriginCounts(spark, args.state)
    job.start(open_topic(spark, args.predictions), args.every).awaitTermination()
    _write_or_show(job.read(), args)


@command("--predictions", *STREAM_OPTIONS, *OUTPUT_OPTIONS)
def monitor_repeats(spark: SparkSession, args: Namespace) -> None:
    """Estimate the number of distinct flights in each route's messages."""
    job = RouteKeyEstimates(spark, args.state)
    job.start(open_topic(spark, args.predictions), args.every).awaitTermination()
    _write_or_show(job.read(), args)


@command("--predictions", *TABLE_OPTIONS, "--models", *STREAM_OPTIONS, *OUTPUT_OPTIONS)
def monitor_accuracy(spark: SparkSession, args: Namespace) -> None:
    """Track the daily accuracy of published predictions against a table with flight ids."""
    job = AccuracyMonitor(spark, args.state, ModelRegistry(spark, args.models))
    predictions = open_topic(spark, args.predictions)
    job.start(
        predictions, lambda: _load_flights(spark, args, with_ids=True), args.every
    ).awaitTermination()
    _write_or_show(job.read(), args)


@command("--flights", "--predictions", *STREAM_OPTIONS, *OUTPUT_OPTIONS)
def monitor_lag(spark: SparkSession, args: Namespace) -> None:
    """Measure the scoring latency and number of predictions for each flight message."""
    job = LagMonitor(spark, args.state)
    job.start(
        open_topic(spark, args.flights), open_topic(spark, args.predictions), args.every
    ).awaitTermination()
    _write_or_show(job.read(), args)


@command("--topics", "--models", *STREAM_OPTIONS)
def chain(spark: SparkSession, args: Namespace) -> None:
    """Run the scorer and counter together."""
    run_chain(
        Topics.at(spark, args.topics),
        ModelRegistry(spark, args.models),
        _build_run_config(args),
    )


@command(
    *CSV_SOURCE_OPTIONS, *TABLE_OPTIONS, "--models", "--topics", "--state", *FIT_OPTIONS
)
def run_all(spark: SparkSession, args: Namespace) -> int:
    """Load, publish, train, score and count."""
    resources = (
        _table(spark, args),
        ModelRegistry(spark, args.models),
        Topics.at(spark, args.topics),
        args.state,
    )
    load_report, training_report = run_end_to_end(
        _get_csv_source(spark, args), *resources, _build_fit_settings(args)
    )
    _print_reports(load_report, training_report)
    return 1 if training_report.model_version is None else 0


@command(*TABLE_OPTIONS, *CSV_SOURCE_OPTIONS, "--topics", "--models", "--data")
def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Snapshot the table, exports, topics and models into a new dataset directory for the named queries."""
    topics = Topics.at(spark, args.topics)
    registry = ModelRegistry(spark, args.models)
    write_snapshot(
        _load_flights(spark, args),
        _get_csv_source(spark, args),
        topics,
        registry,
        Dataset(spark, args.data),
    )


@command("name", "--data", *OUTPUT_OPTIONS)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a dataset directory."""
    _write_or_show(get_named_queries()[args.name](spark, args.data), args)


def _get_csv_source(spark: SparkSession, args: Namespace) -> CsvFolder:
    return CsvFolder(spark, args.folder, args.file_name)


def _table(spark: SparkSession, args: Namespace) -> FlightTable:
    return open_flight_table(
        spark, args.table, args.table_name, connections=args.connections
    )


def _load_flights(
    spark: SparkSession, args: Namespace, with_ids: bool = False
) -> DataFrame:
    return read_flight_table(
        spark, args.table, args.table_name, with_ids, args.connections
    )


def _build_fit_settings(args: Namespace) -> FitSettings:
    return FitSettings(args.max_iter, args.reg_param, args.elastic_net)


def _build_run_config(args: Namespace) -> Run:
    return Run(args.state, args.every)


def _print_reports(*reports: ingest.LoadReport | training.TrainingReport) -> None:
    for report in reports:
        print(json.dumps(asdict(report)))


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
