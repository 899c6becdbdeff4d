"""Run each streaming job until it has consumed the dataset's topics, and return its output."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from routecast.functions.dates import to_utc_date
from routecast.jobs.recovery import recover
from routecast.operators.messages import (
    forwarded,
    parse_count_updates,
    parse_predictions,
)
from routecast.schema import MESSAGE_ID, ROUTE_COUNT_SCHEMA, SCHEDULE_FIELDS
from routecast.sources.dataset import Dataset
from routecast.sources.locations import BROKER_SETTING, Topics
from routecast.sources.topics import FolderTopic
from routecast.streaming import counter, scorer
from routecast.streaming.chain import run_chain, running_chain
from routecast.streaming.distinct_counter import DistinctCounter
from routecast.streaming.live_views import HourlyOriginCounts, RouteKeyEstimates
from routecast.streaming.monitors import AccuracyMonitor, LagMonitor
from routecast.streaming.replay import Replay
from routecast.streaming.route_table import open_route_table, start_route_table
from routecast.streaming.runner import Run, await_pending_batches
from routecast.workspace import new_work_folder


def score_flight_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the flight topic with the current model and return the published predictions."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "scorer")
    predictions = FolderTopic(spark, f"{work_dir}/predictions")
    scorer.start_scorer(
        dataset.flight_topic(), dataset.models().current(), predictions, Run(work_dir)
    ).awaitTermination()
    return _key_predictions_by_source(predictions, "predict", fields=SCHEDULE_FIELDS)


def score_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the scorer halfway through the input and return each prediction with its run number."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "scorer-restart")
    replay = Replay.in_halves(dataset.flight_topic().read())
    model = dataset.models().current()
    predictions = FolderTopic(spark, f"{work_dir}/predictions")
    run_no = _run_with_restart(
        replay,
        predictions,
        lambda: scorer.start_scorer(replay.topic, model, predictions, Run(work_dir)),
    )
    return _key_predictions_by_source(predictions, "predict", run_no.alias("run_no"))


def model_switch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each flight message with the model that was active at the message's timestamp."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "switching-scorer")
    predictions = FolderTopic(spark, f"{work_dir}/predictions")
    scorer.start_switching_scorer(
        dataset.flight_topic(), dataset.models(), predictions, Run(work_dir)
    ).awaitTermination()
    return _key_predictions_by_source(predictions, "model_version", "predict")


def dead_letter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward valid flight messages and return the dead letters with their rejection reasons."""
    run = Run(new_work_folder(spark, "gate"))
    valid_topic = FolderTopic(spark, f"{run.folder}/valid")
    scorer.start_validator(
        Dataset(spark, data_dir).flight_topic(), valid_topic, run
    ).awaitTermination()
    return (
        run.dead_letters(spark)
        .read()
        .select(*MESSAGE_ID, "msg_key", "reason", "bad_fields")
    )


def recover_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the flight topic, recover dead letters by repair or lookup, and return each recovery outcome."""
    dataset = Dataset(spark, data_dir)
    run = Run(new_work_folder(spark, "recovery"))
    predictions = FolderTopic(spark, f"{run.folder}/predictions")
    model = dataset.models().current()
    scorer.start_scorer(
        dataset.flight_topic(), model, predictions, run
    ).awaitTermination()
    outcomes = recover(run, dataset.flights(), model, predictions)
    return outcomes.select(
        *MESSAGE_ID, "msg_key", "outcome", *SCHEDULE_FIELDS, "predict"
    )


def route_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prediction messages by route and return the latest published update for each route."""
    work_dir = new_work_folder(spark, "counter")
    count_topic = FolderTopic(spark, f"{work_dir}/counts")
    counter.start_counter(
        Dataset(spark, data_dir).prediction_topic(), count_topic, Run(work_dir)
    ).awaitTermination()
    return counter.read_published_totals(count_topic).select(*ROUTE_COUNT_SCHEMA.names)


def route_counts_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the counter halfway through and return each route's totals with the run that last published them."""
    work_dir = new_work_folder(spark, "counter-restart")
    replay = Replay.in_halves(Dataset(spark, data_dir).prediction_topic().read())
    count_topic = FolderTopic(spark, f"{work_dir}/counts")
    run_no = _run_with_restart(
        replay,
        count_topic,
        lambda: counter.start_counter(replay.topic, count_topic, Run(work_dir)),
    )
    return counter.read_published_totals(count_topic).select(
        *ROUTE_COUNT_SCHEMA.names, run_no.alias("last_run")
    )


def route_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay one UTC day of predictions per micro-batch and return every update the counter publishes."""
    work_dir = new_work_folder(spark, "counter-by-day")
    replay = Replay(
        Dataset(spark, data_dir).prediction_topic().read(), to_utc_date("msg_time")
    )
    count_topic = FolderTopic(spark, f"{work_dir}/counts")
    query = counter.start_counter(
        replay.topic, count_topic, Run(work_dir, interval="0 seconds")
    )
    try:
        for day in replay.waves:
            replay.release(day)
            await_pending_batches(query)
    finally:
        query.stop()
    batch_date = lit(replay.waves).cast("array<date>")[col("msg_partition").cast("int")]
    return parse_count_updates(count_topic.read()).select(
        batch_date.alias("batch_date"), *ROUTE_COUNT_SCHEMA.names
    )


def route_counts_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the routes updated in each micro-batch and return the latest update for each route."""
    work_dir = new_work_folder(spark, "console-counter")
    predictions = Dataset(spark, data_dir).prediction_topic()
    count_topic = FolderTopic(spark, f"{work_dir}/counts")
    count_topic.create_if_absent()
    counter.start_console_counter(
        predictions, Run(work_dir), counts=count_topic
    ).awaitTermination()
    return counter.read_published_totals(count_topic).select(*ROUTE_COUNT_SCHEMA.names)


def score_and_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring and counting pipeline on the flight topic and return the latest update for each route."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "chain")
    count_topic = FolderTopic(spark, f"{work_dir}/counts")
    topics = Topics(
        dataset.flight_topic(),
        FolderTopic(spark, f"{work_dir}/predictions"),
        count_topic,
    )
    run_chain(topics, dataset.models(), Run(work_dir))
    return counter.read_published_totals(count_topic).select(*ROUTE_COUNT_SCHEMA.names)


def broker_topic_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the flight messages to a running pipeline and return the latest update for each route.

    Uses the ``kafka://host:port`` broker configured in ``spark.routecast.broker``. The topics configured in
    ``spark.routecast.topics.*`` must already exist on it. Falls back to file-backed topics if no broker is set.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "live-chain")
    topics = Topics.at(spark, spark.conf.get(BROKER_SETTING, work_dir))
    topics.flights.create_if_absent()
    with running_chain(topics, dataset.models(), Run(work_dir, "0 seconds")) as queries:
        topics.flights.publish(forwarded(dataset.flight_topic().read()))
        for query in queries:
            await_pending_batches(query)
    return counter.read_published_totals(topics.counts).select(
        *ROUTE_COUNT_SCHEMA.names
    )


def route_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert updates from the count topic into the route table and return its contents."""
    work_dir = new_work_folder(spark, "route-table")
    count_topic = Dataset(spark, data_dir).count_topic()
    table = open_route_table(spark, f"{work_dir}/routes")
    start_route_table(count_topic, table, Run(work_dir)).awaitTermination()
    return table.read().select(
        *ROUTE_COUNT_SCHEMA.names, col("msg_time").alias("updated_at")
    )


def route_counts_distinct_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions by route, deduplicated by message key."""
    job = DistinctCounter(spark, new_work_folder(spark, "distinct-counter"))
    job.start(Dataset(spark, data_dir).prediction_topic()).awaitTermination()
    return job.read()


def approx_route_flights_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct flights in each route's running count."""
    job = RouteKeyEstimates(spark, new_work_folder(spark, "route-keys"))
    job.start(Dataset(spark, data_dir).prediction_topic()).awaitTermination()
    return job.read()


def hourly_origin_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per class by origin airport and hour."""
    job = HourlyOriginCounts(spark, new_work_folder(spark, "hourly-origins"))
    job.start(Dataset(spark, data_dir).prediction_topic()).awaitTermination()
    return job.read()


def scoring_lag_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight message's count of matching predictions within one hour and the lag to the first."""
    dataset = Dataset(spark, data_dir)
    job = LagMonitor(spark, new_work_folder(spark, "lag"))
    job.start(dataset.flight_topic(), dataset.prediction_topic()).awaitTermination()
    return job.read()


def live_accuracy_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily accuracy of published predictions against actual outcomes."""
    dataset = Dataset(spark, data_dir)
    job = AccuracyMonitor(spark, new_work_folder(spark, "accuracy"))
    job.start(dataset.prediction_topic(), dataset.flights).awaitTermination()
    return job.read()


def _key_predictions_by_source(
    predictions: FolderTopic, *columns: str | Column, fields: Sequence[str] = ()
) -> DataFrame:
    """Return published predictions keyed by the partition and offset of their source flight message."""
    source_columns = [
        col("source_partition").alias("msg_partition"),
        col("source_offset").alias("msg_offset"),
    ]
    return parse_predictions(predictions.read(), fields).select(
        *source_columns, "msg_key", *fields, *columns
    )


def _run_with_restart(
    replay: Replay, output: FolderTopic, start: Callable[[], StreamingQuery]
) -> Column:
    """Run a job on the first half of the input, then restart it on the second half.

    Returns a column expression for the run (1 or 2) that published each output message.
    """
    replay.release("first")
    start().awaitTermination()
    first_run_batches = output.batch_count()
    replay.release("second")
    start().awaitTermination()
    return when(col("msg_partition") < first_run_batches, 1).otherwise(2)
