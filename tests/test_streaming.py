"""Tests that streaming results are independent of micro-batch boundaries and failure points."""

import os
import random
import re
import threading
import time
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from routecast.jobs.ingest import get_line_quarantine
from routecast.models.codes import CodeLists
from routecast.models.linear import LinearClassifier, SavedModel, StatusModel
from routecast.models.serving import answer
from routecast.operators.messages import (
    message_key_bytes,
    parse_count_updates,
    parse_predictions,
)
from routecast.plans import reports_sql, streams_sql
from routecast.schema import (
    CODE_FIELDS,
    EXPORT_FILE_NAME,
    PREDICTION_SCHEMA,
    ROUTE_COUNT_SCHEMA,
)
from routecast.sources import files
from routecast.sources.batch_log import BatchLog
from routecast.sources.csv_folder import CsvFolder
from routecast.sources.dataset import Dataset
from routecast.sources.flight_tables import ParquetFlightTable
from routecast.sources.locations import Topics
from routecast.sources.model_registry import ModelRegistry
from routecast.sources.topics import FolderTopic
from routecast.streaming import counter, scorer
from routecast.streaming.chain import run_chain
from routecast.streaming.csv_watcher import open_flight_batch_log, start_csv_watcher
from routecast.streaming.distinct_counter import DistinctCounter
from routecast.streaming.live_views import HourlyOriginCounts, RouteKeyEstimates
from routecast.streaming.monitors import AccuracyMonitor, LagMonitor
from routecast.streaming.route_table import open_route_table, start_route_table
from routecast.streaming.runner import Run, await_pending_batches
from tests.support import (
    HEADER,
    START,
    assert_matches_sql,
    csv_line,
    flight,
    create_flight_df,
    make_message,
    collect_sorted_rows,
    make_schedule,
    write_lines,
    write_parquet,
)

NUM_BATCHES = 3


@pytest.fixture
def topic(spark, tmp_path):
    """Return a factory that creates an empty topic with the given name."""

    def create_topic(name):
        folder_topic = FolderTopic(spark, str(tmp_path / name))
        folder_topic.create_if_absent()
        return folder_topic

    return create_topic


@pytest.fixture
def run(tmp_path):
    return Run(str(tmp_path / "run"))


@pytest.fixture
def rough_ride(odd_dir, tmp_path, monkeypatch):
    """Return a runner that writes shuffled batches of edge-case messages to topics, restarting the job per batch.

    In the second batch, it also injects a failure after each of the job's writes, before the checkpoint is committed.
    """
    original_move = files.move

    def move_and_crash(*args):
        original_move(*args)
        raise ConnectionError("made-up crash")

    def run_with_failures(start_query, *topic_names, writes_per_batch):
        for batch in range(NUM_BATCHES):
            for name in topic_names:
                messages = pq.read_table(f"{odd_dir}/{name}.parquet")
                shuffled_indices = random.Random(name).sample(
                    range(len(messages)), len(messages)
                )
                pq.write_table(
                    messages.take(shuffled_indices[batch::NUM_BATCHES]),
                    tmp_path / name / f"{batch}.parquet",
                )
            for _ in range(writes_per_batch if batch == 1 else 0):
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="made-up crash"
                ):
                    patch.setattr(files, "move", move_and_crash)
                    start_query().awaitTermination()
            start_query().awaitTermination()
        with monkeypatch.context() as patch:
            patch.setattr(files, "move", move_and_crash)
            start_query().awaitTermination()

    return run_with_failures


def make_constant_model(class_index):
    intercepts = [float(index == class_index) for index in range(4)]
    return StatusModel(
        CodeLists(dict.fromkeys(CODE_FIELDS, ())), LinearClassifier.constant(intercepts)
    )


def test_scorer(spark, odd_dir, topic, run, rough_ride):
    flights = topic("flight_messages")
    predictions = topic("out")
    model = Dataset(spark, odd_dir).models().current()
    rough_ride(
        lambda: scorer.start_scorer(flights, model, predictions, run),
        "flight_messages",
        writes_per_batch=2,
    )

    scored_df = parse_predictions(predictions.read()).selectExpr(
        "source_partition AS msg_partition",
        "source_offset AS msg_offset",
        "msg_key",
        *PREDICTION_SCHEMA.names,
    )
    assert_matches_sql(scored_df, odd_dir, streams_sql.SCORED_MESSAGES)
    columns = (
        "msg_partition",
        "msg_offset",
        "msg_key",
        "reason",
        "bad_fields",
        "msg_value",
    )
    assert_matches_sql(
        run.dead_letters(spark).read().select(*columns),
        odd_dir,
        streams_sql.DEAD_LETTERS_WITH_BYTES,
    )


@pytest.mark.parametrize(
    "store", ["HDFSBackedStateStoreProvider", "RocksDBStateStoreProvider"]
)
def test_counter(odd_dir, topic, run, rough_ride, set_conf, store):
    set_conf(
        "spark.sql.streaming.stateStore.providerClass",
        f"org.apache.spark.sql.execution.streaming.state.{store}",
    )
    predictions = topic("prediction_messages")
    counts = topic("out")
    rough_ride(
        lambda: counter.start_counter(predictions, counts, run),
        "prediction_messages",
        writes_per_batch=1,
    )
    assert counts.batch_count() == NUM_BATCHES
    totals_df = counter.read_published_totals(counts).select(*ROUTE_COUNT_SCHEMA.names)
    assert_matches_sql(totals_df, odd_dir, reports_sql.ROUTE_COUNTS)


def test_route_table(spark, odd_dir, topic, run, rough_ride):
    counts = topic("route_count_messages")
    table = open_route_table(spark, f"{run.folder}/table")
    rough_ride(
        lambda: start_route_table(counts, table, run),
        "route_count_messages",
        writes_per_batch=2,
    )
    totals_df = table.read().select(
        *ROUTE_COUNT_SCHEMA.names, col("msg_time").alias("updated_at")
    )
    assert_matches_sql(totals_df, odd_dir, streams_sql.LATEST_ROUTE_TOTALS)
    invalid_count = counts.read().count() - parse_count_updates(counts.read()).count()
    assert run.dead_letters(spark).read().count() == invalid_count > 0


def test_distinct_counter(spark, odd_dir, topic, run, rough_ride):
    predictions = topic("prediction_messages")
    job = DistinctCounter(spark, run.folder)
    rough_ride(
        lambda: job.start(predictions), "prediction_messages", writes_per_batch=2
    )
    assert_matches_sql(job.read(), odd_dir, streams_sql.DISTINCT_ROUTE_COUNTS)


def test_hourly_counts(spark, odd_dir, topic, run, rough_ride):
    predictions = topic("prediction_messages")
    job = HourlyOriginCounts(spark, run.folder)
    rough_ride(
        lambda: job.start(predictions), "prediction_messages", writes_per_batch=1
    )
    assert_matches_sql(job.read(), odd_dir, streams_sql.HOURLY_ORIGIN_COUNTS)


def test_key_estimates(spark, odd_dir, topic, run, rough_ride):
    predictions = topic("prediction_messages")
    job = RouteKeyEstimates(spark, run.folder)
    rough_ride(
        lambda: job.start(predictions), "prediction_messages", writes_per_batch=1
    )
    # The sketches are exact at this low cardinality.
    estimates_df = job.read().withColumnRenamed("distinct_estimate", "distinct_keys")
    assert_matches_sql(estimates_df, odd_dir, streams_sql.EXACT_KEYS_BY_ROUTE)


def test_accuracy_monitor(spark, odd_dir, topic, run, rough_ride):
    predictions = topic("prediction_messages")
    job = AccuracyMonitor(spark, run.folder)
    read_flights = Dataset(spark, odd_dir).flights
    rough_ride(
        lambda: job.start(predictions, read_flights),
        "prediction_messages",
        writes_per_batch=1,
    )
    assert_matches_sql(job.read(), odd_dir, streams_sql.DAILY_ACCURACY)


def test_lag_monitor(spark, odd_dir, topic, run, rough_ride):
    topic_names = ("flight_messages", "prediction_messages")
    job = LagMonitor(spark, run.folder)
    topics = [topic(name) for name in topic_names]
    rough_ride(lambda: job.start(*topics), *topic_names, writes_per_batch=2)
    assert_matches_sql(job.read(), odd_dir, streams_sql.SCORING_LAGS)


def test_late_prediction_matches_flights_within_one_hour_lookback(spark, topic, run):
    flights = topic("flights")
    predictions = topic("predictions")
    job = LagMonitor(spark, run.folder)
    sent_at = [-3601, -3600, 0, 10]
    write_parquet(
        f"{flights.path}/0.parquet",
        [make_message(n, None, 1, seconds) for n, seconds in enumerate(sent_at)],
    )
    write_parquet(
        f"{predictions.path}/0.parquet",
        [make_message(0, None, 1, 3600), make_message(1, None, 1, 3605)],
    )
    job.start(flights, predictions).awaitTermination()
    write_parquet(f"{predictions.path}/1.parquet", [make_message(2, None, 1, 0)])
    job.start(flights, predictions).awaitTermination()
    write_parquet(f"{predictions.path}/2.parquet", [make_message(3, None, None, 0)])
    job.start(flights, predictions).awaitTermination()
    actual = collect_sorted_rows(
        job.read().select("msg_offset", "answer_count", "lag_ms")
    )
    assert actual == [(0, 0, None), (1, 1, 3_600_000), (2, 2, 0), (3, 2, 3_590_000)]


def test_distinct_counter_assigns_key_to_route_of_latest_prediction(spark, topic, run):
    predictions = topic("predictions")
    job = DistinctCounter(spark, run.folder)
    for offset, (dest, seconds) in enumerate(
        [("FIRST", 10), ("LAST", 20), ("STALE", 15)]
    ):
        write_parquet(
            f"{predictions.path}/{offset}.parquet",
            [make_message(offset, make_schedule(dest=dest), 1, seconds)],
        )
        job.start(predictions).awaitTermination()
    assert collect_sorted_rows(job.read()) == [("AAA", "LAST", 1, 0, 0, 0, 0)]


@pytest.mark.parametrize(
    ("mode", "second_batch"), [("update", ["B"]), ("complete", ["A", "B"])]
)
def test_counter_respects_output_mode_for_topic_and_console(
    topic, run, capsys, mode, second_batch
):
    predictions = topic("predictions")
    counts = topic("counts")
    for batch, origins in enumerate(["AB", "B"]):
        write_parquet(
            f"{predictions.path}/{batch}.parquet",
            [make_message(0, {"origin": origin}) for origin in origins],
        )
        counter.start_counter(predictions, counts, run, mode).awaitTermination()
        counter.start_console_counter(
            predictions, run.part("console"), mode
        ).awaitTermination()

    published = collect_sorted_rows(
        counts.read().filter("msg_partition = 1").select("msg_value", "msg_key")
    )
    assert len(published) == len(second_batch)
    assert published[-1] == (
        b'{"origin":"B","flight_count":2,"ontime_count":0,"delayed_60_count":0,"delayed_15_count":0,'
        b'"cancel_diverted_count":0}',
        None,
    )
    console_output = capsys.readouterr().out.split("Batch 1")[1]
    assert [
        origin for origin in "AB" if f" {origin}|" in console_output
    ] == second_batch


def test_counter_republishes_totals_after_checkpoint_loss(topic, run):
    predictions = topic("predictions")
    counts = topic("counts")
    for attempt in range(2):
        write_parquet(
            f"{predictions.path}/{attempt}.parquet",
            [make_message(attempt, make_schedule())],
        )
        counter.start_counter(
            predictions, counts, run.part(str(attempt))
        ).awaitTermination()
    assert counter.read_published_totals(counts).first().flight_count == 2


@pytest.mark.parametrize("mode", ["update", "complete"])
def test_console_counter_prints_all_routes_without_truncation(topic, run, capsys, mode):
    predictions = topic("predictions")
    origins = [f"{index}-{'long' * 8}" for index in range(30)]
    write_parquet(
        f"{predictions.path}/0.parquet",
        [make_message(0, {"origin": origin}) for origin in origins],
    )
    counter.start_console_counter(predictions, run, mode).awaitTermination()
    console_output = capsys.readouterr().out
    assert all(f"|{origin}|" in console_output for origin in origins)


def test_jobs_split_backlog_by_max_batch_bytes(topic, run):
    predictions = replace(topic("predictions"), max_batch_bytes=1)
    counts = topic("counts")
    for offset in range(3):
        write_parquet(
            f"{predictions.path}/{offset}.parquet",
            [make_message(offset, make_schedule(), key=offset)],
        )

    counter.start_counter(predictions, counts, run).awaitTermination()
    assert collect_sorted_rows(
        parse_count_updates(counts.read()).select("flight_count")
    ) == [(1,), (2,), (3,)]

    query = DistinctCounter(predictions.spark, f"{run.folder}/distinct").start(
        predictions
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 2


def test_restarted_scorer_and_counter_ingest_eight_day_old_file(topic, run):
    source = topic("source")
    predictions = topic("predictions")
    counts = topic("counts")
    for age_days in (0, 8):
        write_parquet(
            f"{source.path}/{age_days}.parquet",
            [make_message(age_days, make_schedule())],
        )
        os.utime(
            f"{source.path}/{age_days}.parquet", (time.time() - 86_400 * age_days,) * 2
        )
        scorer.start_scorer(
            source,
            SavedModel(1, 0, make_constant_model(0)),
            predictions,
            run.part("scorer"),
        ).awaitTermination()
        counter.start_counter(source, counts, run.part("counter")).awaitTermination()
    assert (
        predictions.read().count()
        == counter.read_published_totals(counts).first().flight_count
        == 2
    )


def test_predictions_and_dead_letters_preserve_raw_key_bytes(spark, topic, run):
    flights = topic("flights")
    predictions = topic("predictions")
    keys = [b"", b"007", b"7", b"AA100-2024", b"\xff\x00", None]
    messages = [
        {**make_message(0, value), "raw_key": key}
        for key in keys
        for value in (make_schedule(), b"no JSON")
    ]
    write_parquet(f"{flights.path}/0.parquet", messages)
    scorer.start_scorer(
        flights, SavedModel(1, 0, make_constant_model(0)), predictions, run
    ).awaitTermination()
    for sink in (predictions, run.dead_letters(spark)):
        assert collect_sorted_rows(sink.read().select(message_key_bytes())) == list(
            zip(keys)
        )


def test_batch_reads_source_once_and_prunes_hour_and_bucket_partitions(
    spark, topic, run, monkeypatch
):
    scanned_partitions = set()
    original_scan = BatchLog._scan

    def spy_scan(log, paths):
        scanned_partitions.update(
            re.findall(
                r"(envelopes|ledger)/.*?/part=(\d+)",
                " ".join(original_scan(log, paths).inputFiles()),
            )
        )
        return original_scan(log, paths)

    flights = topic("flights")
    predictions = topic("predictions")
    lag_monitor = LagMonitor(spark, f"{run.folder}/lag")
    distinct_counter = DistinctCounter(spark, f"{run.folder}/distinct")
    # Each hour's key maps to a separate bucket. The last batch has one message that is two days late.
    for batch, hours in enumerate(
        [range(0, 20), range(20, 40), range(40, 60), (5, 59)]
    ):
        messages = [
            make_message(
                hour,
                make_schedule(),
                key=hour << 20,
                seconds=3600 * hour,
                partition=batch,
            )
            for hour in hours
        ]
        write_parquet(f"{predictions.path}/{batch}.parquet", messages)
        if batch == 3:
            monkeypatch.setattr(BatchLog, "_scan", spy_scan)
        for query in (
            lag_monitor.start(flights, predictions),
            distinct_counter.start(predictions),
        ):
            query.awaitTermination()
            assert query.lastProgress.numInputRows == len(hours)

    first_hour = int(START.timestamp()) // 3600
    expected_hour_partitions = {
        ("envelopes", str(first_hour + hour)) for hour in (4, 5, 6, 58, 59)
    }
    assert scanned_partitions == expected_hour_partitions | {
        ("ledger", "5"),
        ("ledger", "59"),
    }


def test_accuracy_monitor_reads_new_flights_and_uses_each_models_label_rule(
    spark, topic, run
):
    table = ParquetFlightTable(spark, f"{run.folder}/flights", with_ids=True)
    registry = ModelRegistry(spark, f"{run.folder}/models")
    registry.save(make_constant_model(0))
    registry.save(replace(make_constant_model(1), late_is_positive=True))
    predictions = topic("predictions")
    job = AccuracyMonitor(spark, run.folder, registry)
    query = job.start(predictions, table.read, "0 seconds")
    try:
        for saved_model in registry.history():
            delayed_flight_df = create_flight_df(
                spark, [flight(saved_model.version, arrdelay=20.0)]
            )
            table.append(delayed_flight_df)
            value_expr = "binary(to_json(struct(predict))) AS msg_value"
            predictions.publish(
                answer(delayed_flight_df, saved_model).selectExpr(
                    "flight_id AS msg_key", value_expr, "model_version"
                )
            )
            await_pending_batches(query)
    finally:
        query.stop()
    assert collect_sorted_rows(
        job.read().groupBy().sum("matched_count", "correct_count")
    ) == [(2, 2)]


def test_validator_forwards_valid_messages_unchanged(spark, topic, run):
    flights = topic("flights")
    valid_topic = topic("valid")
    valid_message = make_message(0, make_schedule(note="kept"), key=5)
    incomplete_message = make_message(1, make_schedule(year=None, dest=None), key=6)
    write_parquet(f"{flights.path}/0.parquet", [valid_message, incomplete_message])
    scorer.start_validator(flights, valid_topic, run).awaitTermination()
    assert collect_sorted_rows(valid_topic.read().select("msg_key", "msg_value")) == [
        (5, valid_message["msg_value"])
    ]
    rejected_df = run.dead_letters(spark).read().select("msg_value", "bad_fields")
    assert collect_sorted_rows(rejected_df) == [
        (incomplete_message["msg_value"], "year,dest")
    ]


def test_state_store_uses_configured_shuffle_partitions_regardless_of_cores(
    spark, topic, run, set_conf
):
    num_partitions = spark.sparkContext.defaultParallelism + 9
    set_conf("spark.sql.shuffle.partitions", str(num_partitions))
    predictions = topic("predictions")
    counts = topic("counts")
    write_parquet(f"{predictions.path}/0.parquet", [make_message(0, {"dest": "B"})])
    query = counter.start_counter(predictions, counts, run, keep_nulls=True)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == num_partitions
    assert (
        counts.read()
        .first()
        .msg_value.startswith(b'{"origin":null,"dest":"B","flight_count":0,')
    )


def test_hourly_counts_include_arbitrarily_late_messages(spark, topic, run):
    predictions = topic("predictions")
    job = HourlyOriginCounts(spark, run.folder)
    for batch, hours in enumerate([(0, 9000), (0, 8)]):
        messages = [
            make_message(hour, make_schedule(), seconds=3600 * hour) for hour in hours
        ]
        write_parquet(f"{predictions.path}/{batch}.parquet", messages)
        job.start(predictions).awaitTermination()
    assert [count for _, _, count, *_ in collect_sorted_rows(job.read())] == [2, 1, 1]


def test_scorer_switches_to_new_model_without_restart(spark, topic, run):
    flights = topic("flights")
    predictions = topic("predictions")
    registry = ModelRegistry(spark, f"{run.folder}/m")
    query = scorer.start_switching_scorer(
        flights, registry, predictions, Run(run.folder, "0 seconds")
    )
    try:
        for class_index in (0, 3):
            registry.save(make_constant_model(class_index))
            seconds_since_start = time.time() - START.timestamp()
            write_parquet(
                f"{run.folder}/next.parquet",
                [
                    make_message(
                        class_index, make_schedule(), seconds=seconds_since_start
                    )
                ],
            )
            os.rename(
                f"{run.folder}/next.parquet", f"{flights.path}/{class_index}.parquet"
            )
            await_pending_batches(query)
    finally:
        query.stop()
    published_df = parse_predictions(predictions.read()).select(
        "model_version", "predict"
    )
    assert collect_sorted_rows(published_df) == [
        (1, "On Time"),
        (2, "Cancel or Diverted"),
    ]


def test_stopping_one_chained_query_stops_the_other(spark, run):
    topics = Topics.at(spark, f"{run.folder}/topics")
    registry = ModelRegistry(spark, f"{run.folder}/models")
    topics.flights.create_if_absent()
    registry.save(make_constant_model(0))
    chain_thread = threading.Thread(
        target=run_chain, args=(topics, registry, Run(run.folder, "1 second"))
    )
    chain_thread.start()
    while chain_thread.is_alive() and len(spark.streams.active) < 2:
        time.sleep(0.1)
    spark.streams.active[0].stop()
    chain_thread.join(timeout=120)
    assert not chain_thread.is_alive() and not spark.streams.active


def test_csv_watcher_loads_each_file_once_regardless_of_age(spark, run, tmp_path):
    csv_source = CsvFolder(spark, str(tmp_path / "in"))
    table = open_flight_batch_log(spark, str(tmp_path / "table"))
    quarantine = get_line_quarantine(spark, str(tmp_path / "bad"))
    write_lines(tmp_path / "in/new" / EXPORT_FILE_NAME, [HEADER, csv_line(flight())])
    start_csv_watcher(csv_source, table, quarantine, run).awaitTermination()

    write_lines(
        tmp_path / "in/old" / EXPORT_FILE_NAME, [HEADER, "1,2", csv_line(flight())]
    )
    os.utime(tmp_path / "in/old" / EXPORT_FILE_NAME, (1e9, 1e9))
    for _ in range(2):
        start_csv_watcher(csv_source, table, quarantine, run).awaitTermination()

    loaded_rows = collect_sorted_rows(table.read().select("file_path", "batch_no"))
    assert loaded_rows == [
        (f"new/{EXPORT_FILE_NAME}", 0),
        (f"old/{EXPORT_FILE_NAME}", 1),
    ]
    assert collect_sorted_rows(quarantine.read().select("line_no", "reason")) == [
        (2, "field_count")
    ]


def test_csv_watcher_loads_existing_hidden_folders_and_raises_on_new_ones(
    spark, run, tmp_path
):
    def write_exports(*folders):
        for folder in folders:
            write_lines(tmp_path / "next", [HEADER, csv_line(flight())])
            os.renames(tmp_path / "next", tmp_path / "in" / folder / EXPORT_FILE_NAME)

    csv_source = CsvFolder(spark, str(tmp_path / "in"))
    table = open_flight_batch_log(spark, str(tmp_path / "table"))
    quarantine = get_line_quarantine(spark, str(tmp_path / "bad"))
    initial_folders = ["a", "_inbox", ".old", "b/_2024", "_k=v", "_{odd},[1]*"]
    new_folders = ["_new", "c"]
    write_exports(*initial_folders)
    query = start_csv_watcher(
        csv_source, table, quarantine, Run(run.folder, "0 seconds")
    )
    await_pending_batches(query)
    write_exports(*new_folders)
    with pytest.raises(StreamingQueryException, match="exports in _new"):
        await_pending_batches(query)

    start_csv_watcher(csv_source, table, quarantine, run).awaitTermination()
    assert collect_sorted_rows(table.read().select("file_path")) == sorted(
        (f"{name}/{EXPORT_FILE_NAME}",) for name in initial_folders + new_folders
    )
