"""Tests for the messages published by the republish and recovery jobs."""

import json

from routecast.jobs import republish
from routecast.jobs.recovery import get_unrecoverable_quarantine, recover
from routecast.models.codes import CodeLists
from routecast.models.linear import LinearClassifier, SavedModel, StatusModel
from routecast.schema import CODE_FIELDS
from routecast.sources.topics import FolderTopic
from routecast.streaming.runner import Run
from routecast.streaming.scorer import start_scorer
from tests.support import (
    flight,
    create_flight_df,
    make_message,
    collect_sorted_rows,
    make_schedule,
    write_parquet,
)

ALWAYS_ON_TIME_MODEL = StatusModel(
    CodeLists(dict.fromkeys(CODE_FIELDS, ())),
    LinearClassifier.constant([1.0, 0.0, 0.0, 0.0]),
)


def test_correction_includes_all_fields_and_original_message_key(spark, tmp_path):
    values = [
        make_schedule(predict="On Time"),
        make_schedule(predict="on time"),
        make_schedule(predict="?", origin=None),
    ]
    write_parquet(
        tmp_path / "in/0.parquet",
        [
            make_message(offset, value, 10 + offset)
            for offset, value in enumerate(values)
        ],
    )
    source = FolderTopic(spark, str(tmp_path / "in"))
    target = FolderTopic(spark, str(tmp_path / "out"))

    republish.publish_corrections(
        source, SavedModel(7, 0, ALWAYS_ON_TIME_MODEL), target
    )

    (correction,) = target.read().collect()
    assert (correction.msg_key, correction.source_offset, correction.model_version) == (
        11,
        1,
        7,
    )
    assert list(json.loads(correction.msg_value).items()) == list(
        make_schedule(predict="On Time").items()
    )


def test_count_snapshot_has_null_keys_and_omits_null_airport_fields(spark, tmp_path):
    write_parquet(
        tmp_path / "in/0.parquet",
        [make_message(0, {"dest": "B", "predict": "On Time"}, key=1)],
    )
    counts_topic = FolderTopic(spark, str(tmp_path / "out"))

    republish.publish_count_snapshot(
        FolderTopic(spark, str(tmp_path / "in")), counts_topic
    )

    assert collect_sorted_rows(counts_topic.read().select("msg_key", "msg_value")) == [
        (
            None,
            b'{"dest":"B","flight_count":0,"ontime_count":1,"delayed_60_count":0,"delayed_15_count":0,'
            b'"cancel_diverted_count":0}',
        )
    ]


def test_publish_corrections_is_idempotent(spark, tmp_path):
    write_parquet(
        tmp_path / "0.parquet",
        [
            make_message(0, make_schedule(predict="?"), partition=5),
            make_message(1, make_schedule(), 1),
        ],
    )
    topic = FolderTopic(spark, str(tmp_path))
    model = SavedModel(7, 0, ALWAYS_ON_TIME_MODEL)
    published_counts = [
        republish.publish_corrections(topic, model, topic).count() for _ in range(2)
    ]
    assert (published_counts, topic.read().count(), topic.batch_count()) == (
        [2, 0],
        4,
        1,
    )


def test_recover_repairs_looks_up_or_quarantines_dead_letters_idempotently(
    spark, tmp_path
):
    # These malformed messages are synthetic.
    dead_letters = [
        (
            "repaired",
            None,
            {
                name.title(): value
                for name, value in make_schedule(year="2024", distance=400.0).items()
            },
        ),
        (
            "looked_up",
            1,
            make_schedule(
                year="2024.0",
                distance=400.5,
                month=1 << 31,
                dayofmonth="+6",
                crsdeptime=True,
            ),
        ),
        ("looked_up", 1, b"\xff no JSON"),
        ("lost", 1, make_schedule(year=None, origin="aaa")),
        ("lost", 2, make_schedule(year=None)),
        ("lost", 3, None),
    ]
    messages = [
        make_message(offset, value, key)
        for offset, (_, key, value) in enumerate(dead_letters)
    ]
    write_parquet(
        tmp_path / "in/0.parquet", [*messages, make_message(9, make_schedule(), 1)]
    )
    run = Run(str(tmp_path / "run"))
    model = SavedModel(7, 0, ALWAYS_ON_TIME_MODEL)
    predictions_topic = FolderTopic(spark, str(tmp_path / "out"))
    flights = create_flight_df(spark, [flight(1), flight(2, month=None)])
    start_scorer(
        FolderTopic(spark, str(tmp_path / "in")), model, predictions_topic, run
    ).awaitTermination()

    for _ in range(2):
        outcomes = collect_sorted_rows(
            recover(run, flights, model, predictions_topic).select(
                "msg_offset", "outcome"
            )
        )
        assert outcomes == [
            (offset, outcome) for offset, (outcome, _, _) in enumerate(dead_letters)
        ]
        published = collect_sorted_rows(
            predictions_topic.read().select("source_offset", "msg_key", "msg_value")
        )
        assert [row[:2] for row in published] == [(0, None), (1, 1), (2, 1), (9, 1)]
        assert all(
            json.loads(row[2]) == make_schedule(predict="On Time") for row in published
        )
    unrecoverable_df = (
        get_unrecoverable_quarantine(spark, run)
        .read_last()
        .select("msg_offset", "msg_value")
    )
    assert collect_sorted_rows(unrecoverable_df) == [
        (message["msg_offset"], message["msg_value"]) for message in messages[3:]
    ]
