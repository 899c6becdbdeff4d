"""Tests for Kafka reads and writes, using a Python data source with the connector's columns as a fake."""

import json
import pickle
import shutil
import time
import uuid
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from routecast.plans.streams import broker_topic_chain
from routecast.sources import locations
from routecast.sources.topics import KafkaTopic
from tests.support import (
    START,
    make_message,
    collect_sorted_rows,
    make_schedule,
    write_parquet,
)


@pytest.fixture(scope="module")
def connector(spark):
    class Reader(DataSourceReader):
        def __init__(self, folder):
            self.folder = folder

        def read(self, partition):
            records = [
                row
                for path in sorted(self.folder.glob("*.sent"))
                for row in pickle.loads(path.read_bytes())
            ]
            for offset, row in enumerate(records):
                yield row["key"], row["value"], 3, offset, START, row.get("headers")

    class StreamReader(SimpleDataSourceStreamReader):
        def __init__(self, folder):
            self.records = Reader(folder)

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            records = list(self.records.read(None))
            return iter(records[start["next"] :]), {"next": len(records)}

        def readBetweenOffsets(self, start, end):
            return iter(list(self.records.read(None))[start["next"] : end["next"]])

    class Writer(DataSourceWriter):
        def __init__(self, folder):
            self.folder = folder

        def write(self, rows):
            records = [row.asDict(recursive=True) for row in rows]
            staging_path = self.folder / str(uuid.uuid4())
            staging_path.write_bytes(pickle.dumps(records))
            staging_path.rename(self.folder / f"{time.time_ns()}.sent")
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            return (
                "key binary, value binary, partition int, offset bigint, timestamp timestamp,"
                " headers array<struct<key: string, value: binary>>"
            )

        def reader(self, schema):
            return Reader(self.note_options("read"))

        def simpleStreamReader(self, schema):
            return StreamReader(self.note_options("read"))

        def writer(self, schema, overwrite):
            return Writer(self.note_options("write"))

        def note_options(self, action):
            folder = Path(
                self.options["folder"],
                self.options["subscribe" if action == "read" else "topic"],
            )
            if not folder.is_dir():
                raise LookupError(f"unknown topic {folder.name}")
            (folder / f"{action}.json").write_text(json.dumps(dict(self.options)))
            return folder

    spark.dataSource.register(FakeKafkaDataSource)
    return FakeKafkaDataSource.name()


@pytest.fixture
def topic(spark, connector, tmp_path):
    (tmp_path / "flight").mkdir()
    return KafkaTopic(
        spark, "broker.invalid:9092", "flight", {"folder": str(tmp_path)}, connector
    )


def test_keys_and_headers_are_serialized_as_decimal_strings(spark, topic, tmp_path):
    topic.publish(
        spark.sql(
            "SELECT 42L AS msg_key, x'80ff' AS msg_value, 5L AS source_offset, bigint(NULL) AS model_version"
        )
    )

    (record,) = pickle.loads(next(tmp_path.glob("flight/*.sent")).read_bytes())
    assert record == {
        "key": b"42",
        "value": b"\x80\xff",
        "headers": [{"key": "source_offset", "value": b"5"}],
    }
    assert collect_sorted_rows(topic.read()) == [
        (3, 0, START, 42, b"\x80\xff", b"42", None, 5, None)
    ]

    read_options, write_options = (
        json.loads((tmp_path / f"flight/{action}.json").read_text())
        for action in ("read", "write")
    )
    assert (
        read_options["kafka.bootstrap.servers"]
        == write_options["kafka.bootstrap.servers"]
        == "broker.invalid:9092"
    )
    assert (read_options["subscribe"], read_options["startingoffsets"]) == (
        "flight",
        "earliest",
    )
    assert (write_options["topic"], write_options["kafka.acks"]) == ("flight", "all")


def test_message_key_is_optional(spark, topic):
    topic.publish(spark.sql("SELECT binary('{}') AS msg_value"))
    assert collect_sorted_rows(topic.read()) == [
        (3, 0, START, None, b"{}", None, None, None, None)
    ]


def test_topic_chain_uses_existing_topics_and_preserves_raw_keys(
    spark, connector, odd_dir, tmp_path, set_conf, monkeypatch
):
    def read_published_records(topic_name):
        return [
            row
            for path in (tmp_path / topic_name).glob("*.sent")
            for row in pickle.loads(path.read_bytes())
        ]

    monkeypatch.setattr(
        locations, "KafkaTopic", partial(KafkaTopic, connector=connector)
    )
    set_conf("spark.routecast.broker", "kafka://broker.invalid:9092")
    set_conf("spark.routecast.kafka.folder", str(tmp_path))
    for role in ("flights", "predictions", "counts"):
        (tmp_path / f"our-{role}").mkdir()
        set_conf(f"spark.routecast.topics.{role}", f"our-{role}")
    raw_key_messages = [
        {**make_message(0, make_schedule()), "raw_key": key}
        for key in (b"007", b"AA100-2024")
    ]
    messages = [
        *raw_key_messages,
        make_message(1, make_schedule(), key=5),
        make_message(2, make_schedule(dest=None), key=6),
    ]
    write_parquet(tmp_path / "flight_messages.parquet", messages)
    shutil.copy(f"{odd_dir}/saved_models.parquet", tmp_path)

    totals = broker_topic_chain(spark, str(tmp_path))

    assert collect_sorted_rows(totals.select("origin", "dest", "flight_count")) == [
        ("AAA", "BBB", 3)
    ]
    assert sorted(row["key"] for row in read_published_records("our-predictions")) == [
        b"007",
        b"5",
        b"AA100-2024",
    ]
    (update,) = read_published_records("our-counts")
    assert update["key"] is None and update["value"].startswith(
        b'{"origin":"AAA","dest":"BBB","flight_count":3,'
    )
