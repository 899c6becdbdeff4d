"""Tests for flight tables, batch logs, topics and the model registry."""

import math
import tempfile
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import spark_partition_id

from routecast import workspace
from routecast.models.codes import CodeLists, CodeTable, fit_codes
from routecast.models.linear import LinearClassifier, StatusModel
from routecast.schema import FLIGHT_SCHEMA, LONG, build_schema
from routecast.sources.batch_log import BatchLog
from routecast.sources.dataset import Dataset
from routecast.sources.flight_tables import (
    DatabaseFlightTable,
    ParquetFlightTable,
    embedded_database_url,
)
from routecast.sources.locations import read_flight_table, open_flight_table, open_topic
from routecast.sources.model_registry import ModelRegistry
from routecast.sources.topics import FolderTopic, KafkaTopic
from tests.support import (
    START,
    assert_same_rows,
    flight,
    create_flight_df,
    collect_sorted_rows,
)

EDGE_CASE_FLIGHTS = [
    flight(flight_id, month=month, dayofmonth=day, origin=origin)
    for flight_id, (month, day, origin) in enumerate(
        (month, day, origin)
        for month in (None, -1, 1, 4, 7, 12, 13)
        for day in (None, 0, 11, 16, 21, 99)
        for origin in (None, "", " é ")
    )
]


@pytest.fixture(scope="module")
def database_url(spark, tmp_path_factory):
    return embedded_database_url(spark, str(tmp_path_factory.mktemp("database")))


@pytest.fixture(params=["folder", "database"])
def table(spark, request, tmp_path):
    location = (
        str(tmp_path)
        if request.param == "folder"
        else request.getfixturevalue("database_url")
    )
    return open_flight_table(spark, location, workspace.unique_name("flights"))


def test_new_table_is_empty_with_flight_schema(table):
    table.create_if_absent()
    assert table.read().dtypes == [
        (field.name, field.dataType.simpleString()) for field in FLIGHT_SCHEMA
    ]
    assert table.read().count() == 0


def test_create_is_idempotent_and_append_keeps_duplicates(spark, table):
    flights_df = create_flight_df(spark, EDGE_CASE_FLIGHTS)
    for _ in range(2):
        table.create_if_absent()
        table.append(flights_df.toDF(*map(str.upper, flights_df.columns)))
    assert_same_rows(
        collect_sorted_rows(table.read()),
        2 * collect_sorted_rows(flights_df.drop("flight_id")),
    )


def test_create_rejects_existing_table_with_schema_mismatch(table):
    table.create_if_absent()
    with pytest.raises(ValueError, match="flight_id"):
        replace(table, with_ids=True).create_if_absent()


def test_missing_columns_raise_instead_of_defaulting_to_null(spark, tmp_path):
    table = ParquetFlightTable(spark, str(tmp_path))
    flights_df = create_flight_df(spark, [flight()])
    with pytest.raises(AnalysisException, match="origin"):
        table.append(flights_df.drop("origin"))
    table.append(flights_df)
    with pytest.raises(ValueError, match="flight_id"):
        read_flight_table(spark, table.path, with_ids=True)


def test_reads_partitioned_parquet_table(spark, tmp_path):
    flights_df = create_flight_df(spark, [flight(1, year=2023), flight(2, year=None)])
    flights_df.write.partitionBy("year").parquet(str(tmp_path / "table"))
    assert collect_sorted_rows(
        ParquetFlightTable(spark, str(tmp_path / "table"), with_ids=True).read()
    ) == collect_sorted_rows(flights_df)


def test_parquet_distinguishes_nan_from_null(spark, tmp_path):
    table = ParquetFlightTable(spark, str(tmp_path))
    table.append(
        create_flight_df(spark, [flight(arrdelay=float("nan"), depdelay=None)])
    )
    row = table.read().first()
    assert math.isnan(row.arrdelay) and row.depdelay is None


@pytest.mark.parametrize("connections", [1, 8, 36])
def test_partitioned_jdbc_read_returns_each_row_once(spark, database_url, connections):
    table_name = workspace.unique_name("flights")
    flights_df = create_flight_df(spark, EDGE_CASE_FLIGHTS)
    table = DatabaseFlightTable(spark, database_url, table_name, {}, True, connections)
    table.append(flights_df)
    assert table.read().rdd.getNumPartitions() == connections
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(flights_df)


def test_jdbc_read_splits_skewed_day_across_partitions(spark, database_url):
    table = DatabaseFlightTable(
        spark, database_url, workspace.unique_name("flights"), with_ids=True
    )
    table.append(
        create_flight_df(
            spark, [*map(flight, range(100)), flight(None), flight(1 << 40, month=12)]
        )
    )
    partition_sizes = [
        row_count
        for _, row_count in table.read().groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 102 and max(partition_sizes) <= 25


def test_string_columns_have_length_limit_where_supported(
    spark, database_url, monkeypatch
):
    monkeypatch.setattr(DatabaseFlightTable, "_is_derby", False)
    table = open_flight_table(spark, database_url, workspace.unique_name("flights"))
    table.create_if_absent()
    table.append(create_flight_df(spark, [flight(tailnum="x" * 255)]))
    with pytest.raises(Exception, match="truncation"):
        table.append(create_flight_df(spark, [flight(tailnum="x" * 256)]))
    assert table.read().filter("origin = 'AAA'").count() == 1


def test_existing_jdbc_table_columns_match_case_insensitively(spark, database_url):
    table_name = workspace.unique_name("flights")
    flights_df = create_flight_df(spark, [flight()]).drop("flight_id")
    flights_df.toDF(*map(str.upper, flights_df.columns)).write.jdbc(
        database_url, table_name
    )
    table = open_flight_table(spark, database_url, table_name)
    table.create_if_absent()
    table.append(flights_df)
    assert (table.read().columns, collect_sorted_rows(table.read())) == (
        flights_df.columns,
        2 * collect_sorted_rows(flights_df),
    )


def test_credentials_are_read_from_spark_conf_and_omitted_from_repr(spark, set_conf):
    # The hosts and passwords are dummy values.
    set_conf("spark.routecast.jdbc.password", "not-a-password")
    set_conf("spark.routecast.kafka.kafka.ssl.key.password", "not-a-password")
    table = open_flight_table(spark, "jdbc:postgresql://db.invalid/flight")
    topic = open_topic(spark, "kafka://a:1,b:2/flight")
    assert (table.table, table.properties) == (
        "delayedflight",
        {"password": "not-a-password"},
    )
    assert topic == KafkaTopic(
        spark, "a:1,b:2", "flight", {"kafka.ssl.key.password": "not-a-password"}
    )
    assert "not-a-password" not in f"{table} {topic}"


def test_kafka_url_requires_topic(spark):
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic(spark, "kafka://a:1")


def test_batch_log_append_is_idempotent_per_token(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), build_schema(id=LONG))
    assert collect_sorted_rows(log.read()) == collect_sorted_rows(log.read_last()) == []
    appended = [
        log.append(spark.range(n, n + 1), token)
        for n, token in enumerate(["a-1", "a-11", "a-1", "1", None])
    ]
    assert appended == [True, True, False, True, True]
    assert collect_sorted_rows(log.read()) == [(0, 0), (1, 1), (3, 2), (4, 3)]
    assert collect_sorted_rows(log.read_last()) == [(4, 3)]


def test_failed_append_commits_nothing(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), build_schema(id=LONG))
    log.append(spark.range(1))
    with pytest.raises(Exception, match="lost"):
        log.append(
            spark.range(0, 100, numPartitions=4).selectExpr(
                "if(id = 99, raise_error('lost'), id) AS id"
            ),
            "a",
        )
    assert collect_sorted_rows(log.read()) == [(0, 0)] and not log.holds("a")


def test_folder_topic_assigns_unique_partition_offset_pairs(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    for batch in range(2):
        topic.publish(
            spark.range(0, 9, numPartitions=3).selectExpr(
                f"binary('{batch}') AS msg_value"
            )
        )
    published = collect_sorted_rows(
        topic.read().select(
            "msg_time", "msg_partition", "msg_offset", "msg_key", "msg_value"
        )
    )
    assert len({row[1:3] for row in published}) == 18
    assert [row[3:] for row in published] == [(None, b"0")] * 9 + [(None, b"1")] * 9


class TestRegistry:
    MODEL = StatusModel(
        CodeLists({"uniquecarrier": ("", "é"), "origin": ("B", "A"), "dest": ()}),
        LinearClassifier(
            (0.1, -1e30, 1 / 3, 0.0),
            tuple(tuple(k + j / 7 for j in range(9)) for k in range(4)),
        ),
    )

    def test_save_updates_current_model_and_keeps_history(self, spark, tmp_path):
        registry = ModelRegistry(spark, str(tmp_path / "models"))
        first_model = replace(
            self.MODEL, classifier=LinearClassifier.constant([0.0] * 4)
        )
        assert [registry.save(first_model, version=9), registry.save(self.MODEL)] == [
            9,
            10,
        ]
        assert registry.current().model == self.MODEL
        assert [saved.model for saved in registry.history()] == [
            first_model,
            self.MODEL,
        ]
        with pytest.raises(FileExistsError):
            registry.save(first_model, version=10)

    def test_empty_registry_has_no_current_model(self, spark, tmp_path):
        with pytest.raises(LookupError):
            ModelRegistry(spark, str(tmp_path / "models")).current()

    def test_code_table_and_code_lists_share_storage_format(self, spark, tmp_path):
        train_df, test_df = (
            create_flight_df(spark, [flight(origin=code) for code in codes])
            for codes in ("cacb", "abcZ")
        )
        table_model, list_model = (
            replace(self.MODEL, codes=fit_codes(train_df, limit)) for limit in (2, 9)
        )
        registry = ModelRegistry(spark, str(tmp_path), max_listed=2)
        registry.save(list_model)
        registry.save(table_model)

        first_row, second_row = collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/*").drop("model_version", "saved_at")
        )
        reloaded = registry.current().model
        assert first_row == second_row and isinstance(reloaded.codes, CodeTable)
        assert collect_sorted_rows(reloaded.score(test_df)) == collect_sorted_rows(
            list_model.score(test_df)
        )

    @pytest.mark.parametrize(
        ("first_hour", "last_hour", "versions"),
        [(0, 0, []), (0, 1, [1, 2]), (25, 30, [9]), (24, 99, [3, 9])],
    )
    def test_loads_only_models_active_in_time_range(
        self, spark, odd_dir, first_hour, last_hour, versions
    ):
        time_range_micros = [
            int(START.timestamp() + 3600 * hour) * 1_000_000
            for hour in (first_hour, last_hour)
        ]
        assert [
            saved.version
            for saved in Dataset(spark, odd_dir).models().in_force(*time_range_micros)
        ] == versions


def test_work_folders_are_under_checkpoint_dir(spark):
    assert workspace.new_work_folder(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_local_session_creates_and_reuses_default_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    folders = {workspace.shared_folder(session) for _ in range(2)}
    assert (
        folders == {str(path) for path in tmp_path.iterdir()} == {checkpoint_dirs[-1]}
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir_and_rejects_embedded_database(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(session)
    with pytest.raises(RuntimeError, match="embedded database"):
        embedded_database_url(session, "anywhere")
