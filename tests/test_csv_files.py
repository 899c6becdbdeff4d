"""Tests for reading, restoring, loading and merging CSV files. The malformed lines are synthetic."""

from itertools import groupby

import pytest

from routecast.jobs import ingest
from routecast.operators.frames import create_small_dataframe
from routecast.schema import CSV_LINE_SCHEMA, EXPORT_FILE_NAME
from routecast.sources import files
from routecast.sources.csv_archive import RestoredFiles, RestoredFolder
from routecast.sources.csv_folder import CsvFolder
from routecast.sources.flight_tables import ParquetFlightTable, keyed_flight_table
from routecast.sources.topics import FolderTopic
from tests.support import (
    HEADER,
    csv_line,
    flight,
    create_flight_df,
    collect_sorted_rows,
    write_lines,
)


def read_lines(folder):
    """Return the folder's lines, asserting that each file's data lines have consecutive positions starting at 0."""
    rows = collect_sorted_rows(folder.lines())
    for _, file_rows in groupby(rows, key=lambda row: row[0]):
        positions = [
            position for _, line_no, text, position in file_rows if line_no > 1 and text
        ]
        assert positions == list(range(len(positions)))
    return [row[:3] for row in rows]


def create_csv_lines_df(spark, *flights):
    lines = [HEADER, *map(csv_line, flights)]
    return create_small_dataframe(
        spark,
        [("a.csv", n, text) for n, text in enumerate(lines, start=1)],
        CSV_LINE_SCHEMA,
    )


@pytest.mark.parametrize(
    ("ending", "compiled"), [("\n", True), ("\r\n", True), ("\n", False)]
)
def test_preserves_line_numbers_across_file_splits(
    spark, tmp_path, set_conf, ending, compiled
):
    set_conf("spark.sql.codegen.factoryMode", "FALLBACK" if compiled else "NO_CODEGEN")
    set_conf("spark.sql.files.maxPartitionBytes", "700")
    set_conf("spark.sql.files.openCostInBytes", "1")
    lines_by_path = {
        EXPORT_FILE_NAME: ["x" * (n % 23) for n in range(400)],
        f"a b/c+d%20/{EXPORT_FILE_NAME}": ["", "y" * 2000, "z"],
        f"e/{EXPORT_FILE_NAME}": ["only"],
        f"f/{EXPORT_FILE_NAME}": ["header", "first", *[""] * 1500, "last", ""],
    }
    root = tmp_path / "down loads"
    for path, lines in lines_by_path.items():
        write_lines(root / path, lines, ending)
    expected = [
        (path, n, text)
        for path, lines in lines_by_path.items()
        for n, text in enumerate(lines, start=1)
    ]
    assert read_lines(CsvFolder(spark, str(root))) == sorted(expected)


def test_reads_only_exact_file_name_matches(spark, tmp_path):
    for name in ("data[1].csv", "data1.csv", "DATA[1].csv", "old data[1].csv"):
        write_lines(tmp_path / "deep" / name, [name])
    assert read_lines(CsvFolder(spark, str(tmp_path), "data[1].csv")) == [
        ("deep/data[1].csv", 1, "data[1].csv")
    ]


def test_loads_and_publishes_exports_regardless_of_folder_name(spark, tmp_path):
    folders = [
        "a",
        "_inbox",
        ".old",
        "b/_2024",
        "_inbox/x/.deeper/y",
        "_k=v",
        "_{odd},[1]*",
        "c._COPYING_",
    ]
    for index, folder in enumerate(folders):
        write_lines(
            tmp_path / "in" / folder / EXPORT_FILE_NAME,
            [HEADER, csv_line(flight(flightnum=index))],
        )
    write_lines(tmp_path / "in/_notes/at 10:30.txt", ["no export"])
    csv_folder = CsvFolder(spark, str(tmp_path / "in"))
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    table = ParquetFlightTable(spark, str(tmp_path / "table"))

    report = ingest.load_csv(
        csv_folder, table, ingest.get_line_quarantine(spark, str(tmp_path / "skipped"))
    )
    ingest.publish_csv(csv_folder, topic)

    assert collect_sorted_rows(table.read().select("flightnum")) == list(
        zip(range(len(folders)))
    )
    assert report.accepted_lines == topic.read().count() == len(folders)
    with pytest.raises(ValueError, match="_export.csv"):
        CsvFolder(spark, str(tmp_path), "_export.csv")


def test_valid_lines_are_not_cached_or_revalidated(spark, tmp_path, capsys):
    write_lines(
        tmp_path / EXPORT_FILE_NAME, [csv_line(flight(1)), "1,2", csv_line(flight(2))]
    )
    validated = CsvFolder(spark, str(tmp_path)).checked()
    validated.sound.explain()
    plan = capsys.readouterr().out
    assert "RLIKE" not in plan and "InMemory" not in plan
    assert (
        collect_sorted_rows(validated.sound.select("line_no")),
        collect_sorted_rows(validated.faulty.select("line_no")),
    ) == ([(3,)], [(2,)])


def test_restored_folder_matches_archive(spark, tmp_path, monkeypatch):
    folders = [
        "long",
        "../out",
        "/root",
        "a//b",
        "_skipped/.hidden",
        "~/~from-line-7",
        "%5F+1",
        "x._COPYING_",
    ]
    lines = [
        (f"{folder}/{EXPORT_FILE_NAME}", n, f"{folder} {n}")
        for folder in folders
        for n in (1, 2)
    ]
    lines += [
        (f"long/{EXPORT_FILE_NAME}", n, "" if n % 10 == 1 else str(n))
        for n in range(3, 48)
    ]
    archive_df = create_small_dataframe(
        spark, [("notes 10:30.txt", 1, "no export"), *lines[::-1]], CSV_LINE_SCHEMA
    )
    root = tmp_path / "downloads"
    restored_folder = RestoredFolder(spark, str(root))
    move_calls = []
    original_move = files.move
    monkeypatch.setattr(
        files, "move", lambda *args: move_calls.append(original_move(*args))
    )

    RestoredFiles(archive_df, lines_per_piece=10).deliver(restored_folder)

    assert read_lines(restored_folder) == sorted(lines)
    assert list(tmp_path.iterdir()) == [root]
    assert (
        max(len(path.read_text().splitlines()) for path in root.rglob(EXPORT_FILE_NAME))
        == 10
    )
    # One move per file, plus a single move for the long file's four remaining chunks.
    assert len(move_calls) == len(folders) + 2


def test_restores_short_file_byte_for_byte(spark, tmp_path):
    lines = [
        ("a b/notes.txt", n, text)
        for n, text in enumerate(['say "é"', "", " x "], start=1)
    ]
    RestoredFiles(create_small_dataframe(spark, lines, CSV_LINE_SCHEMA)).deliver(
        RestoredFolder(spark, str(tmp_path))
    )
    assert (tmp_path / "a b/notes.txt").read_bytes() == 'say "é"\n\n x \n'.encode()


def test_load_appends_valid_rows_and_reports_quarantined_lines(spark, tmp_path):
    invalid_lines = ["1,2", HEADER, csv_line(flight(origin="x" * 256))]
    write_lines(
        tmp_path / "in" / EXPORT_FILE_NAME,
        [HEADER, csv_line(flight()), "", *invalid_lines],
    )
    table = ParquetFlightTable(spark, str(tmp_path / "table"))
    quarantine = ingest.get_line_quarantine(spark, str(tmp_path / "skipped"))

    report = ingest.load_csv(CsvFolder(spark, str(tmp_path / "in")), table, quarantine)

    assert report == ingest.LoadReport(
        1, {"field_count": 1, "bad_number": 1, "too_long": 1}
    )
    assert collect_sorted_rows(
        quarantine.read().select("line_no", "reason", "column_name", "line_text")
    ) == [
        (4, "field_count", None, invalid_lines[0]),
        (5, "bad_number", "year", invalid_lines[1]),
        (6, "too_long", "origin", invalid_lines[2]),
    ]
    ingest.load_csv(CsvFolder(spark, str(tmp_path / "in")), table, quarantine)
    assert table.read().count() == 2


def test_messages_are_keyed_by_data_line_position(spark, tmp_path):
    write_lines(
        tmp_path / "in" / EXPORT_FILE_NAME,
        [HEADER, "", csv_line(flight(77)), "", "78,2023,x"],
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    ingest.publish_csv(CsvFolder(spark, str(tmp_path / "in")), topic)
    complete_message, partial_message = collect_sorted_rows(
        topic.read().select("msg_key", "msg_value")
    )
    assert complete_message == (
        0,
        b'{"year":2024,"month":5,"dayofmonth":6,"crsdeptime":900,"crsarrtime":1100,'
        b'"uniquecarrier":"C1","origin":"AAA","dest":"BBB","distance":400}',
    )
    assert partial_message[0] == 1 and partial_message[1].startswith(
        b'{"year":2023,"month":null,"dayofmonth":null,'
    )


class TestMerge:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = keyed_flight_table(spark, str(tmp_path / "table"), ids_per_run=10)
        ingest.upsert_flights(
            create_flight_df(spark, [flight(1), flight(2), flight(15), flight(25)]),
            table,
        )
        return table

    @pytest.fixture
    def merge(self, spark, tmp_path, table):
        lines_df = create_csv_lines_df(
            spark,
            flight(1),
            flight(2, dest="X"),
            flight(2, dest=None),
            flight(31),
            flight("?"),
        )
        quarantine = ingest.get_line_quarantine(spark, str(tmp_path / "skipped"))
        return lambda: collect_sorted_rows(
            ingest.merge_lines(lines_df, table, quarantine).select(
                "flight_id", "dest", "outcome"
            )
        )

    MERGED = [
        (1, "BBB", "kept"),
        (2, None, "updated"),
        (15, "BBB", "kept"),
        (25, "BBB", "kept"),
        (31, "BBB", "inserted"),
    ]

    def test_merge_is_idempotent(self, merge):
        assert merge() == self.MERGED
        assert merge() == [
            (flight_id, dest, "kept") for flight_id, dest, _ in self.MERGED
        ]

    def test_quarantines_line_with_invalid_index(self, spark, merge, tmp_path):
        merge()
        quarantined_df = ingest.get_line_quarantine(
            spark, str(tmp_path / "skipped")
        ).read()
        assert collect_sorted_rows(
            quarantined_df.select("line_no", "reason", "column_name")
        ) == [(6, "bad_index", None)]

    def test_writes_one_file_per_bucket_from_multiple_partitions(self, spark, tmp_path):
        table = keyed_flight_table(spark, str(tmp_path), ids_per_run=10)
        ingest.upsert_flights(
            create_flight_df(spark, [flight(n) for n in range(200)]).repartition(2),
            table,
        )
        assert (table.read().count(), len(table.read().inputFiles())) == (200, 20)

    def test_rewrites_only_affected_buckets(self, merge, table):
        merge()
        assert table.superseded() == [f"{table.path}/version-{1:012}/bucket=0"]

    def test_interrupted_merge_leaves_table_unchanged(self, merge, table, monkeypatch):
        rows_before = collect_sorted_rows(table.read())
        original_move = files.move

        def fail_before_commit(spark, source, target):
            if target.startswith(table.path):
                raise InterruptedError
            original_move(spark, source, target)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(files, "move", fail_before_commit)
            merge()
        assert collect_sorted_rows(table.read()) == rows_before
        assert merge() == self.MERGED
