"""Tests for deduplicating the flight table to one current row per scheduled flight."""

import pytest

from routecast.jobs.consolidation import consolidate, get_excluded_rows_log
from routecast.schema import KEYED_FLIGHT_SCHEMA
from routecast.sources.flight_tables import ParquetFlightTable
from tests.support import flight, create_flight_df, collect_sorted_rows

RETAINED_FLIGHTS = [flight(3, origin="aaa ", arrdelay=9.0), flight(6, origin="åa\t")]
OTHER_FLIGHTS = [
    flight(1),
    flight(2, dest=" bbb"),
    flight(4, distance=0),
    flight(5, uniquecarrier="  ", month=13),
]


@pytest.fixture
def rebuild(spark, tmp_path):
    def run_consolidation(source_df, table_name):
        table = ParquetFlightTable(spark, str(tmp_path / table_name), with_ids=True)
        excluded_log = get_excluded_rows_log(spark, str(tmp_path / "set-aside"))
        audit_rows = collect_sorted_rows(
            consolidate(source_df, table, excluded_log).select(
                "flight_id", "outcome", "kept_id"
            )
        )
        return (
            audit_rows,
            table.read(),
            excluded_log.read_last().select(*KEYED_FLIGHT_SCHEMA.names),
        )

    return run_consolidation


def test_keeps_latest_valid_row_per_flight_and_is_idempotent(spark, rebuild):
    audit_rows, consolidated_df, excluded_df = rebuild(
        create_flight_df(spark, RETAINED_FLIGHTS + OTHER_FLIGHTS), "first"
    )
    expected_outcomes = [
        *[("superseded", 3)] * 2,
        ("kept", 3),
        ("invalid", None),
        ("unidentified", None),
        ("kept", 6),
    ]
    assert [row[1:] for row in audit_rows] == expected_outcomes
    assert collect_sorted_rows(consolidated_df) == collect_sorted_rows(
        create_flight_df(spark, [flight(3, arrdelay=9.0), flight(6, origin="åA\t")])
    )
    assert collect_sorted_rows(excluded_df) == collect_sorted_rows(
        create_flight_df(spark, OTHER_FLIGHTS)
    )

    _, rerun_df, excluded_df = rebuild(consolidated_df, "second")
    assert (collect_sorted_rows(rerun_df), collect_sorted_rows(excluded_df)) == (
        collect_sorted_rows(consolidated_df),
        [],
    )
    with pytest.raises(ValueError, match="has rows already"):
        rebuild(consolidated_df, "first")


def test_reconciliation_detects_missing_row(spark, rebuild, monkeypatch):
    original_append = ParquetFlightTable.append
    monkeypatch.setattr(
        ParquetFlightTable,
        "append",
        lambda table, df: original_append(table, df.filter("flight_id <> 6")),
    )
    with pytest.raises(RuntimeError, match="each source row once"):
        rebuild(create_flight_df(spark, RETAINED_FLIGHTS), "lossy")
