"""End-to-end CLI tests, from CSV ingestion to the route counts table."""

import re

import pytest

from routecast.cli import main
from routecast.plans import reports
from routecast.plans.catalog import get_named_queries
from routecast.schema import EXPORT_FILE_NAME
from routecast.sources.dataset import Dataset
from routecast.sources.model_registry import ModelRegistry
from routecast.streaming.route_table import open_route_table
from tests.support import HEADER, csv_line, flight, collect_sorted_rows, write_lines


@pytest.fixture
def routecast(spark, tmp_path, capsys, set_conf):
    """Provide a function that runs a CLI command, expanding ``@`` to ``tmp_path``, and returns its stdout."""
    set_conf("spark.sql.session.timeZone", "UTC")
    flights = [
        flight(n, dest="FAR", distance=3000, arrdelay=-20.0) if n % 2 else flight(n)
        for n in range(40)
    ]
    write_lines(
        tmp_path / "downloads/2024" / EXPORT_FILE_NAME,
        [HEADER, *map(csv_line, flights), "1,2"],
    )

    def run_cli(command, status=0):
        assert (
            main([arg.replace("@", str(tmp_path)) for arg in command.split()]) == status
        )
        return capsys.readouterr().out

    return run_cli


def test_pipeline_step_by_step(spark, routecast, tmp_path):
    assert "lateaircraftdelay" in routecast("init-table --table @/table")
    routecast("train --table @/table --models @/models", status=1)
    routecast("evaluate --table @/table --models @/models", status=1)
    assert '"accepted_lines": 40,' in routecast(
        "load-csv --folder @/downloads --table @/table --skipped @/skipped"
    )
    assert '"correct_rows": 40,' in routecast(
        "train --table @/table --models @/models --reg-param 0.01"
    )
    routecast("publish-csv --folder @/downloads --flights @/flights")
    routecast(
        "score --flights @/flights --predictions @/predictions --models @/models --state @/scorer"
    )
    assert routecast(
        "rescore --predictions @/predictions --models @/models"
    ).startswith("0 corrections")
    routecast("count --predictions @/predictions --counts @/counts --state @/counter")
    routecast("recount --predictions @/predictions --counts @/counts")
    routecast("fold-counts --counts @/counts --into @/routes --state @/fold")

    totals = [
        row[:7]
        for row in collect_sorted_rows(
            open_route_table(spark, f"{tmp_path}/routes").read()
        )
    ]
    assert totals == [("AAA", "BBB", 20, 20, 0, 0, 0), ("AAA", "FAR", 20, 0, 0, 20, 0)]
    assert "FAR" in routecast(
        "show-counts --predictions @/predictions --state @/console"
    )


def test_run_all_then_noop_rerun_then_snapshot(spark, routecast, tmp_path):
    routecast(
        "run-all --folder @/downloads --table @/table --models @/models --topics @/topics --state @/state"
    )
    routecast("chain --topics @/topics --models @/models --state @/state")
    assert len(list((tmp_path / "topics/origin_dest_count").iterdir())) == 1

    routecast(
        "snapshot --folder @/downloads --table @/table --models @/models --topics @/topics --data @/dump"
    )
    assert collect_sorted_rows(
        reports.route_counts(spark, f"{tmp_path}/dump").select("flight_count")
    ) == [(20,), (20,)]
    snapshot = Dataset(spark, f"{tmp_path}/dump")
    assert list(snapshot.models().history()) == list(
        ModelRegistry(spark, f"{tmp_path}/models").history()
    )
    assert (
        snapshot.flights().select("flight_id").distinct().count(),
        snapshot.csv_lines().count(),
    ) == (40, 42)
    assert (
        snapshot.flight_topic().read().count(),
        snapshot.count_topic().read().count(),
    ) == (41, 2)


def test_merge_csv_and_watch_csv(spark, routecast, tmp_path):
    assert "inserted|   40" in routecast(
        "merge-csv --folder @/downloads --into @/keyed --skipped @/skipped"
    )
    routecast(
        "watch-csv --folder @/downloads --into @/watched --skipped @/skipped --state @/watcher"
    )
    assert '"table_rows": 40,' in routecast("train --table @/watched --models @/models")


def test_named_queries(spark, routecast, small_dir, tmp_path):
    assert len(routecast("list-queries").splitlines()) == len(get_named_queries())
    assert "total_rows" in routecast(f"query preview_flights --data {small_dir}")
    routecast(f"query missing_values --data {small_dir} --output @/result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 29
    with pytest.raises(SystemExit):
        routecast(f"query no_such_query --data {small_dir}")
