"""Small synthetic cases with hand-computed expected results, independent of both the plans and their SQL."""

import math
from datetime import date, timedelta

import pytest

from routecast.plans import deliveries, reports, scoring, training
from routecast.schema import (
    CLASS_NAMES,
    COUNT_COLUMNS,
    CSV_LINE_SCHEMA,
    EXPORT_FILE_NAME,
    KEYED_FLIGHT_SCHEMA,
    SAVED_MODEL_SCHEMA,
)
from tests.support import (
    HEADER,
    START,
    assert_same_rows,
    csv_line,
    flight,
    make_message,
    collect_sorted_rows,
    write_parquet,
)

NAN, DAY = float("nan"), 86_400

# The odds of the four classes are 4:1:1:1 for origin A (index 0) and 4:7:1:1 for origin B.
MODEL = {
    **{
        "model_version": 1,
        "saved_at": START,
        "carrier_labels": [],
        "origin_labels": ["A", "B"],
        "dest_labels": [],
    },
    "intercepts": [math.log(4), 0, 0, 0],
    "coefficients": [math.log(7) * (index == 9 + 6) for index in range(36)],
}

# True classes are 0, 0, 1, 1 and 3; predicted classes are 0, 0, 0, 1 and 1. The last flight is incomplete (null dest).
FLIGHTS = [
    flight(1, origin="A"),
    flight(2, origin="A"),
    flight(3, origin="A", arrdelay=-15.0),
    flight(4, origin="B", depdelay=-59.0, month=13),
    flight(5, origin="B", cancelled=1),
    flight(6, origin="B", dest=None),
]


@pytest.fixture
def result_of(spark, tmp_path):
    def run_plan(
        plan,
        flights=FLIGHTS,
        lines=(),
        requests=(),
        predictions=(),
        updates=(),
        models=(MODEL,),
    ):
        line_rows = [
            dict(zip(CSV_LINE_SCHEMA.names, (EXPORT_FILE_NAME, *line)))
            for line in enumerate(lines, start=1)
        ]
        write_parquet(tmp_path / "flights.parquet", flights, KEYED_FLIGHT_SCHEMA)
        write_parquet(tmp_path / "flight_csv_lines.parquet", line_rows, CSV_LINE_SCHEMA)
        write_parquet(
            tmp_path / "saved_models.parquet", list(models), SAVED_MODEL_SCHEMA
        )
        for name, messages in (
            ("flight", requests),
            ("prediction", predictions),
            ("route_count", updates),
        ):
            write_parquet(tmp_path / f"{name}_messages.parquet", messages)
        return collect_sorted_rows(plan(spark, str(tmp_path)))

    return run_plan


def test_confusion_matrix(result_of):
    expected = [
        (0, 2, 0, 0, 0, 2 / 3, 1.0, 4 / 5),
        (1, 1, 1, 0, 0, 1 / 2, 1 / 2, 1 / 2),
        (2, 0, 0, 0, 0, None, None, None),
        (3, 0, 1, 0, 0, None, 0.0, 0.0),
    ]
    assert_same_rows(result_of(scoring.confusion_matrix), expected)


def test_model_accuracy_when_model_count_exceeds_fetch_size(result_of):
    log_loss = -math.log(4 / 7 * 4 / 7 * 1 / 7 * 7 / 13 * 1 / 13) / 5
    actual = result_of(
        scoring.model_accuracy,
        models=[{**MODEL, "model_version": version} for version in range(9)],
    )
    assert_same_rows(
        actual, [(version, "all", 5, 3, 3 / 5, log_loss) for version in range(9)]
    )


def test_accuracy_by_slice(result_of):
    expected = [
        ("uniquecarrier", "C1", 5, 3, 3 / 5, 2 / 5),
        ("dest", "BBB", 5, 3, 3 / 5, 2 / 5),
        ("origin", "A", 3, 2, 2 / 3, 2 / 3),
        ("origin", "B", 2, 1, 1 / 2, 1 / 2),
        ("month", "5", 4, 2, 1 / 2, 1 / 2),
        ("month", "13", 1, 1, 1.0, 1.0),
    ]
    assert_same_rows(result_of(scoring.accuracy_by_slice), expected)


def test_probability_calibration(result_of):
    origin_a_rows = [
        (0, 5, 3, 4 / 7, 2 / 3),
        (1, 1, 3, 1 / 7, 1 / 3),
        (2, 1, 3, 1 / 7, 0.0),
        (3, 1, 3, 1 / 7, 0.0),
    ]
    origin_b_rows = [
        (0, 3, 2, 4 / 13, 0.0),
        (1, 5, 2, 7 / 13, 1 / 2),
        (2, 0, 2, 1 / 13, 0.0),
        (3, 0, 2, 1 / 13, 1 / 2),
    ]
    assert_same_rows(
        result_of(scoring.probability_calibration), origin_a_rows + origin_b_rows
    )


def test_explain_predictions(result_of):
    def make_contributions(origin_contribution):
        return [origin_contribution * (index == 6) for index in range(9)]

    # The mean origin index is 0.4.
    base_value = math.log(4) - 0.4 * math.log(7)
    origin_a_rows = [
        (
            flight_id,
            0.0,
            1.0,
            base_value,
            make_contributions(0.4 * math.log(7)),
            "origin",
        )
        for flight_id in (1, 2, 3)
    ]
    origin_b_rows = [
        (
            flight_id,
            1.0,
            0.0,
            -base_value,
            make_contributions(0.6 * math.log(7)),
            "origin",
        )
        for flight_id in (4, 5)
    ]
    assert_same_rows(
        result_of(scoring.explain_predictions), origin_a_rows + origin_b_rows
    )


def test_route_counts_as_of_day(result_of):
    events = [
        ("A", 5, 10),
        ("A", 3, 20),
        ("B", 1, 2 * DAY),
        ("A", 9, 15),
        ("A", "no number", DAY),
    ]
    updates = [
        make_message(
            offset,
            {"origin": origin, **dict.fromkeys(COUNT_COLUMNS, count)},
            seconds=seconds,
        )
        for offset, (origin, count, seconds) in enumerate(events)
    ]
    assert result_of(reports.route_counts_as_of_day, updates=updates) == [
        (date(2025, 3, 3), "A", None, *[3] * 5, START + timedelta(seconds=20)),
        (date(2025, 3, 5), "A", None, *[3] * 5, START + timedelta(seconds=20)),
        (date(2025, 3, 5), "B", None, *[1] * 5, START + timedelta(days=2)),
    ]


def test_route_majority_baseline(result_of):
    # The MD5 hash split assigns these three ids to the test set and ids 1 to 6 to the training set.
    holdout_flights = [
        flight(8, origin="A", diverted=1),
        flight(16, origin="B"),
        flight(19, origin="NEW"),
    ]
    expected = [(8, 3, 3, 0), (16, 0, 2, 1), (19, 0, 0, 0)]
    assert (
        result_of(training.route_majority_baseline, FLIGHTS + holdout_flights)
        == expected
    )


def test_route_predicted_vs_actual(result_of):
    events = [
        (1, CLASS_NAMES[3]),
        (1, CLASS_NAMES[0]),
        (1, "on time"),
        (3, CLASS_NAMES[2]),
        (6, CLASS_NAMES[0]),
    ]
    events += [(99, CLASS_NAMES[0]), (None, CLASS_NAMES[0])]
    predictions = [
        make_message(offset, {"predict": label}, key)
        for offset, (key, label) in enumerate(events)
    ]
    assert result_of(reports.route_predicted_vs_actual, predictions=predictions) == [
        ("A", "BBB", 0, 1, 1, 1),
        ("A", "BBB", 1, 0, 1, 0),
        ("A", "BBB", 2, 1, 0, 0),
        ("B", None, 0, 1, 1, 1),
    ]


def test_csv_load_audit(result_of):
    stored_flights = [flight(1, arrdelay=NAN), flight(2, arrdelay=None)]
    incoming_flights = [
        flight(1, arrdelay=NAN),
        flight(1, arrdelay=NAN),
        flight(2, arrdelay=NAN),
        flight(3),
        flight("x"),
    ]
    lines = [HEADER, *map(csv_line, incoming_flights), "", HEADER, "1,2", " "]
    assert result_of(deliveries.csv_load_audit, stored_flights, lines) == [
        (EXPORT_FILE_NAME, 8, 3, 2, 2, 1)
    ]


def test_csv_column_types(result_of):
    edge_case_flight = flight(
        year=10**30, month=None, distance="1e3", flightnum=" 7", arrdelay=NAN
    )
    actual = result_of(
        deliveries.csv_column_types,
        lines=[HEADER, csv_line(flight()), csv_line(edge_case_flight), HEADER, "1,2"],
    )
    stats_by_column = {row[1]: row[2:] for row in actual}
    assert len(actual) == 29
    assert [
        stats_by_column[name]
        for name in ("year", "month", "distance", "flightnum", "arrdelay")
    ] == [
        ("integer", 0, 2, 0, 0),
        ("float", 1, 1, 0, 0),
        ("float", 0, 1, 1, 0),
        ("text", 0, 1, 0, 1),
        ("float", 0, 0, 2, 0),
    ]


def test_delay_cause_totals(result_of):
    flights = [
        flight(1, arrdelay=15.0, carrierdelay=5.0, nasdelay=NAN),
        flight(
            2,
            arrdelay=30.5,
            carrierdelay=1.0,
            nasdelay=2.0,
            lateaircraftdelay=4.0,
            cancelled=1,
        ),
        flight(3, arrdelay=20.0, weatherdelay=8.0, uniquecarrier=None),
        *(
            flight(4 + index, arrdelay=delay, carrierdelay=99.0)
            for index, delay in enumerate([14.9, NAN, None])
        ),
    ]
    assert result_of(reports.delay_cause_totals, flights) == [
        ("C1", 2024, 2, 45.5, 6.0, 0.0, 2.0, 0.0, 4.0),
        (None, 2024, 1, 20.0, 0.0, 8.0, 0.0, 0.0, 0.0),
    ]
