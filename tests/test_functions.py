"""Tests for column expressions on hand-picked and generated values. The malformed JSON and CSV is synthetic."""

import csv
import io
import json
from datetime import date, datetime, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from routecast.functions import csv_text, dates, json_text, status
from routecast.operators.frames import create_small_dataframe
from routecast.schema import (
    CLASS_NAMES,
    DOUBLE,
    INT,
    SCHEDULE_SCHEMA,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from tests.support import csv_line, flight, make_schedule

NAN = float("nan")
OUTCOME_SCHEMA = build_schema(
    cancelled=INT, diverted=INT, arrdelay=DOUBLE, depdelay=DOUBLE
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, set_conf):
    set_conf("spark.sql.ansi.enabled", request.param)


def evaluate_column(spark, column, rows, schema):
    return [
        row[0]
        for row in create_small_dataframe(spark, rows, schema).select(column).collect()
    ]


def evaluate_on_values(spark, column, values, data_type=TEXT):
    return evaluate_column(
        spark, column, [[value] for value in values], build_schema(value=data_type)
    )


def test_status_uses_first_matching_rule(spark, either_mode):
    cases = {
        (0, 0, None, None): 0,
        (0, 0, NAN, NAN): 0,
        (0, 0, -14.9, 0.0): 0,
        (0, 0, 120.0, 120.0): 0,
        (2, -1, 0.0, 0.0): 0,
        (0, 0, -15.0, 0.0): 1,
        (0, 0, None, -15.0): 1,
        (None, None, -20.0, NAN): 1,
        (0, 0, -60.0, None): 2,
        (0, 0, -20.0, -61.0): 2,
        (1, 0, -60.0, 0.0): 3,
        (None, 1, 0.0, 0.0): 3,
    }
    assert evaluate_column(spark, status.status(), cases, OUTCOME_SCHEMA) == list(
        cases.values()
    )


def test_nan_delay_is_on_time_when_late_is_positive(spark):
    cases = {
        (0, 0, NAN, 0.0): 0,
        (0, 0, NAN, 15.0): 1,
        (0, 0, 60.0, NAN): 2,
        (0, 0, -90.0, None): 0,
    }
    assert evaluate_column(
        spark, status.status(late_is_positive=True), cases, OUTCOME_SCHEMA
    ) == list(cases.values())


def test_status_bounds_are_configurable(spark):
    rows = [(0, 0, -5.0, 0.0), (0, 0, -30.0, 0.0)]
    assert evaluate_column(
        spark, status.status(bounds=(5, 30)), rows, OUTCOME_SCHEMA
    ) == [1, 2]


def test_class_mapping_returns_null_for_unknown_classes(spark):
    names = evaluate_on_values(
        spark, status.class_name("value"), [0.0, 1.0, 2.0, 3.0, 7.0, 0.5, None], DOUBLE
    )
    assert names == [*CLASS_NAMES, None, None, None]
    numbers = evaluate_on_values(
        spark, status.class_number("value"), [*CLASS_NAMES, "on time", "On Time ", None]
    )
    assert numbers == [0, 1, 2, 3, None, None, None]


def test_flight_date_is_null_for_invalid_dates(spark, either_mode):
    valid = [(2024, 2, 29), (1, 1, 1), (9999, 12, 31), (1582, 10, 10), (2000, 2, 29)]
    invalid = [
        (2023, 2, 29),
        (1900, 2, 29),
        (0, 1, 1),
        (10000, 1, 1),
        (2024, 13, 1),
        (2024, 4, 31),
    ]
    invalid += [
        (2024, 1, 0),
        (None, 1, 1),
        (2024, 1, -(1 << 31)),
        (2024, 1, (1 << 31) - 1),
    ]
    actual = evaluate_column(
        spark,
        dates.flight_date(),
        valid + invalid,
        build_schema(year=INT, month=INT, dayofmonth=INT),
    )
    assert actual == [date(*parts) for parts in valid] + [None] * len(invalid)


def test_hhmm_validation_and_hour_extraction(spark):
    hhmm_values = [0, 59, 60, 2359, 2400, 2401, -1, None]
    valid = evaluate_on_values(spark, dates.is_valid_hhmm("value"), hhmm_values, INT)
    assert valid == [True, True, False, True, True, False, False, None]
    assert evaluate_on_values(
        spark, dates.hhmm_to_hour("value"), [0, 959, 2359, 2400], INT
    ) == [0, 9, 23, 0]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 3, 23, 59, 59, 999999, timezone.utc),
        datetime(2025, 3, 4, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, 59, 59, 999999, timezone.utc),
    ]
    assert evaluate_on_values(
        spark, dates.to_utc_date("value"), timestamps, TIMESTAMP
    ) == [ts.date() for ts in timestamps]


@settings(max_examples=15, deadline=None, database=None)
@given(
    rows=st.lists(
        st.lists(st.text('ab ,"\\$é', max_size=5), min_size=2, max_size=5),
        min_size=10,
        max_size=40,
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_parses_csv_writer_output(spark, rows, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)
    assert (
        evaluate_on_values(
            spark, csv_text.split_fields("value"), buffer.getvalue().splitlines()
        )
        == rows
    )


@settings(max_examples=15, deadline=None, database=None)
@given(
    texts=st.lists(st.text('a ,"\\#%\t\0\ufeffé', max_size=5), min_size=30, max_size=60)
)
def test_flight_round_trips_through_csv(spark, texts):
    rows = [
        flight(
            text, year=None, origin=text or None, dest=text[::-1] or None, arrdelay=-0.1
        )
        for text in texts
    ]
    parsed = evaluate_on_values(
        spark, csv_text.parse_flight("value"), map(csv_line, rows)
    )
    assert [
        {"flight_id": text, **row.asDict()} for text, row in zip(texts, parsed)
    ] == rows


def test_malformed_quotes_do_not_shift_fields(spark):
    codes = ['"open', 'in"side', '"closed"early']
    lines = [csv_line(flight(origin="?")).replace("?", code) for code in codes]
    parsed = evaluate_on_values(spark, csv_text.parse_flight("value"), lines)
    assert [(row.origin, row.distance) for row in parsed] == [
        (code, 400) for code in codes
    ]


def test_split_fields_handles_very_long_lines(spark):
    field = 'a,"' * 100_000
    quoted = '"' + field.replace('"', '""') + '"'
    assert evaluate_on_values(
        spark, csv_text.split_fields("value"), [f"1,{quoted},"]
    ) == [["1", field, ""]]


def test_try_cast_field_requires_strict_numeric_format(spark, either_mode):
    integers = {
        "7": 7,
        "-007": -7,
        "2147483647": 2147483647,
        "-2147483648": -2147483648,
    }
    integers |= dict.fromkeys(
        ["2147483648", "+1", " 1", "1 ", "1 ", "1.0", "1e3", "٣", "-", "", "NaN"]
    )
    assert evaluate_on_values(
        spark, csv_text.try_cast_field(col("value"), INT), integers
    ) == list(integers.values())

    doubles = {"12": 12.0, "-3.5": -3.5, "1e3": 1000.0, "2.5E-1": 0.25, ".5": 0.5}
    doubles |= dict.fromkeys(
        ["nan", "-NaN", "Infinity", "1d", "0x1p3", " 1", "1e", ".", ""]
    )
    assert evaluate_on_values(
        spark, csv_text.try_cast_field(col("value"), DOUBLE), doubles
    ) == list(doubles.values())


def test_get_line_error_returns_leftmost_error(spark, either_mode):
    valid_line = csv_line(flight())
    cases = {
        valid_line: None,
        "," * 29: None,
        csv_line(
            flight("no, index", distance="-2147483648", month="00000000005")
        ): None,
        csv_line(flight(origin='"' * 255)): None,
        csv_line(flight(origin='"' * 256, distance="far")): (17, "too_long"),
        csv_line(flight(month="2147483648", origin="x" * 256)): (2, "bad_number"),
        csv_line(flight(lateaircraftdelay="1e")): (29, "bad_number"),
        valid_line + ",": (None, "field_count"),
        "1,bad year": (None, "field_count"),
    }
    errors = evaluate_on_values(spark, csv_text.get_line_error("value"), cases)
    assert [error and tuple(error) for error in errors] == list(cases.values())


def test_row_index_is_parsed_as_64_bit_integer(spark, either_mode):
    indexes = {"7,": 7, '"-7",': -7, f"{(1 << 63) - 1},": (1 << 63) - 1}
    indexes |= dict.fromkeys([f"{1 << 63},", ",7,", "7.0,", " 7,", '"7,', '"7,8",'])
    assert evaluate_on_values(
        spark, csv_text.parse_row_index("value"), indexes
    ) == list(indexes.values())


def test_truncated_json_object_yields_no_field_values(spark):
    full_json = json.dumps(
        make_schedule(year="x", origin='A"\\', via={"a": [1, {"b": 2}]}), indent=1
    )
    prefixes = [full_json[:length] for length in range(len(full_json))]
    parsed = evaluate_on_values(
        spark, json_text.parse_object(col("value"), SCHEDULE_SCHEMA), prefixes
    )
    assert {value for fields in parsed if fields for value in fields} == {None}
    assert not any(
        evaluate_on_values(spark, json_text.is_object(col("value")), prefixes)
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    value = json.dumps(
        make_schedule(
            year="2024", month=5.0, dayofmonth=[6], distance=1 << 31, Dest="X"
        )
    )
    (parsed,) = evaluate_on_values(
        spark, json_text.parse_object(col("value"), SCHEDULE_SCHEMA), [value]
    )
    assert parsed.asDict() == make_schedule(
        year=None, month=None, dayofmonth=None, distance=None
    )


def test_field_types_are_inferred_from_literal_syntax(spark):
    literals_by_type = {
        "integer": ["7", "-0", "1" * 60],
        "float": ["402.0", "1e2", "1E400", "-0.5"],
        "string": [
            '"7"',
            '""',
            '"true"',
            '"{"',
            r'"\\"',
            r'"a\"b"',
            '"' + "x" * 200_000 + '"',
        ],
        "boolean": ["true", "false"],
        "null": ["null"],
        "array": ["[]", '["s"]'],
        "object": ['{"inner": 1}'],
    }
    cases = {
        f'{{"s \\u0041": {text}}}': json_type
        for json_type, texts in literals_by_type.items()
        for text in texts
    }
    inferred = evaluate_on_values(
        spark, json_text.infer_field_types(col("value")), cases
    )
    assert [list(map(tuple, fields)) for fields in inferred] == [
        [("s A", json_type)] for json_type in cases.values()
    ]


SPECIAL_CHAR_TEXT = st.text('a1":\\ ,é', max_size=6)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | SPECIAL_CHAR_TEXT,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(SPECIAL_CHAR_TEXT, children, max_size=2),
    max_leaves=3,
)
JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    str: "string",
    list: "array",
    dict: "object",
}


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    objects=st.lists(
        st.dictionaries(SPECIAL_CHAR_TEXT, JSON_VALUES, max_size=4),
        min_size=10,
        max_size=20,
    ),
    colon=st.sampled_from([":", ": "]),
)
def test_strip_values_preserves_field_names_and_types(spark, objects, colon):
    texts = [json.dumps(obj, separators=(",", colon)) for obj in objects]
    inferred = evaluate_on_values(
        spark, json_text.infer_field_types(json_text.strip_values(col("value"))), texts
    )
    assert [dict(fields) for fields in inferred] == [
        {name: JSON_TYPES.get(type(field), "float") for name, field in obj.items()}
        for obj in objects
    ]
