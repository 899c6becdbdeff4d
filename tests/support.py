"""Test data builders and result comparison helpers."""

import json
import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from routecast.operators.frames import create_small_dataframe
from routecast.schema import (
    FLIGHT_COLUMNS,
    KEYED_FLIGHT_SCHEMA,
    MESSAGE_SCHEMA,
    SCHEDULE_FIELDS,
)

START = datetime(2025, 3, 3, tzinfo=timezone.utc)
HEADER = "," + ",".join(name.title() for name in FLIGHT_COLUMNS)

_DEFAULT_FLIGHT = {
    **dict.fromkeys(FLIGHT_COLUMNS),
    **dict(
        year=2024,
        month=5,
        dayofmonth=6,
        dayofweek=1,
        crsdeptime=900,
        crsarrtime=1100,
        distance=400,
    ),
    **dict(
        uniquecarrier="C1", flightnum=7, origin="AAA", dest="BBB", cancellationcode="N"
    ),
    **dict(arrdelay=0.0, depdelay=0.0, cancelled=0, diverted=0),
}


def flight(flight_id=0, **changes):
    return {"flight_id": flight_id, **_DEFAULT_FLIGHT, **changes}


def make_schedule(**changes):
    return {**{name: _DEFAULT_FLIGHT[name] for name in SCHEDULE_FIELDS}, **changes}


def csv_line(row):
    def format_field(value):
        text = "" if value is None else "NaN" if value != value else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        )

    return ",".join(format_field(row[name]) for name in KEYED_FLIGHT_SCHEMA.names)


def make_message(offset, value, key=None, seconds=None, partition=0):
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_time": START + timedelta(seconds=offset if seconds is None else seconds),
        "msg_key": key,
        "msg_value": json.dumps(value).encode() if isinstance(value, dict) else value,
    }


def create_df(spark, rows, schema):
    return create_small_dataframe(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def create_flight_df(spark, rows):
    return create_df(spark, rows, KEYED_FLIGHT_SCHEMA)


def write_parquet(path, rows, schema=MESSAGE_SCHEMA):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_lines(path, lines, ending="\n"):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes("".join(line + ending for line in lines).encode())


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return _sort_rows(tuple(row.values()) for row in df.toArrow().to_pylist())


def run_sql(data_dir, sql):
    """Run a DuckDB query against a dataset directory and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{table_path}')"
            )
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], _sort_rows(
            cursor.fetchall()
        )


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(collect_sorted_rows(df), expected)


def assert_same_rows(actual, expected):
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert len(actual) == len(expected)
    assert [pair for pair in zip(actual, expected) if not _values_match(*pair)] == []


def _values_match(left, right):
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def _sort_rows(rows):
    def sort_key(value):
        if value is None or value != value:
            return (1 if value is None else 2, 0)
        return (0, float(f"{value:.7g}") if isinstance(value, float) else value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])
