"""Parse and validate raw CSV lines, given as ``(file_path, line_no, line_text)``.

Line 1 of a file is its header. The data lines are the non-empty lines after it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from routecast.functions import csv_text
from routecast.operators.frames import get_latest_by_key, with_struct_fields
from routecast.operators.joins import (
    join_lookup_table,
    build_key_prefilter,
    salted_join,
)
from routecast.schema import (
    EXPORT_FILE_NAME,
    FLIGHT_COLUMNS,
    KEYED_FLIGHT_SCHEMA,
    LONG,
    SCHEDULE_SCHEMA,
    TEXT,
    build_schema,
)

REJECTED_LINE_SCHEMA = build_schema(
    file_path=TEXT, line_no=LONG, reason=TEXT, column_name=TEXT, line_text=TEXT
)

_FIELD_NAMES = KEYED_FLIGHT_SCHEMA.names
_LINE_KEY = ("file_path", "line_no")


def filter_by_file_name(
    lines_df: DataFrame, file_name: str = EXPORT_FILE_NAME
) -> DataFrame:
    """Keep lines from files with exactly this name, at any directory depth."""
    return lines_df.filter(substring_index("file_path", "/", -1) == file_name)


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Drop headers and empty lines."""
    return lines_df.filter(_is_data_line())


def parse_flight_lines(valid_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse valid data lines into the 29 typed flight columns, followed by ``extra_columns``."""
    return _with_flight_columns(valid_df).select(*FLIGHT_COLUMNS, *extra_columns)


def find_rejected_lines(lines_df: DataFrame, need_index: bool = False) -> DataFrame:
    """Return invalid data lines unchanged, with the rejection ``reason`` and the first invalid column.

    The reasons are ``field_count``, ``bad_number`` and ``too_long``. With ``need_index``, an otherwise valid line
    is rejected as ``bad_index`` unless its row index is a 64-bit integer.
    """
    return select_rejections(
        filter_data_lines(lines_df).withColumn(
            "fault", csv_text.get_line_error("line_text")
        ),
        need_index,
    )


def select_rejections(checked_df: DataFrame, need_index: bool = False) -> DataFrame:
    """Like ``find_rejected_lines``, but for data lines that already have a ``fault`` column."""
    has_bad_index = (
        csv_text.parse_row_index("line_text").isNull() if need_index else lit(False)
    )
    return (
        checked_df.withColumn(
            "reason", coalesce("fault.reason", when(has_bad_index, "bad_index"))
        )
        .filter(col("reason").isNotNull())
        .withColumn("column_name", _column_name_at(col("fault.position")))
        .select(*REJECTED_LINE_SCHEMA.names)
    )


def get_latest_flights(lines_df: DataFrame) -> DataFrame:
    """Deduplicate flights by row index (``flight_id``), keeping the last valid line by path and line number."""
    indexed_df = _filter_valid_lines(lines_df).withColumn(
        "flight_id", csv_text.parse_row_index("line_text")
    )
    latest_df = get_latest_by_key(
        indexed_df.filter(col("flight_id").isNotNull()), ["flight_id"], _LINE_KEY
    )
    return _with_flight_columns(latest_df).select("flight_id", *FLIGHT_COLUMNS)


def parse_schedules_lenient(lines_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the schedule fields of every data line (null if missing or malformed), followed by ``extra_columns``."""
    schedule_columns = (
        csv_text.try_cast_field(
            get("fields", _FIELD_NAMES.index(field.name)), field.dataType
        ).alias(field.name)
        for field in SCHEDULE_SCHEMA
    )
    split_df = with_struct_fields(
        filter_data_lines(lines_df),
        struct(csv_text.split_fields("line_text").alias("fields")),
    )
    return split_df.select(*schedule_columns, *extra_columns)


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """For each file and flight column, count values by type and infer a type compatible with all of them."""
    headers_df = lines_df.filter(col("line_no") == 1).select(
        "file_path", col("line_text").alias("header")
    )
    with_header_df = join_lookup_table(
        filter_data_lines(lines_df), headers_df, ["file_path"], ["line_no"]
    )
    value_types = transform(csv_text.split_fields("line_text"), csv_text.value_kind)
    # Lines have few distinct type patterns, so aggregate by pattern before exploding.
    type_counts_df = (
        with_header_df.filter(~col("line_text").eqNullSafe(col("header")))
        .groupBy("file_path", value_types.alias("kinds"))
        .count()
        .select(
            "file_path",
            "count",
            posexplode(_fields_if_complete(col("kinds"))).alias("position", "kind"),
        )
        .filter(col("position") > 0)
    )
    count_exprs = {
        f"{name}_values": F.sum(when(col("kind") == type_id, col("count")).otherwise(0))
        for type_id, name in enumerate(csv_text.VALUE_TYPES)
    }
    inferred_type = (
        when(col("other_values") > 0, "text")
        .when(col("empty_values") + col("decimal_values") > 0, "float")
        .otherwise("integer")
    )
    return (
        type_counts_df.groupBy(
            "file_path", _column_name_at(col("position")).alias("column_name")
        )
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .select(
            "file_path",
            "column_name",
            inferred_type.alias("inferred_type"),
            *count_exprs,
        )
    )


def reconcile(lines_df: DataFrame, flights_df: DataFrame) -> DataFrame:
    """Compare data lines with ``flights_df`` and count rejected, missing, equal and differing lines per file."""
    outcomes = ("rejected", "missing", "equal", "differing")
    # Keep headers and empty lines so that files without data lines still appear in the output.
    indexed_df = lines_df.withColumn("flight_id", csv_text.parse_row_index("line_text"))
    prefiltered_df = flights_df.filter(build_key_prefilter(indexed_df, "flight_id"))
    stored_df = prefiltered_df.select(
        "flight_id", struct(*FLIGHT_COLUMNS).alias("stored")
    )
    joined_df = salted_join(indexed_df, stored_df, ["flight_id"], _LINE_KEY)
    outcome = (
        when(~_is_data_line(), None)
        .when(csv_text.get_line_error("line_text").isNotNull(), "rejected")
        .when(col("stored").isNull(), "missing")
        .when(csv_text.parse_flight("line_text") == col("stored"), "equal")
        .otherwise("differing")
    )
    return (
        joined_df.select("file_path", outcome.alias("outcome"))
        .groupBy("file_path")
        .agg(
            count("outcome").alias("data_lines"),
            *(
                count_if(col("outcome") == name).alias(f"{name}_lines")
                for name in outcomes
            ),
        )
    )


def _is_data_line() -> Column:
    return (col("line_no") > 1) & (col("line_text") != "")


def _filter_valid_lines(lines_df: DataFrame) -> DataFrame:
    return filter_data_lines(lines_df).filter(
        csv_text.get_line_error("line_text").isNull()
    )


def _with_flight_columns(valid_df: DataFrame) -> DataFrame:
    return with_struct_fields(valid_df, csv_text.parse_flight("line_text"))


def _fields_if_complete(fields: Column) -> Column:
    return when(size(fields) == len(_FIELD_NAMES), fields)


def _column_name_at(position: Column) -> Column:
    return get(lit(_FIELD_NAMES), position)
