"""Strict parsing of CSV export lines: an unnamed row index followed by the 29 flight columns.

Spark's CSV parser accepts values the flight table should reject (padding, ``1.5f``, ``Infinity``), does not report
which field is invalid, and fails the whole job on a line with tens of thousands of fields. Lines are therefore
validated with regexes first, and only valid lines are passed to the parser.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_min,
    col,
    concat,
    format_string,
    from_csv,
    instr,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    split,
    struct,
    substr,
    when,
    zip_with,
)
from pyspark.sql.types import DataType

from routecast.schema import DOUBLE, FLIGHT_SCHEMA, INT, LONG, MAX_TEXT_LENGTH, TEXT

VALUE_TYPES = ("empty", "integer", "decimal", "other")

_INTEGER_PATTERN = r"-?[0-9]++"
_DECIMAL_PATTERN = r"-?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?|NaN"
_COMMA_AND_FIELD_PATTERN = r',(?:"([^"]*+(?:""[^"]*+)*+)"(?=,|\z)|([^,]*+))'

# The second option defaults to NUL, which would drop NULs from the data. A newline can't occur within a line.
_PARSER_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": "\n"}

# Values matching these patterns need no further validation: nine digits, for example, always fit in 32 bits.
_UNQUOTED_FIELD_PATTERNS = {
    INT: r"-?[0-9]{1,9}+",
    DOUBLE: _DECIMAL_PATTERN,
    TEXT: f'[^,"]{{1,{MAX_TEXT_LENGTH}}}+',
}


def split_fields(column: str) -> Column:
    """Split a line into unquoted, untrimmed fields. Quotes inside a quoted field are escaped by doubling."""
    line = col(column)
    return when(line.contains('"'), split(_to_newline_delimited(line), "\n")).otherwise(
        split(line, ",")
    )


def parse_row_index(column: str) -> Column:
    """Parse the first field of a line as a 64-bit integer, or return null if it is invalid."""
    digits = regexp_extract(column, rf'\A("?)({_INTEGER_PATTERN})\1,', 2)
    return nullif(digits, lit("")).try_cast(LONG)


def get_line_error(column: str) -> Column:
    """Return a line's validation error as a struct of ``position`` and ``reason``, or null if it is valid.

    The reason is either ``field_count``, with no position, or ``bad_number`` or ``too_long`` for the first invalid
    field. A single regex match validates nearly every line; only the rest are checked field by field.
    """
    field_patterns = (
        _UNQUOTED_FIELD_PATTERNS[field.dataType] for field in FLIGHT_SCHEMA
    )
    line_pattern = ",".join(
        f'(?>{pattern}|"(?:{pattern})?"|)'
        for pattern in (_INTEGER_PATTERN, *field_patterns)
    )
    positions = sequence(lit(0), lit(len(FLIGHT_SCHEMA)))
    errors = zip_with(split_fields(column), positions, _get_field_error)
    return when(~col(column).rlike(_anchor_pattern(line_pattern)), array_min(errors))


def parse_flight(column: str) -> Column:
    """Parse a valid line into a struct of the 29 typed columns. Empty fields become null and nothing is trimmed."""
    line = col(column)
    # Requote so that the parser sees exactly the fields that were validated, even with stray quotes.
    without_index = regexp_replace(_to_newline_delimited(line), r"\A[^\n]*+\n", "")
    requoted = regexp_replace(regexp_replace(without_index, '"', '""'), "\n", '","')
    unquoted = substr(line, instr(line, ",") + 1)
    values = when(line.contains('"'), format_string('"%s"', requoted)).otherwise(
        unquoted
    )
    return from_csv(values, FLIGHT_SCHEMA.simpleString(), _PARSER_OPTIONS)


def try_cast_field(field: Column, data_type: DataType) -> Column:
    """Cast an unvalidated field to ``data_type``, or return null if it is empty, malformed or out of range."""
    if data_type == TEXT:
        return nullif(field, lit(""))
    return when(
        field.rlike(
            _anchor_pattern(
                _DECIMAL_PATTERN if data_type == DOUBLE else _INTEGER_PATTERN
            )
        ),
        field.try_cast(data_type),
    )


def value_kind(field: Column) -> Column:
    """Infer a field's type and return its index in ``VALUE_TYPES``."""
    is_integer = field.rlike(_anchor_pattern(_INTEGER_PATTERN))
    is_decimal = field.rlike(_anchor_pattern(_DECIMAL_PATTERN))
    return when(field == "", 0).when(is_integer, 1).when(is_decimal, 2).otherwise(3)


def _to_newline_delimited(line: Column) -> Column:
    """Unquote the fields and delimit them with newlines, which is unambiguous because a line contains none."""
    delimited = regexp_replace(
        concat(lit(","), line), _COMMA_AND_FIELD_PATTERN, "\n$1$2"
    )
    return replace(substr(delimited, lit(2)), lit('""'), lit('"'))


def _get_field_error(field: Column, position: Column) -> Column:
    def expects_type(data_type: DataType) -> Column:
        return position.isin(
            [
                index
                for index, column in enumerate(FLIGHT_SCHEMA, start=1)
                if column.dataType == data_type
            ]
        )

    reason = (
        when(field.isNull() | position.isNull(), "field_count")
        .when(field == "", None)
        .when(expects_type(INT) & try_cast_field(field, INT).isNull(), "bad_number")
        .when(
            expects_type(DOUBLE) & try_cast_field(field, DOUBLE).isNull(), "bad_number"
        )
        .when(expects_type(TEXT) & (length(field) > MAX_TEXT_LENGTH), "too_long")
    )
    # A missing or extra field has a null position, so it sorts before all other errors.
    error = struct(
        when(field.isNotNull(), position).alias("position"), reason.alias("reason")
    )
    return when(reason.isNotNull(), error)


def _anchor_pattern(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"
