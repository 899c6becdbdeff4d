"""Serialize and parse JSON message payloads."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    from_json,
    get,
    json_object_keys,
    lit,
    map_entries,
    regexp_replace,
    rint,
    struct,
    substr,
    to_json,
    transform,
    translate,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

# Without this option, the parser resumes mid-string and may parse spurious fields from the remainder.
_READ_OPTIONS = {"allowUnquotedControlChars": "true"}
_JSON_STRING_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+")'
# After a key and colon, match a number's first digit or a string's opening quote, then any digits or word characters.
_VALUE_START_PATTERN = r'(":(?<=\w":) ?)(?:([1-9])[0-9]*+|(")\w++)'


def serialize_object(fields: Sequence[str], keep_nulls: bool) -> Column:
    """Serialize the given columns as a compact JSON object, omitting null fields unless ``keep_nulls`` is set."""
    return to_json(struct(*fields), {"ignoreNullFields": str(not keep_nulls).lower()})


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse JSON into a struct. Missing or mistyped fields are null; all fields are null for a non-object."""
    return from_json(text, schema, _READ_OPTIONS)


def is_object(text: Column) -> Column:
    """Check whether ``text`` is a JSON object. Never returns null."""
    return json_object_keys(text).isNotNull()


def strip_values(text: Column) -> Column:
    """Strip most of each value from ``text``, preserving its keys, value types and JSON validity."""
    return regexp_replace(text, _VALUE_START_PATTERN, "$1$2$3")


def infer_field_types(text: Column) -> Column:
    """Return an array of ``(field_name, json_type)`` for an object's top-level fields, or null for a non-object."""
    return transform(
        _parse_tagged_entries(text),
        lambda entry: struct(
            substr(entry["key"], lit(2)).alias("field_name"),
            _infer_tagged_type(entry["value"]).alias("json_type"),
        ),
    )


def parse_entries_lenient(text: Column) -> Column:
    """Parse an object's top-level entries for ``get_field_lenient``, or return null for a non-object."""
    return transform(
        _parse_tagged_entries(text, _READ_OPTIONS),
        lambda entry: entry.withField(
            "key", translate(entry["key"], ascii_uppercase, ascii_lowercase)
        ),
    )


def get_field_lenient(entries: Column, field: StructField) -> Column:
    """Get a string or integer field by name, ignoring ASCII case. Integers may be whole numbers or digit strings."""

    def cast_value(entry: Column) -> Column:
        value = entry["value"]
        untagged = when(value.startswith("s"), substr(value, lit(2))).otherwise(value)
        if field.dataType == StringType():
            return untagged
        number = when(
            value.rlike(r"\A(?:-?[0-9]|s-?[0-9]++\z)"), untagged.try_cast("double")
        )
        return when(number == rint(number), number.try_cast(field.dataType))

    matching_entries = F.filter(entries, lambda entry: entry["key"] == f"s{field.name}")
    return get(array_compact(transform(matching_entries, cast_value)), 0)


def _parse_tagged_entries(
    text: Column, options: dict[str, str] | None = None
) -> Column:
    """Parse entries as strings, prefixing keys and string values with "s" to distinguish the number 7 from "7"."""
    return map_entries(
        from_json(
            regexp_replace(text, _JSON_STRING_PATTERN, '"s$1'),
            "map<string,string>",
            options,
        )
    )


def _infer_tagged_type(value: Column) -> Column:
    return (
        when(value.isNull(), "null")
        .when(value.startswith("s"), "string")
        .when(value.rlike(r"\A-?[0-9]++\z"), "integer")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("float")
    )
