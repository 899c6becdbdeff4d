"""Message serialization and deserialization. Parsing and encoding support batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    is_valid_utf8,
    isnull,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import StructType

from routecast.functions import json_text
from routecast.functions.status import class_number
from routecast.operators.frames import with_struct_fields
from routecast.operators.labelling import drop_incomplete
from routecast.schema import (
    COUNT_COLUMNS,
    MESSAGE_KEY,
    MESSAGE_ORDER,
    MESSAGE_SCHEMA,
    PREDICTION_SCHEMA,
    ROUTE_COUNT_SCHEMA,
    SCHEDULE_FIELDS,
    SCHEDULE_SCHEMA,
    TEXT,
    build_schema,
)

DEAD_LETTER_SCHEMA = build_schema(*MESSAGE_SCHEMA, reason=TEXT, bad_fields=TEXT)


def parse(messages: DataFrame, schema: StructType) -> DataFrame:
    """Parse each JSON value and add the ``schema`` fields as columns. Unparseable data yields nulls, not errors."""
    return with_struct_fields(messages, json_text.parse_object(_value_text(), schema))


def parse_flights(
    messages: DataFrame, fields: Sequence[str] = SCHEDULE_FIELDS
) -> DataFrame:
    """Parse the schedule ``fields`` from flight topic messages. Requesting fewer fields is faster."""
    return parse(messages, build_schema(*(SCHEDULE_SCHEMA[name] for name in fields)))


def repair_flights(messages: DataFrame) -> DataFrame:
    """Parse like ``parse_flights``, but ignore field name case and accept integers such as ``402.0`` or ``"402"``."""
    entries = with_struct_fields(
        messages,
        struct(json_text.parse_entries_lenient(_value_text()).alias("entries")),
    )
    fields = {
        field.name: json_text.get_field_lenient(col("entries"), field)
        for field in SCHEDULE_SCHEMA
    }
    return with_struct_fields(
        entries, struct(*(value.alias(name) for name, value in fields.items()))
    ).drop("entries")


def message_key_bytes() -> Column:
    """Return the message key's exact serialized bytes, or null if there is no key."""
    return coalesce("raw_key", col("msg_key").cast("string").cast("binary"))


def parse_predictions(
    messages: DataFrame, fields: Sequence[str] = SCHEDULE_FIELDS
) -> DataFrame:
    """Parse the schedule ``fields`` and ``predict`` from prediction topic messages, and add ``predicted_class``."""
    parsed = parse(
        messages,
        build_schema(*(PREDICTION_SCHEMA[name] for name in (*fields, "predict"))),
    )
    return parsed.withColumn("predicted_class", class_number("predict"))


def parse_count_updates(messages: DataFrame) -> DataFrame:
    """Parse count topic messages into topic position, route and counts, dropping those without all five counts."""
    updates = drop_incomplete(parse(messages, ROUTE_COUNT_SCHEMA), COUNT_COLUMNS)
    return updates.select(*MESSAGE_ORDER, *ROUTE_COUNT_SCHEMA.names)


def with_validation_errors(
    parsed: DataFrame, required_fields: Sequence[str]
) -> DataFrame:
    """Add a ``reason`` column explaining why a message lacks a required field; it is null for valid messages.

    Reasons are ``empty``, ``malformed`` (not a JSON object) and ``incomplete`` (``bad_fields`` lists what is missing).
    """
    missing_fields = [when(isnull(name), name) for name in required_fields]
    reason = (
        when(coalesce(*missing_fields).isNull(), None)
        .when(isnull("msg_value") | (octet_length("msg_value") == 0), "empty")
        .when(json_text.is_object(_value_text()), "incomplete")
        .otherwise("malformed")
    )
    bad_fields = when(col("reason") == "incomplete", concat_ws(",", *missing_fields))
    return parsed.withColumn("reason", reason).withColumn("bad_fields", bad_fields)


def split_valid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``with_validation_errors`` output into valid messages and dead letters, which keep their raw bytes."""
    is_valid = isnull("reason")
    dead_letters = validated.filter(~is_valid).select(*DEAD_LETTER_SCHEMA.names)
    return validated.filter(is_valid).drop("reason", "bad_fields"), dead_letters


def encode_flights(flights: DataFrame, key: str) -> DataFrame:
    """Serialize flights for the flight topic, keyed by the column ``key``. Null fields are written as null."""
    return flights.select(
        col(key).alias("msg_key"), _encode_value(SCHEDULE_FIELDS, keep_nulls=True)
    )


def encode_predictions(scored: DataFrame) -> DataFrame:
    """Serialize predictions for the prediction topic, reusing each source message's key."""
    value = _encode_value(PREDICTION_SCHEMA.names, keep_nulls=False)
    return scored.select(*MESSAGE_KEY, value, *_source_headers(), "model_version")


def encode_route_counts(counts: DataFrame, keep_nulls: bool = False) -> DataFrame:
    """Serialize route counts as unkeyed count topic messages. A null origin or dest is omitted by default."""
    return counts.select(_encode_value(ROUTE_COUNT_SCHEMA.names, keep_nulls))


def forwarded(messages: DataFrame) -> DataFrame:
    """Prepare messages for forwarding to another topic, with key and value unchanged."""
    return messages.select(*MESSAGE_KEY, "msg_value", *_source_headers())


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Count messages by top-level field and JSON type, with first-seen and last-seen timestamps."""
    # There are few distinct JSON structures, so aggregate by structure first and parse each only once.
    structure_counts = (
        messages.filter(is_valid_utf8(_value_text()))
        .groupBy(json_text.strip_values(_value_text()).alias("skeleton"))
        .agg(
            count("*").alias("messages"),
            F.min("msg_time").alias("earliest"),
            F.max("msg_time").alias("latest"),
        )
    )
    return (
        structure_counts.select(
            "*", inline(json_text.infer_field_types(col("skeleton")))
        )
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("earliest").alias("first_seen"),
            F.max("latest").alias("last_seen"),
        )
    )


def _value_text() -> Column:
    return col("msg_value").cast("string")


def _encode_value(fields: Sequence[str], keep_nulls: bool) -> Column:
    return (
        json_text.serialize_object(fields, keep_nulls).cast("binary").alias("msg_value")
    )


def _source_headers() -> list[Column]:
    return [
        col("msg_partition").alias("source_partition"),
        col("msg_offset").alias("source_offset"),
    ]
