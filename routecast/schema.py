"""Schemas and name constants for the flight table, the topics and the model registry."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
BOOLEAN = BooleanType()
BYTES = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*fields: StructField, **types: DataType) -> StructType:
    """Build a schema from the given fields, followed by one nullable field per keyword argument."""
    return StructType(
        [*fields, *(StructField(name, data_type) for name, data_type in types.items())]
    )


# The 29 columns of the on-time performance table, in the order of the CSV export.
FLIGHT_SCHEMA = build_schema(
    year=INT,
    month=INT,
    dayofmonth=INT,
    dayofweek=INT,
    deptime=DOUBLE,
    crsdeptime=INT,
    arrtime=DOUBLE,
    crsarrtime=INT,
    uniquecarrier=TEXT,
    flightnum=INT,
    tailnum=TEXT,
    actualelapsedtime=DOUBLE,
    crselapsedtime=DOUBLE,
    airtime=DOUBLE,
    arrdelay=DOUBLE,
    depdelay=DOUBLE,
    origin=TEXT,
    dest=TEXT,
    distance=INT,
    taxiin=DOUBLE,
    taxiout=DOUBLE,
    cancelled=INT,
    cancellationcode=TEXT,
    diverted=INT,
    carrierdelay=DOUBLE,
    weatherdelay=DOUBLE,
    nasdelay=DOUBLE,
    securitydelay=DOUBLE,
    lateaircraftdelay=DOUBLE,
)
FLIGHT_COLUMNS = tuple(FLIGHT_SCHEMA.names)
KEYED_FLIGHT_SCHEMA = build_schema(StructField("flight_id", LONG), *FLIGHT_SCHEMA)
MAX_TEXT_LENGTH = 255

# File name of the downloaded CSV export, and name of the flight table in the database.
EXPORT_FILE_NAME = "DelayedFlights (1).csv"
DATABASE_TABLE = "delayedflight"

# Columns known before departure, in model feature order.
SCHEDULE_FIELDS = (
    "year",
    "month",
    "dayofmonth",
    "crsdeptime",
    "crsarrtime",
    "uniquecarrier",
    "origin",
    "dest",
    "distance",
)
CODE_FIELDS = ("uniquecarrier", "origin", "dest")
ROUTE = ("origin", "dest")

# The status classes, their published names and their count columns, in published order.
ON_TIME, DELAYED_15, DELAYED_60, DISRUPTED = CLASSES = (0, 1, 2, 3)
CLASS_NAMES = (
    "On Time",
    "Delayed > 15 Mins",
    "Delayed > 60 Mins",
    "Cancel or Diverted",
)
CLASS_COUNT_COLUMNS = {
    "ontime_count": ON_TIME,
    "delayed_60_count": DELAYED_60,
    "delayed_15_count": DELAYED_15,
    "cancel_diverted_count": DISRUPTED,
}
COUNT_COLUMNS = ("flight_count", *CLASS_COUNT_COLUMNS)

# The three broker topics and the schemas of their JSON payloads.
FLIGHT_TOPIC = "flight"
PREDICTION_TOPIC = "flight-prediction"
COUNT_TOPIC = "origin_dest_count"
SCHEDULE_SCHEMA = build_schema(*(FLIGHT_SCHEMA[name] for name in SCHEDULE_FIELDS))
PREDICTION_SCHEMA = build_schema(*SCHEDULE_SCHEMA, predict=TEXT)
ROUTE_COUNT_SCHEMA = build_schema(
    origin=TEXT, dest=TEXT, **dict.fromkeys(COUNT_COLUMNS, LONG)
)

# The message envelope. ``msg_key`` is the key parsed as a decimal row index, if it is one. ``raw_key`` holds the
# original key bytes, and may be null when they are just the decimal string of ``msg_key``.
MESSAGE_SCHEMA = build_schema(
    msg_partition=LONG,
    msg_offset=LONG,
    msg_time=TIMESTAMP,
    msg_key=LONG,
    msg_value=BYTES,
    raw_key=BYTES,
)
MESSAGE_KEY = ("msg_key", "raw_key")
MESSAGE_ID = ("msg_partition", "msg_offset")
MESSAGE_ORDER = ("msg_time", *MESSAGE_ID)

CSV_LINE_SCHEMA = build_schema(file_path=TEXT, line_no=LONG, line_text=TEXT)

SAVED_MODEL_SCHEMA = build_schema(
    model_version=LONG,
    saved_at=TIMESTAMP,
    carrier_labels=ArrayType(TEXT),
    origin_labels=ArrayType(TEXT),
    dest_labels=ArrayType(TEXT),
    intercepts=ArrayType(DOUBLE),
    coefficients=ArrayType(DOUBLE),
    late_is_positive=BOOLEAN,
)
