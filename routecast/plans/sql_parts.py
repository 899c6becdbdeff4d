"""Shared DuckDB SQL fragments, implemented independently of the Spark code to cross-check its results."""

from routecast.schema import DOUBLE, FLIGHT_SCHEMA, TEXT

SCHEDULE = "year, month, dayofmonth, crsdeptime, crsarrtime, uniquecarrier, origin, dest, distance"
SCHEDULE_NAMES = SCHEDULE.split(", ")
CODES = ("uniquecarrier", "origin", "dest")
COUNT_COLUMNS_SQL = "flight_count, ontime_count, delayed_60_count, delayed_15_count, cancel_diverted_count"
ALL_COLUMNS = ", ".join(FLIGHT_SCHEMA.names)
CLASS_NAMES_SQL = (
    "['On Time', 'Delayed > 15 Mins', 'Delayed > 60 Mins', 'Cancel or Diverted']"
)

IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in SCHEDULE_NAMES)
STATUS = """CASE WHEN cancelled = 1 OR diverted = 1 THEN 3
    WHEN least(arrdelay, depdelay) <= -60 THEN 2 WHEN least(arrdelay, depdelay) <= -15 THEN 1 ELSE 0 END"""
FLIGHT_DATE = (
    "CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, dayofmonth)) END"
)
UTC_DAY = "(msg_time AT TIME ZONE 'UTC')::DATE"
NEWEST_FIRST = "msg_time DESC, msg_partition DESC, msg_offset DESC"

LABELLED = f"""(
    SELECT flight_id, {SCHEDULE}, {STATUS} AS status,
        (('0x' || left(md5(flight_id::VARCHAR), 8))::BIGINT % 100)::INTEGER AS bucket,
        if(bucket < 80, 'train', 'test') AS split
    FROM flights WHERE {IS_COMPLETE})"""

CURRENT_MODEL = "(SELECT * FROM saved_models ORDER BY model_version DESC LIMIT 1)"


def class_counts_sql(class_column: str) -> str:
    """Build aggregate expressions for the flight count and the four per-class counts."""
    return f"""count(origin) AS flight_count,
        count(*) FILTER ({class_column} = 0) AS ontime_count,
        count(*) FILTER ({class_column} = 2) AS delayed_60_count,
        count(*) FILTER ({class_column} = 1) AS delayed_15_count,
        count(*) FILTER ({class_column} = 3) AS cancel_diverted_count"""


def features(zero_indexes: bool = False) -> str:
    """Build SQL for the nine-element feature vector. Requires the schedule and saved model columns."""
    label_columns = dict(zip(CODES, ("carrier_labels", "origin_labels", "dest_labels")))
    index_exprs = {
        code: (
            "0"
            if zero_indexes
            else f"coalesce(list_position({labels}, {code}) - 1, len({labels}))"
        )
        for code, labels in label_columns.items()
    }
    return f"[{', '.join(index_exprs.get(name, name) for name in SCHEDULE_NAMES)}]::DOUBLE[]"


def scores(features_expr: str = features()) -> str:
    """Build SQL for the four raw class scores of a feature vector. Requires the saved model columns."""
    return f"""list_transform([0, 1, 2, 3], lambda k:
        intercepts[k + 1] + list_dot_product(coefficients[9 * k + 1 : 9 * k + 9], {features_expr}))"""


def score_sql(relation: str, models: str = CURRENT_MODEL) -> str:
    """Build a subquery that scores ``relation`` with each model.

    Adds the predicted class ``prediction``, its name ``predicted_name`` and the class probabilities ``p``.
    """
    return f"""(
        SELECT *, list_transform(odds, lambda x: x / list_sum(odds)) AS p,
            list_position(scores, top) - 1 AS prediction, {CLASS_NAMES_SQL}[prediction + 1] AS predicted_name
        FROM (SELECT *, list_transform(scores, lambda x: exp(x - top)) AS odds
            FROM (SELECT *, list_max(scores) AS top
                FROM (SELECT r.*, model_version, {scores()} AS scores FROM {relation} r, {models}))))"""


def parse_topic_sql(
    table: str, integer_fields: dict[str, str], string_fields: tuple[str, ...]
) -> str:
    """Build a subquery that extracts the given JSON fields from a topic's messages.

    The ``doc`` column holds the message value, or null if the value is not a JSON object.
    """
    field_exprs = [f"doc ->> '{name}' AS {name}" for name in string_fields] + [
        f"""CASE WHEN json_type(doc, '$.{name}') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '{name}' AS {sql_type}) END AS {name}"""
        for name, sql_type in integer_fields.items()
    ]
    return f"""(
        SELECT *, {", ".join(field_exprs)}
        FROM (SELECT *, CASE WHEN try(json_type(value_text)) = 'OBJECT' THEN value_text END AS doc
            FROM (SELECT *, try(decode(msg_value)) AS value_text FROM {table})))"""


_SCHEDULE_INTEGERS = {name: "INTEGER" for name in SCHEDULE_NAMES if name not in CODES}

FLIGHT_MESSAGES = parse_topic_sql("flight_messages", _SCHEDULE_INTEGERS, CODES)
VALID_FLIGHT_MESSAGES = f"(SELECT * FROM {FLIGHT_MESSAGES} WHERE {IS_COMPLETE})"
PREDICTIONS = f"""(
    SELECT *, list_position({CLASS_NAMES_SQL}, predict) - 1 AS predicted_class
    FROM {parse_topic_sql("prediction_messages", _SCHEDULE_INTEGERS, (*CODES, "predict"))})"""
COUNT_UPDATES = f"""(
    SELECT * FROM {parse_topic_sql("route_count_messages", dict.fromkeys(COUNT_COLUMNS_SQL.split(", "), "BIGINT"), ("origin", "dest"))}
    WHERE list_count([{COUNT_COLUMNS_SQL}]) = 5)"""

INTEGER_TEXT = "'-?[0-9]+'"
DECIMAL_TEXT = r"'-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?|NaN'"

EXPORT_LINES = """(
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda x: if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x)) AS f
    FROM flight_csv_lines WHERE string_split(file_path, '/')[-1] = 'DelayedFlights (1).csv')"""


def _cast_field_sql(position: int, data_type) -> str:
    field = f"f[{position}]"
    if data_type == TEXT:
        return f"nullif({field}, '')"
    pattern, sql_type = (
        (DECIMAL_TEXT, "DOUBLE") if data_type == DOUBLE else (INTEGER_TEXT, "INTEGER")
    )
    return f"CASE WHEN regexp_full_match({field}, {pattern}) THEN TRY_CAST({field} AS {sql_type}) END"


_INDEXED_FIELDS = list(enumerate(FLIGHT_SCHEMA, start=2))
_TYPED_COLUMNS = ", ".join(
    f"{_cast_field_sql(position, column.dataType)} AS {column.name}"
    for position, column in _INDEXED_FIELDS
)
_VALIDATION_CASES = " ".join(
    (
        f"WHEN length(f[{position}]) > 255 THEN ['too_long', '{column.name}']"
        if column.dataType == TEXT
        else f"WHEN f[{position}] <> '' AND {column.name} IS NULL THEN ['bad_number', '{column.name}']"
    )
    for position, column in _INDEXED_FIELDS
)

DATA_LINES = f"""(
    SELECT *, CASE WHEN len(f) <> 30 THEN ['field_count', NULL] {_VALIDATION_CASES} END AS fault
    FROM (SELECT *, {_TYPED_COLUMNS},
            CASE WHEN regexp_full_match(f[1], {INTEGER_TEXT}) THEN TRY_CAST(f[1] AS BIGINT) END AS flight_id
        FROM {EXPORT_LINES} WHERE line_no > 1 AND line_text <> ''))"""
