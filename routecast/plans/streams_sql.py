"""DuckDB reference queries for the plans in ``streams``."""

from routecast.plans.sql_parts import (
    CODES,
    COUNT_UPDATES,
    COUNT_COLUMNS_SQL,
    FLIGHT_MESSAGES,
    IS_COMPLETE,
    NEWEST_FIRST,
    PREDICTIONS,
    SCHEDULE,
    SCHEDULE_NAMES,
    STATUS,
    UTC_DAY,
    VALID_FLIGHT_MESSAGES,
    class_counts_sql,
    score_sql,
)

_SCORED = score_sql(VALID_FLIGHT_MESSAGES)
_RUN_NO = """if(2 * msg_offset::HUGEINT <= (min(msg_offset) OVER (PARTITION BY msg_partition))::HUGEINT
    + max(msg_offset) OVER (PARTITION BY msg_partition), 1, 2)"""

SCORED_MESSAGES = f"""
    SELECT msg_partition, msg_offset, msg_key, {SCHEDULE}, predicted_name AS predict FROM {_SCORED}"""

SCORED_MESSAGES_BY_RUN = f"""
    SELECT msg_partition, msg_offset, msg_key, predicted_name AS predict, run_no
    FROM {_SCORED} JOIN (SELECT msg_partition, msg_offset, {_RUN_NO} AS run_no FROM flight_messages)
    USING (msg_partition, msg_offset)"""

SCORED_BY_ACTIVE_MODEL = f"""
    WITH valid AS {VALID_FLIGHT_MESSAGES}
    SELECT msg_partition, msg_offset, m.msg_key, model_version, predicted_name AS predict
    FROM (SELECT *, (SELECT arg_max(model_version, (saved_at, model_version)) FROM saved_models
            WHERE saved_at <= msg_time) AS model_version FROM valid) m
    LEFT JOIN {score_sql("valid", "saved_models")} USING (msg_partition, msg_offset, model_version)"""

_MISSING_FIELDS = ", ".join(
    f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in SCHEDULE_NAMES
)

DEAD_LETTERS = f"""
    SELECT msg_partition, msg_offset, msg_key,
        CASE WHEN doc IS NOT NULL THEN 'incomplete' WHEN octet_length(msg_value) > 0 THEN 'malformed'
            ELSE 'empty' END AS reason,
        CASE WHEN doc IS NOT NULL THEN concat_ws(',', {_MISSING_FIELDS}) END AS bad_fields
    FROM {FLIGHT_MESSAGES} WHERE NOT ({IS_COMPLETE})"""

DEAD_LETTERS_WITH_BYTES = f"""
    SELECT d.*, msg_value FROM ({DEAD_LETTERS}) d JOIN flight_messages USING (msg_partition, msg_offset)"""

ROUTE_COUNTS_BY_LAST_RUN = f"""
    SELECT origin, dest, {class_counts_sql("predicted_class")}, max(run_no) AS last_run
    FROM (SELECT *, {_RUN_NO} AS run_no FROM {PREDICTIONS}) GROUP BY origin, dest"""

_RUNNING_TOTALS = ", ".join(
    f"(sum({name}) OVER so_far)::BIGINT AS {name}"
    for name in COUNT_COLUMNS_SQL.split(", ")
)

DAILY_ROUTE_UPDATES = f"""
    SELECT batch_date, origin, dest, {_RUNNING_TOTALS}
    FROM (SELECT {UTC_DAY} AS batch_date, origin, dest, {class_counts_sql("predicted_class")}
        FROM {PREDICTIONS} GROUP BY ALL)
    WINDOW so_far AS (PARTITION BY origin, dest ORDER BY batch_date)"""

SCORED_ROUTE_COUNTS = (
    f"SELECT origin, dest, {class_counts_sql('prediction')} FROM {_SCORED} GROUP BY ALL"
)

LATEST_ROUTE_TOTALS = f"""
    SELECT origin, dest, {COUNT_COLUMNS_SQL}, msg_time AS updated_at FROM {COUNT_UPDATES}
    QUALIFY row_number() OVER (PARTITION BY origin, dest ORDER BY {NEWEST_FIRST}) = 1"""

DISTINCT_ROUTE_COUNTS = f"""
    SELECT origin, dest, {class_counts_sql("predicted_class")}
    FROM (SELECT * FROM {PREDICTIONS} WHERE origin IS NOT NULL AND dest IS NOT NULL
        QUALIFY msg_key IS NULL OR row_number() OVER (PARTITION BY msg_key ORDER BY {NEWEST_FIRST}) = 1)
    GROUP BY ALL"""

HOURLY_ORIGIN_COUNTS = f"""
    SELECT date_trunc('hour', msg_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, origin,
        {class_counts_sql("predicted_class")}
    FROM {PREDICTIONS} WHERE origin IS NOT NULL GROUP BY ALL"""

SCORING_LAGS = """
    SELECT q.msg_partition, q.msg_offset, q.msg_key, count(a.msg_key) AS answer_count,
        min(epoch_us(a.msg_time) - epoch_us(q.msg_time)) // 1000 AS lag_ms
    FROM flight_messages q LEFT JOIN prediction_messages a
        ON a.msg_key = q.msg_key AND epoch_us(a.msg_time) - epoch_us(q.msg_time) BETWEEN 0 AND 3600000000
    WHERE q.msg_key IS NOT NULL GROUP BY ALL"""

DAILY_ACCURACY = f"""
    SELECT {UTC_DAY} AS msg_date, count(*) AS message_count, count(status = predicted_class) AS matched_count,
        count(*) FILTER (status = predicted_class) AS correct_count,
        avg((status = predicted_class)::INTEGER) AS accuracy
    FROM {PREDICTIONS} LEFT JOIN (SELECT flight_id, {STATUS} AS status FROM flights) ON flight_id = msg_key
    GROUP BY msg_date"""

EXACT_KEYS_BY_ROUTE = f"""
    SELECT origin, dest, count(*) AS message_count, count(DISTINCT msg_key) AS distinct_keys FROM {PREDICTIONS}
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND msg_key IS NOT NULL GROUP BY ALL"""


def _lenient_field_sql(name: str) -> str:
    json_path = f"'$.' || [key FOR key IN json_keys(doc) IF lower(key) = '{name}'][1]"
    value = f"json_extract_string(doc, {json_path})"
    json_type = f"json_type(doc, {json_path})"
    if name in CODES:
        return f"{value} AS {name}"
    numeric_value = f"TRY_CAST({value} AS DOUBLE)"
    return f"""CASE WHEN if({json_type} = 'VARCHAR', regexp_full_match({value}, '-?[0-9]+'), {numeric_value} % 1 = 0)
        THEN TRY_CAST({numeric_value} AS INTEGER) END AS {name}"""


_FIELDS_MATCH = " AND ".join(
    f"coalesce(m.{name} = f.{name}, true)" for name in SCHEDULE_NAMES
)
_RECOVERED_FIELDS = ", ".join(
    f"if(is_whole, m.{name}, f.{name}) AS {name}" for name in SCHEDULE_NAMES
)

RECOVERED_DEAD_LETTERS = f"""
    WITH reread AS (SELECT msg_partition, msg_offset, msg_key, {", ".join(map(_lenient_field_sql, SCHEDULE_NAMES))}
        FROM {FLIGHT_MESSAGES} WHERE NOT ({IS_COMPLETE})),
    recovered AS (SELECT msg_partition, msg_offset, msg_key, {_RECOVERED_FIELDS},
            CASE WHEN is_whole THEN 'repaired' WHEN flight_id IS NOT NULL THEN 'looked_up' ELSE 'lost' END AS outcome
        FROM (SELECT *, {IS_COMPLETE} AS is_whole FROM reread) m
        LEFT JOIN (SELECT * FROM flights WHERE {IS_COMPLETE}) f ON flight_id = msg_key AND {_FIELDS_MATCH})
    SELECT msg_partition, msg_offset, msg_key, outcome, {SCHEDULE}, predicted_name AS predict
    FROM (FROM {score_sql("(FROM recovered WHERE outcome <> 'lost')")}
        UNION ALL BY NAME FROM recovered WHERE outcome = 'lost')"""
