"""DuckDB reference queries for the plans in ``topics``."""

from routecast.plans.sql_parts import (
    CODES,
    CURRENT_MODEL,
    FLIGHT_MESSAGES,
    IS_COMPLETE,
    PREDICTIONS,
    SCHEDULE,
    SCHEDULE_NAMES,
    VALID_FLIGHT_MESSAGES,
    features,
    score_sql,
    scores,
)

FLIGHT_RECORDS = f"""
    SELECT flight_id::VARCHAR AS msg_key, to_json(struct_pack({SCHEDULE}))::VARCHAR AS msg_value FROM flights"""

PARSED_FLIGHTS = (
    f"SELECT msg_partition, msg_offset, msg_key, {SCHEDULE} FROM {FLIGHT_MESSAGES}"
)

PARSED_PREDICTIONS = f"""
    SELECT msg_partition, msg_offset, msg_key, {SCHEDULE}, predict, predicted_class FROM {PREDICTIONS}"""

FIELD_TYPES = f"""
    SELECT field.key AS field_name,
        CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(field.type)
            WHEN regexp_full_match(field.value::VARCHAR, '-?[0-9]+') THEN 'integer' ELSE 'float' END AS json_type,
        count(*) AS message_count, min(msg_time) AS first_seen, max(msg_time) AS last_seen
    FROM {FLIGHT_MESSAGES} m, json_each(m.doc) field GROUP BY 1, 2"""

LATENESS_BY_PARTITION = " UNION ALL ".join(
    f"""SELECT '{topic}' AS topic, msg_partition, count(*) AS message_count, min(msg_offset) AS first_offset,
        max(msg_offset) AS last_offset, count(*) FILTER (msg_time < newest) AS late_messages,
        max(epoch_us(newest) - epoch_us(msg_time)) // 1000 AS max_lateness_ms
    FROM (SELECT *, max(msg_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS newest FROM {table})
    GROUP BY msg_partition"""
    for topic, table in (
        ("flight", "flight_messages"),
        ("flight-prediction", "prediction_messages"),
        ("origin_dest_count", "route_count_messages"),
    )
)

UNSEEN_CODES = f"WITH valid AS {VALID_FLIGHT_MESSAGES} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name} AS code, count(*) AS message_count, min(msg_time) AS first_seen
    FROM valid, {CURRENT_MODEL} WHERE NOT list_contains({labels}, {name}) GROUP BY {name}"""
    for name, labels in zip(CODES, ("carrier_labels", "origin_labels", "dest_labels"))
)

FEATURE_DRIFT = f"""
    WITH sides AS (
        SELECT {SCHEDULE}, 1 AS in_table FROM flights WHERE {IS_COMPLETE}
        UNION ALL SELECT {SCHEDULE}, 0 FROM {VALID_FLIGHT_MESSAGES}),
    sizes AS (
        SELECT count(*) FILTER (in_table = 1) AS table_rows, count(*) FILTER (in_table = 0) AS topic_rows FROM sides)
    """ + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, table_rows, topic_rows,
        sum(abs(a / nullif(table_rows, 0) - b / nullif(topic_rows, 0))) / 2 AS total_variation,
        max(abs(a_so_far / nullif(table_rows, 0) - b_so_far / nullif(topic_rows, 0)))
            FILTER ({name not in CODES}) AS max_cdf_gap
    FROM sizes LEFT JOIN (
        SELECT a, b, sum(a) OVER (ORDER BY x) AS a_so_far, sum(b) OVER (ORDER BY x) AS b_so_far
        FROM (SELECT {name} AS x, sum(in_table) AS a, sum(1 - in_table) AS b FROM sides GROUP BY x)) ON true
    GROUP BY table_rows, topic_rows""" for name in SCHEDULE_NAMES
)

CLASSES_WITHOUT_CODE_LISTS = f"""
    SELECT list_position(saved, list_max(saved)) - 1 AS saved_class,
        list_position(zeroed, list_max(zeroed)) - 1 AS zero_index_class, count(*) AS message_count
    FROM (SELECT {scores()} AS saved, {scores(features(zero_indexes=True))} AS zeroed
        FROM {VALID_FLIGHT_MESSAGES}, {CURRENT_MODEL})
    GROUP BY 1, 2"""

CORRECTIONS = f"""
    SELECT msg_partition, msg_offset, msg_key, predict AS old_predict, predicted_name AS new_predict
    FROM {score_sql(f"(FROM {PREDICTIONS} WHERE {IS_COMPLETE})")} WHERE predict IS DISTINCT FROM predicted_name"""
