"""DuckDB reference queries for the plans in ``reports``."""

from routecast.plans.sql_parts import (
    COUNT_UPDATES,
    COUNT_COLUMNS_SQL,
    FLIGHT_MESSAGES,
    LABELLED,
    NEWEST_FIRST,
    PREDICTIONS,
    STATUS,
    UTC_DAY,
    class_counts_sql,
)

ROUTE_COUNTS = f"SELECT origin, dest, {class_counts_sql('predicted_class')} FROM {PREDICTIONS} GROUP BY ALL"

ROUTE_COUNT_MESSAGES = f"""
    SELECT origin, dest, json_merge_patch('{{}}', to_json(totals))::VARCHAR AS msg_value
    FROM ({ROUTE_COUNTS}) totals"""

TOTALS_BY_DAY = f"""
    WITH updates AS (SELECT *, {UTC_DAY} AS day FROM {COUNT_UPDATES})
    SELECT as_of_date, origin, dest, {COUNT_COLUMNS_SQL}, msg_time AS updated_at
    FROM updates JOIN (SELECT DISTINCT day AS as_of_date FROM updates) ON day <= as_of_date
    QUALIFY row_number() OVER (PARTITION BY as_of_date, origin, dest ORDER BY {NEWEST_FIRST}) = 1"""

COUNT_DECREASES = f"""
    SELECT msg_partition, msg_offset, msg_time, origin, dest,
        lead(flight_count) OVER (PARTITION BY origin, dest ORDER BY {NEWEST_FIRST}) AS previous_count, flight_count
    FROM {COUNT_UPDATES} QUALIFY flight_count < previous_count"""

ROUTE_STATUS_COUNTS = f"""
    SELECT origin, dest, {class_counts_sql("status")} FROM (SELECT *, {STATUS} AS status FROM flights) GROUP BY ALL"""

PREDICTED_VS_ACTUAL = f"""
    SELECT origin, dest, class_no, count(*) FILTER (predicted_class = class_no) AS predicted_count,
        count(*) FILTER (status = class_no) AS actual_count,
        count(*) FILTER (predicted_class = status) AS correct_count
    FROM (SELECT msg_key, predicted_class FROM {PREDICTIONS} WHERE predicted_class IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY {NEWEST_FIRST}) = 1)
    JOIN (SELECT *, {STATUS} AS status FROM flights) ON flight_id = msg_key
    JOIN (VALUES (0), (1), (2), (3)) classes(class_no) ON class_no IN (predicted_class, status)
    GROUP BY origin, dest, class_no"""

MOST_DISRUPTED_ROUTES = f"""
    SELECT origin, row_number() OVER (PARTITION BY origin ORDER BY disrupted_count DESC, dest)::INTEGER
        AS route_rank, dest, flight_count, disrupted_count
    FROM (SELECT *, delayed_15_count + delayed_60_count + cancel_diverted_count AS disrupted_count
        FROM ({ROUTE_COUNTS}))
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND disrupted_count > 0 QUALIFY route_rank <= 3"""

BUSIEST_ROUTES = f"""
    SELECT origin, dest, count(*) AS count_estimate, (sum(count(*)) OVER ())::BIGINT AS total_messages
    FROM {FLIGHT_MESSAGES} WHERE origin IS NOT NULL AND dest IS NOT NULL
    GROUP BY origin, dest QUALIFY 200 * count_estimate >= total_messages"""

CARRIER_ROLLUP = f"""
    SELECT uniquecarrier, year, month, {class_counts_sql("status")}
    FROM {LABELLED} GROUP BY ROLLUP (uniquecarrier, year, month)"""

_CAUSES = ", ".join(
    f"coalesce(sum({column}) FILTER (NOT isnan({column})), 0) AS {cause}_minutes"
    for cause in ("carrier", "weather", "nas", "security", "late_aircraft")
    for column in [cause.replace("_", "") + "delay"]
)

DELAY_CAUSES = f"""
    SELECT uniquecarrier, year, count(*) AS late_flights, sum(arrdelay) AS delay_minutes, {_CAUSES}
    FROM flights WHERE arrdelay >= 15 AND NOT isnan(arrdelay) GROUP BY uniquecarrier, year"""

ARRIVAL_DELAYS_BY_ORIGIN = "SELECT origin, list(arrdelay) AS delays FROM flights WHERE NOT isnan(arrdelay) GROUP BY ALL"
