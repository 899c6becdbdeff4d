"""DuckDB reference queries for the plans in ``deliveries``."""

from routecast.plans.sql_parts import (
    ALL_COLUMNS,
    DATA_LINES,
    DECIMAL_TEXT,
    EXPORT_LINES,
    INTEGER_TEXT,
    IS_COMPLETE,
    SCHEDULE,
)
from routecast.schema import FLIGHT_COLUMNS

_SAME_FLIGHT_CONDITION = " AND ".join(
    f"d.{name} IS NOT DISTINCT FROM t.{name}" for name in FLIGHT_COLUMNS
)

INFERRED_TYPES = f"""
    SELECT file_path, column_name,
        CASE WHEN bool_or(kind = 'other') THEN 'text' WHEN bool_and(kind = 'integer') THEN 'integer'
            ELSE 'float' END AS inferred_type,
        count(*) FILTER (kind = 'empty') AS empty_values, count(*) FILTER (kind = 'integer') AS integer_values,
        count(*) FILTER (kind = 'decimal') AS decimal_values, count(*) FILTER (kind = 'other') AS other_values
    FROM (
        SELECT *, CASE WHEN x = '' THEN 'empty' WHEN regexp_full_match(x, {INTEGER_TEXT}) THEN 'integer'
            WHEN regexp_full_match(x, {DECIMAL_TEXT}) THEN 'decimal' ELSE 'other' END AS kind
        FROM (SELECT file_path, unnest({list(FLIGHT_COLUMNS)}) AS column_name, unnest(f[2:]) AS x
            FROM {EXPORT_LINES} ANTI JOIN (FROM flight_csv_lines WHERE line_no = 1) USING (file_path, line_text)
            WHERE line_no > 1 AND len(f) = 30))
    GROUP BY file_path, column_name"""

REJECTED_LINES = f"""
    SELECT file_path, line_no, fault[1] AS reason, fault[2] AS column_name, line_text
    FROM {DATA_LINES} WHERE fault IS NOT NULL"""

LOAD_AUDIT = f"""
    SELECT file_path, count(outcome) AS data_lines,
        count(*) FILTER (outcome = 'rejected') AS rejected_lines,
        count(*) FILTER (outcome = 'missing') AS missing_lines,
        count(*) FILTER (outcome = 'equal') AS equal_lines,
        count(*) FILTER (outcome = 'differing') AS differing_lines
    FROM (SELECT DISTINCT file_path FROM {EXPORT_LINES}) LEFT JOIN (
        SELECT file_path, CASE WHEN fault IS NOT NULL THEN 'rejected' WHEN t.flight_id IS NULL THEN 'missing'
            WHEN {_SAME_FLIGHT_CONDITION} THEN 'equal' ELSE 'differing' END AS outcome
        FROM {DATA_LINES} d LEFT JOIN flights t ON d.flight_id = t.flight_id) USING (file_path)
    GROUP BY file_path"""

LOADED_FLIGHTS = f"SELECT {ALL_COLUMNS} FROM {DATA_LINES} WHERE fault IS NULL"

MERGED_FLIGHTS = f"""
    WITH delivery AS (
        SELECT flight_id, {ALL_COLUMNS} FROM {DATA_LINES} WHERE fault IS NULL AND flight_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY file_path DESC, line_no DESC) = 1)
    SELECT d.*, CASE WHEN t.flight_id IS NULL THEN 'inserted' WHEN {_SAME_FLIGHT_CONDITION} THEN 'kept'
        ELSE 'updated' END AS outcome
    FROM delivery d LEFT JOIN flights t ON d.flight_id = t.flight_id
    UNION ALL SELECT *, 'kept' FROM flights ANTI JOIN delivery USING (flight_id)"""

PUBLISHED_FLIGHTS = f"""
    SELECT (row_number() OVER (PARTITION BY file_path ORDER BY line_no) - 1)::VARCHAR AS msg_key,
        to_json(struct_pack({SCHEDULE}))::VARCHAR AS msg_value, {SCHEDULE}
    FROM {DATA_LINES}"""

FLIGHTS_BY_FILE_AND_MONTH = f"""
    SELECT file_path, year, month, count(*) AS flight_count, sum(distance)::BIGINT AS total_distance
    FROM {DATA_LINES} WHERE fault IS NULL GROUP BY ALL"""

COMPLETE_LINES_BY_ROUTE = f"""
    SELECT origin, dest, count(*) AS flight_count FROM {DATA_LINES} WHERE {IS_COMPLETE} GROUP BY ALL"""
