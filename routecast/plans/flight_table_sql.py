"""DuckDB reference queries for the plans in ``flight_table``."""

from string import ascii_lowercase, ascii_uppercase

from routecast.plans.sql_parts import ALL_COLUMNS, CODES, FLIGHT_DATE, SCHEDULE
from routecast.schema import DOUBLE, FLIGHT_SCHEMA, TEXT

STORED_FLIGHTS = f"SELECT {ALL_COLUMNS} FROM flights"

MONTHLY_COUNTS = """
    SELECT year, month, count(*) AS flight_count, count(DISTINCT flight_id) AS distinct_ids,
        count(origin) AS origin_count, sum(distance)::BIGINT AS total_distance
    FROM flights GROUP BY ALL"""

SCHEDULES = f"SELECT flight_id, {SCHEDULE} FROM flights"

FIRST_FLIGHTS = f"SELECT *, count(*) OVER () AS total_rows FROM ({SCHEDULES}) ORDER BY flight_id LIMIT 5"

MISSING_VALUES = " UNION ALL ".join(
    f"""SELECT '{column.name}' AS column_name, count(*) FILTER ({column.name} IS NULL) AS missing_values,
        count(*) FILTER ({f"isnan({column.name})" if column.dataType == DOUBLE else "false"}) AS nan_values,
        count(*) AS total_rows FROM flights"""
    for column in FLIGHT_SCHEMA
)

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{column.name}' AS column_name, {position} AS column_no,
        '{column.dataType.simpleString()}' AS data_type, count({column.name}) AS value_count,
        min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_samp(x) AS stddev_value
    FROM (SELECT {column.name}, {"NULL" if column.dataType == TEXT else column.name}::DOUBLE AS x FROM flights)
    WHERE x IS NULL OR NOT isnan(x)"""
    for position, column in enumerate(FLIGHT_SCHEMA, start=1)
)

RULE_VIOLATIONS = f"""
    SELECT flight_id, 'bad_date' AS rule_name FROM flights
    WHERE list_count([year, month, dayofmonth]) = 3 AND {FLIGHT_DATE} IS NULL
    UNION ALL SELECT flight_id, 'bad_clock' FROM flights
    WHERE list_bool_or(list_transform([crsdeptime, crsarrtime], lambda x: x < 0 OR x > 2400 OR x % 100 >= 60))
    UNION ALL SELECT flight_id, 'bad_distance' FROM flights WHERE distance <= 0
    UNION ALL SELECT flight_id, 'bad_flag' FROM flights
    WHERE least(cancelled, diverted) < 0 OR greatest(cancelled, diverted) > 1"""

DUPLICATE_FLIGHTS = f"""
    SELECT min(flight_id) AS first_flight_id, max(flight_id) AS last_flight_id, count(*) AS copies,
        uniquecarrier, origin, dest
    FROM flights GROUP BY {ALL_COLUMNS} HAVING count(*) > 1"""

_NORMALIZED_CODES = ", ".join(
    f"nullif(translate(trim({code}, ' '), '{ascii_lowercase}', '{ascii_uppercase}'), '') AS {code}"
    for code in CODES
)

CONSOLIDATED_ROWS = f"""
    WITH judged AS (
        SELECT *, CASE WHEN list_count([year, month, dayofmonth, flightnum]) < 4 THEN 'unidentified'
            WHEN list_count([uniquecarrier, origin, dest]) < 3 THEN 'unidentified'
            WHEN flight_id IN (SELECT flight_id FROM ({RULE_VIOLATIONS})) THEN 'invalid' END AS fault
        FROM (SELECT * REPLACE ({_NORMALIZED_CODES}) FROM flights))
    SELECT flight_id, uniquecarrier, origin, dest,
        coalesce(fault, if(last = flight_id, 'kept', 'superseded')) AS outcome, if(fault IS NULL, last, NULL) AS kept_id
    FROM (SELECT *, max(flight_id) OVER same AS last FROM judged
        WINDOW same AS (PARTITION BY fault, year, month, dayofmonth, flightnum, uniquecarrier, origin, dest))"""
