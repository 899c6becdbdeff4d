"""DuckDB reference queries for the plans in ``features``."""

from routecast.plans.sql_parts import CODES, FLIGHT_DATE, LABELLED, SCHEDULE, STATUS

STATUS_LABELS = f"SELECT flight_id, cancelled, diverted, arrdelay, depdelay, {STATUS} AS status FROM flights"

SIGN_CROSSTAB = f"""
    SELECT status, late_status, count(*) AS flight_count, count(*) / (SELECT count(*) FROM flights) AS share
    FROM (SELECT {STATUS} AS status,
            greatest(if(isnan(arrdelay), 0, arrdelay), if(isnan(depdelay), 0, depdelay)) AS worst,
            CASE WHEN status = 3 THEN 3 WHEN worst >= 60 THEN 2 WHEN worst >= 15 THEN 1 ELSE 0 END AS late_status
        FROM flights)
    GROUP BY status, late_status"""

TRAINING_ROWS = f"SELECT flight_id, {SCHEDULE}, status FROM {LABELLED}"

CODE_INDEXES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name} AS code, count(*) AS flight_count,
        (row_number() OVER (ORDER BY count(*) DESC, {name}) - 1)::DOUBLE AS code_index
    FROM {LABELLED} GROUP BY {name}""" for name in CODES
)

FEATURE_VECTORS = f"""
    WITH codes AS ({CODE_INDEXES})
    SELECT flight_id, c.code_index AS uniquecarrier_index, o.code_index AS origin_index,
        d.code_index AS dest_index,
        [year, month, dayofmonth, crsdeptime, crsarrtime, c.code_index, o.code_index, d.code_index, distance]
            AS features,
        status
    FROM {LABELLED}
    JOIN codes c ON c.column_name = 'uniquecarrier' AND c.code = uniquecarrier
    JOIN codes o ON o.column_name = 'origin' AND o.code = origin
    JOIN codes d ON d.column_name = 'dest' AND d.code = dest"""

HASH_SPLIT = f"SELECT flight_id, bucket, split FROM {LABELLED}"

TRAIN_SHARE = f"""
    SELECT count(*) AS flight_count, count(*) FILTER (split = 'train') AS train_flights,
        avg((split = 'train')::INTEGER) AS train_share
    FROM {LABELLED}"""

CLASS_BALANCE = f"""
    SELECT split, status, count(*) AS flight_count,
        count(*) / sum(count(*)) OVER (PARTITION BY split) AS class_share,
        sum(count(*)) OVER (PARTITION BY split) / sum(count(*)) OVER () AS split_share
    FROM {LABELLED} GROUP BY split, status"""

HELD_OUT_CLASS_1 = f"SELECT flight_id, {SCHEDULE}, status FROM {LABELLED} WHERE split = 'test' AND status = 1"

ROUTE_HISTORY_FEATURES = f"""
    WITH dated AS (SELECT *, {FLIGHT_DATE} AS flight_date FROM {LABELLED} WHERE flight_date IS NOT NULL)
    SELECT f.flight_id, f.flight_date, count(e.flight_id) AS prior_flights,
        count(*) FILTER (e.status = 0) AS prior_ontime, avg((e.status = 0)::INTEGER) AS prior_ontime_share
    FROM dated f LEFT JOIN dated e
        ON e.origin = f.origin AND e.dest = f.dest AND f.flight_date - e.flight_date BETWEEN 1 AND 28
    GROUP BY f.flight_id, f.flight_date"""
