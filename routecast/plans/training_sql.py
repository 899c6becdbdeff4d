"""DuckDB SQL equivalent of the only plan in ``training`` that needs no optimiser."""

from routecast.plans.sql_parts import LABELLED

ROUTE_MAJORITIES = f"""
    WITH train AS (FROM {LABELLED} WHERE split = 'train'),
    majorities AS (
        SELECT origin, dest, sum(n)::BIGINT AS route_flights, first(status ORDER BY n DESC, status) AS majority
        FROM (SELECT origin, dest, status, count(*) AS n FROM train GROUP BY ALL) GROUP BY ALL)
    SELECT flight_id, status, coalesce(route_flights, 0) AS route_flights,
        coalesce(majority, (SELECT status FROM train GROUP BY status ORDER BY count(*) DESC, status LIMIT 1))
            AS baseline_class
    FROM {LABELLED} LEFT JOIN majorities USING (origin, dest) WHERE split = 'test'"""
