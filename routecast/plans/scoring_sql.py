"""DuckDB reference queries for the plans in ``scoring``."""

from routecast.plans.sql_parts import (
    CODES,
    CURRENT_MODEL,
    LABELLED,
    SCHEDULE,
    SCHEDULE_NAMES,
    features,
    score_sql,
    scores,
)

_SCORED = score_sql(LABELLED)
_CLASSES = "(VALUES (0), (1), (2), (3)) classes(class_no)"

SCORED_FLIGHTS = f"""
    SELECT flight_id, p[1] AS p0, p[2] AS p1, p[3] AS p2, p[4] AS p3, prediction::DOUBLE AS prediction,
        predicted_name AS predict
    FROM {_SCORED}"""

PREDICTION_RECORDS = (
    f"SELECT flight_id, {SCHEDULE}, predicted_name AS predict FROM {_SCORED}"
)

EXPLAINED_PREDICTIONS = f"""
    WITH encoded AS (SELECT flight_id, intercepts, coefficients, {features()} AS x FROM {LABELLED}, {CURRENT_MODEL}),
    centre AS (SELECT [{", ".join(f"avg(x[{position}])" for position in range(1, 10))}] AS means FROM encoded),
    ranked AS (SELECT *, list_grade_up([-score FOR score IN own]) AS best
        FROM (SELECT *, {scores("x")} AS own, {scores("means")} AS at_mean FROM encoded, centre))
    SELECT *, {SCHEDULE_NAMES}[list_position(contributions, list_max(contributions))] AS top_field
    FROM (SELECT flight_id, (best[1] - 1)::DOUBLE AS prediction, (best[2] - 1)::DOUBLE AS runner_up,
            at_mean[best[1]] - at_mean[best[2]] AS base_margin,
            [(coefficients[9 * best[1] - 9 + j] - coefficients[9 * best[2] - 9 + j]) * (x[j] - means[j])
                FOR j IN range(1, 10)] AS contributions
        FROM ranked)"""

ACCURACY_BY_MODEL = f"""
    SELECT model_version, scope, count(*) AS flight_count, count(*) FILTER (status = prediction) AS correct_count,
        avg((status = prediction)::INTEGER) AS accuracy, avg(-ln(greatest(p[status + 1], 1e-15))) AS log_loss
    FROM {score_sql(LABELLED, "saved_models")} JOIN (VALUES ('all'), ('test')) scopes(scope) ON scope IN ('all', split)
    GROUP BY model_version, scope"""

CORRECT_PREDICTIONS = (
    f"SELECT flight_id, {SCHEDULE}, status FROM {_SCORED} WHERE status = prediction"
)

WRONG_PREDICTIONS = f"""
    SELECT flight_id, {SCHEDULE}, status, prediction::DOUBLE AS prediction
    FROM {_SCORED} WHERE status <> prediction"""

CORRECT_ON_TIME = f"SELECT flight_id, {SCHEDULE}, p[1] AS p0 FROM {_SCORED} WHERE status = 0 AND prediction = 0"

_PREDICTED_AS = ", ".join(
    f"count(*) FILTER (s.status = class_no AND prediction = {k}) AS predicted_{k}"
    for k in range(4)
)

CONFUSION_MATRIX = f"""
    SELECT * EXCLUDE (hits, predicted, actual), hits / nullif(predicted, 0) AS class_precision,
        hits / nullif(actual, 0) AS class_recall, 2 * hits / nullif(predicted + actual, 0) AS f1
    FROM (SELECT class_no AS status, {_PREDICTED_AS},
            count(*) FILTER (s.status = class_no AND prediction = class_no) AS hits,
            count(*) FILTER (prediction = class_no) AS predicted, count(*) FILTER (s.status = class_no) AS actual
        FROM {_CLASSES} LEFT JOIN {_SCORED} s ON true GROUP BY class_no)"""

ACCURACY_BY_SLICE = f"WITH scored AS {_SCORED} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS slice_column, {name}::VARCHAR AS slice_value, count(*) AS flight_count,
        count(*) FILTER (status = prediction) AS correct_count, avg((status = prediction)::INTEGER) AS accuracy,
        list_max(map_values(histogram(status))) / count(*) AS majority_share
    FROM scored GROUP BY {name}"""
    for name in (*CODES, "month")
)

CLASS_AUC = f"""
    SELECT class_no, positives, negatives,
        (rank_sum - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT class_no, count(*) FILTER (status = class_no) AS positives,
            count(*) FILTER (status <> class_no) AS negatives, sum(mid_rank) FILTER (status = class_no) AS rank_sum
        FROM (SELECT class_no, status, rank() OVER (PARTITION BY class_no ORDER BY p[class_no + 1])
                + (count(*) OVER (PARTITION BY class_no, p[class_no + 1]) - 1) / 2 AS mid_rank
            FROM {_CLASSES} LEFT JOIN {_SCORED} ON true)
        GROUP BY class_no)"""

CALIBRATION = f"""
    SELECT class_no, least(floor(10 * p[class_no + 1]), 9)::INTEGER AS bin_no, count(*) AS flight_count,
        avg(p[class_no + 1]) AS mean_probability, avg((status = class_no)::INTEGER) AS observed_share
    FROM {_SCORED}, {_CLASSES} GROUP BY class_no, bin_no"""
