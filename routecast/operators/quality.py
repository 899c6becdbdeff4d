"""Data quality checks for problems that the flight table's schema does not prevent."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    translate,
    trim,
    when,
    xxhash64,
)

from routecast.functions.dates import flight_date, is_valid_hhmm
from routecast.operators.joins import join_lookup_table
from routecast.schema import CODE_FIELDS, FLIGHT_COLUMNS

# The natural key of a scheduled flight, and the possible deduplication outcomes for a row.
FLIGHT_NATURAL_KEY = ("year", "month", "dayofmonth", "flightnum", *CODE_FIELDS)
KEPT = "kept"
SUPERSEDED = "superseded"
INVALID = "invalid"
UNIDENTIFIED = "unidentified"


def find_rule_violations(flights: DataFrame) -> DataFrame:
    """Return one row per flight and violated rule. Null values do not count as violations."""
    violations = _rule_violation_columns()
    return (
        flights.filter(coalesce(*violations).isNotNull())
        .select("flight_id", explode(array(*violations)).alias("rule_name"))
        .filter("rule_name IS NOT NULL")
    )


def find_duplicate_rows(flights: DataFrame) -> DataFrame:
    """Return one row per group of duplicates across all 29 columns. Null equals null and NaN equals NaN."""
    # Shuffle full rows only when their hash occurs more than once.
    hashed = flights.withColumn("hash", xxhash64(*FLIGHT_COLUMNS))
    duplicate_hashes = hashed.groupBy("hash").count().filter("count > 1").select("hash")
    candidates = join_lookup_table(
        hashed, duplicate_hashes, ["hash"], ["flight_id"], how="semi"
    )
    groups = candidates.groupBy(*FLIGHT_COLUMNS).agg(
        F.min("flight_id").alias("first_flight_id"),
        F.max("flight_id").alias("last_flight_id"),
        count("*").alias("copies"),
    )
    return groups.filter("copies > 1").select(
        "first_flight_id", "last_flight_id", "copies", *CODE_FIELDS
    )


def normalize_codes(flights: DataFrame) -> DataFrame:
    """Trim spaces from each code and uppercase its ASCII letters. Empty codes become null."""
    normalized = {
        name: translate(trim(name), ascii_lowercase, ascii_uppercase)
        for name in CODE_FIELDS
    }
    return flights.withColumns(
        {name: nullif(code, lit("")) for name, code in normalized.items()}
    )


def with_dedup_outcome(flights: DataFrame) -> DataFrame:
    """Add each row's deduplication ``outcome`` and ``kept_id``, the ID of the surviving row for its natural key.

    A row is ``unidentified`` if any ``FLIGHT_NATURAL_KEY`` column is null after code normalization, or else ``invalid``
    if it violates a rule. Both have a null ``kept_id``. Among the remaining rows, the highest ID per key is ``kept``
    and the rest are ``superseded``.
    """
    normalized = normalize_codes(flights.select("*", struct("*").alias("unchanged")))
    has_null_key = greatest(*map(isnull, FLIGHT_NATURAL_KEY))
    reject_reason = when(has_null_key, UNIDENTIFIED).when(
        coalesce(*_rule_violation_columns()).isNotNull(), INVALID
    )
    validated = normalized.withColumn("fault", reject_reason)

    # Most flights have a single row, so the lookup table only needs the duplicated keys.
    valid_by_key = validated.filter("fault IS NULL").groupBy(*FLIGHT_NATURAL_KEY)
    duplicate_keys = valid_by_key.agg(
        F.max("flight_id").alias("last_id"), count("*").alias("rows")
    ).filter("rows > 1")
    kept_id = when(isnull("fault"), coalesce("last_id", "flight_id"))
    outcome = coalesce(
        "fault", when(kept_id == col("flight_id"), KEPT).otherwise(SUPERSEDED)
    )
    joined = join_lookup_table(
        validated, duplicate_keys, FLIGHT_NATURAL_KEY, ["flight_id"]
    )
    return joined.select(
        "unchanged.*", outcome.alias("outcome"), kept_id.alias("kept_id")
    )


def _rule_violation_columns() -> list[Column]:
    """Return one column per rule, holding the rule name if the flight violates it and null otherwise."""
    has_date = isnotnull("year") & isnotnull("month") & isnotnull("dayofmonth")
    violation_conditions = {
        "bad_date": has_date & flight_date().isNull(),
        "bad_clock": ~(is_valid_hhmm("crsdeptime") & is_valid_hhmm("crsarrtime")),
        "bad_distance": col("distance") <= 0,
        "bad_flag": ~(col("cancelled").isin(0, 1) & col("diverted").isin(0, 1)),
    }
    return [when(condition, name) for name, condition in violation_conditions.items()]
