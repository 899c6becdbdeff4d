"""Rebuild the flight table after duplicate and corrected loads, keeping one current row per scheduled flight."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from routecast.operators.frames import union_all
from routecast.operators.quality import KEPT, with_dedup_outcome, normalize_codes
from routecast.schema import KEYED_FLIGHT_SCHEMA, LONG, TEXT, build_schema
from routecast.sources.batch_log import BatchLog
from routecast.sources.flight_tables import FlightTable


def get_excluded_rows_log(spark: SparkSession, path: str) -> BatchLog:
    """Return the log that stores each run's excluded rows unchanged, with their ``outcome`` and ``kept_id``."""
    return BatchLog(
        spark, path, build_schema(*KEYED_FLIGHT_SCHEMA, outcome=TEXT, kept_id=LONG)
    )


def consolidate(
    source: DataFrame, target: FlightTable, excluded_log: BatchLog
) -> DataFrame:
    """Deduplicate ``source`` into the new table ``target``, normalizing codes and logging all excluded rows.

    Both tables must have flight ids. Returns the stored rows of both outputs, each with ``outcome`` and ``kept_id``,
    after verifying that together they contain every source row exactly once.
    """
    target.create_if_absent()
    if not target.read().isEmpty():
        raise ValueError(
            "the target table has rows already; consolidate into a new one"
        )

    classified_df = with_dedup_outcome(source)
    is_kept = col("outcome") == KEPT
    excluded_log.append(classified_df.filter(~is_kept))
    target.append(normalize_codes(classified_df.filter(is_kept)))

    deduplicated_df = target.read().withColumns(
        {"outcome": lit(KEPT), "kept_id": col("flight_id")}
    )
    audit_df = union_all(
        [deduplicated_df, excluded_log.read_last().drop(excluded_log.number_column)]
    )
    if _compute_checksum(audit_df) != _compute_checksum(source):
        raise RuntimeError(
            "the outputs do not hold each source row once; did the source change meanwhile?"
        )
    return audit_df


def _compute_checksum(flights: DataFrame) -> Row:
    """Return the row count and the sum of the flight id hashes, to detect missing or duplicated rows."""
    return flights.agg(
        count("*"), F.sum(xxhash64("flight_id").cast("decimal(38)"))
    ).first()
