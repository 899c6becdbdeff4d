"""Reprocess the scorer's dead letters and publish predictions for the recoverable ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, least, struct, when

from routecast.jobs.republish import find_unanswered_messages
from routecast.models.linear import SavedModel
from routecast.models.serving import answer
from routecast.operators import messages
from routecast.operators.frames import union_all
from routecast.operators.joins import build_key_prefilter, salted_join
from routecast.operators.labelling import drop_incomplete
from routecast.schema import MESSAGE_ID, SCHEDULE_FIELDS
from routecast.sources.batch_log import BatchLog
from routecast.sources.topics import Topic
from routecast.streaming.runner import Run
from routecast.workspace import materialize_to_parquet

REPAIRED = "repaired"
LOOKED_UP = "looked_up"
LOST = "lost"


def get_unrecoverable_quarantine(spark: SparkSession, scorer: Run) -> BatchLog:
    """Return the quarantine for unrecoverable messages. Its latest batch holds all of them, with their raw bytes."""
    return BatchLog(spark, f"{scorer.folder}/lost-letters", messages.DEAD_LETTER_SCHEMA)


def recover(
    scorer: Run, flights: DataFrame, saved_model: SavedModel, prediction_topic: Topic
) -> DataFrame:
    """Publish a prediction for each of a scorer's recoverable dead letters that does not have one yet.

    Returns all dead letters with their ``outcome``, schedule and ``predict``. Messages marked ``lost`` are retried
    in the next run, since their flight may have been loaded into the table by then.
    """
    spark = flights.sparkSession
    outcomes = materialize_to_parquet(
        repair_messages(scorer.dead_letters(spark).read(), flights), "recovered"
    )
    unrecoverable = outcomes.filter(col("outcome") == LOST)
    get_unrecoverable_quarantine(spark, scorer).append(unrecoverable)

    scored = answer(outcomes.filter(col("outcome") != LOST), saved_model)
    prediction_topic.create_if_absent()
    unpublished = materialize_to_parquet(
        find_unanswered_messages(scored, prediction_topic.read()), "unanswered"
    )
    if not unpublished.isEmpty():
        prediction_topic.publish(messages.encode_predictions(unpublished))
    return union_all([scored, unrecoverable])


def repair_messages(dead_letters: DataFrame, flights: DataFrame) -> DataFrame:
    """Add the nine schedule fields to each message, with an ``outcome`` that records their source.

    The outcome is ``repaired`` if lenient parsing recovers all nine, and ``looked_up`` if the message key is the id
    of a complete flight that matches every parsed field. Otherwise it is ``lost``, and all nine are null.
    """
    candidate_flights = (
        drop_incomplete(flights)
        .withColumnRenamed("flight_id", "msg_key")
        .filter(build_key_prefilter(dead_letters, "msg_key"))
    )
    schedules = candidate_flights.select(
        "msg_key", struct(*SCHEDULE_FIELDS).alias("listed")
    )
    joined = messages.repair_flights(
        salted_join(dead_letters, schedules, ["msg_key"], MESSAGE_ID)
    )

    lookup_schedule = col("listed")
    is_complete = least(*(isnotnull(name) for name in SCHEDULE_FIELDS))
    matches_lookup = least(
        isnotnull(lookup_schedule),
        *(col(name) == lookup_schedule[name] for name in SCHEDULE_FIELDS),
    )
    outcome = (
        when(is_complete, REPAIRED)
        .when(matches_lookup, LOOKED_UP)
        .otherwise(LOST)
        .alias("outcome")
    )
    schedule = (
        when(is_complete, struct(*SCHEDULE_FIELDS))
        .when(matches_lookup, lookup_schedule)
        .alias("schedule")
    )
    return (
        joined.select(*dead_letters.columns, outcome, schedule)
        .select("*", "schedule.*")
        .drop("schedule")
    )
