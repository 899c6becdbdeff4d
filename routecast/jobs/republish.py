"""Batch jobs that backfill or correct a topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from routecast.models.linear import SavedModel
from routecast.models.serving import find_corrections
from routecast.operators.labelling import drop_incomplete
from routecast.operators.messages import (
    encode_flights,
    encode_predictions,
    encode_route_counts,
    message_key_bytes,
    parse_predictions,
)
from routecast.operators.routes import count_routes
from routecast.schema import MESSAGE_ID, MESSAGE_KEY, PREDICTION_SCHEMA, ROUTE
from routecast.sources.topics import Topic
from routecast.workspace import materialize_to_parquet


def replay_flights(flights: DataFrame, topic: Topic) -> None:
    """Publish every flight in a table, keyed by its ``flight_id``."""
    topic.publish(encode_flights(flights, key="flight_id"))


def publish_corrections(
    prediction_topic: Topic, saved_model: SavedModel, target_topic: Topic
) -> DataFrame:
    """Rescore published predictions and publish those whose predicted class changes.

    Returns the corrections published by this run. Corrections that the same model version already sent to
    ``target_topic`` are skipped, so the job is idempotent.
    """
    complete_predictions = drop_incomplete(parse_predictions(prediction_topic.read()))
    published = complete_predictions.select(
        *MESSAGE_ID, *MESSAGE_KEY, *PREDICTION_SCHEMA.names
    )
    target_topic.create_if_absent()
    same_version_predictions = target_topic.read().filter(
        col("model_version") == saved_model.version
    )
    # Materialize before publishing, because the source and target may be the same topic.
    corrections = materialize_to_parquet(
        find_unanswered_messages(
            find_corrections(published, saved_model), same_version_predictions
        ),
        "corrections",
    )
    if not corrections.isEmpty():
        target_topic.publish(encode_predictions(corrections))
    return corrections


def find_unanswered_messages(messages: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the ``messages`` that have no prediction with a matching source partition, source offset and key."""
    source_refs = predictions.withColumns(
        {"msg_partition": col("source_partition"), "msg_offset": col("source_offset")}
    )
    join_key = struct(*MESSAGE_ID, message_key_bytes().alias("key")).alias("message")
    return (
        messages.select("*", join_key)
        .join(source_refs.select(join_key), "message", "anti")
        .drop("message")
    )


def publish_count_snapshot(prediction_topic: Topic, count_topic: Topic) -> None:
    """Recompute the route counts from the entire prediction topic and publish the total for every route."""
    count_topic.publish(
        encode_route_counts(
            count_routes(parse_predictions(prediction_topic.read(), ROUTE))
        )
    )
