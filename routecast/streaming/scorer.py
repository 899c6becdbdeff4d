"""Score the flight topic. Messages that can't be scored go to the dead-letter queue and never fail the stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import StreamingQuery

from routecast.models.linear import SavedModel
from routecast.models.serving import answer, predict_as_of
from routecast.operators import messages
from routecast.operators.frames import get_column_bounds
from routecast.schema import MESSAGE_SCHEMA, SCHEDULE_FIELDS
from routecast.sources.model_registry import ModelRegistry
from routecast.sources.topics import Topic
from routecast.streaming.runner import Run, start_validated


def start_scorer(
    flights: Topic, model: SavedModel, predictions: Topic, run: Run
) -> StreamingQuery:
    """Score each valid flight with a fixed model and publish it with its predicted class under the flight's key."""
    return _start_flight_stream(
        flights,
        lambda valid_df: messages.encode_predictions(answer(valid_df, model)),
        predictions,
        run,
    )


def start_switching_scorer(
    flights: Topic, registry: ModelRegistry, predictions: Topic, run: Run
) -> StreamingQuery:
    """Like ``start_scorer``, but score each message with the model that was active at its timestamp.

    The registry is queried for every micro-batch, so a newly saved model is picked up without a restart.
    """

    def score_batch(valid_df: DataFrame) -> DataFrame:
        min_time, max_time = get_column_bounds(valid_df, unix_micros("msg_time"))
        models = [] if min_time is None else registry.in_force(min_time, max_time)
        return messages.encode_predictions(predict_as_of(valid_df, models))

    return _start_flight_stream(flights, score_batch, predictions, run)


def start_validator(flights: Topic, valid_flights: Topic, run: Run) -> StreamingQuery:
    """Forward valid flight messages unchanged."""
    return _start_flight_stream(
        flights, messages.forwarded, valid_flights, run, keep_bytes=True
    )


def _start_flight_stream(
    flights: Topic,
    transform: Callable[[DataFrame], DataFrame],
    output_topic: Topic,
    run: Run,
    keep_bytes: bool = False,
) -> StreamingQuery:
    def publish_batch(valid_df: DataFrame, token: str) -> None:
        output_topic.publish(transform(valid_df), token)

    output_topic.create_if_absent()
    parsed_df = messages.parse_flights(
        flights.read_stream().select(*MESSAGE_SCHEMA.names)
    )
    return start_validated(parsed_df, SCHEDULE_FIELDS, publish_batch, run, keep_bytes)
