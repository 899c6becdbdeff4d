"""Running prediction counts by route.

There is no watermark, so late messages are never dropped. The state holds five counts per route, and partial
aggregation before the shuffle keeps high-volume routes from causing skew.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.streaming import StreamingQuery

from routecast.operators.messages import (
    encode_route_counts,
    parse_count_updates,
    parse_predictions,
)
from routecast.operators.routes import count_routes, get_latest_updates
from routecast.schema import ROUTE, ROUTE_COUNT_SCHEMA
from routecast.sources.topics import Topic
from routecast.streaming.runner import Run, start_aggregate
from routecast.workspace import cached


def start_counter(
    predictions: Topic,
    counts: Topic,
    run: Run,
    output_mode: str = "update",
    keep_nulls: bool = False,
) -> StreamingQuery:
    """Publish the totals of the routes updated by each micro-batch, or of all routes in ``complete`` mode.

    A null origin or dest is omitted from the message unless ``keep_nulls`` is set.
    """

    def publish_batch(route_counts: DataFrame, token: str) -> bool:
        return counts.publish(encode_route_counts(route_counts, keep_nulls), token)

    counts.create_if_absent()
    return start_aggregate(
        _running_counts(predictions), publish_batch, run, output_mode
    )


def start_console_counter(
    predictions: Topic,
    run: Run,
    output_mode: str = "update",
    counts: Topic | None = None,
) -> StreamingQuery:
    """Print each micro-batch's route totals by descending flight count, and optionally publish them to ``counts``.

    Output is not truncated. Spark's console sink collects the whole batch; this fetches one partition at a time.
    """

    def print_batch(batch_df: DataFrame, token: str) -> bool:
        with cached(batch_df) as route_counts:
            print(f"Batch {token.rpartition('-')[2]}: {route_counts.count()} routes")
            print(_format_table_row(route_counts.columns))
            for row in route_counts.orderBy(
                desc("flight_count"), *ROUTE
            ).toLocalIterator():
                print(_format_table_row(row))
            if counts is not None:
                counts.publish(encode_route_counts(route_counts), token)
        return True

    return start_aggregate(_running_counts(predictions), print_batch, run, output_mode)


def read_published_totals(counts: Topic) -> DataFrame:
    """Return the latest update for each route in the count topic, with its timestamp, partition and offset."""
    return get_latest_updates(parse_count_updates(counts.read()))


def _running_counts(predictions: Topic) -> DataFrame:
    return count_routes(parse_predictions(predictions.read_stream()))


def _format_table_row(cells: Iterable[object]) -> str:
    texts = ("NULL" if cell is None else str(cell) for cell in cells)
    return (
        "".join(
            f"|{text:>{len(name)}}"
            for text, name in zip(texts, ROUTE_COUNT_SCHEMA.names)
        )
        + "|"
    )
